"""Businesses behind establishments: inspections joined across licenses, names and addresses.

Two inspections belong together if they share a license, or both name and
address. Links are drawn between places (a license, name and address seen
together) and never between all pairs: each place is linked to the least place
of its license and of its name and address.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inspectra.operators.components import connected_components
from inspectra.plans.warehouse import stored

PLACE = ("license_number", "dba_name", "address")
NO_LICENSE, NO_NAME, NO_ADDRESS = 0, "UNKNOWN", "UNKNOWN ADDRESS"


def places(clean: DataFrame) -> DataFrame:
    """One row per license, name and address, named by its least inspection id, with its totals. An inspection that
    can be linked to no other is a place of its own."""
    alone = (F.col("license_number") == NO_LICENSE) & ((F.col("dba_name") == NO_NAME) | (F.col("address") == NO_ADDRESS))
    visits = clean.select("inspection_id", *PLACE, "inspection_date", "is_failure", F.when(alone, F.col("inspection_id")).alias("alone"))
    return visits.groupBy(*PLACE, "alone").agg(
        F.min("inspection_id").alias("place"), F.count("*").alias("inspections"), F.sum("is_failure").alias("failures"),
        F.min("inspection_date").alias("first_date"), F.max("inspection_date").alias("last_date"),
    )


def links(found: DataFrame) -> DataFrame:
    """Links between places that share a license, or name and address."""

    def to_least(known: DataFrame, keys: Sequence[str]) -> DataFrame:
        least = known.groupBy(*keys).agg(F.min("place").alias("dst"))
        return known.join(least, list(keys)).select(F.col("place").alias("src"), "dst")

    licensed = found.where(F.col("license_number") != NO_LICENSE)
    named = found.where((F.col("dba_name") != NO_NAME) & (F.col("address") != NO_ADDRESS))
    return to_least(licensed, ["license_number"]).unionByName(to_least(named, ["dba_name", "address"]))


def business_places(clean: DataFrame) -> DataFrame:
    """Every place with its ``business_id``, the least inspection id that chains of links of any length reach."""
    found = stored(places(clean))
    roots = connected_components(links(found)).withColumnRenamed("node", "place")
    return found.join(roots, "place", "left").withColumn("business_id", F.coalesce("root", "place")).drop("root")


def businesses(of_places: DataFrame) -> DataFrame:
    """One row per business: its licenses, establishments, inspections, failures and first and last dates."""
    license_number = F.when(F.col("license_number") != NO_LICENSE, F.col("license_number"))
    return of_places.groupBy("business_id").agg(
        F.count_distinct(license_number).alias("licenses"),
        F.count_distinct(F.struct("license_number", "dba_name")).alias("establishments"),
        F.sum("inspections").alias("total_inspections"), F.sum("failures").alias("total_failures"),
        F.min("first_date").alias("first_inspection_date"), F.max("last_date").alias("last_inspection_date"),
    )


def business_of_inspections(clean: DataFrame, of_places: DataFrame) -> DataFrame:
    """``inspection_id`` and ``business_id`` of every inspection."""
    linked = of_places.where("alone IS NULL").select(*PLACE, "business_id")
    by_place = clean.select("inspection_id", *PLACE).join(linked, list(PLACE), "left")
    return by_place.select("inspection_id", F.coalesce("business_id", "inspection_id").alias("business_id"))
