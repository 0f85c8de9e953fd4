"""Staged route: light typing of feed records into the staging tables, and
the per-inspection reconciliation of the two routes.

Staging keeps text close to the feed: strip, upper or title case, defaults for
missing values and width cuts, with no classification. Its violation rows come
from the lossless split (``violations.staged_entries``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inspectra.functions.rules import classify_result
from inspectra.functions.text import is_missing, parse_int_text, strip, title_case
from inspectra.operators import cleansing
from inspectra.operators.violations import staged_entry_count, with_direct_matches

STAGED_COLUMNS = [
    "inspection_id", "dba_name", "aka_name", "license_number", "facility_type", "risk_level",
    "address", "city", "state", "zip_code", "inspection_date", "inspection_type", "results",
    "latitude", "longitude",
]


def _or(c: Column, default: Column | str) -> Column:
    """Python ``value or default``: the default when null or empty."""
    d = default if isinstance(default, Column) else F.lit(default)
    return F.when(is_missing(c), d).otherwise(c)


def _cut(c: Column, width: int) -> Column:
    return F.substring(c, 1, width)


def staged_coordinates(lat: Column, lon: Column) -> tuple[Column, Column]:
    """A missing coordinate is null alone; if a present one is not a number,
    both are null; values round half up to 6 places."""
    la_num, lo_num = cleansing.number(lat), cleansing.number(lon)
    bad = (~is_missing(lat) & la_num.isNull()) | (~is_missing(lon) & lo_num.isNull())

    def typed(c: Column, num: Column) -> Column:
        return F.when(~bad & ~is_missing(c), strip(c).try_cast("decimal(38,18)").try_cast("decimal(9,6)"))

    return typed(lat, la_num), typed(lon, lo_num)


def stage_inspections(chosen: DataFrame) -> DataFrame:
    """Typed staging rows of chosen feed records (one per id, ``_id`` parsed)."""
    dba = _cut(F.upper(strip(_or(F.col("dba_name"), ""))), 255)
    lat, lon = staged_coordinates(F.col("latitude"), F.col("longitude"))
    extra = [c for c in ("batch_id",) if c in chosen.columns]
    return chosen.select(
        F.col("_id").alias("inspection_id"),
        dba.alias("dba_name"),
        _cut(F.upper(strip(_or(F.col("aka_name"), dba))), 255).alias("aka_name"),
        F.coalesce(parse_int_text(F.col("license_"), "int"), F.lit(0)).alias("license_number"),
        _cut(title_case(strip(_or(F.col("facility_type"), "Restaurant"))), 100).alias("facility_type"),
        _cut(strip(_or(F.col("risk"), "Unassigned")), 50).alias("risk_level"),
        _cut(F.upper(strip(_or(F.col("address"), ""))), 255).alias("address"),
        _cut(F.upper(strip(_or(F.col("city"), "CHICAGO"))), 50).alias("city"),
        _cut(F.upper(strip(_or(F.col("state"), "IL"))), 10).alias("state"),
        _cut(_or(F.col("zip"), ""), 10).alias("zip_code"),
        cleansing.inspection_date(F.col("inspection_date")).alias("inspection_date"),
        _cut(strip(_or(F.col("inspection_type"), "Routine")), 100).alias("inspection_type"),
        _cut(strip(_or(F.col("results"), "Pass")), 50).alias("results"),
        lat.alias("latitude"),
        lon.alias("longitude"),
        *extra,
    )


def staged_result(c: Column) -> Column:
    """Result label as the staged route stores and reads it: 'Pass' when
    missing, stripped, cut to 50, title-cased."""
    return title_case(_cut(strip(_or(c, "Pass")), 50))


def route_reconciliation(raw: DataFrame) -> DataFrame:
    """Per valid inspection id of the feed (treated as one batch): both routes'
    result labels, failure flags and violation counts, and whether they differ."""
    chosen = cleansing.first_record_per_id(cleansing.loadable(raw))
    direct = classify_result(F.col("results"))
    staged = staged_result(F.col("results"))
    out = with_direct_matches(chosen).select(
        F.col("_id").alias("inspection_id"),
        direct.alias("direct_result"),
        staged.alias("staged_result"),
        F.size("_matches").cast("int").alias("direct_violations"),
        staged_entry_count("violations").cast("int").alias("staged_violations"),
    )
    out = out.withColumn("direct_is_failure", F.when(F.col("direct_result") == "Fail", 1).otherwise(0).cast("int"))
    out = out.withColumn("staged_is_failure", F.when(F.col("staged_result") == "Fail", 1).otherwise(0).cast("int"))
    differs = (
        (F.col("direct_result") != F.col("staged_result"))
        | (F.col("direct_is_failure") != F.col("staged_is_failure"))
        | (F.col("direct_violations") != F.col("staged_violations"))
    )
    return out.select(
        "inspection_id", "direct_result", "staged_result", "direct_is_failure", "staged_is_failure",
        "direct_violations", "staged_violations", differs.alias("differs"),
    )
