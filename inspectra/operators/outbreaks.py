"""Early signs of an outbreak: complaints and suspected food poisonings near each other in place and time.

Reports meet only within their own and adjoining cells of a grid over latitude,
longitude and time. Reports of one establishment, place, day and type are one
row with a count, so a place reported a thousand times a day meets its
neighbours once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inspectra.operators.cleansing import LAT_RANGE, MISSING_DATE

POISONING = "Suspected Food Poisoning"
REPORTS = ("Complaint", POISONING)
EARTH_KM = 6371.0

ESTABLISHMENT = ("license_number", "dba_name")
SPOT = (*ESTABLISHMENT, "latitude", "longitude", "inspection_date")


def distance_km(a: str, b: str) -> Column:
    """Great-circle distance between the coordinates of two joined sides."""
    lat1, lon1, lat2, lon2 = (F.radians(F.col(f"{side}.{c}").cast("double")) for side in (a, b) for c in ("latitude", "longitude"))
    half = F.pow(F.sin((lat2 - lat1) / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin((lon2 - lon1) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def outbreak_signals(clean: DataFrame, km: float = 1.0, days: int = 30) -> DataFrame:
    """Per report: the reports of other establishments within ``km`` and up to ``days`` before it, the
    establishments behind them, and how many are suspected food poisonings.

    The counts are null for a report without coordinates or date, which is nobody's neighbour either.
    """
    reports = clean.where(F.col("inspection_type").isin(*REPORTS)).select("inspection_id", "inspection_type", *SPOT)
    placed = reports.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & (F.col("inspection_date") != F.lit(MISSING_DATE).cast("date")))
    spots = placed.groupBy(*SPOT).agg(F.count("*").alias("reports"), F.count_if(F.col("inspection_type") == POISONING).alias("poisonings"))

    # Cells are a little larger than the distance, also where meridians are closest, so neighbours are at most one cell apart.
    height = 1.01 * math.degrees(km / EARTH_KM)
    width = height / math.cos(math.radians(LAT_RANGE[1]))
    row, column = F.floor(F.col("latitude").cast("double") / height), F.floor(F.col("longitude").cast("double") / width)
    period = F.floor(F.unix_date("inspection_date") / (days + 1))
    near = spots.withColumns({"row": row, "column": column, "period": period}).alias("near")

    def around(cell: Column, before: int, after: int) -> Column:
        return F.explode(F.sequence(cell - before, cell + after))

    asking = (
        spots.select(*SPOT)
        .withColumn("row", around(row, 1, 1))
        .withColumn("column", around(column, 1, 1))
        .withColumn("period", around(period, 1, 0))
        .alias("asking")
    )
    other = (F.col("near.license_number") != F.col("asking.license_number")) | (F.col("near.dba_name") != F.col("asking.dba_name"))
    age = F.datediff("asking.inspection_date", "near.inspection_date")
    same_cell = [F.col(f"near.{c}") == F.col(f"asking.{c}") for c in ("row", "column", "period")]
    met = asking.join(near, [*same_cell, other, age.between(0, days), distance_km("asking", "near") <= km])
    by_establishment = met.groupBy(*[F.col(f"asking.{c}") for c in SPOT], *[F.col(f"near.{c}").alias(f"near_{c}") for c in ESTABLISHMENT]).agg(
        F.sum("near.reports").alias("reports"), F.sum("near.poisonings").alias("poisonings")
    )
    counted = by_establishment.groupBy(*SPOT).agg(
        F.sum("reports").alias("nearby_reports"), F.count("*").alias("nearby_establishments"), F.sum("poisonings").alias("nearby_poisonings")
    )
    found = spots.select(*SPOT).join(counted, list(SPOT), "left").fillna(0, ["nearby_reports", "nearby_establishments", "nearby_poisonings"])
    return reports.join(found, list(SPOT), "left").select(
        "inspection_id", "inspection_type", *ESTABLISHMENT, "inspection_date", "nearby_reports", "nearby_establishments", "nearby_poisonings"
    )
