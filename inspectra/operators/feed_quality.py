"""How usable each landed batch is, field by field, so that a broken ingest run shows before it reaches a report.

A value is missing when it is null or empty, and unusable when it is there but
cleansing makes nothing of it. Every landed row counts, repeated ones too. The
feed is read once and reduced to a few counters per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inspectra.functions.numeric import pct_half_up
from inspectra.functions.rules import (
    FACILITY_DEFAULT,
    INSPECTION_TYPE_DEFAULT,
    RESULT_RULES,
    RISK_DEFAULT,
    classify_facility,
    classify_inspection_type,
    classify_result,
    classify_risk,
)
from inspectra.functions.text import is_missing, parse_int_text, raw
from inspectra.operators.cleansing import checked_coordinates, clean_zip, date_prefix_ok, parsed_id
from inspectra.operators.violations import FALLBACK_ENTRY, PRIMARY_ENTRY


def field_checks() -> dict[str, tuple]:
    """Per field: whether the value is missing, and whether cleansing can use a value that is there."""

    def check(field: str, usable):
        return is_missing(F.col(field)), usable

    latitude, _ = checked_coordinates("latitude", "longitude")
    return {
        "inspection_id": check("inspection_id", parsed_id("inspection_id").isNotNull()),
        "inspection_date": check("inspection_date", date_prefix_ok("inspection_date")),
        "license_": check("license_", parse_int_text("license_", "int").isNotNull()),
        "zip": check("zip", clean_zip("zip").isNotNull()),
        "coordinates": (is_missing(F.col("latitude")) | is_missing(F.col("longitude")), latitude.isNotNull()),
        "facility_type": check("facility_type", classify_facility("facility_type") != FACILITY_DEFAULT),
        "risk": check("risk", classify_risk("risk") != RISK_DEFAULT),
        "inspection_type": check("inspection_type", classify_inspection_type("inspection_type") != INSPECTION_TYPE_DEFAULT),
        "results": check("results", classify_result("results").isin([label for label, _ in RESULT_RULES])),
        "violations": check("violations", F.expr(f"violations RLIKE {raw(PRIMARY_ENTRY)} OR violations RLIKE {raw(FALLBACK_ENTRY)}")),
    }


def feed_quality(feed: DataFrame) -> DataFrame:
    """Per batch and field: rows, missing and unusable values, the usable share, and that share in the batch before."""
    counts, fields = [], []
    for field, (missing, usable) in field_checks().items():
        counts += [
            F.count_if(missing).alias(f"{field}_missing"),
            F.count_if(~missing & ~F.coalesce(usable, F.lit(False))).alias(f"{field}_unusable"),
        ]
        fields.append(
            F.struct(F.lit(field).alias("field"), F.col(f"{field}_missing").alias("missing_rows"), F.col(f"{field}_unusable").alias("unusable_rows"))
        )
    batches = feed.groupBy("batch_id").agg(F.count("*").alias("total_rows"), *counts)
    measured = batches.select("batch_id", "total_rows", F.inline(F.array(*fields))).withColumn(
        "usable_pct", pct_half_up("total_rows - missing_rows - unusable_rows", "total_rows")
    )
    before = F.lag("usable_pct").over(Window.partitionBy("field").orderBy("batch_id"))
    return measured.select(
        "batch_id", "field", "total_rows", "missing_rows", "unusable_rows", "usable_pct", before.alias("previous_usable_pct")
    )
