"""The establishment dimension with its past: one row per period of unchanged alias and risk level.

A period is a run of consecutive visits with equal values. Runs are numbered
segment by segment (see ``operators.history``), so long histories spread over
tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inspectra.operators import history

NAMES = ("license_number", "dba_name")


def inspection_versions(clean: DataFrame) -> DataFrame:
    """Every cleaned inspection with the ``version`` of its establishment at that time, from 1."""
    state = F.struct("aka_name", "risk_level")
    seg = history.within_segment(NAMES)
    visits = history.in_months(clean.select("inspection_id", *NAMES, "aka_name", "risk_level", "inspection_date"))
    visits = visits.withColumn("_state", state).withColumn("_last", F.lag("_state").over(seg))
    # The first visit of a segment counts as unchanged here; the carry table compares it with the segment before.
    visits = visits.withColumn("_changed", F.when(F.col("_last") != F.col("_state"), 1).otherwise(0))
    visits = visits.withColumn("_changes", F.sum("_changed").over(seg))
    order = F.struct(*history.VISIT_ORDER)
    carried = history.carry(
        visits,
        per_segment={"_in": F.sum("_changed"), "_from": F.min_by("_state", order), "_to": F.max_by("_state", order)},
        along={
            "_opens": lambda w: F.when(F.lag("_to").over(w) == F.col("_from"), 0).otherwise(1),
            "_before": lambda w: F.coalesce(F.sum(F.col("_in") + F.col("_opens")).over(history.earlier(w)), F.lit(0)) + F.col("_opens"),
        },
        keys=NAMES,
    )
    return carried.select(
        "inspection_id", *NAMES, (F.col("_before") + F.col("_changes")).cast("int").alias("version"),
        "aka_name", "risk_level", "inspection_date",
    )


def establishment_history(versions: DataFrame) -> DataFrame:
    """One row per establishment and version, valid from its first visit until the next version begins."""
    runs = versions.groupBy(*NAMES, "version").agg(
        F.max("aka_name").alias("aka_name"), F.max("risk_level").alias("risk_level"),
        F.min("inspection_date").alias("valid_from"), F.count("*").alias("inspections"),
    )
    ends = runs.select(*NAMES, (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return runs.join(ends, [*NAMES, "version"], "left").select(
        *NAMES, "version", "aka_name", "risk_level", "valid_from", "valid_to", "inspections"
    )
