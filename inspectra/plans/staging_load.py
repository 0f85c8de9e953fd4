"""Staged ingest, step one: feed batches into the two staging tables.

Rows with a bad id are dropped and rows with a bad date are quarantined. Per
batch one row per id is kept (earliest ``fetched_at``, then the raw fields);
an id staged by an earlier batch is skipped together with its violations, so
the first batch holding an id wins. Violations are written before
inspections: if a run stops between the two writes, the rerun still sees the
inspection as unstaged and its violations as already written (they are
anti-joined by inspection id), so nothing is lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inspectra.operators import cleansing, staging
from inspectra.operators.violations import ENTRY_FIELDS, explode_staged
from inspectra.plans.warehouse import Warehouse, stored

# Violation ids: inspection id times this factor plus the entry position, so ids
# rise with the entry order inside an inspection. The load fails on an inspection
# with an id or a number of entries too large for that.
VIOLATION_ID_FACTOR = 1_000_000
LARGEST_INSPECTION_ID = (2**63 - 1) // VIOLATION_ID_FACTOR - 1


def violation_id(inspection_id: Column, entry_position: Column) -> Column:
    fits = F.abs(inspection_id).between(0, LARGEST_INSPECTION_ID) & (entry_position < VIOLATION_ID_FACTOR)
    number = F.try_add(F.try_multiply(inspection_id, F.lit(VIOLATION_ID_FACTOR)), entry_position.cast("bigint"))
    message = F.concat(F.lit("no violation id for entry "), entry_position, F.lit(" of inspection "), inspection_id)
    return F.when(fits, number).otherwise(F.raise_error(message).cast("bigint"))


def load_staging(raw: DataFrame, wh: Warehouse) -> Warehouse:
    checked = cleansing.with_checks(raw)
    bad_dates = checked.where(F.col("_reject") == "bad_date")
    q = bad_dates.select(*cleansing.RAW_FIELDS, "batch_id", "fetched_at", F.col("_reject").alias("reason"))
    wh.replace_partitions("staging_quarantine", q, ["batch_id"])

    chosen = cleansing.first_record_per_id(checked.where(F.col("_reject").isNull()).drop("_reject"))
    stage_rows = staging.stage_inspections(chosen)
    stored_i = wh.read("raw_inspections", stage_rows.schema)
    # Both staging tables are written from these rows in separate jobs, so they
    # are stored once rather than recomputed from the raw feed twice.
    new_ids = stored(chosen.join(stored_i.select(F.col("inspection_id").alias("_id")), "_id", "left_anti"))

    v = explode_staged(new_ids.drop("inspection_id").withColumnRenamed("_id", "inspection_id"),
                       ["inspection_id", "batch_id"])
    v = v.withColumn("violation_id", violation_id(F.col("inspection_id"), F.col("entry_position"))).select("violation_id", "inspection_id", "entry_position", *ENTRY_FIELDS, "batch_id")
    stored_v = wh.read("raw_violations", v.schema)
    wh.append("raw_violations", v.join(stored_v.select("inspection_id").distinct(), "inspection_id", "left_anti"))

    wh.append("raw_inspections", staging.stage_inspections(new_ids))
    return wh
