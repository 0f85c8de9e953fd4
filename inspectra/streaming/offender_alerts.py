"""Alerts on establishments whose second failed inspection has arrived, while the feed streams in.

State lies in two tables with one partition per micro-batch. ``first_inspections``
has each inspection's first loaded record, so that corrections and repeated
landings don't count. ``failures`` has the failed inspections of each
establishment by batch. An alert follows from the failures alone: it belongs to
the first batch that brings their number to two or more. Nothing is too late.

A micro-batch reads only what earlier ones stored and rewrites its own
partitions, so one that is replayed after a stop gives the same alerts once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inspectra.operators import cleansing
from inspectra.plans.warehouse import Warehouse

FIRST, FAILURES, ALERTS = "first_inspections", "failures", "alerts"
FAILURES_FOR_ALERT = 2
NAMES = ["license_number", "dba_name"]
ALERT_COLUMNS = [*NAMES, "alert_batch_id", "failures_at_alert", "latest_failure_date"]


def first_records(rows: DataFrame) -> DataFrame:
    """The first loadable record of each inspection, as far as alerts need it."""
    clean = cleansing.single_batch_feed(cleansing.up_to_results(rows))
    return clean.select("inspection_id", *NAMES, "inspection_date", "is_failure", "batch_id")


def alerts(failures: DataFrame) -> DataFrame:
    """The batch that brought each establishment to its second failure, with all failures up to it."""
    so_far = Window.partitionBy(*NAMES).orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = failures.select(
        *NAMES, F.col("batch_id").alias("alert_batch_id"), "n", "epoch",
        F.sum("n").over(so_far).alias("failures_at_alert"), F.max("latest").over(so_far).alias("latest_failure_date"),
    )
    reached = F.col("failures_at_alert") >= FAILURES_FOR_ALERT
    return counted.where(reached & (F.col("failures_at_alert") - F.col("n") < FAILURES_FOR_ALERT))


def alert_step(wh: Warehouse) -> Callable[[DataFrame, int], None]:
    """What a stream does with the rows of each micro-batch, which must hold whole feed batches in rising order."""

    def stored_before(name: str, like: DataFrame, epoch: int) -> DataFrame:
        return wh.read(name, like.schema).where(F.col("epoch") < epoch)

    def step(rows: DataFrame, epoch: int) -> None:
        tag = F.lit(epoch).cast("long").alias("epoch")
        found = first_records(rows).select("*", tag)
        new = found.join(stored_before(FIRST, found, epoch).select("inspection_id"), "inspection_id", "left_anti")
        wh.replace_partitions(FIRST, new, ["epoch"])

        failed = wh.read(FIRST).where((F.col("epoch") == epoch) & (F.col("is_failure") == 1))
        per_batch = failed.groupBy(*NAMES, "batch_id").agg(F.count("*").alias("n"), F.max("inspection_date").alias("latest"))
        per_batch = per_batch.select("*", tag)
        wh.replace_partitions(FAILURES, per_batch, ["epoch"])

        now = wh.read(FAILURES, per_batch.schema).where(F.col("epoch") == epoch)
        known = stored_before(FAILURES, per_batch, epoch).join(now.select(*NAMES).distinct(), NAMES, "left_semi")
        raised = alerts(known.unionByName(now)).where(F.col("epoch") == epoch)
        wh.replace_partitions(ALERTS, raised.select(*ALERT_COLUMNS, "epoch"), ["epoch"])

    return step


def raised_alerts(wh: Warehouse) -> DataFrame:
    """All alerts so far."""
    kinds = "license_number int, dba_name string, alert_batch_id long, failures_at_alert long, latest_failure_date date, epoch int"
    return wh.read(ALERTS, wh.spark.createDataFrame([], kinds).schema).select(*ALERT_COLUMNS)
