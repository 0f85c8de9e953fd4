"""From the inspection service to an up-to-date warehouse in one call, run again for every scan.

A scan's records are archived untouched, loaded as one batch under the scan's
number, and the stored risk mart is rebuilt. Several scans load in one pass as
if they had come one by one. Running a scan again replaces its archive by the
same records and adds nothing to the star.

Scans come from the live service or from its archived pages.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inspectra.operators import cleansing
from inspectra.plans.direct_load import load_direct
from inspectra.plans.views import build_risk_mart
from inspectra.plans.warehouse import Warehouse, stored
from inspectra.sources import api_pages, json_archive

RUNS = "service_runs"
RUN = "scan_ok boolean, records_fetched long, records_rejected long, scan_id int"
#: Column of the log and the table whose new rows it counts.
NEW_ROWS = {
    "new_dates": "dim_date", "new_facility_types": "dim_facility_type", "new_geographies": "dim_geography",
    "new_establishments": "dim_establishment", "new_inspections": "fact_inspections", "new_violations": "fact_violations",
}


@dataclass
class Scans:
    """Records of scans (``scan_id``, ``record_position`` and the sixteen feed fields), and all scans with their outcome."""

    records: DataFrame
    outcomes: DataFrame


def archived_scans(pages: DataFrame) -> Scans:
    """Scans replayed from archived pages. One that ended on an error page is not ``scan_ok``; what came before it counts."""
    outcomes = api_pages.scan_pages(pages).groupBy("scan_id").agg(F.min("scan_ok").alias("scan_ok"))
    return Scans(api_pages.extract_api_pages(pages).drop("scan_ok"), outcomes)


def live_scan(records: DataFrame, scan_id: int) -> Scans:
    """One scan of the live service, as ``paged_service.read_service`` reads it; that fails rather than end early."""
    outcome = records.sparkSession.range(1).select(F.lit(scan_id).cast("long").alias("scan_id"), F.lit(True).alias("scan_ok"))
    return Scans(records.withColumn("scan_id", F.lit(scan_id).cast("long")), outcome)


def as_batches(records: DataFrame) -> DataFrame:
    """Each scan as one feed batch: per inspection id its first loadable record, and all that cannot be loaded."""
    checked = cleansing.with_checks(records)
    first = cleansing.first_per_key(checked.where("_reject IS NULL"), ["scan_id", "_id"], ["record_position"]).select(*checked.columns)
    batches = first.unionByName(checked.where("_reject IS NOT NULL"))
    return batches.select(*cleansing.RAW_FIELDS, F.col("scan_id").alias("batch_id"), F.lit(None).cast("timestamp").alias("fetched_at"))


def refresh(scans: Scans, wh: Warehouse) -> DataFrame:
    """Archive and load the scans, rebuild the risk mart, and return the log of all runs so far."""
    records = stored(scans.records)  # archived, counted and loaded in separate jobs
    json_archive.write_json_arrays(records.withColumnRenamed("scan_id", "scan"), wh.path("raw_json"), key="scan")
    fetched = cleansing.with_checks(records).groupBy("scan_id").agg(
        F.count("*").alias("records_fetched"), F.count("_reject").alias("records_rejected")
    )
    runs = scans.outcomes.join(fetched, "scan_id", "left").na.fill(0, ["records_fetched", "records_rejected"])
    loaded = load_direct(as_batches(records), wh)
    build_risk_mart(loaded.star(), wh)
    wh.replace_partitions(RUNS, runs.coalesce(1), ["scan_id"])
    return run_log(wh)


def run_log(wh: Warehouse) -> DataFrame:
    """One row per scan that was ever loaded: its outcome, its records, and the rows it added to each table."""
    log = wh.read(RUNS, wh.spark.createDataFrame([], RUN).schema).withColumn("scan_id", F.col("scan_id").cast("long"))
    for column, table in NEW_ROWS.items():
        added = wh.read(table).groupBy(F.col("batch_id").alias("scan_id")).agg(F.count("*").alias(column))
        log = log.join(added, "scan_id", "left").na.fill(0, [column])
    # One row per scan, so one task can add them up.
    so_far = Window.orderBy("scan_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    log = log.withColumn("total_inspections", F.sum("new_inspections").over(so_far))
    return log.select("scan_id", "scan_ok", "records_fetched", "records_rejected", *NEW_ROWS, "total_inspections")
