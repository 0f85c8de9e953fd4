"""Replay of archived scans of the paged inspection service.

A scan requests pages by offset and limit, newest records first. The scan ends
at the first page that fails (HTTP status other than 200), comes back short
(fewer records than requested; an empty array included), or brings the total
to the scan's ``record_limit``. Later pages are ignored; an error page adds no
records and marks every record of its scan with ``scan_ok = false``.

The end-of-scan rule is evaluated on page metadata only (status, offset,
limit and the array length), which is a small table; only the pages taken are
then parsed, in parallel, one task per page batch, with Spark's JSON reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from inspectra.sources.tables import RAW_FIELDS, RAW_SCHEMA

RECORD_ARRAY = ArrayType(RAW_SCHEMA)
# A feed field whose value is a number. Quotes inside JSON text are escaped, so text never matches.
NUMBER_FIELD = rf'"({"|".join(RAW_FIELDS)})"\s*:\s*(-?[0-9][0-9.eE+-]*)'


def scan_pages(pages: DataFrame) -> DataFrame:
    """Page metadata with ``taken`` (page is part of the scan's result) and
    ``scan_ok`` (the scan did not end on an error page)."""
    meta = pages.select(
        "scan_id", "page_no", "request_offset", "request_limit", "record_limit", "http_status",
        F.when(F.col("http_status") == 200, F.json_array_length("body")).alias("n_records"),
    )
    by_page = Window.partitionBy("scan_id").orderBy("page_no")
    running = by_page.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("scan_id")
    failed = F.col("http_status") != 200
    total = F.sum(F.coalesce(F.col("n_records"), F.lit(0))).over(running)
    stop = failed | (F.col("n_records") < F.col("request_limit")) | (
        F.col("record_limit").isNotNull() & (total >= F.col("record_limit"))
    )
    meta = meta.withColumn("_stop", stop).withColumn(
        "_last", F.min(F.when(F.col("_stop"), F.col("page_no"))).over(whole)
    )
    taken = F.col("_last").isNull() | (F.col("page_no") <= F.col("_last"))
    ended_on_error = F.max(F.when((F.col("page_no") == F.col("_last")) & failed, 1).otherwise(0)).over(whole)
    return meta.select(
        "scan_id", "page_no", "request_offset", "http_status", taken.alias("taken"),
        (ended_on_error == 0).alias("scan_ok"),
    )


def extract_api_pages(pages: DataFrame) -> DataFrame:
    """One row per record of a taken page, in scan order: scan_id,
    record_position (offset plus index in the page), the sixteen feed fields as
    text, and scan_ok. JSON strings are kept exactly, numbers keep their
    literal text, absent keys and JSON null give null, other keys are dropped."""
    meta = scan_pages(pages).where(F.col("taken") & (F.col("http_status") == 200))
    bodies = pages.select("scan_id", "page_no", "body").join(
        meta.select("scan_id", "page_no", "request_offset", "scan_ok"), ["scan_id", "page_no"]
    )
    recs = bodies.select(
        "scan_id", "request_offset", "scan_ok",
        F.posexplode(F.from_json(F.regexp_replace("body", NUMBER_FIELD, '"$1":"$2"'), RECORD_ARRAY)).alias("_i", "_r"),
    )
    return recs.select(
        "scan_id",
        (F.col("request_offset") + F.col("_i")).cast("bigint").alias("record_position"),
        *[F.col(f"_r.{f}").alias(f) for f in RAW_FIELDS],
        "scan_ok",
    )


def failed_scans(pages: DataFrame) -> DataFrame:
    """Scans that ended on an error page, with the failing page and status."""
    m = scan_pages(pages)
    return (
        m.where(~F.col("scan_ok") & F.col("taken") & (F.col("http_status") != 200))
        .select("scan_id", F.col("page_no").alias("failed_page_no"), "http_status")
    )
