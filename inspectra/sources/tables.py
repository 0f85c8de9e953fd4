"""Readers for the landed tables and the raw feed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

# The sixteen fields of a feed record, in the service's order. All are text as sent.
RAW_FIELDS = [
    "inspection_id", "dba_name", "aka_name", "license_", "facility_type", "risk",
    "address", "city", "state", "zip", "inspection_date", "inspection_type",
    "results", "violations", "latitude", "longitude",
]

RAW_SCHEMA = StructType([StructField(f, StringType(), True) for f in RAW_FIELDS])


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table, ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def inspection_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "inspection_records")


def event_feed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "event_feed_records")


def staged_inspections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "staged_inspections")


def staged_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "staged_violations")


def api_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "api_pages")
