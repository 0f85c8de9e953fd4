"""Structured Streaming over the landed feed.

``start_direct_load`` merges each micro-batch into the star with the same
insert-only loader as the batch job. The loader anti-joins every delta against
what is stored, so a micro-batch that is replayed after a failure (foreachBatch
is at-least-once) adds nothing twice; the stream's checkpoint records which
input files were consumed. No row is dropped for lateness: there is no
watermark, a record years older than its batch is loaded like any other.

``start_monthly_counts`` keeps running inspection and failure counts per
calendar month. A streaming aggregation keeps, per inspection id, its first
loaded row (state store, no watermark, so no record is ever too late); each
micro-batch writes the month counts of ids seen for the first time to its own
partition of a table of deltas; a replayed micro-batch rewrites that partition.
The month totals are the sums of the deltas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StructField, StructType, TimestampType

from inspectra.functions.rules import classify_result
from inspectra.operators import cleansing
from inspectra.operators.marts import with_moving_average
from inspectra.plans.direct_load import load_direct
from inspectra.plans.warehouse import Warehouse
from inspectra.sources.tables import RAW_FIELDS, RAW_SCHEMA

FEED_SCHEMA = StructType(
    list(RAW_SCHEMA.fields)
    + [StructField("batch_id", LongType()), StructField("fetched_at", TimestampType())]
)


def read_feed_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed feed as a stream of Parquet files, oldest files first. Each
    batch should land as its own set of files, before the next batch."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def start_direct_load(stream: DataFrame, wh: Warehouse, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Merge every micro-batch into the star in ``wh``."""
    writer = stream.writeStream.foreachBatch(lambda df, _epoch: load_direct(df, wh)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# An id's first loaded row is the least (batch, fetch time, raw fields). Its
# month and failure flag depend only on the date and result text, so the order
# can stop after ``results``: later fields cannot change the outcome.
_ORDER_FIELDS = RAW_FIELDS[: RAW_FIELDS.index("results") + 1]


def first_rows_per_id(stream: DataFrame) -> DataFrame:
    """Streaming aggregation per id of the least (batch, fetch time, raw fields)
    row, carrying its year, month and failure flag. Partial aggregation runs
    before the shuffle, so an id repeated a million times is combined map-side;
    the state store keeps one compact row per id."""
    d = cleansing.inspection_date("inspection_date")
    prepared = cleansing.loadable(stream).select(
        "_id", "batch_id", "fetched_at", *_ORDER_FIELDS,
        F.year(d).cast("int").alias("year"), F.month(d).cast("int").alias("month"),
        F.when(classify_result("results") == "Fail", 1).otherwise(0).cast("int").alias("is_failure"),
    )
    first = F.min(F.struct("batch_id", "fetched_at", *_ORDER_FIELDS, "year", "month", "is_failure"))
    return prepared.groupBy("_id").agg(first.alias("f")).select(
        "_id", F.col("f.batch_id").alias("first_batch"), "f.year", "f.month", "f.is_failure"
    )


MONTH_DELTAS = "month_deltas"
COUNTED_BATCHES = "counted_batches"
FIRST_ROWS = "first_rows"
_DELTA_SCHEMA = StructType([
    StructField("epoch", LongType()), StructField("year", IntegerType()), StructField("month", IntegerType()),
    StructField("inspections", LongType()), StructField("failures", LongType()),
])
_COUNTED_SCHEMA = StructType([StructField("epoch", LongType()), StructField("batch_id", LongType())])


def _append_month_deltas(wh: Warehouse):
    """Per micro-batch: count the ids whose first batch was not counted by an
    earlier micro-batch (a batch never spans micro-batches, so an id emitted
    again because it reappeared is recognised by its first batch), and store
    the counts per month in the micro-batch's own partition. A replayed
    micro-batch rewrites that partition whole, so nothing is counted twice and
    a write stopped half way is repaired."""

    def apply(df: DataFrame, epoch: int) -> None:
        counted = wh.read(COUNTED_BATCHES, _COUNTED_SCHEMA).where(F.col("epoch") < epoch).select("batch_id")
        new = df.join(counted.distinct(), df["first_batch"] == counted["batch_id"], "left_anti").persist()
        try:
            tag = F.lit(epoch).cast("bigint").alias("epoch")
            wh.replace_partitions(COUNTED_BATCHES, new.select(tag, F.col("first_batch").alias("batch_id")).distinct(),
                                  ["epoch"])
            delta = new.groupBy("year", "month").agg(
                F.count(F.lit(1)).alias("inspections"), F.sum("is_failure").cast("bigint").alias("failures")
            )
            wh.replace_partitions(MONTH_DELTAS, delta.select(tag, "year", "month", "inspections", "failures"),
                                  ["epoch"])
        finally:
            new.unpersist()

    return apply


def monthly_step(wh: Warehouse):
    """The same counts for a stream of whole landed batches (``landed_batches.for_each_landed``). What each inspection
    counted as lies in a table instead of the stream's state."""
    deltas = _append_month_deltas(wh)

    def step(rows: DataFrame, epoch: int) -> None:
        first = first_rows_per_id(rows).withColumn("epoch", F.lit(epoch).cast("long"))
        known = wh.read(FIRST_ROWS, first.schema).where(F.col("epoch") < epoch).select("_id")
        wh.replace_partitions(FIRST_ROWS, first.join(known, "_id", "left_anti"), ["epoch"])
        deltas(wh.read(FIRST_ROWS).where(F.col("epoch") == epoch).drop("epoch"), epoch)

    return step


def start_monthly_counts(stream: DataFrame, wh: Warehouse, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = first_rows_per_id(stream).writeStream.foreachBatch(_append_month_deltas(wh)).option(
        "checkpointLocation", checkpoint
    ).outputMode("update")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def monthly_counts(wh: Warehouse) -> DataFrame:
    """Current month totals with the monthly rate and its three-row moving mean."""
    totals = wh.read(MONTH_DELTAS, _DELTA_SCHEMA).groupBy("year", "month").agg(
        F.sum("inspections").alias("total_inspections"), F.sum("failures").alias("failed_inspections")
    )
    named = totals.withColumn("month_name", F.date_format(F.make_date("year", "month", F.lit(1)), "MMMM"))
    return with_moving_average(named)
