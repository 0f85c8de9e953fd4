"""Feed batches that land as many files and still reach a stream whole.

All tasks write a batch into a folder of its own. Only when that is complete is
the batch announced, by one row in another folder, and it is the announcements
that are streamed. Each micro-batch then reads the folders announced to it, in
parallel. A batch whose writing stopped half way is never announced, and landing
it again replaces its folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from inspectra.streaming.feed_stream import FEED_SCHEMA

ANNOUNCEMENT = "batch_id long"


def folder_of(landing: str, batch_id: int) -> str:
    return f"{landing}/batches/{batch_id}"


def land_batch(rows: DataFrame, landing: str, batch_id: int) -> None:
    """Write one ingest run and announce it."""
    rows.write.mode("overwrite").parquet(folder_of(landing, batch_id))
    announcement = rows.sparkSession.range(1).select(F.lit(batch_id).cast("long").alias("batch_id")).coalesce(1)
    announcement.write.mode("append").parquet(f"{landing}/announced")


def land_feed(feed: DataFrame, landing: str) -> None:
    """Land every batch of a feed in the order of their numbers, as the ingest runs would."""
    for row in feed.select("batch_id").distinct().orderBy("batch_id").collect():
        land_batch(feed.where(F.col("batch_id") == row["batch_id"]), landing, row["batch_id"])


def for_each_landed(
    spark: SparkSession, landing: str, apply: Callable[[DataFrame, int], None], checkpoint: str,
    batches_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Stream the announcements and call ``apply`` with all rows of the batches of each micro-batch, and its number."""
    reader = spark.readStream.schema(ANNOUNCEMENT)
    if batches_per_trigger:
        reader = reader.option("maxFilesPerTrigger", batches_per_trigger)

    def read(announced: DataFrame, epoch: int) -> None:
        folders = [folder_of(landing, row["batch_id"]) for row in announced.distinct().collect()]
        if folders:
            apply(announced.sparkSession.read.schema(FEED_SCHEMA).parquet(*folders), epoch)

    writer = reader.parquet(f"{landing}/announced").writeStream.foreachBatch(read).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
