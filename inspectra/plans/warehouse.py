"""A folder of Parquet tables that the load jobs append to.

Each table is a directory ``<root>/<name>``. Reading a table that does not
exist yet gives an empty DataFrame with the table's schema, so a first load
and a later load run the same plan. Appends are plain Spark writes; the jobs
make them idempotent by anti-joining against what is stored.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Reading fails with these when a table was never written, or only without rows.
NO_ROWS_YET = {"PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"}


def scratch_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints; job outputs of the
    named queries go under it. Raises when it is not set."""
    d = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError("set spark.checkpoint.dir (a folder every executor can reach) before running load jobs")
    return d.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint root for one run."""
    return f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex}"


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        try:
            return self.spark.read.parquet(self.path(name))
        except AnalysisException as error:
            if schema is None or error.getCondition() not in NO_ROWS_YET:
                raise
            # The false filter tells the optimizer that there are no rows, so it drops joins against them.
            return self.spark.createDataFrame([], schema).where(F.lit(False))

    def append(self, name: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.path(name))

    def replace_partitions(self, name: str, df: DataFrame, partition_by: list[str]) -> None:
        """Write ``df`` partitioned by ``partition_by``, replacing exactly the
        partitions it holds (dynamic partition overwrite): rewriting the same
        partitions again gives the same table, whatever a stopped write left."""
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            *partition_by).parquet(self.path(name))

    def overwrite(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    What follows starts from that table: it is computed once however often it
    is used, reads only the columns it needs, and survives lost executors.
    """
    folder = fresh_folder(df.sparkSession, "intermediate")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
