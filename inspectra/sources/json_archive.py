"""Archive of landed records as JSON arrays, and replay of the archive.

Each batch (or scan) is written under its own folder ``<key>=<value>`` as
JSON-array files: every Spark task writes one file holding a complete array
of the records it has for that key. A large batch therefore spreads over many
files written in parallel instead of one file written by one task. Records
are serialised by Spark's JSON writer (``to_json``), which leaves null fields
out and escapes control characters, so any text round-trips unchanged.

Reading uses the explicit all-string raw schema with ``multiLine`` (each file
is one JSON document; a top-level array yields one row per element).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from inspectra.sources.tables import RAW_FIELDS, RAW_SCHEMA


def write_json_arrays(records: DataFrame, path: str, key: str = "batch_id") -> None:
    """Write ``records`` (raw fields plus ``key``) as JSON-array files under
    ``path/<key>=<value>/``: one file for each key and task that holds records
    of it, so nothing is shuffled and a large batch is written in parallel.
    Archiving a key again replaces it."""
    keyed = records.select(F.col(key).cast("bigint").alias(key), F.to_json(F.struct(*RAW_FIELDS)).alias("_json"))
    out_schema = StructType([StructField(key, LongType()), StructField("_seq", LongType()),
                             StructField("value", RAW_SCHEMA["inspection_id"].dataType)])
    # Defined here so that it is shipped to the Python workers by value.
    def wrap(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Rows arrive grouped by key inside the partition; bracket each group.
        open_key = None
        seq = 0
        for pdf in batches:
            out_keys, out_seq, out_line = [], [], []
            for k, js in zip(pdf[key].tolist(), pdf["_json"].tolist()):
                if k != open_key:
                    if open_key is not None:
                        out_keys.append(open_key)
                        out_seq.append(seq)
                        out_line.append("]")
                        seq += 1
                    open_key = k
                    out_keys.append(k)
                    out_seq.append(seq)
                    out_line.append("[" + js)
                else:
                    out_keys.append(k)
                    out_seq.append(seq)
                    out_line.append("," + js)
                seq += 1
            yield pd.DataFrame({key: out_keys, "_seq": out_seq, "value": out_line})
        if open_key is not None:
            yield pd.DataFrame({key: [open_key], "_seq": [seq], "value": ["]"]})

    lines = keyed.sortWithinPartitions(key).mapInPandas(wrap, out_schema).sortWithinPartitions(key, "_seq").drop("_seq")
    lines.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(key).text(path)


def read_json_arrays(spark: SparkSession, path: str, key: str = "batch_id") -> DataFrame:
    """Read archived JSON-array files back with the all-string raw schema."""
    schema = StructType(list(RAW_SCHEMA.fields) + [StructField(key, LongType())])
    return spark.read.schema(schema).option("multiLine", True).json(path).select(key, *RAW_FIELDS)
