"""Corpus shards of near-equal size that keep equal texts together.

Groups of equal texts are the units of longest-processing-time scheduling:
sorted by size, each goes to the shard with the least load so far, found with a
heap. Groups of one size are interchangeable, so the schedule needs only the
number of groups of each size. There are at most sqrt(2 * bytes) different sizes,
a few ten thousand in practice. Which group of a size goes where follows from
its number among them.

Defined results for odd input: null texts form one group with empty texts and
weigh only the row overhead; repeated rows count each time; an empty table
gives an empty result. Only the id and text columns are read.
"""

from __future__ import annotations

import heapq

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from inspectra.plans.warehouse import stored

ROW_OVERHEAD = 16
#: Groups that hold more than this share of the corpus reach their rows by broadcast; there are fewer than 4,096.
LARGE = 1 / 4096
#: Parts of a shard, or of the groups of one size, that are numbered independently and then laid end to end.
RUNS = 512


def level(loads: list[int], size: int, count: int) -> int:
    """The highest load up to which ``count`` units of ``size`` fill the shards, always the least-loaded one first."""
    low, high = min(loads), max(loads) + size * count
    while low < high:
        middle = (low + high + 1) // 2
        if sum(-((load - middle) // size) for load in loads if load < middle) <= count:
            low = middle
        else:
            high = middle - 1
    return low


def longest_first(counts: dict[int, int], shards: int) -> dict[int, list[tuple[int, int]]]:
    """Where the units of each size go: (shard, number of units) in order.

    Largest units first, each to the least-loaded shard (ties: lowest number). Of many units of one size all but
    the last few are placed at once: those that fill every shard to the same level.
    """
    heap = [(0, shard) for shard in range(shards)]
    placed = {}
    for size, count in sorted(counts.items(), reverse=True):
        placed[size] = []
        if count > shards:
            full = level([load for load, _ in heap], size, count)
            units = {shard: -((load - full) // size) for load, shard in heap if load < full}
            placed[size] = list(units.items())
            heap = [(load + size * units.get(shard, 0), shard) for load, shard in heap]
            heapq.heapify(heap)
            count -= sum(units.values())
        for _ in range(count):
            load, shard = heap[0]
            placed[size].append((shard, 1))
            heapq.heapreplace(heap, (load + size, shard))
    return placed


def place_groups(groups: DataFrame, shards: int) -> DataFrame:
    """Adds ``shard`` to the groups (``_text_key``, ``_load``)."""
    spark = groups.sparkSession
    runs = stored(groups.withColumn("_run", F.pmod(F.xxhash64("_text_key"), F.lit(RUNS)).cast("int")))
    counts = stored(runs.groupBy("_load", "_run").count())
    sizes = {r["_load"]: r["n"] for r in counts.groupBy("_load").agg(F.sum("count").alias("n")).collect()}
    schedule = [(size, shard, at, n) for size, places in longest_first(sizes, shards).items() for at, (shard, n) in enumerate(places)]
    columns = [pa.array(column, pa.int64()) for column in zip(*schedule)] or [pa.array([], pa.int64())] * 4
    placed = spark.createDataFrame(pa.table(columns, names=["_load", "shard", "at", "units"]))
    # At most two entries per shard.
    in_order = F.array_sort(F.collect_list(F.struct("at", F.col("shard").cast("int").alias("shard"), "units")))
    places = placed.groupBy("_load").agg(in_order.alias("_places")).select("_load", F.col("_places.shard").alias("_shards"), F.col("_places.units").alias("_units"))
    before = F.sum("count").over(Window.partitionBy("_load").orderBy("_run")) - F.col("count")
    numbered = runs.withColumn("_within", F.row_number().over(Window.partitionBy("_load", "_run").orderBy("_text_key")) - 1)
    # Sizes are joined to their runs first, so that a frequent size spreads over tasks.
    found = numbered.join(counts.withColumn("_before", before).drop("count").join(places, "_load"), ["_load", "_run"])
    # The shard whose units, added to those of the shards before, exceed the group's number.
    passed = F.expr("aggregate(_units, struct(0 AS i, _before + _within AS left), (a, u) -> IF(a.left >= u, struct(a.i + 1 AS i, a.left - u AS left), struct(a.i AS i, -1L AS left)), a -> a.i)")
    return found.select("_text_key", "_load", F.get("_shards", passed).alias("shard"))


def assign_shards(documents: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``size`` in bytes, ``text_crc32``, ``shard`` and ``slot``, its gapless number there."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored(
        documents.select(
            F.col(id_col),
            (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.unhex(F.md5(text)).alias("_text_key"),
        )
    )
    groups = stored(place_groups(rows.groupBy("_text_key").agg(F.sum("size").alias("_load")), shards))
    total = groups.agg(F.sum("_load")).first()[0] or 0
    large = F.broadcast(groups.where(F.col("_load") > LARGE * total).drop("_load"))
    others = rows.join(large, "_text_key", "left_anti").join(groups.drop("_load"), "_text_key")
    sharded = rows.join(large, "_text_key").unionByName(others).select(id_col, "size", "text_crc32", "shard")
    return number_slots(sharded, id_col)


def number_slots(sharded: DataFrame, id_col: str) -> DataFrame:
    """Add ``slot``, gapless from 0 within each ``shard``, without bringing a whole shard into one task."""
    runs = sharded.withColumn("_run", F.pmod(F.xxhash64(id_col), F.lit(RUNS)).cast("int"))
    counts = runs.groupBy("shard", "_run").count()
    # At most shards * RUNS rows.
    before = counts.select(
        "shard",
        "_run",
        (F.sum("count").over(Window.partitionBy("shard").orderBy("_run")) - F.col("count")).alias("_before"),
    )
    within = F.row_number().over(Window.partitionBy("shard", "_run").orderBy(id_col, "text_crc32")) - 1
    return (
        runs.withColumn("_within", within)
        .join(F.broadcast(before), ["shard", "_run"])
        .withColumn("slot", (F.col("_before") + F.col("_within")).cast("long"))
        .drop("_run", "_before", "_within")
    )
