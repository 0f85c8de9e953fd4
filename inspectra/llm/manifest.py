"""A manifest that proves which documents a dataset holds, and checks received copies against it.

Every document is a leaf of a hash tree. The documents of one part (a language,
say) have a tree of their own, and the roots of the parts are the leaves of one
more tree, whose root stands for the dataset. A parent is the SHA-256 digest of
up to eight children, in order. It keeps a copy of its hash state before each
child, so that folding a received document up to the root resumes those states
with the new child and the siblings to its right only.

Documents get their places by a sort spread over all tasks. A task then builds
the subtree over 4,096 neighbours; the roots of these subtrees are built upon in
the same way until one node is left. No task holds more than such a block,
however large a part is, and intermediate tables can be read again when an
executor is lost.

Defined results for odd input: null fields have a mark of their own, so null and
empty text differ; a null part is a part and comes first, as do null ids;
repeated rows are leaves side by side; an empty table gives an empty result.
Columns that are no field are not read.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inspectra.plans.warehouse import stored

CHILDREN = 8
#: Levels that one task builds, and the nodes below them.
LEVELS = 4
BLOCK = CHILDREN**LEVELS

NULL = b"-"
#: Siblings of the way from a node up to the root: digests before and after it, level by level.
WAY = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
WAY_TYPE = "array<struct<before: string, after: string>>"


class Parent:
    """The digest of some children, with a copy of the hash state before each of them."""

    __slots__ = ("children", "digest", "states")

    def __init__(self, children: list[bytes]):
        self.children = children
        self.states = []
        state = sha256()
        for child in children:
            self.states.append(state.copy())
            state.update(child)
        self.digest = state.hexdigest().encode()

    def fold(self, slot: int, child: bytes) -> bytes:
        """The digest with another child in ``slot``."""
        return resume(self.states[slot], child, b"".join(self.children[slot + 1 :]))

    def siblings(self, slot: int) -> tuple[bytes, bytes]:
        return b"".join(self.children[:slot]), b"".join(self.children[slot + 1 :])


def resume(state, child: bytes, after: bytes) -> bytes:
    """Digest of what ``state`` has taken in, then ``child``, then its siblings to the right."""
    state = state.copy()
    state.update(child)
    state.update(after)
    return state.hexdigest().encode()


def subtree(nodes: list[bytes], total: int) -> list[list[Parent]]:
    """Parents above ``nodes``, level by level: as many levels as a tree of ``total`` nodes has, ``LEVELS`` at most."""
    levels: list[list[Parent]] = []
    while total > 1 and len(levels) < LEVELS:
        parents = [Parent(nodes[start : start + CHILDREN]) for start in range(0, len(nodes), CHILDREN)]
        levels.append(parents)
        nodes, total = [parent.digest for parent in parents], -(-total // CHILDREN)
    return levels


def way_up(levels: list[list[Parent]], slot: int) -> list[tuple[bytes, bytes]]:
    """Siblings of the node in ``slot`` and of its ancestors in the subtree."""
    way = []
    for parents in levels:
        way.append(parents[slot // CHILDREN].siblings(slot % CHILDREN))
        slot //= CHILDREN
    return way


# ---------------------------------------------------------------- leaves

def hashed_documents(documents: DataFrame, fields: Sequence[str], part_col: str, id_col: str, received: Column | None) -> DataFrame:
    """``tree``, ``key`` and ``digest`` of every document, and the digest of its copy with ``received`` as last field."""

    def as_bytes(value: Column) -> Column:
        return value.cast("string").cast("binary")

    last = F.col(fields[-1])
    copy = last if received is None else received
    changed = ~copy.eqNullSafe(last)
    texts = documents.select(
        # Sorts a null part before all others, an empty name too.
        F.when(F.col(part_col).isNull(), "").otherwise(F.concat(F.lit("="), F.col(part_col).cast("string"))).alias("tree"),
        F.col(id_col).cast("long").alias("key"),
        changed.alias("changed"),
        F.when(changed, as_bytes(copy)).alias("copy"),
        *[as_bytes(F.col(name)).alias(f"field{n}") for n, name in enumerate(fields)],
    )

    def take(state, value: pa.Scalar) -> None:
        if value.is_valid:
            data = value.as_buffer()
            state.update(b"%d:" % data.size)
            state.update(data)
        else:
            state.update(NULL)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, others = [], []
            for changed, copy, *values, last in zip(*batch.columns[2:], strict=True):
                state = sha256()
                for value in values:
                    take(state, value)
                before = state.copy()
                take(state, last)
                own.append(state.hexdigest())
                if changed.as_py():
                    take(before, copy)
                    others.append(before.hexdigest())
                else:
                    others.append(own[-1])
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(own), pa.array(others)], names=["tree", "key", "digest", "received"])

    return texts.mapInArrow(digests, "tree string, key long, digest string, received string")


def placed(nodes: DataFrame) -> DataFrame:
    """Adds the ``position`` of each node in its tree, by key and digest, and the ``total`` of nodes there.

    The sort is dealt by ranges, so a tree with most of the nodes spreads over all tasks. The row number only
    keeps equal nodes from sharing one range.
    """
    rows = stored(nodes.withColumn("row", F.monotonically_increasing_id()))
    ranges = stored(rows.repartitionByRange("tree", "key", "digest", "row").withColumn("range", F.spark_partition_id()))
    in_tree = Window.partitionBy("tree")
    sizes = (
        ranges.groupBy("tree", "range")
        .agg(F.count("*").alias("n"))
        .select(
            "tree", "range", F.sum("n").over(in_tree).alias("total"),
            F.coalesce(F.sum("n").over(in_tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        )
    )
    in_range = Window.partitionBy("tree", "range").orderBy("key", "digest", "row")
    numbered = ranges.withColumn("place", F.row_number().over(in_range) - 1)
    return numbered.join(sizes, ["tree", "range"]).withColumn("position", F.col("before") + F.col("place")).drop("row", "range", "place", "before")


# ---------------------------------------------------------------- trees

def in_blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.expr(f"position div {BLOCK}"))


def sorted_block(block: pa.Table) -> tuple[pa.Table, list[list[Parent]]]:
    """The nodes of one block in order, and the subtree above them."""
    block = block.sort_by("position")
    return block, subtree([digest.encode() for digest in block["digest"].to_pylist()], block["total"][0].as_py())


def build_up(nodes: DataFrame) -> list[DataFrame]:
    """Tables of nodes (``tree``, ``position``, ``total``, ``digest``): the given one, the roots of its blocks, theirs,
    and so on. In the last, each tree has one node."""

    def root(block: pa.Table) -> pa.Table:
        block, levels = sorted_block(block)
        first = block.slice(0, 1)
        digest = levels[-1][0].digest.decode() if levels else first["digest"][0].as_py()
        total = -(-first["total"][0].as_py() // BLOCK)
        return pa.table({"tree": first["tree"], "position": first["block"], "total": [total], "digest": [digest]})

    tables = [nodes]
    while len(tables) == 1 or (tables[-1].agg(F.max("total")).first()[0] or 0) > 1:
        narrow = in_blocks(tables[-1].select("tree", "position", "total", "digest"))
        tables.append(stored(narrow.groupBy("tree", "block").applyInArrow(root, "tree string, position long, total long, digest string")))
    return tables


def ways_down(tables: list[DataFrame], ways: DataFrame) -> DataFrame:
    """``tree``, ``position`` and ``way`` of the nodes in the first of ``tables``, from the ``ways`` of the nodes above the last."""

    def extend(block: pa.Table, above: pa.Table) -> pa.Table:
        block, levels = sorted_block(block)
        rest = above["way"][0].as_py()
        own = [[{"before": b.decode(), "after": a.decode()} for b, a in way_up(levels, slot)] + rest for slot in range(len(block))]
        return pa.table({"tree": block["tree"], "position": block["position"], "way": pa.array(own, WAY)})

    for nodes in reversed(tables):
        above = ways.withColumnRenamed("position", "block").groupBy("tree", "block")
        below = in_blocks(nodes.select("tree", "position", "total", "digest")).groupBy("tree", "block")
        ways = stored(below.cogroup(above).applyInArrow(extend, f"tree string, position long, way {WAY_TYPE}"))
    return ways


def folded(block: pa.Table, above: pa.Table) -> pa.Table:
    """Proof of every document of one block, and the root that its copy folds up to."""
    block, levels = sorted_block(block)
    way = [(step["before"].encode(), step["after"].encode()) for step in above["way"][0].as_py()]
    upper = [(sha256(before), after) for before, after in way]
    upper_proof = b"".join(before + after for before, after in way)
    proofs, roots = [], []
    for slot, received in enumerate(block["received"].to_pylist()):
        digest, siblings = received.encode(), []
        for parents in levels:
            slot, place = divmod(slot, CHILDREN)
            siblings += parents[slot].siblings(place)
            digest = parents[slot].fold(place, digest)
        for state, after in upper:
            digest = resume(state, digest, after)
        proofs.append((b"".join(siblings) + upper_proof).decode())
        roots.append(digest.decode())
    return pa.table({
        "_id": block["key"], "leaf": block["digest"], "subroot": [above["subroot"][0].as_py()] * len(block),
        "root": [above["root"][0].as_py()] * len(block), "proof": proofs, "folded_root": roots,
    })


def check_documents(
    documents: DataFrame,
    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
    part_col: str = "lang",
    id_col: str = "doc_id",
    received: Column | None = None,
) -> DataFrame:
    """One row per document: its digest (``leaf``), the roots of its part (``subroot``) and of the dataset (``root``),
    the siblings' digests on the way there (``proof``, joined from the bottom up, left to right) and the root that
    its copy folds up to (``folded_root``), which differs if the copy does.

    ``received`` is the last field as the copy has it; without it every document is checked against itself.
    """
    leaves = stored(placed(hashed_documents(documents, fields, part_col, id_col, received)))
    nodes = build_up(leaves)
    parts = stored(placed(nodes[-1].select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest")))
    part_nodes = build_up(parts)
    top = part_nodes[-1].select("tree", "position", F.expr(f"CAST(array() AS {WAY_TYPE})").alias("way"))
    above_parts = parts.join(ways_down(part_nodes[:-1], top), ["tree", "position"])
    ways = above_parts.select(F.col("key").alias("tree"), F.lit(0).cast("long").alias("position"), "way")
    roots = parts.join(part_nodes[-1].select("tree", F.col("digest").alias("root")), "tree").select(
        F.col("key").alias("tree"), F.col("digest").alias("subroot"), "root"
    )
    above = ways_down(nodes[1:-1], ways).join(roots, "tree").withColumnRenamed("position", "block")
    found = in_blocks(leaves).groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInArrow(
        folded, "_id long, leaf string, subroot string, root string, proof string, folded_root string"
    )
    return found.withColumnRenamed("_id", id_col)
