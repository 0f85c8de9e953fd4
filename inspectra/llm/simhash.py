"""Near-duplicate texts by SimHash with meet-in-the-middle search.

Two 64-bit fingerprints that differ in at most ``radius`` bits have a common
value within half the radius of both. So every distinct fingerprint stands for
all its variants within half the radius, equal variants meet, and each colliding
pair is verified.

Variants are not shipped one by one. The bits are split into ``classes``
classes, and the parities of a value's classes name its cell. The variants of a
fingerprint lie in few cells, so one row per cell carries them all and the
cell's task spells out just those that fall into it. A dense cluster of
fingerprints spreads over many cells, because flipping any bit changes the cell.

Defined results for odd input: null and empty texts have fingerprint zero and
link like any other; repeated rows share a component; an empty table gives an
empty result. Only the id and text columns are read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inspectra.operators.components import connected_components
from inspectra.plans.warehouse import stored

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
BITS = 64
#: Shingles hashed at once; longer texts are counted piece by piece.
PIECE = 65_536


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of the text's word shingles (A-Z lower-cased): a bit is 1 if set in over half of the hashes."""
    # bytes.lower() changes A-Z only.
    words = WORD.findall((text or "").encode("utf-8", "surrogatepass").lower())
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, count, PIECE):
        piece = words[start : start + PIECE + shingle_words - 1]
        shingles = map(b" ".join, zip(*(piece[i:] for i in range(min(shingle_words, len(words))))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count, bitorder="little").tobytes(), "little")


def fingerprint_column(text: Column, shingle_words: int) -> Column:
    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in texts), dtype=np.uint64, count=len(texts))
        return pa.array(found.view(np.int64))

    return fingerprints(text)


def bit_class(classes: int) -> np.ndarray:
    """The class of each of the 64 bits."""
    return np.arange(BITS) * classes // BITS


def flips_by_cell(reach: int, classes: int) -> dict[int, np.ndarray]:
    """Every way to flip up to ``reach`` bits, keyed by the change of cell it causes; fewest flips first."""
    of = bit_class(classes)
    flips: dict[int, list[int]] = {}
    for count in range(reach + 1):
        for bits in combinations(range(BITS), count):
            change = 0
            for bit in bits:
                change ^= 1 << int(of[bit])
            flips.setdefault(change, []).append(sum(1 << bit for bit in bits))
    return {change: np.array(masks, dtype=np.uint64) for change, masks in flips.items()}


def cell(values: np.ndarray, classes: int) -> np.ndarray:
    """The parities of the classes of each value, as one number."""
    of, cells = bit_class(classes), np.zeros(len(values), dtype=np.int32)
    for c in range(classes):
        mask = np.uint64(sum(1 << bit for bit in range(BITS) if of[bit] == c))
        cells |= (np.bitwise_count(values & mask).astype(np.int32) & 1) << c
    return cells


def classes_for(values: int, reach: int) -> int:
    """Classes that leave about a million variants in a cell, and at least 1,024 cells."""
    variants = values * sum(comb(BITS, flips) for flips in range(reach + 1))
    return min(BITS // 2, max(10, (variants >> 20).bit_length()))


def links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Links (``src``, ``dst``) between the distinct values of column ``fingerprint``.

    Every returned pair differs in at most ``radius`` bits, and values that near
    each other are always connected, directly or over common neighbours; a
    cluster gives about one link per value and cell, never all its pairs.
    """
    reach = (radius + 1) // 2
    classes = classes_for(fingerprints.count(), reach)
    by_cell = flips_by_cell(reach, classes)
    changes = np.array(sorted(by_cell), dtype=np.int32)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for start in range(0, len(values), 8192):
                part = values[start : start + 8192]
                cells = (cell(part, classes)[:, None] ^ changes[None, :]).ravel()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cells), pa.array(np.repeat(part, len(changes)).view(np.int64))], names=["cell", "fingerprint"]
                )

    def meet(key: tuple, table: pa.Table) -> pa.Table:
        values = np.sort(table.column("fingerprint").to_numpy().view(np.uint64))
        change = cell(values, classes) ^ np.int32(key[0].as_py())
        variants, owners = [], []
        order = np.argsort(change, kind="stable")
        kinds, starts = np.unique(change[order], return_index=True)
        for kind, members in zip(kinds, np.split(order, starts[1:]), strict=True):
            masks = by_cell[int(kind)]
            variants.append((values[members][None, :] ^ masks[:, None]).ravel())
            owners.append(np.tile(members, len(masks)))
        variant, owner = np.concatenate(variants), np.concatenate(owners)
        # With an odd radius only a value nearer to the variant may stand for those it meets there.
        near = np.bitwise_count(variant ^ values[owner]) if radius % 2 else 0
        order = np.lexsort((owner, near, variant)) if radius % 2 else np.argsort(variant, kind="stable")
        variant, owner = variant[order], owner[order]
        first = np.concatenate(([True], variant[1:] != variant[:-1]))
        head = owner[np.maximum.accumulate(np.where(first, np.arange(len(first)), 0))]
        pairs = np.unique(np.stack((np.minimum(head, owner), np.maximum(head, owner)))[:, ~first & (head != owner)], axis=1)
        a, b = values[pairs[0]], values[pairs[1]]
        true = np.bitwise_count(a ^ b) <= radius
        a, b = forest(a[true], b[true])
        return pa.table({"src": pa.array(a.view(np.int64)), "dst": pa.array(b.view(np.int64))})

    sent = fingerprints.select(F.col("fingerprint")).distinct().mapInArrow(send, "cell int, fingerprint long")
    return sent.groupBy("cell").applyInArrow(meet, "src long, dst long").distinct()


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Those of the links that join two parts not yet joined by earlier ones."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = parent[up]
            x = up
        return x

    kept = np.zeros(len(a), dtype=bool)
    for i, (x, y) in enumerate(zip(a.tolist(), b.tolist(), strict=True)):
        if (p := root(x)) != (q := root(y)):
            parent[max(p, q)] = min(p, q)
            kept[i] = True
    return a[kept], b[kept]


def near_duplicates(documents: DataFrame, shingle_words: int, radius: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its ``fingerprint`` as 16 hex digits and ``component_id``,
    the least id reachable over fingerprints that differ in at most ``radius`` bits."""
    marked = stored(documents.select(F.col(id_col), fingerprint_column(F.col(text_col), shingle_words).alias("_value")))
    values = stored(marked.groupBy("_value").agg(F.min(id_col).alias("_least")))
    labels = connected_components(links(values.select(F.col("_value").alias("fingerprint")), radius))
    rooted = values.join(labels.withColumnRenamed("node", "_value"), "_value", "left").withColumn("_root", F.coalesce("root", "_value"))
    least = rooted.groupBy("_root").agg(F.min("_least").alias("component_id"))
    components = rooted.join(least, "_root").select("_value", "component_id")
    return marked.join(components, "_value").select(
        id_col, F.lower(F.lpad(F.hex("_value"), 16, "0")).alias("fingerprint"), "component_id"
    )
