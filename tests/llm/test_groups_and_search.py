"""Near duplicates, shards and nearest vectors against direct search."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from inspectra.llm import sharding, simhash, vector_search
from inspectra.operators.components import connected_components


@pytest.mark.parametrize("radius", [3, 4])
def test_links_connect_all_values_within_the_radius(spark, radius):
    pick = random.Random(radius)
    values = {0, (1 << 64) - 1}
    for _ in range(12):  # chains and clusters: each value a few flips from an earlier one
        centre = pick.getrandbits(64)
        for _ in range(15):
            values.add(centre)
            for bit in pick.sample(range(64), pick.randint(1, 5)):
                centre ^= 1 << bit
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    found = connected_components(simhash.links(spark.createDataFrame(signed, "fingerprint long"), radius))
    roots = {r.node % (1 << 64): r.root for r in found.collect()}

    group = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= radius and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    same = {frozenset(v for v in values if group[v] == g) for g in group.values()}
    ours = {frozenset(v for v in values if roots.get(v, f"alone {v}") == roots.get(w, f"alone {w}")) for w in values}
    assert ours == same


def test_near_duplicates_of_odd_texts(documents, no_documents, odd_texts):
    rows = {r.doc_id // 3: r for r in simhash.near_duplicates(documents, 4, 4).collect()}
    assert len(rows) == len(odd_texts)
    assert {rows[n].fingerprint for n in (0, 1, 2)} == {"0" * 16}
    assert {rows[n].component_id for n in (0, 1, 2)} == {0}
    assert rows[3].component_id == rows[4].component_id == 9
    assert simhash.near_duplicates(no_documents, 4, 4).count() == 0


def test_shards_are_even_and_keep_equal_texts_together(spark, no_documents):
    pick = random.Random(2)
    texts = ["x" * pick.randint(0, 400) for _ in range(300)] + ["copied"] * 40 + [None, "é" * 50]
    placed = sharding.assign_shards(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 5).toPandas()
    shard_of = {}
    for row in placed.itertuples():
        data = (texts[row.doc_id] or "").encode()
        assert (row.size, row.text_crc32) == (len(data) + 16, zlib.crc32(data))
        assert shard_of.setdefault(data, row.shard) == row.shard
    loads = placed.groupby("shard")["size"].sum()
    assert loads.max() - loads.min() <= 0.02 * loads.mean()
    for _, slots in placed.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))
    assert sharding.assign_shards(no_documents, 5).count() == 0


def test_schedule_equals_placing_units_one_by_one(spark):
    pick = random.Random(5)
    for shards in (1, 3, 7):
        # Many units of few sizes, among them one that outweighs all others.
        counts = {pick.randint(1, 40): pick.randint(1, 200) for _ in range(12)} | {9_000: 1}
        loads, expected = [0] * shards, []
        for size in sorted(counts, reverse=True):
            for _ in range(counts[size]):
                shard = loads.index(min(loads))
                loads[shard] += size
                expected.append((size, shard))
        placed = sharding.longest_first(counts, shards)
        assert sorted((size, shard) for size, places in placed.items() for shard, n in places for _ in range(n)) == sorted(expected)

    texts = ["x" * pick.choice([3, 5, 8, 300]) + str(i) for i in range(1000, 2000)] + ["copied"] * 400
    rows = sharding.assign_shards(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 4).toPandas()
    sizes = sorted([len(t) + 16 for t in texts[:1000]] + [400 * 22], reverse=True)
    loads = [0] * 4
    for size in sizes:
        loads[loads.index(min(loads))] += size
    assert rows.groupby("shard")["size"].sum().tolist() == loads


def test_top_k_equals_scoring_everything(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CANDIDATES", 120)
    numbers = np.random.default_rng(3)
    vectors = [[float(x) for x in v] for v in numbers.normal(size=(500, 8)).round(1)]
    vectors[10] = vectors[11] = vectors[12]  # ties
    odd = [None, [], [1.0] * 7 + [None], [1.0] * 7 + [float("nan")], [float("inf")] + [1.0] * 7]
    table = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    found = {}
    for r in vector_search.exact_top_k(table, F.col("vec_id") % 10 == 0, k=7, scale=64).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = np.floor(64 * np.array(vectors)).astype(int)
    for query in range(0, 500, 10):
        scores = whole @ whole[query]
        best = sorted((i for i in range(500) if i != query), key=lambda i: (-scores[i], i))[:7]
        assert found[query] == [(i, scores[i]) for i in best]
    assert len(found) == 50
    assert vector_search.exact_top_k(table.limit(0), F.lit(True), k=7, scale=64).count() == 0
