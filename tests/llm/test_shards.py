import random
from collections import defaultdict

import numpy as np

from logsentry.llm import shards


def test_differencing_is_tight():
    draw = random.Random(3)
    sizes = np.array([int(draw.lognormvariate(7, 1.2)) for _ in range(3000)])
    sums = np.bincount(shards.difference(sizes, 40), sizes, 40)
    assert sums.max() - sums.min() <= 5
    assert sorted(shards.difference(np.array([4, 5, 6, 7, 8]), 2).tolist()) in ([0, 0, 0, 1, 1], [0, 0, 1, 1, 1])
    assert shards.difference(np.array([3, 2]), 1).tolist() == [0, 0]


def test_differencing_evens_out_what_is_there():
    draw = random.Random(5)
    sizes = np.array([draw.randint(1, 900) for _ in range(2000)])
    filled = np.array([50_000, 50_000, 20_000, 0, 0, 0])
    sums = filled + np.bincount(shards.difference(sizes, 6, filled), sizes, 6)
    assert sums.max() - sums.min() <= 5


def test_a_large_group_leaves_the_others_even():
    draw = random.Random(7)
    sizes = np.array([10 ** 7, *(draw.randint(1, 900) for _ in range(2000)), 10 ** 6])
    sums = np.sort(np.bincount(shards.difference(sizes, 8), sizes, 8))
    assert sums[-2:].tolist() == [10 ** 6, 10 ** 7] and sums[5] - sums[0] <= 5


def test_sets_of_shards_are_as_even(spark, monkeypatch):
    monkeypatch.setattr(shards, "SHARDS_AT_ONCE", 4)
    draw = random.Random(6)
    size = {i: draw.randint(1, 5000) for i in range(4000)}
    placed = shards.balance_groups(spark.createDataFrame(list(size.items()), "key long, bytes long"), 14).collect()
    sums = np.zeros(14)
    for r in placed:
        sums[r["shard"]] += size[r["key"]]
    assert len(placed) == len(size) and sums.max() - sums.min() <= 100


def test_several_levels_stay_tight(spark, monkeypatch):
    monkeypatch.setattr(shards, "GROUPS_A_TASK", 1000)
    draw = random.Random(3)
    size = {i: int(draw.lognormvariate(7, 1.2)) for i in range(5000)}
    size[7] = 10 ** 6
    placed = shards.balance_groups(spark.createDataFrame(list(size.items()), "key long, bytes long"), 10).collect()
    sums = np.zeros(10)
    for r in placed:
        sums[r["shard"]] += size[r["key"]]
    assert len(placed) == len(size) and sums.max() - sums.min() <= 100


def test_plan_has_gapless_even_shards(spark, sf01):
    rows = shards.shard_plan(spark, sf01).collect()
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()}
    size, slots, group = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in rows:
        assert r["size"] == len((texts[r["doc_id"]] or "").encode()) + 16
        size[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        group[texts[r["doc_id"]]].add(r["shard"])
    assert len(rows) == len(texts) and set(size) == set(range(40))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in group.values())
    assert max(size.values()) < 1.1 * sum(size.values()) / 40


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 5, 9), (1, "", 5, 9), (2, "x" * 100000, 5, 9), (None, "é", 5, 9)],
                                 "doc_id long, text string, key int, bytes int")
    made = shards.shard_documents(docs, 3)
    assert made.columns == [*docs.columns, "shard"] and made.count() == 4
    assert shards.shard_documents(docs.limit(0), 3).count() == 0
