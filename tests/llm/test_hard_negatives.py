"""Mined hard negatives against scores of all pairs of a few items."""

import math

import numpy as np

from logsentry.llm import hard_negatives as ops

SCHEMA = "vec_id bigint, label int, embedding array<float>, id string, rank int"


def _expected(rows, every):
    items = {}
    for i, label, vector in rows:
        if i is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            item = (label, [math.floor(256 * float(np.float32(x))) for x in vector])
            items[i] = min(items.get(i, item), item)
    out = set()
    for a in (i for i in items if i % every == 0):
        def score(i):
            return sum(x * y for x, y in zip(items[a][1], items[i][1]))

        ranked = sorted((i for i in items if i != a), key=lambda i: (-score(i), i))
        for p in [i for i in ranked if items[i][0] == items[a][0]][:5]:
            fits = [i for i in ranked if items[i][0] != items[a][0] and 80 * score(p) <= 100 * score(i) <= 100 * score(p)][:5]
            out |= {(a, p, rank, i, score(p), score(i)) for rank, i in enumerate(fits, 1)}
    return out


def _mined(spark, rows, every):
    items = spark.createDataFrame([(*row, "x", 0) for row in rows], SCHEMA).repartition(3)
    got = [tuple(row) for row in ops.hard_negatives(items, every).collect()]
    assert len(got) == len(set(got))
    return set(got)


def test_mined_rows_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(ops, "ANCHORS_AT_ONCE", 9)  # several blocks
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 0.2, (6, 8))
    rows = [(i, int(rng.integers(3)), (centres[i % 6] + rng.normal(0, 0.03, 8)).tolist()) for i in range(300)]
    # Ties, repeated rows and odd ones.
    rows += [(1000 + i, i % 3, rows[0][2]) for i in range(12)] + rows[:5]
    rows += [(2000, None, rows[1][2]), (2010, 1, None), (2020, 1, [math.nan] * 8), (2030, 1, [None] + [0.1] * 7),
             (2040, 1, [math.inf] + [0.1] * 7), (None, 1, rows[1][2]), (2050, 1, [0.0] * 8), (2060, 1, [0.3, 0.2]), (2070, 7, rows[2][2])]
    expected = _expected(rows, 10)
    assert expected and _mined(spark, rows, 10) == expected


def test_bounds_spare_distant_items():
    rng = np.random.default_rng(5)
    near = rng.normal(0, 2, (40, 4)).round() + 1000
    tree = ops.anchor_tree(np.arange(40), np.zeros(40, int), near)
    assert sorted(step[0] for step in tree.steps) == list(range(40))
    vectors = np.concatenate([near, -near])
    items = ops.pa.table({"id": np.arange(80), "label": np.ones(80, int), "vector": ops.pa.array(vectors.tolist())})
    looked = sum(len(near) for _, near, _ in ops._search(tree, items, lambda a, labels, low, high: np.flatnonzero(high >= 0)))
    assert looked == 40 * 40


def test_no_items(spark):
    assert _mined(spark, [], 10) == set()
    assert _mined(spark, [(10, 1, [0.5])], 10) == set()
