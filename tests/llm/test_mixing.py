from collections import defaultdict

import pytest

from logsentry.llm import mixing


def targets(sizes, share=1.5, most=2, weights=(5, 2, 1)):
    """Deal out by weight again and again until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, out, open_ = share * sum(sizes.values()), {}, set(names)
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > most * sizes[s]}
        if not full:
            return out | {s: level * weight[s] for s in open_}
        out |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_ -= full
    return out


def test_each_source_comes_near_its_target(spark, sf01):
    rows = mixing.mixture(spark, sf01).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        assert r["taken"] in (0, r["size"], 2 * r["size"])
    largest = max(r["size"] for r in rows)
    expected = targets(sizes)
    assert sum(expected.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for r in rows:
        assert r["target"] == pytest.approx(expected[r["source"]])
        assert r["source_size"] == sizes[r["source"]]
    for source, target in expected.items():
        assert abs(taken[source] - target) <= largest
    again = mixing.mixture(spark, sf01).collect()
    assert sorted((r["doc_id"], r["taken"]) for r in again) == sorted((r["doc_id"], r["taken"]) for r in rows)


def test_odd_rows(spark):
    rows = [(i, "a b c", "s", 1, 2) for i in range(100)] + [(None, None, None, 1, 2), (7, "", "t", 1, 2), (8, "x y", None, 1, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int, ticket int")
    made = mixing.mix_documents(docs)
    assert made.columns == docs.columns
    assert 140 <= made.where("source = 's'").count() <= 155
    assert mixing.mix_documents(docs.limit(0)).count() == 0
