"""The quality classifier on made-up texts: held-out accuracy, odd rows and its parts."""

import numpy as np
import pyarrow as pa

from logsentry.llm import quality_model as ops


def _texts(n):
    """Made-up sentences (label 1) and the same kind of sentences as shouts or with signs after each word (0)."""
    rng = np.random.default_rng(1)
    syllables = ["ba", "de", "ki", "lo", "mu", "ra", "so", "ti"]
    for i in range(n):
        words = ["".join(rng.choice(syllables, rng.integers(1, 4))) for _ in range(rng.integers(20, 60))]
        good = i % 3 > 0
        if not good:
            words = [w.upper() + "!!" if i % 2 else w + "$$$" for w in words]
        yield i, " ".join(words) + ".", int(good)


def test_unseen_documents_are_told_apart(spark):
    rows = list(_texts(2000))
    docs = spark.createDataFrame([(i, text, "x", 0) for i, text, _ in rows], "doc_id bigint, text string, quality string, score int")
    labels = spark.createDataFrame([(i, good) for i, _, good in rows], "doc_id bigint, quality int")
    scores = dict(ops.score_quality(docs, labels, usable=ops.F.col("doc_id") < 1500).collect())
    assert len(scores) == 2000 and all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[i] >= ops.GOOD) == good for i, _, good in rows[1500:]) >= 490


def test_odd_rows_and_missing_labels(spark):
    rows = [(1, None), (2, ""), (3, " \n "), (4, "ein Wort"), (4, "ein Wort"), (5, "é!" * 300_000), (None, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(4, 1), (4, 0), (4, 1), (9, 1), (5, None), (None, 0)], "doc_id bigint, quality int")
    found = ops.score_quality(docs, labels).collect()
    assert sorted(str(r["doc_id"]) for r in found) == sorted(str(r[0]) for r in rows)
    assert all(0 <= r["score"] <= 1 for r in found)
    assert {r["score"] for r in ops.score_quality(docs, labels.limit(0)).collect()} == {0.5}
    assert ops.score_quality(docs.limit(0), labels).count() == 0


def test_equal_tokens_share_a_row_wherever_they_stand():
    rows, first = ops.tokens(pa.array(["the cat, the CAT", None, "", "cat the", ",  é"]))
    assert first.tolist() == [0, 5, 5, 5, 7, 9]
    the, cat, comma, again, upper, cat_2, the_2, comma_2, _ = rows.tolist()
    assert the == again == the_2 and cat == cat_2 and comma == comma_2 and len({the, cat, comma, upper}) == 4
    assert ops.tokens(pa.array(["cat"]))[0].tolist() == [cat]


def test_temperature_tames_overconfidence():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(400, 5))
    y = ((x[:, 0] + rng.normal(0, 1.5, 400)) > 0).astype(int)
    network = ops.train_network(x, y)
    scores = network.scores(rng.normal(size=(2000, 5)))
    assert network.temperature > 1 and abs(scores.mean() - 0.5) < 0.1
