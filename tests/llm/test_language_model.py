import math
import re
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest

from logsentry.llm import language_model as lm


def tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


def small_model(seed=1, states=3, size=4):
    draw = np.random.default_rng(seed)
    part = lambda *s: (x := draw.random(s) + 0.05) / x.sum(axis=-1, keepdims=True)
    return lm.HiddenMarkovModel(part(states), part(states, states), part(states, size))


def test_recursions_equal_sums_over_all_paths():
    model, symbols, first = small_model(), np.array([1, 0, 3, 2, 2, 1, 0], np.int32), np.array([0, 4, 5, 7])
    starts, moves, emissions, scores = np.zeros(3), np.zeros((3, 3)), np.zeros((3, 4)), []
    for a, b in zip(first[:-1], first[1:]):
        paths = {}
        for path in product(range(3), repeat=b - a):
            p = model.start[path[0]] * math.prod(model.moves[x, y] for x, y in zip(path, path[1:]))
            paths[path] = p * math.prod(model.emissions[s, x] for s, x in zip(symbols[a:b], path))
        whole = sum(paths.values())
        scores.append(math.log10(whole))
        for path, p in paths.items():
            starts[path[0]] += p / whole
            for x, y in zip(path, path[1:]):
                moves[x, y] += p / whole
            for x, s in zip(path, symbols[a:b]):
                emissions[x, s] += p / whole
    assert model.score(symbols, first) == pytest.approx(scores)
    for got, wanted in zip(model.expect(symbols, first), (starts, moves, emissions)):
        np.testing.assert_allclose(got, wanted)


def test_scores_of_the_corpus(spark, sf01, monkeypatch):
    monkeypatch.setattr(lm, "KNOWN_COUNT", 1 / 2**13)  # so that rare words are looked up
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()}
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in texts}
    counts = Counter(w for i, t in texts.items() if not held[i] for w in tokens(t))
    whole = sum(counts.values())
    rows = lm.text_scores(spark, sf01).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = tokens(texts[r["doc_id"]])
        assert (r["held_out"], r["n_tokens"], r["train_tokens"]) == (held[r["doc_id"]], len(own), whole)
        assert r["n_known"] == sum(counts[w] > 0 for w in own)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (whole + len(counts) + 1)) for w in own))
    unseen = [r for r in rows if r["held_out"]]
    assert sum(r["score"] for r in unseen) > 0.97 * sum(r["base_score"] for r in unseen)
    assert all(r["score"] < 0 for r in rows)


def test_every_pass_learns_from_all_texts(spark, monkeypatch):
    summed, begun = lm._summed, []

    def watched(*given):
        total = summed(*given)
        begun.append(total[-1].sum())  # each text starts once
        return total

    monkeypatch.setattr(lm, "_summed", watched)
    docs = spark.createDataFrame([(i, f"a b {i}") for i in range(40)], "doc_id long, text string")
    lm.score_texts(docs, "doc_id >= 0").collect()
    assert begun == pytest.approx([40] * lm.PASSES)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, True), (None, "", True), (2, "a b a", True), (2, "a b a", False), (3, "z " * 3000, False)],
                                 "doc_id long, text string, learned boolean")
    rows = lm.score_texts(docs, "learned").collect()
    assert sorted(r["n_tokens"] for r in rows) == [1, 1, 4, 4, 3001]
    assert all(math.isfinite(r["score"]) for r in rows)
    assert lm.score_texts(docs.where("doc_id = 3"), "learned").first()["n_known"] == 0
    assert lm.score_texts(docs.limit(0), "learned").count() == 0


def test_clashing_names(spark):
    docs = spark.createDataFrame([(1, "a b", 5, 6, 7)], "row long, text string, base int, symbols int, score int")
    made = lm.score_texts(docs, "row = 1")
    assert made.columns == ["row", "base", "symbols", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    assert tuple(made.first())[:6] == (1, 5, 6, 3, 3, 3)
