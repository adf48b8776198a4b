import hashlib
import random
import re

import numpy as np

from logsentry.llm import decontamination as d


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items, window=13):
    own, hit, found = words(text), set(), set()
    for item, said in items:
        said = words(said)
        k = min(window, len(said))
        wanted = {tuple(said[i:i + k]) for i in range(len(said) - k + 1)} if k else ()
        for i in range(len(own) - k + 1):
            if tuple(own[i:i + k]) in wanted:
                hit |= set(range(i, i + k))
                found |= {str(item)} - {"None"}
    ids = ",".join(sorted(found))
    return (len(own), len(hit), len(found), hashlib.sha256(ids.encode()).hexdigest(),
            bool(hit) and 20 * len(hit) >= len(own))


def test_index_finds_every_place():
    draw = np.random.default_rng(2)
    text = draw.integers(0, 4, 400)
    text[100:180] = text[200:280]
    index = d.FmIndex(text, 9)
    for k in (1, 2, 5, 9):
        phrases = np.unique([text[i:i + k] for i in range(len(text) - k + 1) if text[i:i + k].all()] + [[1] * k, [9] * k], axis=0)
        for phrase, low, high in zip(phrases, *index.search(phrases)):
            places = [i for i in range(len(text) - k + 1) if (text[i:i + k] == phrase).all()]
            assert sorted(index.locate(np.arange(low, high))) == places


def test_hits_equal_plain_search(spark, sf001):
    draw = random.Random(4)
    items = [(r["item_id"], r["text"]) for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()]
    items = items[:40] + [(900, "Short one"), (901, "short ONE"), (902, ""), (903, None), (904, "a b a b a b a b a b a b a b a"), (905, "é"), (None, "item without id")]
    texts = [r["text"] for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()] + [None, "", "one", "a short-one", "é É", "a b " * 30, "an item without id"]
    texts += [" ".join(draw.choices([*(t or "" for _, t in items), "filler words"], k=3)) for _ in range(30)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, id int")
    bench = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    for size in (8 << 20, 3000):  # in one block and in several
        found = d.with_verdict(d.find_phrases(docs, bench, block_bytes=size)).collect()
        assert len(found) == len(texts)
        for r in found:
            ids = ",".join(sorted(r["hit_items"]))
            assert (r["n_words"], r["n_hit"], len(r["hit_items"]), hashlib.sha256(ids.encode()).hexdigest(),
                    r["contaminated"]) == expected(r["text"], items), r["text"]


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "x y", 2), (None, None, 3)], "doc_id long, text string, n_words int")
    none = spark.createDataFrame([], "item_id long, text string")
    same = spark.createDataFrame([(1, "X, Y!")], "item_id long, text string")
    assert d.drop_contaminated(docs, none).collect() == docs.collect()
    assert [r["doc_id"] for r in d.drop_contaminated(docs, same).collect()] == [None]
    assert d.drop_contaminated(docs.limit(0), same).count() == 0
    for size in (8 << 20, 2):
        found = d.find_phrases(docs, same.union(same.selectExpr("2", "'y'")), block_bytes=size)
        assert found.columns == ["doc_id", "text", "n_words", "hit_spans", "hit_items"]
        assert {(r["doc_id"], r["n_words"], *map(tuple, r["hit_spans"])) for r in found.collect()} == {(1, 2, (0, 2)), (None, 0)}
