import hashlib
import random
from collections import Counter

from logsentry.llm import repeats


def expected(texts):
    """Bytes left of each text and removed pieces, by counting every string of 400 bytes."""
    raws = [(t or "").encode() for t in texts]
    seen = Counter(r[i:i + 400] for r in raws for i in range(len(r) - 399))
    for r in raws:
        gone = bytearray(len(r))
        for i in range(len(r) - 399):
            if seen[r[i:i + 400]] > 1:
                gone[i:i + 400] = b"\1" * 400
        left = bytes(b for b, g in zip(r, gone) if not g)
        pieces = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        yield len(r), len(r) - len(left), pieces, hashlib.sha256(left).hexdigest()


def checked(spark, texts, **options):
    docs = spark.createDataFrame([(i, t, b"x") for i, t in enumerate(texts)], "doc_id long, text string, key binary")
    made = repeats.remove_repeats(docs, **options)
    assert made.columns[:2] == ["doc_id", "key"]
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in made.collect()}
    for i, wanted in enumerate(expected(texts)):
        assert got[i] == wanted, i
    assert len(got) == len(texts)


def test_merge_never_loses_order():
    draw = random.Random(1)
    runs, everything = [], []
    for _ in range(7):
        own = sorted("".join(draw.choices("ab", k=draw.randint(0, 9))).encode() for _ in range(draw.randint(0, 40)))
        shared = [repeats.shared_prefix(a, b) for a, b in zip([b"", *own], own)]
        runs.append((shared, [x[s:] for s, x in zip(shared, own)]))
        everything.append(own)
    out = [(everything[r][i], s) for r, i, s in repeats.merged(runs)]
    assert [x for x, _ in out] == sorted(x for own in everything for x in own)
    assert all(s == repeats.shared_prefix(a[0], b) for a, (b, s) in zip(out, out[1:]))


def test_planted_repeats(spark):
    draw = random.Random(6)
    fresh = lambda n: "".join(draw.choices("abcdefghij é\n", k=n))
    passages = [fresh(n) for n in (360, 380, 399, 400, 401, 450, 700, 1500)]
    texts = [fresh(draw.randint(0, 300)) + draw.choice(passages) + fresh(draw.randint(0, 300)) + draw.choice(passages)
             for _ in range(60)]
    long_ = fresh(3000)
    for _ in range(25):  # near copies of one text
        at = draw.randint(0, 2999)
        texts.append(long_[:at] + fresh(3) + long_[at:])
    texts += [None, "", "a" * 399, "a" * 400, "b" * 900, "ab" * 700, texts[0], texts[0], passages[3], "c" * 400, fresh(400)]
    checked(spark, texts)
    checked(spark, texts, crowded=3)
    checked(spark, texts, crowded=30)


def test_stored_documents(spark, sf001):
    checked(spark, [r["text"] for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()])


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
