import re
from collections import Counter

from pyspark.sql import functions as F

from logsentry.llm import quality


def counted(text):
    """The counts of one text, by plain loops."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i:i + 3])] > 1}
    seen, repeated = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated,
            len(covered), failed)


def test_counts_equal_plain_loops(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("text")
    odd = [(None,), ("",), (" \n\t\x0b ",), ("a",), ("a b c a b c a",), ("x x x x x",), ("é # ß\r\n\né # ß\r\n",),
           ("a b a b c a b\u00a0a " * 40,), ("one two three four " + "\n" * 5 + "one two three",)]
    docs = docs.unionByName(spark.createDataFrame(odd, "text string"))
    rows = quality.with_measures(docs).collect()
    for row in rows:
        m = row["measures"]
        assert counted(row["text"]) == (m["n_words"], m["word_chars"], m["n_symbols"], m["n_dup_lines"],
                                        m["n_repeat_words"], m["base_failed"]), row["text"]


def test_limits_follow_language_and_source(spark):
    plain = " ".join(f"word{i}" for i in range(60))
    code = " ".join(f"<w{i}>" for i in range(60))
    rows = [(i, plain, "en", "news", 1) for i in range(300)] + [(1000 + i, code, "en", "code", 1) for i in range(300)]
    rows += [(2000, code, "en", "news", 1), (2001, None, "en", "news", 1), (2002, plain, None, None, 1),
             (2003, plain, "en", "tiny", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, measures int")
    kept = quality.keep_good_documents(docs)
    assert kept.columns == docs.columns
    ids = {r["doc_id"] for r in kept.collect()}
    assert ids == {r[0] for r in rows} - {2000, 2001}


def test_limits_move_little_with_one_document(spark):
    def limits(small):
        rows = [("en", "small", i / 100, 4.0 + i % 3) for i in range(small)] + [("en", "large", i / 3000, 5.0 + i % 5) for i in range(600)]
        measured = spark.createDataFrame(rows, "lang string, source string, share double, length double").select(
            "lang", "source", F.struct(F.lit(False).alias("base_failed"), *(
                F.col("length" if m == "word_length" else "share").alias(m) for m in quality.MEASURES)).alias("measures"))
        return {r["source"]: r["limits"] for r in quality.adaptive_limits(measured).collect()}["small"]

    # By hand: the quartiles of the source, its language and the corpus, here the same as the language.
    share = sorted([i / 100 for i in range(40)] + [i / 3000 for i in range(600)])
    low, high = ((40 * own + 50 * all_) / 90 for own, all_ in ((0.095, share[160]), (0.295, share[480])))
    assert abs(limits(40)["symbol_share"] - (high + 3 * (high - low))) < 0.05
    for n in (49, 99, 199):
        before, after = limits(n), limits(n + 1)
        assert all(abs(before[m] - after[m]) < 0.05 * before[m] for m in quality.MEASURES)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert quality.keep_good_documents(docs).count() == 0


def test_most_documents_of_good_quality_stay(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    kept = quality.keep_good_documents(docs).select("doc_id", F.lit(1).alias("kept"))
    by = {r["quality"]: r["share"] for r in docs.join(labels, "doc_id").join(kept, "doc_id", "left")
          .where(F.length("text") > 600).groupBy("quality").agg(F.avg(F.coalesce("kept", F.lit(0))).alias("share")).collect()}
    assert by[1] > 0.9 and by[0] < 0.5
