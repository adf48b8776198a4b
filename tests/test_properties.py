"""Properties: split rules against a plain-Python model, counts that must agree,
and results that must not depend on the partition count."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logsentry.functions.text import split_keep_leading, split_lines
from logsentry.operators.counters import label_counts
from logsentry.plans import counters, detection


def jvm_split(line: str, sep: str) -> list[str]:
    """String.split with a literal separator: trailing empty pieces dropped,
    an empty line gives one empty piece, a line of only separators none."""
    if line == "":
        return [""]
    pieces = line.split(sep)
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


def text_lines(text: str) -> list[str]:
    unified = text.replace("\r\n", "\n").replace("\r", "\n")
    if unified.endswith("\n"):
        unified = unified[:-1]
    return unified.split("\n")


ALPHABET = st.sampled_from(["a", "b", ",", " ", "\n", "\r", "é", "\t"])


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=20))
def test_splits_match_the_model(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", split_keep_leading(F.col("t"), ",").alias("c"),
                     split_keep_leading(F.col("t"), " ").alias("s"),
                     split_lines(F.col("t")).alias("l")).collect()
    for r in rows:
        assert r["c"] == jvm_split(r["t"], ","), r
        assert r["s"] == jvm_split(r["t"], " "), r
        assert r["l"] == text_lines(r["t"]), r


def test_daily_counts_cover_hourly_counts(spark, sf01):
    hourly = counters.attack_counts_hourly(spark, sf01)
    summed = {r["d"]: r["n"] for r in hourly.groupBy(F.substring("time_hour", 1, 10).alias("d"))
              .agg(F.sum("count").alias("n")).collect()}
    daily = {r["time_day"]: r["count"] for r in counters.attack_counts_daily(spark, sf01).collect()}
    assert set(summed) <= set(daily)
    assert all(daily[d] >= n for d, n in summed.items())
    events = spark.read.parquet(f"{sf01}/event_labels.parquet")
    valid_hours = events.where(F.col("hour").rlike("^[0-9]+$")
                               & (F.col("hour").cast("int") < 24))
    daily_valid = {r["time_day"]: r["count"] for r in label_counts(valid_hours, "time_day").collect()}
    assert daily_valid == summed


def test_results_do_not_depend_on_partitions(spark, data_root):
    base = f"{data_root}/odd"
    seen = []
    for parts in ("1", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        try:
            seen.append(tuple(Counter(tuple(r) for r in fn(spark, base).collect())
                              for fn in (detection.login_bursts, detection.top_attack_sources_daily,
                                         counters.dense_hourly_label_counts)))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert seen[0] == seen[1]
