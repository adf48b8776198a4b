"""Ranked search and seasonal forecasts against plain loops, and incidents of a stream in parts."""

import datetime as dt
import json
import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from logsentry.operators.forecast import SEASON_DECAY, seasonal_forecasts
from logsentry.operators.vulns import os_queries, ranked_search, search_index
from logsentry.plans.forecasts import seasonal_forecast
from logsentry.streaming import jobs


def _terms(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def test_search_equals_the_formula(spark):
    rng = random.Random(1)
    words = ["Acme", "linux", "7", "edge", "Über", "server", "4.2", "rt"]
    docs = [(i, "-".join(rng.choices(words, k=rng.randrange(6))), " ".join(rng.choices(words, k=rng.randrange(4))) or None) for i in range(60)]
    docs += [(100, None, None), (101, "", "!!")]
    assets = [("ACME  linux", "7"), ("linux acme", "7"), ("über", None), (None, None), ("absent", "x"), ("edge", "4.2")]
    index = search_index(spark.createDataFrame(docs, "doc_id bigint, title string, product_type string"))
    queries = os_queries(spark.createDataFrame(assets, "osname string, osversion string"))
    held = {i: Counter(_terms(a) + _terms(b)) for i, a, b in docs if _terms(a) + _terms(b)}
    mean = sum(sum(c.values()) for c in held.values()) / len(held)
    expected = set()
    for query in {" ".join(sorted(set(_terms(a) + _terms(b)))) for a, b in assets} - {""}:
        scores = []
        for i, c in held.items():
            parts = [math.log(1 + (len(held) - n + 0.5) / (n + 0.5)) * c[t] * 2.2 / (c[t] + 1.2 * (0.25 + 0.75 * sum(c.values()) / mean))
                     for t in query.split() if c[t] for n in [sum(t in d for d in held.values())]]
            if parts:
                scores.append((-round(sum(parts), 6), i))
        expected |= {(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:10], 1)}
    assert {tuple(r) for r in ranked_search(queries, index).collect()} == expected
    assert ranked_search(queries, index.limit(0)).count() == 0


def test_forecasts_weigh_the_same_hour_of_earlier_days(spark):
    start = dt.datetime(2024, 3, 1)
    values = {h: (h * 7) % 50 + (100 if h % 24 == 9 else 0) for h in range(24 * 9) if h % 11}
    rows = [("sql", (start + dt.timedelta(hours=h)).strftime("%Y-%m-%d %H:%M:%S"), v) for h, v in values.items()]
    rows += [("xss", "2024-03-01 00:00:00", 5), ("xss", "2024-03-01 00:30:00", 9), ("xss", "yesterday", 9)]
    points = spark.createDataFrame(rows, "attack_type string, time_hour string, value bigint")
    got = {(r[0], r[1]): (r[2], r[3]) for r in seasonal_forecasts(points).collect()}
    last = max(values)
    expected = {}
    for h in [h for h in values if h > last - 168] + list(range(last + 1, last + 25)):
        earlier = {h - 24 * k: SEASON_DECAY ** k for k in range(1, 29) if h - 24 * k in values}
        expected[h] = sum(values[e] * w for e, w in earlier.items()) / sum(earlier.values())
    assert len([k for k in got if k[0] == "sql"]) == len(expected)
    for h, forecast in expected.items():
        real, found = got["sql", (start + dt.timedelta(hours=h)).strftime("%Y-%m-%d %H:%M:%S")]
        assert real == values.get(h) and math.isclose(found, forecast)
    assert {v for k, v in got.items() if k[0] == "xss"} == {(None, 5.0)} and len(got) == len(expected) + 24


def test_seasons_beat_repeating_the_last_value(spark, data_root):
    rows = seasonal_forecast(spark, f"{data_root}/sf0.1").where("real_count is not null")
    metrics = spark.read.parquet(f"{data_root}/sf0.1/hourly_metrics.parquet")
    observed = {}
    for name in {r[0] for r in rows.select("attack_type").distinct().collect()}:
        for r in metrics.groupBy("time_hour").agg(F.sum(F.coalesce(F.col(name), F.lit(0))).alias("n")).collect():
            observed.setdefault(name, {})[r["time_hour"]] = r["n"]
    errors = {}
    for name, hour, real, forecast in rows.collect():
        before = max(h for h in observed[name] if h < hour)
        errors.setdefault(name, []).append((abs(real - forecast), abs(real - observed[name][before])))
    assert len(errors) == 6
    assert all(sum(e[0] for e in found) <= 0.9 * sum(e[1] for e in found) for found in errors.values())


def test_incidents_do_not_depend_on_batches_and_leave_out_late_messages(spark, tmp_path):
    schema = "topic string, kafka_partition int, kafka_offset bigint, msg_key string, value string, msg_time timestamp"

    def arrive(rows):
        # Made-up alerts: offset, attack time, minutes until the broker had it, target.
        frame = [("netstdsonline", 0, offset, None, json.dumps({"src_ip": source, "dst_ip": target, "attack_time": at}),
                  dt.datetime.fromisoformat(at) + dt.timedelta(minutes=delay)) for offset, source, at, delay, target in rows]
        frame += [("netstdsonline", 1, 0, None, "{broken", dt.datetime(2024, 3, 1))]
        spark.createDataFrame(frame, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        stream = spark.readStream.schema(schema).parquet(f"{tmp_path}/in")
        jobs.incident_stream(stream, f"{tmp_path}/out", f"{tmp_path}/checkpoint", {"availableNow": True}).awaitTermination()

    arrive([(0, "a", "2024-03-01 23:50:00", 0, "x"), (1, "a", "2024-03-02 00:50:00", 60, "y"), (2, "a", "2024-03-02 00:35:00", 61, "late")])
    arrive([(0, "a", "2024-03-01 23:50:00", 0, "x"), (3, "a", "2024-03-02 00:20:00", 5, None), (4, "b", "2024-03-02 00:20:00", 0, "x"),
            (5, "b", "2024-03-02 00:50:01", 0, "x")])
    assert {tuple(r) for r in jobs.read_stream_incidents(spark, f"{tmp_path}/out").collect()} == {
        ("a", "2024-03-01 23:50:00", "2024-03-02 00:50:00", 3, 2), ("b", "2024-03-02 00:20:00", "2024-03-02 00:20:00", 1, 1),
        ("b", "2024-03-02 00:50:01", "2024-03-02 00:50:01", 1, 1)}
    assert [r["dst_ip"] for r in spark.read.parquet(f"{tmp_path}/out/late").collect()] == ["late"]
