"""Streams over inputs split into several micro-batches, stopped and restarted."""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from logsentry.operators.counters import ATTACK_LABEL, stored_counters
from logsentry.plans.result_sql import statement
from logsentry.plans.streams import read_topic_archive
from logsentry.sinks.counters import CounterStore
from logsentry.sources.tables import read_table
from logsentry.sources.topics import table_stream
from logsentry.streaming import jobs
from logsentry.streaming.batches import read_batches
from tests.oracle import assert_same, duckdb_for

ONCE = {"availableNow": True}


def _split_table(spark, base, name, order_col, parts):
    """Write ``name`` as ``parts`` files ordered by ``order_col`` into a fresh folder per part."""
    df = read_table(spark, base, name)
    tiles = df.withColumn("_tile", F.ntile(parts).over(Window.orderBy(order_col)))
    root = tempfile.mkdtemp(prefix="split-")
    for i in range(1, parts + 1):
        tiles.where(F.col("_tile") == i).drop("_tile").coalesce(1) \
            .write.parquet(f"{root}/part{i}")
    return root


def _stage(spark, split_root, upto, name):
    """A data folder whose table ``name`` holds the first ``upto`` parts (as files)."""
    base = tempfile.mkdtemp(prefix="stage-")
    table_dir = f"{base}/{name}.parquet"
    os.makedirs(table_dir)
    for i in range(1, upto + 1):
        for f in os.listdir(f"{split_root}/part{i}"):
            if f.endswith(".parquet"):
                os.link(f"{split_root}/part{i}/{f}", f"{table_dir}/p{i}-{f}")
    return base, table_dir


def _grow(split_root, table_dir, start, upto):
    for i in range(start, upto + 1):
        for f in os.listdir(f"{split_root}/part{i}"):
            if f.endswith(".parquet"):
                os.link(f"{split_root}/part{i}/{f}", f"{table_dir}/p{i}-{f}")


def test_topic_archive_survives_restart(spark, sf01):
    split = _split_table(spark, sf01, "topic_messages", "msg_time", 4)
    base, table_dir = _stage(spark, split, 2, "topic_messages")
    out = tempfile.mkdtemp(prefix="arch-")
    topics = ["windowslogin", "netstdsonline", "weburl", "webmiddle", "netstds"]
    for upto in (2, 4):
        if upto == 4:
            _grow(split, table_dir, 3, 4)
        stream = table_stream(spark, base, "topic_messages", max_files_per_trigger=1)
        for q in jobs.archive_topics(stream, f"{out}/archive", f"{out}/ck", topics, ONCE):
            q.awaitTermination()
    result = read_topic_archive(spark, f"{out}/archive", topics)
    assert_same(result, duckdb_for(sf01), statement("archive_topics_hourly"))


def test_login_bursts_do_not_depend_on_batches(spark, sf01):
    split = _split_table(spark, sf01, "topic_messages", "msg_time", 5)
    base, table_dir = _stage(spark, split, 3, "topic_messages")
    out = tempfile.mkdtemp(prefix="bursts-")
    for upto in (3, 5):
        if upto == 5:
            _grow(split, table_dir, 4, 5)
        stream = table_stream(spark, base, "topic_messages", max_files_per_trigger=1)
        for q in jobs.login_bursts_stream(stream, f"{out}/alerts", f"{out}/bad", f"{out}/ck", ONCE):
            q.awaitTermination()
    result = jobs.read_login_burst_alerts(spark, f"{out}/alerts")
    assert_same(result, duckdb_for(sf01), statement("stream_login_bursts"))
    bad = spark.read.parquet(f"{out}/bad")
    assert bad.count() == duckdb_for(sf01).execute(
        "SELECT count(*) FROM topic_messages WHERE topic = 'windowslogin' AND NOT coalesce("
        "CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false)").fetchone()[0]


def _login_message(t, srcip="198.18.0.1", offset=0):
    # Made-up logon record for the test.
    value = json.dumps({"collecttime": "2024-03-01 00:00:01", "loginresult": "529",
                        "srcip": srcip, "destip": "10.0.0.1", "collectequpip": "10.250.0.1",
                        "srclatitude": 1.0})
    return ("windowslogin", 0, offset, None, value, t)


def test_windows_split_bursts(spark):
    t0 = dt.datetime(2024, 3, 1, 0, 0, 50)
    t1 = dt.datetime(2024, 3, 1, 0, 1, 5)
    rows = ([_login_message(t0, "a", i) for i in range(2)] + [_login_message(t1, "a", 9)]
            + [_login_message(t0, "b", 10 + i) for i in range(3)]
            + [_login_message(t1, "b", 20 + i) for i in range(3)]
            # Deliberately broken values, made up for the test.
            + [("windowslogin", 0, 30 + i, None, "{not json", t0) for i in range(3)])
    base = tempfile.mkdtemp(prefix="win-")
    spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset bigint, "
                                "msg_key string, value string, msg_time timestamp") \
        .coalesce(1).write.parquet(f"{base}/topic_messages.parquet")
    out = tempfile.mkdtemp(prefix="winout-")
    stream = table_stream(spark, base, "topic_messages")
    for q in jobs.login_bursts_stream(stream, f"{out}/alerts", f"{out}/bad", f"{out}/ck", ONCE):
        q.awaitTermination()
    alerts = jobs.read_login_burst_alerts(spark, f"{out}/alerts").collect()
    assert sorted((a["src_ip"], a["batch_start"].minute) for a in alerts) == [("b", 0), ("b", 1)]
    assert spark.read.parquet(f"{out}/bad").count() == 3


def test_counters_stream_batches_and_replays(spark, sf01):
    split = _split_table(spark, sf01, "event_labels", "event_id", 4)
    base, _ = _stage(spark, split, 4, "event_labels")
    out = tempfile.mkdtemp(prefix="cnt-")
    hourly = CounterStore(spark, f"{out}/hourly", "time_hour", ATTACK_LABEL)
    daily = CounterStore(spark, f"{out}/daily", "time_day", ATTACK_LABEL)
    hourly.load_initial(stored_counters(read_table(spark, sf01, "hourly_metrics"), "time_hour"))
    daily.load_initial(stored_counters(read_table(spark, sf01, "daily_metrics"), "time_day"))
    stream = table_stream(spark, base, "event_labels", max_files_per_trigger=1)
    jobs.attack_counter_stream(stream, hourly, daily, f"{out}/ck", ONCE).awaitTermination()
    assert hourly.applied_batches().count() == 5
    assert_same(hourly.read(), duckdb_for(sf01), statement("attack_counter_upsert"))
    # Replaying a batch that was already applied changes nothing.
    stored = spark.read.parquet(f"{out}/hourly").where("batch_id = 0")
    hourly.apply(stored.select("time_hour", ATTACK_LABEL), 0, stored.first()["query"])
    assert_same(hourly.read(), duckdb_for(sf01), statement("attack_counter_upsert"))


def test_word_counts_are_per_batch(spark):
    root = tempfile.mkdtemp(prefix="words-")
    spark.createDataFrame([("a b a",)], "value string").coalesce(1).write.text(f"{root}/in/1")
    spark.createDataFrame([("a",)], "value string").coalesce(1).write.text(f"{root}/in/2")
    files = [f"{root}/in/{i}/{f}" for i in (1, 2) for f in os.listdir(f"{root}/in/{i}")
             if f.startswith("part-")]
    os.makedirs(f"{root}/src")
    for i, f in enumerate(files):
        os.link(f, f"{root}/src/{i}.txt")
    lines = spark.readStream.option("maxFilesPerTrigger", 1).text(f"{root}/src")
    jobs.word_count_stream(lines, f"{root}/out", f"{root}/ck", ONCE).awaitTermination()
    got = {(r["batch_id"], r["word"], r["count"]) for r in read_batches(spark, f"{root}/out").collect()}
    assert got == {(0, "a", 2), (0, "b", 1), (1, "a", 1)}
