"""Streaming jobs run over stored tables replayed as streams.

Each job replays its table as a stream of files, runs the streaming job with
an ``availableNow`` trigger (process everything there, then stop) and
returns what the job's sinks hold, read back. Output and checkpoints go to a
fresh folder under the session's checkpoint root; running the same query
again on that folder resumes from its checkpoint.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsentry.operators import counters as counter_ops
from logsentry.operators.text import lines
from logsentry.schemas import ALERT_COLUMNS, ALERT_SCHEMA, MESSAGE_COLUMNS
from logsentry.session import new_run_dir
from logsentry.sinks.archive import HOUR_PARTITIONS
from logsentry.sinks.counters import CounterStore
from logsentry.sources.tables import read_table
from logsentry.sources.topics import table_stream
from logsentry.streaming import jobs
from logsentry.streaming.batches import read_batches

RUN_ONCE = {"availableNow": True}

HIT_COLUMNS = ["kafka_partition", "kafka_offset", "value"]
HIT_SCHEMA = T.StructType([T.StructField("kafka_partition", T.IntegerType()),
                           T.StructField("kafka_offset", T.LongType()),
                           T.StructField("value", T.StringType())])


def _await(queries) -> None:
    for query in queries if isinstance(queries, list) else [queries]:
        query.awaitTermination()


def read_topic_archive(spark: SparkSession, archive_root: str, topics: list[str]) -> DataFrame:
    """The archived messages of ``topics``, from each topic's folder."""
    parts = [read_batches(spark, f"{archive_root}/{t}") for t in sorted(set(topics))]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(*MESSAGE_COLUMNS, *HOUR_PARTITIONS)


def archive_topics_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every topic message, read as a stream, by topic and hour of broker time."""
    run = new_run_dir(spark, "archive_topics")
    # The topic list, as a deployment would configure its subscriptions.
    topics = [r["topic"] for r in read_table(spark, base_dir, "topic_messages")
              .select("topic").distinct().collect()]
    stream = table_stream(spark, base_dir, "topic_messages")
    _await(jobs.archive_topics(stream, f"{run}/archive", f"{run}/checkpoints", topics, RUN_ONCE))
    return read_topic_archive(spark, f"{run}/archive", topics)


def stream_login_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Brute-force alerts per one-minute window of the windowslogin stream."""
    run = new_run_dir(spark, "stream_login_bursts")
    stream = table_stream(spark, base_dir, "topic_messages")
    _await(jobs.login_bursts_stream(stream, f"{run}/forcebreak", f"{run}/quarantine",
                                    f"{run}/checkpoints", RUN_ONCE))
    schema = T.StructType(ALERT_SCHEMA.fields + [T.StructField("batch_start", T.TimestampType())])
    return _read_or_empty(spark, f"{run}/forcebreak", jobs.read_login_burst_alerts, schema)


def _new_table() -> str:
    return f"attack_list_{uuid.uuid4().hex[:8]}"


def _read_or_empty(spark: SparkSession, path: str, reader, schema: T.StructType | str) -> DataFrame:
    """Read a job's output, or an empty frame of ``schema`` when no batch wrote rows.

    Batches without rows write nothing, so a stream that saw no matching
    message leaves no files to read.
    """
    try:
        return reader(spark, path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
        return spark.createDataFrame([], schema)


def _read_parquet(columns: list[str]):
    """Reader for a file sink's output folder (read through its commit log)."""
    return lambda spark, path: spark.read.parquet(path).select(*columns)


def _read_batches(columns: list[str]):
    """Reader for a per-batch output folder."""
    return lambda spark, path: read_batches(spark, path).select(*columns)


def stream_alert_fanout(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """netstdsonline batches archived raw and normalised into the alert table ``table``, by default a new one."""
    run = new_run_dir(spark, "stream_alert_fanout")
    stream = table_stream(spark, base_dir, "topic_messages")
    _await(jobs.alert_fanout(stream, f"{run}/break", f"{run}/attack_list",
                             f"{run}/checkpoints/fanout", RUN_ONCE, table or _new_table()))
    return _read_or_empty(spark, f"{run}/attack_list", _read_batches(ALERT_COLUMNS), ALERT_SCHEMA)


def stream_url_alerts(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """weburl records labelled by the URL rules, matched ones added to the alert table ``table``, by default a new one."""
    run = new_run_dir(spark, "stream_url_alerts")
    stream = table_stream(spark, base_dir, "topic_messages")
    rules = read_table(spark, base_dir, "url_rules")
    _await(jobs.url_alert_stream(stream, rules, f"{run}/attack_list",
                                 f"{run}/checkpoints/url_alerts", RUN_ONCE, table=table or _new_table()))
    return _read_or_empty(spark, f"{run}/attack_list", _read_batches(ALERT_COLUMNS), ALERT_SCHEMA)


def stream_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Network alerts gathered into incidents from a stream; late messages are stored apart."""
    run = new_run_dir(spark, "stream_incidents")
    stream = table_stream(spark, base_dir, "topic_messages")
    _await(jobs.incident_stream(stream, run, f"{run}/checkpoints", RUN_ONCE))
    schema = "src_ip string, first_seen string, last_seen string, alerts bigint, targets bigint"
    return _read_or_empty(spark, run, jobs.read_stream_incidents, schema)


def stream_blocklist_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """netstds records flagged against the static blocklist as they arrive."""
    run = new_run_dir(spark, "stream_blocklist_alerts")
    stream = table_stream(spark, base_dir, "topic_messages")
    blocklist = read_table(spark, base_dir, "ip_blocklist")
    _await(jobs.blocklist_alert_stream(stream, blocklist, f"{run}/hits",
                                       f"{run}/checkpoints/hits", RUN_ONCE))
    return _read_or_empty(spark, f"{run}/hits", _read_parquet(HIT_COLUMNS), HIT_SCHEMA)


def stream_attack_counters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly mal_operation counters kept up to date from the labelled-event stream."""
    run = new_run_dir(spark, "stream_attack_counters")
    hourly = CounterStore(spark, f"{run}/hourly", "time_hour", counter_ops.ATTACK_LABEL)
    daily = CounterStore(spark, f"{run}/daily", "time_day", counter_ops.ATTACK_LABEL)
    hourly.load_initial(counter_ops.stored_counters(
        read_table(spark, base_dir, "hourly_metrics"), "time_hour"))
    daily.load_initial(counter_ops.stored_counters(
        read_table(spark, base_dir, "daily_metrics"), "time_day"))
    stream = table_stream(spark, base_dir, "event_labels")
    _await(jobs.attack_counter_stream(stream, hourly, daily, f"{run}/checkpoints/counters",
                                      RUN_ONCE))
    return hourly.read()


def document_lines_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The lines of the documents table, replayed as a stream (column ``value``)."""
    docs = table_stream(spark, base_dir, "documents").select("doc_id", "text")
    return lines(docs).select(F.col("line").alias("value"))


def stream_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-batch word counts over a stream of document lines."""
    run = new_run_dir(spark, "stream_word_count")
    _await(jobs.word_count_stream(document_lines_stream(spark, base_dir), f"{run}/counts",
                                  f"{run}/checkpoints/words", RUN_ONCE))
    return _read_or_empty(spark, f"{run}/counts", _read_batches(["batch_id", "word", "count"]),
                          T.StructType([T.StructField("batch_id", T.IntegerType()),
                                        T.StructField("word", T.StringType()),
                                        T.StructField("count", T.LongType())]))
