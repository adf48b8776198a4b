"""The streaming jobs: archive, brute-force detection, alert fan-out, URL and
blocklist alerts, counters and word counts.

``trigger`` is a ``DataStreamWriter.trigger`` keyword dict, for example
``{"processingTime": "60 seconds"}`` for a running job or
``{"availableNow": True}`` to process what is there and stop.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logsentry.functions.periods import MICROS_PER_SECOND, text_time_micros
from logsentry.operators.alerts import NETWORK_TOPIC, WEBURL_TOPIC, incidents, normalize_network_alerts, \
    url_alerts_from_records
from logsentry.operators.blocklist import keep_blocklisted
from logsentry.operators.bursts import DEFAULT_THRESHOLD, burst_alert_columns
from logsentry.operators.counters import ATTACK_LABEL, label_counts
from logsentry.operators.messages import PARSED, of_topic, parse_logins, parsed_objects
from logsentry.operators.text import word_counts
from logsentry.schemas import ALERT_COLUMNS, BURST_KEYS, MESSAGE_COLUMNS, NETSTDS_FIELDS, \
    WEBURL_FIELDS
from logsentry.sinks.archive import HOUR_PARTITIONS, with_hour_parts
from logsentry.sinks.counters import CounterStore
from logsentry.sinks.sql import add_batch, append_jdbc
from logsentry.streaming.batches import cached, read_batches, write_batch

LOGIN_TOPIC = "windowslogin"
NETSTDS_TOPIC = "netstds"

# Batch intervals of the original jobs, as triggers for running streams.
LOGIN_TRIGGER = {"processingTime": "60 seconds"}
ARCHIVE_TRIGGER = {"processingTime": "10 seconds"}
WORD_COUNT_TRIGGER = {"processingTime": "1 second"}


def archive_topics(messages: DataFrame | Callable[[str], DataFrame], archive_root: str,
                   checkpoint_root: str, topics: list[str],
                   trigger: dict = ARCHIVE_TRIGGER) -> list[StreamingQuery]:
    """Archive each topic's messages as Parquet under ``<archive_root>/<topic>``.

    ``messages`` is either one stream holding all topics (each query filters
    its topic) or a function giving the stream of one topic, such as
    ``lambda t: kafka_stream(spark, brokers, [t])``, so each query reads only
    its own topic from the brokers.

    Every message is kept as delivered, copies and malformed values included,
    and filed under the UTC hour of its broker time. Each topic has its own
    output folder and checkpoint, so topics start, stop and recover
    independently. Every batch adds its own files to the hours it touches, each
    once, so restarts neither lose nor duplicate rows for any Parquet reader.
    Empty batches write nothing.
    """
    def archiver(path: str):
        def store(batch: DataFrame, batch_id: int) -> None:
            write_batch(with_hour_parts(batch, "msg_time"), path, batch_id, HOUR_PARTITIONS)
        return store

    started = []
    for topic in sorted(set(topics)):
        if callable(messages):
            rows = messages(topic)
        else:
            rows = messages.where(F.col("topic") == F.lit(topic))
        started.append(rows.writeStream.foreachBatch(archiver(f"{archive_root}/{topic}"))
                       .option("checkpointLocation", f"{checkpoint_root}/{topic}")
                       .trigger(**trigger).start())
    return started


def login_bursts_stream(messages: DataFrame, alerts_path: str, quarantine_path: str,
                        checkpoint_root: str, trigger: dict = LOGIN_TRIGGER,
                        window: str = "1 minute", threshold: int = DEFAULT_THRESHOLD) -> list[StreamingQuery]:
    """Append brute-force alerts per one-minute window of broker time by hour, plus a quarantine.

    Logon messages are parsed; malformed ones go to ``quarantine_path`` and take no part in
    detection. Of the rest, every batch stores its counts per (window, 15 burst keys) in a
    hidden folder of ``alerts_path``. A group raises its alert in the batch that brings it to
    ``threshold`` records, so a burst is found once, however late its messages come and over
    however many batches they are spread. Only the counts of the hours in the batch are read.
    A new checkpoint goes on from the same counts; two queries must not run on them at once.
    """
    parsed = parse_logins(of_topic(messages, LOGIN_TOPIC), keep=MESSAGE_COLUMNS, flag_col="_ok")
    bad = parsed.where(~F.col("_ok")).select(*MESSAGE_COLUMNS)
    quarantine = (bad.writeStream.format("parquet").option("path", quarantine_path)
                  .option("checkpointLocation", f"{checkpoint_root}/quarantine")
                  .outputMode("append").trigger(**trigger).start())
    good = parsed.where(F.col("_ok")).withColumn("batch_start", F.window("msg_time", window)["start"])
    counts_path = f"{alerts_path}/_state/counts"

    def store(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        counts = batch.groupBy("batch_start", *BURST_KEYS).agg(F.count(F.lit(1)).alias("records"))
        query, hours = write_batch(with_hour_parts(counts, "batch_start"), counts_path, batch_id, HOUR_PARTITIONS)
        own = (F.col("query") == query) & (F.col("batch_id") == batch_id)
        stored = batch.sparkSession.read.option("basePath", counts_path).parquet(*(f"{counts_path}/{hour}" for hour in hours))
        groups = (stored.groupBy("batch_start", *BURST_KEYS)
                  .agg(F.sum("records").alias("records"), F.sum(F.when(own, F.col("records"))).alias("new")))
        alerts = groups.where((F.col("records") >= threshold) & (F.col("records") - F.col("new") < threshold)) \
            .select(*burst_alert_columns(), "batch_start")
        write_batch(with_hour_parts(alerts, "batch_start"), alerts_path, batch_id, HOUR_PARTITIONS, query)

    detection = (good.select("batch_start", *BURST_KEYS).writeStream.foreachBatch(store)
                 .option("checkpointLocation", f"{checkpoint_root}/bursts")
                 .trigger(**trigger).start())
    return [quarantine, detection]


def read_login_burst_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """The alerts that :func:`login_bursts_stream` has appended, with the start of their window."""
    return read_batches(spark, alerts_path).select(*ALERT_COLUMNS, "batch_start")


def alert_fanout(messages: DataFrame, archive_path: str, alerts_path: str,
                 checkpoint: str, trigger: dict = ARCHIVE_TRIGGER, table: str | None = None) -> StreamingQuery:
    """Send each network-alert batch to two sinks from one read.

    The parsed records are cached once per batch; their raw messages go to
    the hourly archive (hour of broker time) and their normalised alerts to
    the alert table, stored under ``alerts_path`` and open to SQL as ``table``.
    A replayed batch adds nothing. Empty batches write nothing.
    """
    records = of_topic(messages, NETWORK_TOPIC)

    def fan_out(batch: DataFrame, batch_id: int) -> None:
        fields = [c for c in ALERT_COLUMNS if c not in ("id", "attack_type")]
        with cached(parsed_objects(batch, fields)) as parsed:
            if parsed.isEmpty():
                return
            raw = with_hour_parts(parsed.select(*MESSAGE_COLUMNS), "msg_time")
            write_batch(raw, archive_path, batch_id, HOUR_PARTITIONS)
            query = write_batch(normalize_network_alerts(parsed), alerts_path, batch_id).query
            if table:
                add_batch(batch.sparkSession, table, alerts_path, query, batch_id)

    return (records.writeStream.foreachBatch(fan_out)
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def incident_stream(messages: DataFrame, path: str, checkpoint: str, trigger: dict = ARCHIVE_TRIGGER,
                    late_after_seconds: int = 3600) -> StreamingQuery:
    """Store network alerts as they arrive, by the day of their attack, and late ones apart.

    A message takes part if it has a source and a valid time. One that the broker got more than
    ``late_after_seconds`` after the attack goes to ``<path>/late``, the others to ``<path>/on_time``.
    :func:`read_stream_incidents` gathers the latter into incidents. As incidents follow from what
    is stored, batch boundaries, replays and messages out of order don't change them.
    """
    second = F.floor(text_time_micros(F.col(PARSED)["attack_time"]) / MICROS_PER_SECOND)
    alerts = parsed_objects(of_topic(messages, NETWORK_TOPIC), ["src_ip", "dst_ip", "attack_time"]).select(
        "kafka_partition", "kafka_offset", "msg_time", f"{PARSED}.*", second.alias("second"),
        (F.unix_micros("msg_time") > (second + late_after_seconds) * MICROS_PER_SECOND).alias("late"),
        F.substring(F.col(PARSED)["attack_time"], 1, 10).alias("attack_day"))

    def store(batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as rows:
            for name, part in (("on_time", ~F.col("late")), ("late", F.col("late"))):
                write_batch(rows.where(part).drop("late"), f"{path}/{name}", batch_id, ["attack_day"])

    return (alerts.where(F.col("src_ip").isNotNull() & F.col("second").isNotNull()).writeStream.foreachBatch(store)
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def read_stream_incidents(spark: SparkSession, path: str, gap_seconds: int = 1800) -> DataFrame:
    """Incidents among the messages that :func:`incident_stream` has stored on time, open ones included.

    Copies of a message count once. A filter on ``attack_day`` of the stored messages limits the reading.
    """
    messages = spark.read.parquet(f"{path}/on_time").dropDuplicates(["kafka_partition", "kafka_offset"])
    counted = messages.groupBy("src_ip", "attack_time", "second", "dst_ip", F.lit("mal_operation").alias("attack_type")) \
        .agg(F.count(F.lit(1)).alias("n"))
    return incidents(counted, gap_seconds).select("src_ip", "first_seen", "last_seen", "alerts", "targets")


def url_alert_stream(messages: DataFrame, rules: DataFrame, alerts_path: str, checkpoint: str,
                     trigger: dict = ARCHIVE_TRIGGER, jdbc_url: str | None = None,
                     jdbc_table: str = "attack_list", jdbc_properties: dict | None = None,
                     batch_size: int = 1000, table: str | None = None) -> StreamingQuery:
    """Label weburl records by the URL rules (a static table) and store the alerts.

    The rules are joined to the stream as a broadcast static table when
    small. Alerts are inserted into ``jdbc_table`` in batches of
    ``batch_size`` rows when ``jdbc_url`` is given, else stored by batch id
    under ``alerts_path`` and open to SQL as ``table``. The stored form is replay-safe;
    JDBC inserts are at least once, since a batch replayed after a failure is inserted again.
    """
    records = parsed_objects(of_topic(messages, WEBURL_TOPIC), WEBURL_FIELDS)
    alerts = url_alerts_from_records(records, rules)

    def store(batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as rows:
            if rows.isEmpty():
                return
            if jdbc_url:
                append_jdbc(rows, jdbc_url, jdbc_table, jdbc_properties, batch_size=batch_size)
                return
            query = write_batch(rows, alerts_path, batch_id).query
            if table:
                add_batch(batch.sparkSession, table, alerts_path, query, batch_id)

    return (alerts.writeStream.foreachBatch(store)
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def blocklist_alert_stream(messages: DataFrame, blocklist: DataFrame, out_path: str,
                           checkpoint: str, trigger: dict = ARCHIVE_TRIGGER) -> StreamingQuery:
    """Append netstds messages whose ip is blocklisted, joined to a static blocklist."""
    records = parsed_objects(of_topic(messages, NETSTDS_TOPIC), NETSTDS_FIELDS) \
        .withColumn("_ip", F.col(PARSED)["ip"])
    hits = keep_blocklisted(records, blocklist, "_ip").select("kafka_partition", "kafka_offset",
                                                              "value")
    return (hits.writeStream.format("parquet").option("path", out_path)
            .option("checkpointLocation", checkpoint).outputMode("append")
            .trigger(**trigger).start())


def attack_counter_stream(events: DataFrame, hourly: CounterStore, daily: CounterStore,
                          checkpoint: str, trigger: dict = ARCHIVE_TRIGGER,
                          label: str = ATTACK_LABEL) -> StreamingQuery:
    """Add each batch's per-hour and per-day ``label`` counts to the counter stores.

    The stores keep every batch under its id, so the counters never count a replayed
    batch twice. Batches without such events write nothing.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as rows:
            for store in (hourly, daily):
                with cached(label_counts(rows, store.key, label, count_name=store.value)) as counts:
                    if not counts.isEmpty():
                        store.apply(counts, batch_id)

    return (events.writeStream.foreachBatch(apply)
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def word_count_stream(lines: DataFrame, out_path: str, checkpoint: str,
                      trigger: dict = WORD_COUNT_TRIGGER, line_col: str = "value",
                      preview_rows: int = 10) -> StreamingQuery:
    """Word counts of each batch on its own (not cumulative), stored by batch id.

    Each batch's first ``preview_rows`` counts are also printed, like a
    console preview; the stored counts are complete.
    """
    def count(batch: DataFrame, batch_id: int) -> None:
        with cached(word_counts(batch, line_col)) as counts:
            if counts.isEmpty():
                return
            write_batch(counts, out_path, batch_id)
            counts.show(preview_rows, truncate=False)

    return (lines.writeStream.foreachBatch(count)
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())
