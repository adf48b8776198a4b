"""Jobs that count labelled attack events per hour and day and keep the counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsentry.operators import counters as ops
from logsentry.operators.forecast import forecast, metric_points
from logsentry.session import new_run_dir
from logsentry.sinks.counters import INITIAL_BATCH, CounterStore
from logsentry.sinks.tables import append_and_read
from logsentry.sources.tables import read_table

PERIOD_START = "2024-03-01 00:00:00"
PERIOD_END = "2024-03-30 23:00:00"


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "event_labels")


def period_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hour and day labels of every labelled event."""
    return ops.period_labels(_events(spark, base_dir))


def attack_counts_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """mal_operation events per valid hour."""
    return ops.label_counts(_events(spark, base_dir), "time_hour").select("count", "time_hour")


def attack_counts_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """mal_operation events per valid day."""
    return ops.label_counts(_events(spark, base_dir), "time_day").select("count", "time_day")


def dense_hourly_label_counts(spark: SparkSession, base_dir: str,
                              start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """Events per hour of the period and intrusion label, zeros included."""
    return ops.dense_label_counts(_events(spark, base_dir), ops.hour_grid(spark, start, end))


def update_counters(spark: SparkSession, base_dir: str, store_dir: str,
                    batch_id: int = 0) -> tuple[CounterStore, CounterStore]:
    """Merge the mal_operation counts of ``event_labels`` into the hourly and daily stores.

    The stores start from the stored counter tables (``hourly_metrics`` and
    ``daily_metrics``) and take the events as batch ``batch_id``.
    """
    events = _events(spark, base_dir)
    hourly = CounterStore(spark, f"{store_dir}/hourly", "time_hour", ops.ATTACK_LABEL)
    daily = CounterStore(spark, f"{store_dir}/daily", "time_day", ops.ATTACK_LABEL)
    hourly.load_initial(ops.stored_counters(read_table(spark, base_dir, "hourly_metrics"),
                                            "time_hour"))
    daily.load_initial(ops.stored_counters(read_table(spark, base_dir, "daily_metrics"),
                                           "time_day"))
    hourly.apply(ops.label_counts(events, "time_hour", count_name=ops.ATTACK_LABEL), batch_id)
    daily.apply(ops.label_counts(events, "time_day", count_name=ops.ATTACK_LABEL), batch_id)
    return hourly, daily


def attack_counter_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored hourly mal_operation counters plus the new events, replay-safe."""
    hourly, _ = update_counters(spark, base_dir, new_run_dir(spark, "attack_counters"))
    return hourly.read()


def counters_to_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Update the hourly counters, then forecast the next hour of mal_operation."""
    run_dir = new_run_dir(spark, "counters_to_forecast")
    hourly, _ = update_counters(spark, base_dir, f"{run_dir}/counters")
    points = metric_points(hourly.read(), "time_hour", [ops.ATTACK_LABEL])
    return append_and_read(spark, forecast(points, "time_hour"), f"{run_dir}/forecasts") \
        .select("id", "business_sys", "time_hour", "attack_type", "real_count", "predict_count")


def counter_store_compaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fold the per-batch deltas into the hourly counters; returns counters and applied batches.

    The counter store then reads from the snapshot, and a folded batch that is applied again
    adds nothing.
    """
    store = CounterStore(spark, f"{new_run_dir(spark, 'counter_store')}/hourly", "time_hour", ops.ATTACK_LABEL)
    store.load_initial(ops.stored_counters(read_table(spark, base_dir, "hourly_metrics"), "time_hour"))
    deltas = read_table(spark, base_dir, "counter_deltas").withColumnRenamed("query_id", "query")
    store.compact(deltas)
    batches = store.applied_batches().where(F.col("batch_id") != INITIAL_BATCH)
    rows = store.read().select(F.lit("counter").alias("kind"), "time_hour", ops.ATTACK_LABEL).unionByName(
        batches.select(F.lit("batch").alias("kind"), F.col("query").alias("query_id"), F.col("batch_id").cast("bigint")),
        allowMissingColumns=True)
    return rows.select("kind", "time_hour", ops.ATTACK_LABEL, "query_id", "batch_id")
