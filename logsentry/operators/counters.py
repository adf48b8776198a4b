"""Attack counters per hour and per day from labelled events.

Labelled events carry their hour as text parts (``year, month, day, hour``).
A part is valid when it is decimal digits (leading zeros allowed) and the
parts form a real date and an hour 0 to 23; rows with an invalid or null part
are left out of the counts.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsentry.functions.periods import day_label_from_parts, hour_label_from_parts
from logsentry.schemas import INTRUSION_LABELS

ATTACK_LABEL = "mal_operation"


def hour_label() -> Column:
    """The event's 'yyyy-MM-dd HH:00:00' label from its text parts, or null."""
    return hour_label_from_parts(F.col("year"), F.col("month"), F.col("day"), F.col("hour"))


def day_label() -> Column:
    """The event's 'yyyy-MM-dd' label from its text parts, or null."""
    return day_label_from_parts(F.col("year"), F.col("month"), F.col("day"))


def period_labels(events: DataFrame) -> DataFrame:
    """Every event with its hour label and day label (null when the parts are invalid)."""
    return events.select("event_id", hour_label().alias("time_hour"),
                         day_label().alias("time_day"))


def label_counts(events: DataFrame, period: str, label: str = ATTACK_LABEL,
                 label_col: str = "intrusion", count_name: str = "count") -> DataFrame:
    """Events whose ``label_col`` is exactly ``label``, counted per hour or day.

    ``period`` is ``"time_hour"`` or ``"time_day"``; periods without events
    are absent. Map-side partial counts keep a busy hour from reaching one task
    with all its rows.
    """
    label_expr = hour_label() if period == "time_hour" else day_label()
    return (events.where(F.col(label_col) == F.lit(label))
            .select(label_expr.alias(period))
            .where(F.col(period).isNotNull())
            .groupBy(period).agg(F.count(F.lit(1)).alias(count_name)))


def hour_grid(spark: SparkSession, start: str, end: str,
              labels: Iterable[str] = INTRUSION_LABELS) -> DataFrame:
    """Every hour from ``start`` to ``end`` (inclusive, 'yyyy-MM-dd HH:00:00') times every label.

    The grid is built from the two bounds and the label list, so its size is
    fixed by the parameters (hours x labels), not by the data.
    """
    hours = F.sequence(F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz"),
                       F.expr("INTERVAL 1 HOUR"))
    grid = spark.range(1).select(F.explode(hours).alias("_h"))
    label_arr = F.array(*[F.lit(x) for x in labels])
    parts = [F.year("_h"), F.month("_h"), F.dayofmonth("_h"), F.hour("_h")]
    return grid.select(F.format_string("%04d-%02d-%02d %02d:00:00", *parts).alias("time_hour"),
                       F.explode(label_arr).alias("intrusion"))


def dense_label_counts(events: DataFrame, grid: DataFrame) -> DataFrame:
    """Events per grid cell (hour, label), with 0 where nothing happened."""
    counts = (events.select(hour_label().alias("time_hour"), "intrusion")
              .where(F.col("time_hour").isNotNull())
              .groupBy("time_hour", "intrusion").agg(F.count(F.lit(1)).alias("events")))
    return (grid.join(counts, ["time_hour", "intrusion"], "left")
            .select("time_hour", "intrusion",
                    F.coalesce(F.col("events"), F.lit(0)).alias("events")))


def stored_counters(table: DataFrame, key: str, metric: str = ATTACK_LABEL) -> DataFrame:
    """A stored counter table as ``(key, metric)``: nulls read 0, repeated keys add up."""
    return (table.groupBy(key)
            .agg(F.sum(F.coalesce(F.col(metric).cast("bigint"), F.lit(0))).alias(metric)))
