"""Jobs over the hourly and daily attack metric tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsentry.operators import forecast as ops
from logsentry.session import new_run_dir
from logsentry.sinks.sql import append_catalog_table
from logsentry.sinks.tables import append_and_read, append_parquet
from logsentry.sources.tables import read_table

FORECAST_HOURLY = ["id", "business_sys", "time_hour", "attack_type", "real_count", "predict_count"]
FORECAST_DAILY = ["id", "business_sys", "time_day", "attack_type", "real_count", "predict_count"]


def _hourly_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.metric_points(read_table(spark, base_dir, "hourly_metrics"), "time_hour")


def _append(spark: SparkSession, rows: DataFrame, table: str | None, job: str) -> DataFrame:
    """Append forecasts to the catalog's ``table``, by default a new one; returns the rows added."""
    run = new_run_dir(spark, job)
    rows = append_and_read(spark, rows, f"{run}/added")
    append_catalog_table(rows, table or f"{job}_{uuid.uuid4().hex[:8]}", f"{run}/forecasts")
    return rows


def forecast_hourly(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Next-hour forecast of every attack metric, appended to the forecasts table ``table``."""
    rows = ops.forecast(_hourly_points(spark, base_dir), "time_hour").select(*FORECAST_HOURLY)
    return _append(spark, rows, table, "forecast_hourly")


def forecast_daily(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Next-day forecast of every attack metric, appended to the daily forecasts table ``table``."""
    points = ops.metric_points(read_table(spark, base_dir, "daily_metrics"), "time_day")
    return _append(spark, ops.forecast(points, "time_day").select(*FORECAST_DAILY), table, "forecast_daily")


def growth_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Relative change from the previous hour for every point of every metric."""
    month = F.substring(F.col("time_hour"), 1, 7)
    return ops.growth_rates(_hourly_points(spark, base_dir), "time_hour", month)


def series_latest_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last two points of every hourly metric."""
    return ops.latest_points(_hourly_points(spark, base_dir), "time_hour", 2) \
        .select("attack_type", F.col("pos").cast("int").alias("pos"), "time_hour", "value")


def read_metric_series(spark: SparkSession, base_dir: str,
                       metric: str = "forcebreak") -> DataFrame:
    """The time column and one named metric of the hourly table, as stored."""
    return read_table(spark, base_dir, "hourly_metrics") \
        .select("time_hour", F.col(metric).alias("value"))


def forecast_track_record(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """How far every past hourly forecast was off, per metric.

    The forecasts are appended to the Parquet table at ``table``, by default a new one.
    """
    history = ops.forecast_history(_hourly_points(spark, base_dir), "time_hour")
    append_parquet(history.select(*FORECAST_HOURLY), table or f"{new_run_dir(spark, 'forecast_track_record')}/forecasts")
    return ops.forecast_errors(history)


def seasonal_forecast(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Every metric's last week against its seasonal forecasts, and forecasts of the next 24 hours.

    The latter are appended to the catalog's ``table``, by default a new one.
    """
    run = new_run_dir(spark, "seasonal_forecast")
    rows = append_and_read(spark, ops.seasonal_forecasts(_hourly_points(spark, base_dir)), f"{run}/all")
    ahead = rows.where("real_count is null").select("attack_type", "time_hour", "forecast")
    append_catalog_table(ahead, table or f"seasonal_forecasts_{uuid.uuid4().hex[:8]}", f"{run}/forecasts")
    return rows
