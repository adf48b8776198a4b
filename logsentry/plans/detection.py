"""Brute-force detection jobs over the archived logon table ``login_events``."""

from __future__ import annotations

import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from logsentry.operators import bursts
from logsentry.operators.alerts import target_summary, top_sources_per_day
from logsentry.operators.messages import of_topic, parse_logins
from logsentry.operators.pseudonyms import hide_addresses
from logsentry.operators.relational import subtract_values
from logsentry.operators.sketches import distinct_per_hour, frequent_values, hourly_frequent_values, hourly_sketches, merge_to_days
from logsentry.schemas import ALERT_COLUMNS
from logsentry.session import new_run_dir
from logsentry.sinks.sql import append_catalog_table
from logsentry.sinks.tables import append_and_read
from logsentry.sources.tables import read_table


def _logins(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "login_events")


def login_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One forcebreak alert per group of 3+ logon records agreeing on the 15 burst keys."""
    return bursts.detect_login_bursts(_logins(spark, base_dir))


def login_bursts_codes_528_529(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bursts among successful and bad-password logons, with the group size."""
    return bursts.detect_login_bursts(_logins(spark, base_dir), result_codes=["528", "529"],
                                      with_count=True)


def login_bursts_codes_537_529(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bursts among failed logons, with the group size."""
    return bursts.detect_login_bursts(_logins(spark, base_dir), result_codes=["537", "529"],
                                      with_count=True)


def login_bursts_sliding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bursts of 3+ equal logon records within any 60-second span of collecttime."""
    return bursts.sliding_login_bursts(_logins(spark, base_dir))


def login_bursts_by_collector(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of 3+ records per collector, collect time and status code."""
    return bursts.bursts_by_collector(_logins(spark, base_dir))


def distinct_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct brute-force alert row once."""
    return login_bursts(spark, base_dir).distinct()


PREVIEW_ORDER = ["attack_time", "src_ip", "dst_ip", "src_city", "dst_city"]


def preview_first_alerts(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` alerts in a fixed order, with their 1-based rank.

    ``orderBy(...).limit(n)`` runs as a top-k in every task followed by one
    merge of at most ``n`` rows per task, never a full sort of the alerts.
    """
    order = PREVIEW_ORDER + [c for c in ALERT_COLUMNS if c not in PREVIEW_ORDER]
    order_cols = [F.col(c).asc_nulls_first() for c in order]
    top = login_bursts(spark, base_dir).orderBy(*order_cols).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order_cols)))


def top_attack_sources_daily(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` source IPs with the most brute-force alerts on each day."""
    return top_sources_per_day(login_bursts(spark, base_dir), k)


def brute_force_targets_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per target IP: alerts, distinct sources, first and last alert time."""
    return target_summary(login_bursts(spark, base_dir))


def failed_logins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logon records that failed with a bad password or another failure."""
    return bursts.failed_logins(_logins(spark, base_dir))


def failed_login_ratio_by_target(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per target host: attempts, failures and their share."""
    return bursts.failure_ratio_by_target(_logins(spark, base_dir))


def login_result_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logon records per result code."""
    return bursts.result_frequency(_logins(spark, base_dir))


def approx_distinct_sources_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct logon source IPs per UTC hour of arrival."""
    logins = _logins(spark, base_dir).select("srcip", "recv_time")
    return distinct_per_hour(logins, "srcip", "recv_time")


def source_sketches_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct logon source IPs per UTC day, merged from hourly sketches.

    The hourly HLL sketches are the stored form of the hourly report; merging
    them gives each day's estimate without reading the logon rows again.
    """
    logins = _logins(spark, base_dir).select("srcip", "recv_time")
    stored = append_and_read(spark, hourly_sketches(logins, "srcip", "recv_time"), f"{new_run_dir(spark, 'source_sketches')}/hours")
    return merge_to_days(stored).withColumnRenamed("estimate", "sources")


def frequent_sources_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sources behind a thousandth or more of each UTC day's logons, from stored hourly summaries."""
    summaries = hourly_frequent_values(_logins(spark, base_dir), "srcip", "recv_time")
    stored = append_and_read(spark, summaries, f"{new_run_dir(spark, 'frequent_sources')}/hours")
    return frequent_values(stored, F.substring("time_hour", 1, 10)).toDF("day", "srcip", "logons", "max_error", "day_logons")


def break_in_suspects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Successful logons from sources that had failed three times or more in the day before."""
    return bursts.break_in_suspects(_logins(spark, base_dir))


def abnormal_logon_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each target's hourly logons depart from its own seven days before."""
    return bursts.abnormal_hours(_logins(spark, base_dir))


def break_in_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    """Suspected break-ins and the later successful logons that start from their targets."""
    return bursts.break_in_spread(_logins(spark, base_dir))


def logons_for_sharing(spark: SparkSession, base_dir: str, key: str | None = None) -> DataFrame:
    """Logon records for outside partners, with pseudonyms for addresses.

    ``key`` is the secret that makes the pseudonyms; the same key gives the same ones. By default
    it is a new random one, and nobody can link the records to those of another run.
    """
    rows = _logins(spark, base_dir).select("collecttime", "loginresult", "statuscode", "srcip", "destip", "srccountrycode")
    return hide_addresses(rows, ["srcip", "destip"], key or secrets.token_hex(32))


def alert_corrections(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Bursts that the one-minute batches missed or raised for nothing, by a recount of the whole topic.

    One alert per missed group is added to the catalog's ``table``, by default a new one, unless it is there.
    """
    messages = of_topic(read_table(spark, base_dir, "topic_messages"), "windowslogin")
    parsed = parse_logins(messages, keep=["kafka_partition", "kafka_offset", "msg_time"], flag_col="_ok").where("_ok")
    run = new_run_dir(spark, "alert_corrections")
    found = append_and_read(spark, bursts.burst_corrections(parsed), f"{run}/corrections")
    alerts = found.where("correction = 'missed'").select(*bursts.burst_alert_columns())
    name = table or f"attack_list_{uuid.uuid4().hex[:8]}"
    if spark.catalog.tableExists(name):
        alerts = append_and_read(spark, subtract_values(alerts, spark.table(name).select(*alerts.columns)), f"{run}/added")
    append_catalog_table(alerts, name, f"{run}/attack_list")
    return found
