"""Distinct-source estimates against exact counts."""

import random

from pyspark.sql import functions as F
from logsentry.plans.detection import approx_distinct_sources_hourly
from tests.oracle import duckdb_for


def _check(estimates: dict, exact: dict):
    assert estimates.keys() == exact.keys()
    for key, true in exact.items():
        est = estimates[key]
        if true < 100:
            assert est == true, (key, est, true)
        else:
            assert abs(est - true) <= 0.05 * true, (key, est, true)


def test_hourly_sources_on_tables(spark, data_root):
    for scale in ["sf0.01", "sf0.1", "odd"]:
        base = f"{data_root}/{scale}"
        got = {r["time_hour"]: r["sources"] for r in approx_distinct_sources_hourly(spark, base).collect()}
        exact = dict(duckdb_for(base).execute(
            "SELECT strftime(recv_time AT TIME ZONE 'UTC', '%Y-%m-%d %H:00:00'), count(DISTINCT srcip) "
            "FROM login_events GROUP BY 1").fetchall())
        _check(got, exact)


def test_daily_sources_from_hourly_sketches(spark, data_root):
    from logsentry.plans.detection import source_sketches_daily
    for scale in ["sf0.01", "odd"]:
        base = f"{data_root}/{scale}"
        got = {r["time_day"]: r["sources"] for r in source_sketches_daily(spark, base).collect()}
        exact = dict(duckdb_for(base).execute(
            "SELECT strftime(recv_time AT TIME ZONE 'UTC', '%Y-%m-%d'), count(DISTINCT srcip) "
            "FROM login_events GROUP BY 1").fetchall())
        _check(got, exact)
