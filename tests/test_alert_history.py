"""Incidents, break-in suspects, abnormal hours and counter folding on rows worked out by hand."""

import datetime as dt
import random

from pyspark.sql import functions as F

from logsentry.operators.alerts import connections_during_incidents, incidents, timed_alert_counts
from logsentry.operators.bursts import abnormal_hours, break_in_suspects
from logsentry.sinks.counters import CounterStore


# All logons, alerts and counters below are made up for the tests.

def test_incident_goes_on_over_midnight_until_the_gap_is_exceeded(spark):
    rows = [("a", "2024-03-01 23:40:00", "x", "sql"), ("a", "2024-03-02 00:10:00", "y", "xss"),
            ("a", "2024-03-02 00:10:00", "y", "xss"), ("a", "2024-03-02 00:40:00", None, "sql"),
            ("a", "2024-03-02 01:10:01", "x", "sql"), ("a", "2024-03-04 01:00:00", "x", "sql"),
            ("b", "2024-03-02 00:00:00", "x", "sql"), (None, "2024-03-02 00:00:00", "x", "sql"),
            ("b", "2024-02-30 00:00:00", "x", "sql"), ("b", None, "x", "sql")]
    alerts = spark.createDataFrame(rows, "src_ip string, attack_time string, dst_ip string, attack_type string")
    got = {tuple(r) for r in incidents(timed_alert_counts(alerts)).select(
        "src_ip", "first_seen", "last_seen", "alerts", "targets", F.array_join("attack_types", ",")).collect()}
    assert got == {("a", "2024-03-01 23:40:00", "2024-03-02 00:40:00", 4, 2, "sql,xss"),
                   ("a", "2024-03-02 01:10:01", "2024-03-02 01:10:01", 1, 1, "sql"),
                   ("a", "2024-03-04 01:00:00", "2024-03-04 01:00:00", 1, 1, "sql"),
                   ("b", "2024-03-02 00:00:00", "2024-03-02 00:00:00", 1, 1, "sql")}


def test_failures_count_up_to_exactly_a_day_before_the_success(spark):
    rows = [("a", "t", "2024-03-01 10:00:00", "529"), ("a", "u", "2024-03-01 10:00:00", "537"),
            ("a", "t", "2024-03-02 09:59:59", "529"), ("a", "t", "2024-03-02 10:00:00", "529"),
            ("a", "t", "2024-03-02 10:00:00", "528"), ("a", "t", "2024-03-02 10:00:00", "528"),
            ("a", "t", "2024-03-02 10:00:01", "528"), ("b", "t", "2024-03-02 10:00:00", "528")]
    logins = spark.createDataFrame(rows, "srcip string, destip string, collecttime string, loginresult string")
    # At 10:00:01 the first two failures are too old, which leaves two.
    assert [tuple(r) for r in break_in_suspects(logins).collect()] == [
        ("a", "t", "2024-03-02 10:00:00", 3, "2024-03-02 09:59:59")]


def test_recent_failures_equal_a_plain_count(spark):
    rng, start = random.Random(5), dt.datetime(2024, 3, 1)
    rows = [(rng.choice(["a", "b", None]), rng.choice(["t", "u", None]), str(start + dt.timedelta(seconds=rng.randrange(400))),
             rng.choice(["528", "529", "537", "530", None])) for _ in range(900)]
    rows += rows[:40] + [("a", "t", "soon", "529"), ("a", "t", None, "528")]
    frame = spark.createDataFrame(rows, "srcip string, destip string, collecttime string, loginresult string")
    timed = [(s, d, t, r, dt.datetime.fromisoformat(t)) for s, d, t, r in rows if s and t and t != "soon"]
    for window, threshold in ((60, 12), (7, 0)):
        expected = set()
        for s, d, t, result, at in timed:
            recent = [f[2] for f in timed if f[0] == s and f[3] in ("529", "537") and 0 < (at - f[4]).total_seconds() <= window]
            if result == "528" and recent and len(recent) >= threshold:
                expected.add((s, d, t, len(recent), max(recent)))
        got = break_in_suspects(frame, threshold, window)
        found = [tuple(r) for r in got.collect()]
        assert len(found) == len(expected) > 50 and set(found) == expected
        # A frame that moves at both ends is summed anew for every row.
        assert f"RangeFrame, -{window}" not in got._jdf.queryExecution().optimizedPlan().toString()


def test_hours_are_scored_once_the_baseline_is_covered(spark):
    times = ["2024-03-01 00:10:00"] * 2 + ["2024-03-01 02:00:00"] + ["2024-03-01 03:59:59"] * 5
    logins = spark.createDataFrame([("t", x) for x in times] + [("u", times[-1]), ("t", "soon")], "destip string, collecttime string")
    got = {(r["destip"], r["time_hour"][11:13]): (r["logons"], r["mean"], r["deviation"], r["score"])
           for r in abnormal_hours(logins, 2).collect()}
    assert got == {("t", "00"): (2, None, None, None), ("t", "02"): (1, 1.0, 1.0, 0.0),
                   ("t", "03"): (5, 0.5, 0.5, 9.0), ("u", "03"): (1, 0.0, 0.0, None)}


def test_folding_in_rounds_or_again_gives_the_same_counters(spark, tmp_path):
    store = CounterStore(spark, f"{tmp_path}/store", "hour", "n")
    store.load_initial(spark.createDataFrame([("h1", 5)], "hour string, n bigint"))
    deltas = spark.createDataFrame([("q", 0, "h1", 1), ("q", 0, "h1", 1), ("q", 1, "h2", 2), ("r", 0, "h1", 4)],
                                   "query string, batch_id bigint, hour string, n bigint")
    store.compact(deltas.where("query = 'q'"))
    store.compact(deltas)
    store.compact()
    assert {tuple(r) for r in store.read().collect()} == {("h1", 10), ("h2", 2)}
    assert {tuple(r) for r in store.applied_batches().collect()} == {("batch", -1), ("q", 0), ("q", 1), ("r", 0)}
    # A folded batch adds nothing when it is applied again; a later one counts on top of the snapshot.
    more = spark.createDataFrame([("h1", 1)], "hour string, n bigint")
    store.apply(more, 1, "q")
    store.apply(more, 2, "q")
    assert {tuple(r) for r in store.read().collect()} == {("h1", 11), ("h2", 2)}


def test_connections_count_from_the_first_alert_to_an_hour_after_the_last(spark):
    rows = [("a", "2024-03-01 23:50:00", "h", "sql"), ("a", "2024-03-02 00:10:00", "k", "xss"), ("a", "2024-03-02 00:10:00", "k", "xss"),
            ("a", "2024-03-05 00:00:00", "h", "sql"), ("b", "2024-03-02 00:30:00", "h", "sql"), ("b", "2024-03-02 00:30:00", None, "sql")]
    counted = timed_alert_counts(spark.createDataFrame(rows, "src_ip string, attack_time string, dst_ip string, attack_type string"))
    times = [("h", "2024-03-01 23:49:59"), ("h", "2024-03-01 23:50:00"), ("h", "2024-03-02 01:10:00"), ("h", "2024-03-02 01:10:01"),
             ("k", "2024-03-01 23:55:00"), ("m", "2024-03-02 00:00:00"), ("h", "2024-03-05 00:59:59"), ("h", "2024-03-05"), ("h", None)]
    connections = spark.createDataFrame([(i, t, host, "x") for i, (host, t) in enumerate(times)],
                                        "id bigint, analyze_time string, src_ip string, dst_ip string")
    got = sorted((r["id"], r["attacker"], r["first_seen"][8:], r["last_seen"][8:])
                 for r in connections_during_incidents(connections, counted).collect())
    first, second, third = (("a", "01 23:50:00", "02 00:10:00"), ("b", "02 00:30:00", "02 00:30:00"), ("a", "05 00:00:00", "05 00:00:00"))
    assert got == [(1, *first), (2, *first), (2, *second), (3, *second), (4, *first), (6, *third)]
