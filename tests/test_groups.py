"""Campaigns, beacons and frequent sources against plain loops over made-up rows."""

import datetime as dt
import random
import statistics
from collections import Counter

from pyspark.sql import functions as F

from logsentry.operators.alerts import campaigns, timed_alert_counts
from logsentry.operators.beacons import beacons
from logsentry.operators.components import components
from logsentry.operators.gaps import with_previous

START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def _text(second):
    return (START + dt.timedelta(seconds=second)).strftime("%Y-%m-%d %H:%M:%S")


def _groups(links):
    """Least member of each node's group, by repeated relabelling."""
    least = {n: n for link in links for n in link if None not in link and link[0] != link[1]}
    for _ in least:
        for a, b in links:
            if a in least and b in least:
                least[a] = least[b] = min(least[a], least[b])
    return least


def test_components_of_chains_stars_and_pairs(spark):
    chain = list(range(40))
    random.Random(1).shuffle(chain)
    links = list(zip(chain, chain[1:])) + [(100, 100 + i) for i in range(1, 9)] + [(201, 200), (200, 201), (300, 300), (None, 5)]
    frame = spark.createDataFrame(links, "a int, b int")
    assert {r["node"]: r["component"] for r in components(frame).collect()} == _groups(links)
    assert components(frame.limit(0)).count() == 0


def test_campaigns_link_alerts_up_to_exactly_the_gap(spark):
    rng = random.Random(2)
    rows = [(f"s{rng.randrange(30)}", f"t{rng.randrange(9)}", rng.randrange(90_000 * 3)) for _ in range(250)]
    rows += [("edge1", "edge", 86_000), ("edge2", "edge", 86_600), ("edge3", "edge", 87_201), ("far1", "far", 0), ("far2", "far", 601), rows[0]]
    links = [(a[0], b[0]) for a in rows for b in rows if a[0] != b[0] and a[1] == b[1] and abs(a[2] - b[2]) <= 600]
    expected = {(group, source, sum(r[0] == source for r in rows), len({r[1] for r in rows if r[0] == source}))
                for source, group in _groups(links).items()}
    alerts = [(s, d, _text(t), "sql") for s, d, t in rows] + [("far1", None, _text(600), "sql"), ("far1", "far", "soon", "sql")]
    frame = spark.createDataFrame(alerts, "src_ip string, dst_ip string, attack_time string, attack_type string")
    assert {tuple(r) for r in campaigns(timed_alert_counts(frame)).collect()} == expected
    assert ("edge1", "edge2", 1, 1) in expected


def test_regular_contacts_are_beacons(spark):
    rng = random.Random(3)
    seconds = {("a", "steady"): [i * 3600 + rng.randrange(20) for i in range(40)], ("a", "random"): rng.sample(range(200_000), 40),
               ("a", "short"): [i * 60 for i in range(10)], ("b", "just"): [i * 60 for i in range(11)],
               ("b", "mostly"): [i * 600 + (300 if i % 9 == 8 else 0) for i in range(60)]}
    expected = set()
    for pair, times in seconds.items():
        times = sorted(times)
        gaps = [b - a for a, b in zip(times, times[1:])]
        period = statistics.median(gaps)
        if len(gaps) >= 10 and 100 * sum(abs(g - period) <= 30 for g in gaps) >= 80 * len(gaps):
            expected.add((*pair, len(times), float(period), times[0], times[-1]))
    rows = [(*pair, t) for pair, times in seconds.items() for t in times]
    frame = spark.createDataFrame(rows + rows[:50] + [("a", None, 5), ("a", "steady", None)], "src_ip string, dst_ip string, second bigint")
    got = beacons(frame).select("src_ip", "dst_ip", "contacts", "period", F.unix_seconds("first_seen"), F.unix_seconds("last_seen"))
    assert {tuple(r) for r in got.collect()} == expected and len(expected) >= 2
    # One pass over the contacts tells all, so nothing needs to be joined.
    assert "Join" not in got._jdf.queryExecution().executedPlan().toString()


def test_previous_second_is_found_days_before_and_among_repeats(spark):
    day = 86_400
    rows = [("a", 5, "x"), ("a", 5, "x"), ("a", 9, None), ("a", 3 * day, "y"), ("a", 3 * day + 1, "z"), ("a", -1, "w"),
            ("b", 7, "x"), (None, 7, "x"), (None, 8, "x"), ("b", None, "x")]
    found = with_previous(spark.createDataFrame(rows, "key string, second bigint, note string"), ["key"])
    assert found.columns == ["key", "day", "second", "note", "previous"]
    assert Counter(tuple(r) for r in found.collect()) == Counter([
        ("a", -1, -1, "w", None), ("a", 0, 5, "x", -1), ("a", 0, 5, "x", 5), ("a", 0, 9, None, 5),
        ("a", 3, 3 * day, "y", 9), ("a", 3, 3 * day + 1, "z", 3 * day), ("b", 0, 7, "x", None)])
