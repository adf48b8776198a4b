"""Spreading break-ins, shared logons, corrected alerts and address profiles on made-up rows."""

import datetime as dt
import ipaddress
import json
import random

from pyspark.sql import functions as F

from logsentry.operators.bursts import break_in_spread, break_in_suspects
from logsentry.operators.pseudonyms import hide_addresses
from logsentry.plans.detection import alert_corrections

DAY = dt.timedelta(days=1)
MESSAGES = "topic string, kafka_partition int, kafka_offset bigint, msg_key string, value string, msg_time timestamp"


def test_break_ins_are_followed_from_host_to_host(spark):
    rng = random.Random(5)
    start = dt.datetime(2024, 3, 1)
    rows = [("evil", "h0", start + dt.timedelta(seconds=i), "529") for i in range(3)] + [("evil", "h0", start + dt.timedelta(seconds=9), "528")]
    rows += [(f"h{rng.randrange(7)}", f"h{rng.randrange(7)}", start + dt.timedelta(minutes=rng.randrange(6 * 1440)), "528") for _ in range(200)]
    rows += [("h0", "edge", start + DAY + dt.timedelta(seconds=9), "528"), ("h0", "over", start + DAY + dt.timedelta(seconds=10), "528"),
             ("h0", "same", start + dt.timedelta(seconds=9), "528"), ("h0", None, start + dt.timedelta(hours=1), "528"), rows[3]]
    frame = spark.createDataFrame([(s, d, t.isoformat(" "), r) for s, d, t, r in rows], "srcip string, destip string, collecttime string, loginresult string")
    successes = {(s, d, t) for s, d, t, r in rows if r == "528"}
    hops = {(r[0], r[1], dt.datetime.fromisoformat(r[2])): 0 for r in break_in_suspects(frame).collect()}
    for level in range(1, 100):
        hops |= {s: level for s in successes - set(hops)
                 if any(t[1] == s[0] and dt.timedelta(0) < s[2] - t[2] <= DAY for t, h in hops.items() if h == level - 1)}
    got = [tuple(r) for r in break_in_spread(frame).collect()]
    assert sorted(got, key=str) == sorted(((s, d, t.isoformat(" "), h) for (s, d, t), h in hops.items()), key=str)
    assert max(hops.values()) > 2 and ("h0", "edge", "2024-03-02 00:00:09", 1) in got


def test_pseudonyms_keep_networks_and_nothing_else(spark):
    rng = random.Random(6)
    addresses = [str(ipaddress.ip_address(rng.getrandbits(32))) for _ in range(30)]
    addresses += [str(ipaddress.ip_address(int(ipaddress.ip_address(addresses[0])) ^ (1 << i))) for i in range(32)]
    frame = spark.createDataFrame([(a, b) for a, b in zip(addresses, addresses[1:] + ["10.0.0.01"])] + [(None, "host")], "srcip string, destip string")
    runs = [hide_addresses(frame.withColumn("real", F.col("srcip")).withColumn("other", F.col("destip")), ["srcip", "destip"], key).collect()
            for key in ("one", "one", "two")]
    maps = [{r[a]: r[b] for r in rows for a, b in (("real", "srcip"), ("other", "destip"))} for rows in runs]
    assert maps[0] == maps[1] and maps[0] != maps[2]
    assert maps[0].pop("10.0.0.01") is None and maps[0].pop("host") is None and maps[0].pop(None) is None

    def shared(a, b):
        return 32 - (int(ipaddress.ip_address(a)) ^ int(ipaddress.ip_address(b))).bit_length()

    known = list(maps[0].items())
    assert len(known) == 62 and all(shared(a, b) == shared(x, y) for a, x in known for b, y in known)


def test_recount_corrects_missed_and_false_alerts_once(spark, tmp_path):
    at = dt.datetime(2024, 3, 1, 0, 0, 30)

    def message(source, offset, seconds):
        value = json.dumps({"srcip": source, "destip": "t", "collecttime": "2024-03-01 00:00:00", "loginresult": 529})
        return ("windowslogin", 0, offset, None, value, at + dt.timedelta(seconds=seconds))

    rows = [message("split", i, 20 * i) for i in range(3)] + [message("copied", 10 + i // 2, 0) for i in range(4)]
    rows += [message("right", 20 + i, 0) for i in range(3)] + [message("few", 30, 0), ("windowslogin", 0, 40, None, "[]", at)]
    spark.createDataFrame(rows, MESSAGES).write.parquet(f"{tmp_path}/topic_messages.parquet")
    for _ in range(2):
        got = alert_corrections(spark, str(tmp_path), "corrected_attack_list").select("srcip", "messages", "correction").collect()
        assert {tuple(r) for r in got} == {("split", 3, "missed"), ("copied", 2, "false")}
        assert [r["src_ip"] for r in spark.table("corrected_attack_list").collect()] == ["split"]
