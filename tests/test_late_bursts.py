"""Bursts of logon messages that come late or spread over several batches."""

import datetime as dt
import json

from logsentry.streaming import jobs

RECORD = {"collecttime": "2024-03-01 10:00:00", "loginresult": "529", "srcip": "198.18.0.1", "destip": "10.0.0.1"}


def test_late_and_split_bursts_raise_alerts_also_after_a_new_checkpoint(spark, tmp_path):
    schema = "topic string, kafka_partition int, kafka_offset long, msg_key string, value string, msg_time timestamp"
    now, late = dt.datetime(2024, 3, 1, 12), dt.datetime(2024, 3, 1, 10)

    def arrive(name: str, times: list) -> None:
        rows = [("windowslogin", 0, i, None, json.dumps(RECORD), t) for i, t in enumerate(times)]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}")

    def run(name: str, checkpoint: str) -> None:
        stream = spark.readStream.schema(schema).parquet(f"{tmp_path}/{name}")
        for query in jobs.login_bursts_stream(stream, f"{tmp_path}/counts", f"{tmp_path}/bad", f"{tmp_path}/{checkpoint}",
                                              {"availableNow": True}):
            query.awaitTermination()

    arrive("in", [now, now])
    run("in", "one")
    arrive("in", [late, late, late])  # two hours behind
    run("in", "one")
    arrive("more", [now])             # completes the first burst, from a new checkpoint
    run("more", "two")
    alerts = jobs.read_login_burst_alerts(spark, f"{tmp_path}/counts").collect()
    assert sorted(a["batch_start"] for a in alerts) == [late, now]
