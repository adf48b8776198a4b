"""Compacting a batch archive keeps every row, in one file a partition, whatever happens midway."""

import pytest
from pyspark.sql import functions as F

from logsentry.plans import archives
from logsentry.sinks.archive import HOUR_PARTITIONS, compact_partitions, partition_files
from logsentry.streaming.batches import BATCH, read_batches, replace_batches, replaced_batches, stored_parts, write_batch

SCHEMA = "topic string, value string, year int, month int, day int, hour int"
# Made-up messages, one of them broken on purpose.
BATCHES = [[("a", "é", 2024, 3, 1, 0), ("a", "é", 2024, 3, 1, 0), ("b", None, 2024, 3, 1, 0)],
           [("a", "{not json", 2024, 3, 1, 0), ("a", "x", 2024, 3, 1, 1)]]
LATER = [("a", "y", 2024, 3, 1, 1)]


def _store(spark, path, number, rows):
    write_batch(spark.createDataFrame(rows, SCHEMA), path, number, ["topic", *HOUR_PARTITIONS])


def _rows(frame):
    return sorted((tuple(r) for r in frame.select(*(c.split()[0] for c in SCHEMA.split(", "))).collect()), key=str)


def test_small_files_are_merged_and_replays_count_once(spark, tmp_path):
    path = f"{tmp_path}/messages"
    for number, rows in [(0, BATCHES[0]), (1, BATCHES[1]), (1, BATCHES[1])]:  # the last one is a replay
        _store(spark, path, number, rows)
    # Any Parquet reader sees each row once.
    assert _rows(spark.read.parquet(path)) == _rows(read_batches(spark, path)) == sorted(BATCHES[0] + BATCHES[1], key=str)
    held = {("a", 2024, 3, 1, 0, 3, 13, 1), ("a", 2024, 3, 1, 1, 1, 1, 1), ("b", 2024, 3, 1, 0, 1, 0, 1)}
    for _ in range(2):
        assert {tuple(r) for r in archives.compact_topic_archive(spark, path).collect()} == held
    _store(spark, path, 1, BATCHES[1])
    _store(spark, path, 2, LATER)
    assert _rows(read_batches(spark, path)) == sorted(BATCHES[0] + BATCHES[1] + LATER, key=str)
    assert {tuple(r) for r in archives.compact_topic_archive(spark, path).collect()} == held - {
        ("a", 2024, 3, 1, 1, 1, 1, 1)} | {("a", 2024, 3, 1, 1, 2, 2, 1)}


def test_a_failure_midway_changes_nothing(spark, tmp_path, monkeypatch):
    path = f"{tmp_path}/messages"
    _store(spark, path, 0, BATCHES[0])
    compact = archives.compact_partitions

    def fail_late(*given):
        compact(*given)
        raise RuntimeError("lost")

    monkeypatch.setattr(archives, "compact_partitions", fail_late)
    with pytest.raises(RuntimeError, match="lost"):
        archives.compact_topic_archive(spark, path)
    assert _rows(read_batches(spark, path)) == sorted(BATCHES[0], key=str)


def test_one_list_of_files_serves_sizes_counts_and_batches(spark, tmp_path):
    path, keys = f"{tmp_path}/messages", ["topic", *HOUR_PARTITIONS]
    for number, rows in enumerate(BATCHES):
        _store(spark, path, number, rows)
    files = partition_files(stored_parts(spark, path), [*keys, *BATCH]).where("batch_id = 1")
    assert sorted(tuple(r) for r in files.select("topic", "hour", "query", "rows").collect()) == [
        ("a", 0, "batch", 1), ("a", 1, "batch", 1)]

    # What the writer lists is taken over, without another look at the rows.
    def write(parts, folder):
        parts[0].select(*keys, "value").write.parquet(folder)
        return files

    replace_batches(spark, path, write)
    assert [tuple(r) for r in replaced_batches(spark, path).collect()] == [("batch", 1)]


def test_a_large_partition_gets_several_files_and_a_small_one_gets_one(spark, tmp_path):
    path, keys = f"{tmp_path}/messages", ["topic", *HOUR_PARTITIONS]
    rows = [("a", str(n), 2024, 3, 1, 0) for n in range(2000)] + [("b", None, 2024, 3, 1, 0)] * 2
    _store(spark, path, 0, rows)
    parts = [p.drop(*BATCH) for p in stored_parts(spark, path)]
    files = partition_files(parts, keys)
    size = {r["topic"]: r["size"] for r in files.groupBy("topic").agg(F.sum("file_size").alias("size")).collect()}
    compact_partitions(parts, files, f"{tmp_path}/new", keys, size["b"])
    new = spark.read.parquet(f"{tmp_path}/new")
    assert _rows(new) == sorted(rows, key=str)
    made = {r["topic"]: r["n"] for r in new.groupBy("topic").agg(F.count_distinct("_metadata.file_path").alias("n")).collect()}
    assert made["b"] == 1 < made["a"] <= -(-size["a"] // size["b"])


def test_a_row_without_an_hour_stops_the_compaction(spark, tmp_path):
    path, rows = f"{tmp_path}/messages", BATCHES[0] + [("a", "x", 2024, 3, 1, None)]
    _store(spark, path, 0, rows)
    with pytest.raises(RuntimeError, match="row counts changed"):
        archives.compact_topic_archive(spark, path)
    assert _rows(read_batches(spark, path)) == sorted(rows, key=str)
