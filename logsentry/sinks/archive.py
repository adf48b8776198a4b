"""Hour-partitioned Parquet archives.

Rows are filed under ``year=/month=/day=/hour=`` folders taken from a
timestamp column of each row (UTC), so a reader that names one hour reads
only that hour's files (partition pruning). ``rebalance`` evens out file
sizes before the write: rows are shuffled by folder, and AQE splits a folder
holding a large share of the rows over several tasks instead of one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsentry.functions.periods import utc_parts
from logsentry.operators.joins import lookup

HOUR_PARTITIONS = ["year", "month", "day", "hour"]


def with_hour_parts(df: DataFrame, ts_col: str) -> DataFrame:
    """Add UTC ``year, month, day, hour`` ints of ``ts_col``."""
    parts = utc_parts(F.col(ts_col))
    return df.select("*", *[c.alias(n) for n, c in parts.items()])


def write_hourly_archive(df: DataFrame, path: str, ts_col: str,
                         leading: list[str] | None = None, mode: str = "append") -> None:
    """Write ``df`` as Parquet partitioned by ``leading`` columns and the hour of ``ts_col``."""
    parts = (leading or []) + HOUR_PARTITIONS
    rows = with_hour_parts(df, ts_col).hint("rebalance", *parts)
    rows.write.mode(mode).partitionBy(*parts).parquet(path)


def _together(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def partition_files(parts: list[DataFrame], keys: list[str]) -> DataFrame:
    """One row for each stored file with rows: its partition ``keys``, ``file_size`` and number of ``rows``.

    Each of ``parts`` must come straight from files. Keys that a part does not have are null.
    """
    return _together([
        p.groupBy(*(k for k in keys if k in p.columns), "_metadata.file_path", "_metadata.file_size")
        .agg(F.count(F.lit(1)).alias("rows")).drop("file_path") for p in parts])


def compact_partitions(parts: list[DataFrame], files: DataFrame, path: str, keys: list[str],
                       file_bytes: int = 128 << 20) -> None:
    """Write stored rows anew at ``path``, partitioned by ``keys``, in few large files.

    ``files`` lists the present files of ``parts``, as :func:`partition_files` does. A partition gets
    one file at most for each started ``file_bytes`` of them. Raises an error if any partition's row
    count differs afterwards, or if a row lacks a key.
    """
    of = [f"_of_{k}" for k in keys]
    # Only partitions too large for one file are looked up, so the table stays small beside the rows.
    large = (files.groupBy(*(F.col(k).alias(o) for k, o in zip(keys, of)))
             .agg(F.ceil(F.sum("file_size") / file_bytes).alias("_files")).where("_files > 1"))
    rows = _together(parts)
    # Rows that lack a key are left out, and the counts below then differ.
    dealt = lookup(rows.dropna(subset=keys), large, dict(zip(keys, of)), "left").withColumn(
        "_file", F.pmod(F.xxhash64(*rows.columns), F.coalesce("_files", F.lit(1))))
    # A fixed number of tasks: small archives take their time in making files, not in moving bytes.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt.repartition(tasks, *keys, "_file").select(*rows.columns).write.partitionBy(*keys).parquet(path)

    written = rows.sparkSession.read.schema(rows.schema).parquet(path)
    change = _together([files.select(*keys, F.col("rows").alias("n")), written.select(*keys, F.lit(-1).alias("n"))]) \
        .groupBy(*keys).agg(F.sum("n").alias("n")).where("n <> 0")
    if not change.isEmpty():
        raise RuntimeError(f"row counts changed while compacting into {path}")
