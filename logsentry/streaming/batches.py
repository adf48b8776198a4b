"""Stored batches that count once, however often they run and whoever reads them.

A stream may run a batch again after a failure or a restart, with the same batch id and the
same input. So a batch is first written to a hidden folder and then moved to its place,
``<partitions>/query=<query id>/batch_id=<id>``, with one rename for each partition. A place
that is taken holds the same rows from an earlier run and stays as it is. Any Parquet reader
thus sees every row once, without a list of valid files. A new checkpoint starts a new query,
whose batch numbers begin anew without meeting those of the query before.

Streams leave many small files. :func:`replace_batches` writes what is stored anew and then
puts it in force with one rename; until then, and after any failure, readers see the old
files. It deletes nothing. :func:`read_batches` reads the latest replacement and the batches
that came after it. A query must store its batches in the order of their numbers, as streams do.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = ["query", "batch_id"]
INPUTS_PER_FILE = 8  # a folder's rows from so many input partitions go to one file
MOVES_AT_ONCE = 16
_STAGING, _REPLACED = "_staging", "_compacted"  # Spark's readers skip names that begin with '_'


class StoredBatch(NamedTuple):
    query: str
    partitions: list[str]  # the folders that hold the batch's rows, relative to the store


class _Folders:
    """Folders of the file system that holds ``path``, through Spark's own access to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def children(self, path: str) -> list[str]:
        where = self._path(path)
        found = self._fs.listStatus(where) if self._fs.exists(where) else []
        return sorted(status.getPath().getName() for status in found if status.isDirectory())

    def move(self, source: str, target: str) -> bool:
        """Move a folder unless the target exists; tells whether it did."""
        to = self._path(target)
        if self._fs.exists(to):
            return False
        self._fs.mkdirs(to.getParent())
        if not self._fs.rename(self._path(source), to):
            raise OSError(f"could not move {source} to {target}")
        return True

    def drop(self, path: str) -> None:
        self._fs.delete(self._path(path), True)


def _partitions(folders: _Folders, path: str, depth: int) -> Iterator[str]:
    """The partition folders ``depth`` levels below ``path``, relative to it."""
    if not depth:
        yield ""
        return
    for name in folders.children(path):
        for below in _partitions(folders, f"{path}/{name}", depth - 1):
            yield f"{name}/{below}"


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None,
                query: str | None = None) -> StoredBatch:
    """Store ``df`` as batch ``batch_id`` under ``path``, unless it is there already.

    ``query`` is the id of the streaming query; by default that which runs the batch.

    With ``partition_by``, rows are first dealt out by those columns, so that each folder gets
    few files and all cores make files. Rows of one folder that come from many input partitions
    go to several tasks, for the current hour of a live stream can be most of the batch. An
    empty batch then leaves nothing.
    """
    spark = df.sparkSession
    query = query or spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "batch"
    keys = partition_by or []
    staged = f"{path}/{_STAGING}/{uuid.uuid4().hex}"
    if keys:
        spread = F.floor(F.spark_partition_id() / INPUTS_PER_FILE)
        df.repartition(spark.sparkContext.defaultParallelism, *keys, spread).write.partitionBy(*keys).parquet(staged)
    else:
        df.write.parquet(staged)
    folders = _Folders(spark, path)
    parts = list(_partitions(folders, staged, len(keys)))
    with ThreadPoolExecutor(MOVES_AT_ONCE) as pool:
        list(pool.map(lambda part: folders.move(f"{staged}/{part}", f"{path}/{part}query={query}/batch_id={int(batch_id)}"), parts))
    folders.drop(staged)
    return StoredBatch(query, parts)


def _replacement(spark: SparkSession, path: str) -> str | None:
    found = _Folders(spark, path).children(f"{path}/{_REPLACED}")
    return f"{path}/{_REPLACED}/{found[-1]}" if found else None


def stored_parts(spark: SparkSession, path: str) -> list[DataFrame]:
    """What is in force, each part straight from its files: the latest replacement, if any, and later batches.

    Batches that were replaced are pruned by their partition values before any file is opened.
    """
    replaced = _replacement(spark, path)
    if not replaced:
        return [spark.read.parquet(path)]
    rows = spark.read.parquet(f"{replaced}/rows")
    later = F.lit(True)
    # One row for each query, that is for each checkpoint.
    for last in spark.read.parquet(f"{replaced}/batches").groupBy("query").agg(F.max("batch_id").alias("batch_id")).collect():
        later = later & ~((F.col("query") == last["query"]) & (F.col("batch_id") <= last["batch_id"]))
    schema = rows.select(*rows.columns, F.lit("").alias("query"), F.lit(0).alias("batch_id")).schema
    return [rows, spark.read.schema(schema).parquet(path).where(later)]


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Every stored row once, with its ``batch_id`` (null for rows of replaced batches)."""
    first, *later = stored_parts(spark, path)
    for part in later:
        first = first.unionByName(part, allowMissingColumns=True)
    return first.drop("query")


def replaced_batches(spark: SparkSession, path: str) -> DataFrame | None:
    """The (query, batch_id) pairs that the latest replacement holds, or None without one."""
    replaced = _replacement(spark, path)
    return spark.read.parquet(f"{replaced}/batches") if replaced else None


def replace_batches(spark: SparkSession, path: str, write: Callable[[list[DataFrame], str], DataFrame | None],
                    more: DataFrame | None = None) -> str:
    """Write all stored rows anew and put the result in force; returns its folder.

    ``write(parts, folder)`` gets the parts of :func:`stored_parts` and stores the new rows. It may
    return a table with the (query, batch_id) pairs of the last part, which is else read again for
    them. If it fails, nothing changes. ``more`` lists further (query, batch_id) pairs that the new rows hold.
    """
    parts = stored_parts(spark, path)
    folded = replaced_batches(spark, path)
    folder = f"{path}/{_STAGING}/{uuid.uuid4().hex}"
    found = write(parts, f"{folder}/rows")
    batches = (parts[-1] if found is None else found).select(*BATCH)
    for other in (folded, more):
        batches = batches if other is None else batches.unionByName(other.select(*BATCH))
    batches.distinct().write.parquet(f"{folder}/batches")
    target = f"{path}/{_REPLACED}/{time.time_ns():020d}"
    _Folders(spark, path).move(folder, target)
    return target


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` persisted for the duration of a block, so several actions on one
    micro-batch read its source (and update any state) once."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
