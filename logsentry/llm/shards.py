"""Shards of nearly equal bytes from indivisible groups, by Karmarkar-Karp differencing.

Every group starts as a partition of its own: one subset with its bytes, the others
empty. The two partial partitions whose subsets differ most are combined, the
fullest subset of one with the emptiest of the other, until one is left. Tasks do
this for a bounded number of groups each. The subsets that they make are groups of
the next level, with the groups too large for one and some others to even out what
remains, until one task can finish. Thousands of shards are made in two steps: groups
are dealt to sets of shards first, and each set is then split by itself.
"""

from __future__ import annotations

import heapq
import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from logsentry.llm.storage import stored
from logsentry.sources.tables import read_table

GROUPS_A_TASK = 20_000
SUBSETS = 4  # that a task makes for each shard, unless it makes the shards
SHARDS_AT_ONCE = 256  # more are made in sets, so that no task holds them all


def difference(sizes: np.ndarray, shards: int, filled: np.ndarray | None = None) -> np.ndarray:
    """The subset, 0 to ``shards - 1``, of each size.

    ``filled`` are bytes that the subsets hold beforehand, in falling order.
    """
    sizes = np.asarray(sizes, np.int64)
    if not len(sizes):
        return np.zeros(0, np.int32)
    filled = np.zeros(shards, np.int64) if filled is None else np.asarray(filled, np.int64)
    n, sums = len(sizes), {len(sizes): filled - filled[-1]}  # groups get their subsets once they are combined
    heap = [(-size if shards > 1 else 0, i) for i, size in enumerate(sizes.tolist())]
    heap.append((-int(filled[0] - filled[-1]), n))
    heapq.heapify(heap)
    merges = []

    def partition(i: int) -> np.ndarray:
        if i >= n:
            return sums.pop(i)
        alone = np.zeros(shards, np.int64)
        alone[0] = sizes[i]
        return alone

    while len(heap) > 1:
        a, b = heapq.heappop(heap)[1], heapq.heappop(heap)[1]
        both = partition(a) + partition(b)[::-1]
        order = np.argsort(-both, kind="stable")
        both = both[order]
        new = n + 1 + len(merges)
        merges.append((a, b, order.astype(np.int16)))
        sums[new] = both - both[-1]
        heapq.heappush(heap, (-int(both[0] - both[-1]), new))
    # Back from the whole to its parts: where each one's subsets ended up.
    places, out = {heap[0][1]: np.arange(shards, dtype=np.int32)}, np.zeros(n, np.int32)
    for k in range(len(merges) - 1, -1, -1):
        a, b, order = merges.pop()
        place = places.pop(n + 1 + k)
        for i, subsets in ((a, order), (b, shards - 1 - order)):
            moved = np.empty_like(place)
            moved[subsets] = place
            if i < n:
                out[i] = moved[0]
            else:
                places[i] = moved
    return np.argsort(places[n]).astype(np.int32)[out]


def balance_groups(groups: DataFrame, shards: int) -> DataFrame:
    """(key, shard) for groups of (key, bytes); keys are distinct numbers."""
    if shards <= SHARDS_AT_ONCE:
        return _balance(groups, shards)
    sets = min(math.ceil(shards / SHARDS_AT_ONCE), SHARDS_AT_ONCE)
    # Where sets can't be equal, the first ones have a shard less, and begin with its bytes.
    most = math.ceil(shards / sets)
    fewer = sets * most - shards
    share = (groups.agg(F.sum("bytes")).first()[0] or 0) // shards
    dealt = _balance(groups, sets, [share] * fewer + [0] * (sets - fewer)).withColumnRenamed("shard", "set")
    dealt = stored(groups.join(dealt, "key").select("key", "bytes", "set"), "shards")
    done, first = [], 0
    for k in range(sets):
        size = most - (k < fewer)
        done.append(balance_groups(dealt.where(F.col("set") == k).select("key", "bytes"), size)
                    .select("key", (F.col("shard") + first).alias("shard")))
        first += size
    return reduce(DataFrame.unionByName, done)


def _balance(groups: DataFrame, shards: int, filled: list[int] | None = None) -> DataFrame:
    """The same for shards that one task can hold, which may be ``filled`` in part, in falling order."""
    count, whole = groups.agg(F.count("*"), F.sum("bytes")).first()
    parts = math.ceil(count / GROUPS_A_TASK) or 1
    subsets = shards * (SUBSETS if parts > 1 else 1)
    # Left for the next level: at most parts * subsets large groups, and half a task's load of any.
    large = ((F.col("bytes") * parts * subsets >= whole)
             | (F.pmod(F.xxhash64("key", F.lit(1)), F.lit(2 * parts)) == 0))

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["bytes", "key"], ascending=False)
        return rows.assign(subset=difference(rows["bytes"].to_numpy(), subsets, filled if parts == 1 else None))

    small = groups if parts == 1 else groups.where(~large)
    placed = stored(small.select("key", "bytes", F.pmod(F.xxhash64("key"), F.lit(parts)).alias("part"))
                    .groupBy("part").applyInPandas(run, "key bigint, bytes bigint, part bigint, subset int"), "shards")
    if parts == 1:
        return placed.select("key", F.col("subset").alias("shard"))
    members = placed.select("key", "bytes", F.xxhash64("part", "subset").alias("above")).unionByName(
        groups.where(large).select("key", "bytes", F.col("key").alias("above")))
    above = _balance(stored(members.groupBy(F.col("above").alias("key")).agg(F.sum("bytes").alias("bytes")),
                            "shards"), shards, filled)
    return stored(members.join(above.withColumnRenamed("key", "above"), "above").select("key", "shard"), "shards")


def document_bytes(text: Column) -> Column:
    """UTF-8 bytes of the text, and 16 for the document's frame; null has no text."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + 16


def text_key(text: Column) -> Column:
    """Equal for equal texts; null counts as empty."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def numbered(rows: DataFrame, group: str = "shard", into: str = "slot", cells: int = 256) -> DataFrame:
    """Number the rows of each group from 0 without gaps, however large one group is.

    ``rows`` needs a distinct ``row`` number. Each group is cut into cells; a cell's
    rows are numbered on from the sizes of the cells before it.
    """
    rows = rows.withColumn("cell", F.pmod(F.xxhash64("row"), F.lit(cells)))
    counts = rows.groupBy(group, "cell").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy(group).orderBy("cell")) - F.col("n")
    starts = counts.select(group, "cell", before.alias("start"))
    own = F.row_number().over(Window.partitionBy(group, "cell").orderBy("row")) - 1
    return rows.withColumn(into, own).join(starts, [group, "cell"]).withColumn(into, F.col(into) + F.col("start")) \
        .drop("cell", "start")


def shard_documents(docs: DataFrame, shards: int = 40, text: str = "text", into: str = "shard") -> DataFrame:
    """Add each document's shard; equal texts share one, and shards hold nearly equal bytes.

    A column already named ``into`` is replaced.
    """
    docs = docs.drop(into)
    names = [f"c{i}" for i in range(len(docs.columns))]
    text = names[docs.columns.index(text)]
    rows = docs.toDF(*names).withColumn("key", text_key(F.col(text)))
    groups = stored(rows.groupBy("key").agg(F.sum(document_bytes(F.col(text))).alias("bytes")), "shards")
    return (rows.join(balance_groups(groups, shards), "key")
            .select(*names, "shard").toDF(*docs.columns, into))


def shard_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place in it of every document, for 40 shards."""
    text = F.col("text")
    rows = stored(read_table(spark, folder, "documents").select(
        "doc_id", document_bytes(text).alias("size"), F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"),
        text_key(text).alias("key"), F.monotonically_increasing_id().alias("row")), "shards")
    groups = stored(rows.groupBy("key").agg(F.sum("size").alias("bytes")), "shards")
    placed = stored(rows.join(balance_groups(groups, 40), "key"), "shards")
    return numbered(placed).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                                   F.col("slot").cast("bigint").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
