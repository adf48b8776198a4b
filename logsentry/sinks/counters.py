"""A replay-safe counter table kept as per-batch deltas in Parquet.

Adding a batch's counts to stored counters is not idempotent, and a stream's
``foreachBatch`` may run a batch again after a failure. The store therefore
keeps every applied batch as its own delta (see ``logsentry.streaming.batches``): a
replayed batch finds its delta in place and adds nothing. The counters are the sum
of all deltas per key. :meth:`CounterStore.compact` folds them into one snapshot, so
that reading takes the snapshot and the deltas that came later.

The counters that existed before the first batch are loaded as batch -1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsentry.streaming.batches import BATCH, read_batches, replace_batches, replaced_batches, stored_parts, write_batch

INITIAL_BATCH = -1


class CounterStore:
    def __init__(self, spark: SparkSession, path: str, key: str, value: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.value = value

    def _typed(self, rows: DataFrame) -> DataFrame:
        return rows.select(F.col(self.key), F.col(self.value).cast("bigint").alias(self.value))

    def _summed(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(self.key).agg(F.coalesce(F.sum(self.value), F.lit(0)).cast("bigint").alias(self.value))

    def apply(self, delta: DataFrame, batch_id: int, query: str | None = None) -> None:
        """Store ``delta`` (``key, value``) as a query's batch, unless the batch was applied before."""
        write_batch(self._typed(delta), self.path, batch_id, query=query)

    def load_initial(self, counters: DataFrame) -> None:
        """Store the counters that existed before the first batch."""
        self.apply(counters, INITIAL_BATCH)

    def applied_batches(self) -> DataFrame:
        """The (query, batch_id) of every batch that the counters hold."""
        batches = stored_parts(self.spark, self.path)[-1].select(*BATCH)
        folded = replaced_batches(self.spark, self.path)
        return (batches if folded is None else batches.unionByName(folded)).distinct()

    def read(self) -> DataFrame:
        """Current counters per key."""
        return self._summed(read_batches(self.spark, self.path))

    def compact(self, deltas: DataFrame | None = None) -> None:
        """Fold all stored batches into one snapshot, which :meth:`read` then starts from.

        ``deltas`` (query, batch_id, key, value) are folded as well, as left by other jobs: copies
        within a batch count once, and batches that the store holds already add nothing.
        """
        fresh = None
        if deltas is not None:
            fresh = (deltas.join(self.applied_batches(), BATCH, "left_anti")
                     .groupBy(*BATCH, self.key).agg(F.max(self.value).alias(self.value)))

        def write(parts: list[DataFrame], folder: str) -> None:
            rows = [self._typed(p) for p in parts + ([] if fresh is None else [fresh])]
            total = rows[0]
            for more in rows[1:]:
                total = total.unionByName(more)
            self._summed(total).write.parquet(folder)

        replace_batches(self.spark, self.path, write, deltas)
