"""Hard negatives for training embeddings: unlike items that score nearly as high as like ones.

For every anchor the best items of its own label are its positives, and the items of
other labels that score just below a positive are that positive's hard negatives. Scores
are inner products of whole numbers, so they are exact.

Anchors are searched in blocks against all items. The anchors of a block form a minimum
spanning tree. An item's score at an anchor differs from that at the parent by at most the
length of the edge times the item's norm, so going down the tree gives bounds for every
anchor, and only items whose bounds reach into the wanted scores are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from logsentry.llm.storage import stored
from logsentry.session import new_run_dir

ANCHORS_AT_ONCE = 4096  # about so many anchors are held by the driver and every task
ITEMS_AT_ONCE = 32_768  # a task scores so many items at a time
SCALE = 256

_POSITIVES = "anchor_id bigint, positive_id bigint, positive_score bigint"
_NEGATIVES = f"{_POSITIVES}, negative_id bigint, negative_score bigint"


@dataclass
class AnchorTree:
    """Anchors with the order in which to visit them, parents first.

    ``steps`` holds (anchor, parent, edge length, whether the anchor has children, whether it
    is the parent's last child). The largest branch comes last, so that a parent's bounds can
    go before its longest descent, and few are held at a time.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    steps: list[tuple[int, int, float, bool, bool]]


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Parent (of the first vector: -1) and edge length of each vector in a minimum spanning tree."""
    n = len(vectors)
    squares = (vectors * vectors).sum(1)
    parent, nearest, open_ = np.full(n, -1), np.full(n, np.inf), np.ones(n, bool)
    at = 0
    for _ in range(n - 1):
        open_[at] = False
        distance = squares + squares[at] - 2 * (vectors @ vectors[at])
        closer = open_ & (distance < nearest)
        nearest[closer], parent[closer] = distance[closer], at
        at = int(np.argmin(np.where(open_, nearest, np.inf)))
    nearest[0] = 0
    return parent, np.sqrt(np.maximum(nearest, 0))


def anchor_tree(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> AnchorTree:
    parent, edge = spanning_tree(vectors)
    children: list[list[int]] = [[] for _ in ids]
    for child in range(1, len(ids)):
        children[parent[child]].append(child)
    order, stack = [], [0]
    while stack:
        order.append(stack.pop())
        stack += children[order[-1]]
    size = np.ones(len(ids), int)
    for node in reversed(order[1:]):
        size[parent[node]] += size[node]
    steps, stack = [], [(0, False)]
    while stack:
        node, last = stack.pop()
        steps.append((node, int(parent[node]), float(edge[node]), bool(children[node]), last))
        below = sorted(children[node], key=lambda c: -size[c])
        stack += [(child, i == 0) for i, child in enumerate(below)]
    return AnchorTree(ids, labels, vectors, steps)


def _matrix(vectors: pa.ListArray, width: int | None = None) -> np.ndarray:
    """List vectors as rows; shorter ones are filled up with zeros and longer ones are cut."""
    lengths = vectors.value_lengths().to_numpy().astype(np.int64)
    width = int(lengths.max(initial=0)) if width is None else width
    flat = vectors.flatten().to_numpy()
    if (lengths == width).all():
        return flat.reshape(len(lengths), width)
    out = np.zeros((len(lengths), width))
    row = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[row[place < width], place[place < width]] = flat[place < width]
    return out


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= ITEMS_AT_ONCE:
            yield pa.Table.from_batches(held)
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held)


def _search(tree: AnchorTree, items: pa.Table, wanted) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For every anchor the items that ``wanted`` picks by their score bounds, with exact scores.

    ``wanted(anchor, labels, low, high)`` returns the places of items that may have a score of interest.
    """
    labels = items["label"].to_numpy()
    vectors = _matrix(items["vector"].combine_chunks(), tree.vectors.shape[1])
    norms = np.sqrt((vectors * vectors).sum(1))
    held: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for anchor, parent, edge, has_children, last in tree.steps:
        if parent < 0:
            low = vectors @ tree.vectors[anchor]
            high = low.copy()
        else:
            low, high = held.pop(parent) if last else held[parent]
            reach = norms * (edge * (1 + 1e-9)) + 1e-3  # more than rounding can add
            low, high = low - reach, high + reach
        near = wanted(anchor, labels, low, high)
        # Scoring all is cheaper than picking most.
        scores = (vectors @ tree.vectors[anchor])[near] if 4 * len(near) > len(labels) else vectors[near] @ tree.vectors[anchor]
        low[near] = high[near] = scores
        if has_children:
            held[anchor] = low, high
        yield anchor, near, scores


def _first(ids: np.ndarray, scores: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` highest scores, equal ones by id."""
    if len(scores) > n:
        least = np.partition(scores, -n)[-n]
        places = np.flatnonzero(scores >= least)
        return places[np.lexsort((ids[places], -scores[places]))][:n]
    return np.lexsort((ids, -scores))


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = [np.concatenate(c).astype(np.int64) for c in zip(*rows)] if rows else [np.zeros(0, np.int64)] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)


def _best_positives(tree: AnchorTree, items: pa.Table, n: int) -> pa.RecordBatch:
    ids = items["id"].to_numpy()

    def wanted(anchor, labels, low, high):
        same = np.flatnonzero((labels == tree.labels[anchor]) & (ids != tree.ids[anchor]))
        if len(same) <= n:
            return same
        # At least n items reach the n-th best lower bound.
        return same[high[same] >= np.partition(low[same], -n)[-n]]

    rows = []
    for anchor, near, scores in _search(tree, items, wanted):
        best = _first(ids[near], scores, n)
        rows.append((np.full(len(best), tree.ids[anchor]), ids[near][best], scores[best]))
    return _batch(rows, ["anchor_id", "positive_id", "positive_score"])


def _best_negatives(tree: AnchorTree, positives: dict[int, list[tuple[int, int]]], items: pa.Table, n: int,
                    percent: int) -> pa.RecordBatch:
    ids = items["id"].to_numpy()
    # A negative positive score has no window: the lower end would lie above the upper one.
    windows = {a: [(p, s) for p, s in found if s >= 0] for a, found in positives.items()}

    def wanted(anchor, labels, low, high):
        scores = [s for _, s in windows.get(int(tree.ids[anchor]), [])]
        if not scores:
            return np.zeros(0, np.int64)
        return np.flatnonzero((labels != tree.labels[anchor]) & (100 * high >= percent * min(scores)) & (low <= max(scores)))

    rows = []
    for anchor, near, scores in _search(tree, items, wanted):
        for positive, top in windows.get(int(tree.ids[anchor]), []):
            inside = np.flatnonzero((100 * scores >= percent * top) & (scores <= top))
            best = inside[_first(ids[near[inside]], scores[inside], n)]
            size = len(best)
            rows.append((np.full(size, tree.ids[anchor]), np.full(size, positive), np.full(size, top), ids[near[best]], scores[best]))
    return _batch(rows, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])


def _ranked(rows: DataFrame, group: list[str], item: str, n: int) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc(f"{item}_score"), f"{item}_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def hard_negatives(items: DataFrame, anchor_every: int, item_id: str = "vec_id", label: str = "label",
                   vector: str = "embedding", positives: int = 5, negatives: int = 5, percent: int = 80,
                   scale: int = SCALE) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for every anchor.

    Anchors are the items whose id is divisible by ``anchor_every``. Components are multiplied
    by ``scale`` and rounded down. An anchor's positives are the ``positives`` items of its label with the
    highest scores; a positive's negatives are the ``negatives`` highest items of other labels
    that score at most as high as it and at least ``percent`` % of that. Equal scores rank by id.

    Items without an id, a label or a vector, or with a null or non-finite component, take no
    part. Rows that share an id count as one item, the least by label and vector. Vectors of
    unequal length are compared by the components that both have. Anchors without positives
    or negatives give no rows; other columns don't matter.
    """
    spark = items.sparkSession
    usable = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    clean = stored(
        items.where(F.col(item_id).isNotNull() & F.col(label).isNotNull() & usable)
        .select(F.col(item_id).cast("bigint").alias("id"), F.struct(
            F.col(label).cast("bigint").alias("label"),
            F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector")).alias("item"))
        .groupBy("id").agg(F.min("item").alias("item")).select("id", "item.*"), "hard_negatives")
    chosen = clean.where(F.col("id") % anchor_every == 0)
    blocks = -(-chosen.count() // ANCHORS_AT_ONCE)
    run = new_run_dir(spark, "hard_negatives")
    for block in range(blocks):
        # Bounded by ANCHORS_AT_ONCE, up to the evenness of the hash.
        rows = chosen.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).orderBy("id").toArrow()
        tree = anchor_tree(rows["id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["vector"].combine_chunks()))
        shared = spark.sparkContext.broadcast(tree)
        found = clean.mapInArrow(lambda batches: (_best_positives(shared.value, c, positives) for c in _chunks(batches)), _POSITIVES)
        best: dict[int, list[tuple[int, int]]] = {}
        for anchor_id, positive_id, score, _ in _ranked(found, ["anchor_id"], "positive", positives).collect():
            best.setdefault(anchor_id, []).append((positive_id, score))
        found = clean.mapInArrow(
            lambda batches: (_best_negatives(shared.value, best, c, negatives, percent) for c in _chunks(batches)), _NEGATIVES)
        _ranked(found, ["anchor_id", "positive_id"], "negative", negatives).write.parquet(f"{run}/block={block}")
        shared.unpersist()
    schema = f"{_NEGATIVES}, rank int"
    result = spark.read.schema(schema).parquet(run) if blocks else spark.createDataFrame([], schema)
    return result.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
