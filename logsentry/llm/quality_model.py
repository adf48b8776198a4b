"""A trained judge of text quality that knows words by the company they keep.

Every token has a fixed random index vector, and its word vector is the sum of the index
vectors of its neighbours in the whole corpus (random indexing), so that even words without
a label resemble others used alike. A document is the mean and the spread of its word
vectors, how alike neighbours are, and its length. A two-layer network learns from labelled
documents, and one temperature makes its scores probabilities.

Word vectors live in a table of fixed size, in which rare tokens can share a row. It
needs no vocabulary, takes the same memory at any corpus size and is summed from whole
numbers, so a training run can be repeated exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from logsentry.llm.storage import stored
from logsentry.llm.words import slices, text_bytes
from logsentry.sources.tables import read_table

ROWS = 1 << 14        # rows of the word vector table
WIDTH = 32            # length of a word vector
NONZERO = 4           # entries of an index vector that are 1 or -1
REACH = 2             # neighbours on each side
INPUTS = 2 * WIDTH + 2
TRAINING_DOCS = 20_000  # about so many labelled documents are learned from, chosen by a hash of their id
HIDDEN = 32
GOOD = 0.7

_FACTOR = 0x9E3779B97F4A7C15  # odd, so that it has an inverse
_SUMS = "row int, " + ", ".join(f"v{i} bigint" for i in range(WIDTH))


def _kinds() -> np.ndarray:
    """0 for white space, 1 for letters, digits and non-ASCII bytes, 2 for other symbols."""
    kinds = np.full(256, 2, np.uint8)
    kinds[[32, *range(9, 14)]] = 0
    for first, last in (("0", "9"), ("A", "Z"), ("a", "z")):
        kinds[ord(first):ord(last) + 1] = 1
    kinds[128:] = 1
    return kinds


_KIND = _kinds()


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The table row of every token of all texts, and where each text's tokens begin (with the end).

    A token is a run of letters and digits or a run of symbols; case matters.
    """
    offsets, raw = text_bytes(texts)
    if not len(raw):
        return np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64)
    kind = _KIND[raw]
    change = np.ones(len(raw) + 1, bool)
    change[1:-1] = kind[1:] != kind[:-1]
    change[offsets] = True
    edges = np.flatnonzero(change)
    begins, ends = edges[:-1], edges[1:]
    inside = kind[begins] > 0
    begins, ends = begins[inside], ends[inside]
    # A polynomial hash of each token from running sums; all arithmetic wraps at 64 bits.
    powers, inverse = (np.multiply.accumulate(np.full(len(raw), x, np.uint64)) for x in (_FACTOR, pow(_FACTOR, -1, 1 << 64)))
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * powers, out=sums[1:])
    # Dividing by the last byte's power makes the hash the same wherever the token stands.
    hashed = (sums[ends] - sums[begins]) * inverse[ends - 1]
    hashed ^= hashed >> np.uint64(29)
    hashed *= np.uint64(0xBF58476D1CE4E5B9)
    return (hashed >> np.uint64(64 - (ROWS.bit_length() - 1))).astype(np.int64), np.searchsorted(begins, offsets)


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the non-zero entries of every row's index vector."""
    rng = np.random.default_rng(0)
    places = rng.permuted(np.tile(np.arange(WIDTH), (ROWS, 1)), axis=1)[:, :NONZERO]
    return places, rng.choice(np.array([-1, 1]), (ROWS, NONZERO))


def _sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each token's neighbours' index vectors, summed over all texts of the task."""
    places, signs = _index_vectors()
    table = np.zeros(ROWS * WIDTH, np.int64)
    for batch in batches:
        for part in slices(batch, "text", 4 << 20):
            rows, first = tokens(part.column("text"))
            text = np.repeat(np.arange(len(first) - 1), np.diff(first))
            for step in range(1, REACH + 1):
                together = text[step:] == text[:-step]
                left, right = rows[:-step][together], rows[step:][together]
                for word, near in ((left, right), (right, left)):
                    for k in range(NONZERO):
                        table += np.bincount(word * WIDTH + places[near, k], signs[near, k], ROWS * WIDTH).astype(np.int64)
    table = table.reshape(ROWS, WIDTH)
    used = np.flatnonzero(table.any(1))
    yield pa.RecordBatch.from_arrays(
        [pa.array(used, pa.int32()), *(pa.array(table[used, i]) for i in range(WIDTH))],
        names=["row", *(f"v{i}" for i in range(WIDTH))])


def word_vectors(texts: DataFrame) -> np.ndarray:
    """Word vectors of length 1 learned from the column ``text``; rows never seen are 0."""
    sums = texts.mapInArrow(_sum_contexts, _SUMS).groupBy("row").agg(*(F.sum(f"v{i}").alias(f"v{i}") for i in range(WIDTH)))
    found = sums.toArrow()  # ROWS at most
    table = np.zeros((ROWS, WIDTH))
    table[found["row"].to_numpy()] = np.stack([found[f"v{i}"].to_numpy() for i in range(WIDTH)], 1)
    length = np.sqrt((table * table).sum(1, keepdims=True))
    return (table / np.maximum(length, 1)).astype(np.float32)


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """INPUTS numbers for each text.

    They are the mean and the standard deviation of its word vectors, the mean inner product
    of each with the next one (1 for one word said over and over), and the logarithm of its length.
    """
    rows, first = tokens(texts)
    count = np.diff(first)
    out = np.zeros((len(count), INPUTS), np.float32)
    some = np.flatnonzero(count)
    if len(some):
        start, n = first[some], count[some]
        alike = np.zeros(len(rows))
        for i in range(WIDTH):
            entries = vectors[rows, i].astype(np.float64)
            mean, square = (np.add.reduceat(x, start) / n for x in (entries, entries * entries))
            out[some, i] = mean
            out[some, WIDTH + i] = np.sqrt(np.maximum(square - mean * mean, 0))
            alike[:-1] += entries[:-1] * entries[1:]
        alike[first[some + 1] - 1] = 0  # a text's last word has no next one
        out[some, -2] = np.add.reduceat(alike, start) / np.maximum(n - 1, 1)
        out[some, -1] = np.log1p(n)
    return out


@dataclass
class Network:
    """A two-layer network over standardised inputs; ``temperature`` divides its output."""

    centre: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def margins(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.maximum((x - self.centre) / self.spread @ w1 + b1, 0) @ w2 + b2

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(x) / self.temperature, -500, 500)))


def train_network(x: np.ndarray, y: np.ndarray, epochs: int = 60, rate: float = 3e-3, batch: int = 128) -> Network:
    """Fit a network to labels 0 and 1 by Adam; every fifth row is kept to find the temperature.

    Without rows all scores are 0.5.
    """
    rng = np.random.default_rng(0)
    width = x.shape[1]
    net = Network(np.zeros(width), np.ones(width), [
        rng.normal(0, np.sqrt(2 / width), (width, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)])
    if not len(x):
        return net
    held = np.arange(len(x)) % 5 == 4
    fit_x, fit_y = x[~held].astype(np.float64), y[~held].astype(np.float64)
    net.centre, net.spread = fit_x.mean(0), np.maximum(fit_x.std(0), 1e-3)
    fit_x = (fit_x - net.centre) / net.spread
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in net.layers]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(fit_x))
        for start in range(0, len(order), batch):
            at, step = order[start:start + batch], step + 1
            w1, b1, w2, b2 = net.layers
            inner = fit_x[at] @ w1 + b1
            active = np.maximum(inner, 0)
            error = (1 / (1 + np.exp(-np.clip(active @ w2 + b2, -500, 500))) - fit_y[at]) / len(at)
            back = np.outer(error, w2) * (inner > 0)
            slopes = [fit_x[at].T @ back + 1e-4 * w1, back.sum(0), active.T @ error + 1e-4 * w2, error.sum(keepdims=True)]
            for w, slope, (first, second) in zip(net.layers, slopes, moments):
                first += 0.1 * (slope - first)
                second += 0.001 * (slope * slope - second)
                w -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    if held.any():
        margins, truth = net.margins(x[held]), y[held]
        candidates = np.geomspace(0.25, 16, 61)
        losses = [np.mean(np.logaddexp(0, np.where(truth == 1, -1, 1) * margins / t)) for t in candidates]
        net.temperature = float(candidates[int(np.argmin(losses))])
    return net


def score_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  quality: str = "quality", training_docs: int = TRAINING_DOCS,
                  usable: Column | None = None) -> DataFrame:
    """(doc_id, score): how likely each document is to be labelled 1, from its text alone.

    The word vectors come from all texts. The network learns from about ``training_docs``
    documents at most, which have a ``quality`` of 0 or 1 in ``labels``, are chosen by a hash of their id
    and fulfil ``usable``, a condition on the column ``doc_id``.

    Null texts count as empty, and texts without words get a score like any other. A repeated
    document is scored each time, a repeated label teaches once, and of contradicting labels
    the lower counts. Without labels every score is 0.5. Other columns don't matter.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    vectors = spark.sparkContext.broadcast(word_vectors(texts.select("text")))  # ROWS * WIDTH numbers

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 4 << 20):
                rows = pooled(part.column("text"), vectors.value)
                blobs = pa.FixedSizeBinaryArray.from_buffers(pa.binary(rows.shape[1] * 4), len(rows), [None, pa.py_buffer(rows)])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), blobs.cast(pa.binary())], names=["doc_id", "pooled"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    features = stored(texts.mapInArrow(pool, f"doc_id {kind}, pooled binary"), "quality_model")
    taught = (labels.select(F.col(doc_id).alias("doc_id"), F.col(quality).alias("quality"))
              .where(F.col("quality").isin(0, 1) & (F.lit(True) if usable is None else usable))
              .groupBy("doc_id").agg(F.min("quality").alias("quality")))
    one_in = max(1.0, taught.count() / training_docs)
    chosen = taught.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) * one_in < 1 << 40)
    sample = (features.join(chosen, "doc_id").groupBy("doc_id").agg(F.min(F.struct("pooled", "quality")).alias("row"))
              .orderBy("doc_id").select("row.*").toArrow())
    x = np.frombuffer(b"".join(sample["pooled"].to_pylist()), np.float32).reshape(-1, INPUTS)
    network = train_network(x, sample["quality"].to_numpy())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.frombuffer(b"".join(batch.column("pooled").to_pylist()), np.float32).reshape(-1, INPUTS)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(network.scores(rows))], names=["doc_id", "score"])

    return features.mapInArrow(score, f"doc_id {kind}, score double")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents, learned without the labels of a quarter of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scores = score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), usable=~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
