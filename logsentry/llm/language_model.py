"""Score texts by a hidden Markov language model trained on the corpus itself.

Words are drawn from latent states that follow each other along a text. Frequent
words are symbols of their own; the others share a symbol with the words that end
alike, and within it are told apart by their counts, so that every word of an
unbounded vocabulary has a probability while the emission table keeps its size.
Baum-Welch counts are gathered in every task, summed by Spark and sent out again
for the next pass. A text's likelihood is exact: the scaled forward recursion runs
over all its words and its end.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from logsentry.llm.storage import stored
from logsentry.llm.words import Words, slices
from logsentry.sources.tables import read_table

STATES = 8
# Words above these shares of all tokens: there can't be more of them than the inverse.
OWN_SYMBOL, KNOWN_COUNT = 1 / 2**15, 1 / 2**21
ENDINGS = 2048          # symbols for the other words, by their last letters
PASSES = 8              # each learns from all texts
TRAINED_TOKENS = 512    # words of a text that are one sequence in training
BATCH_TOKENS = 1 << 20
UNSEEN = 1.0            # added to each count within an ending


def _ending(word: bytes) -> int:
    return zlib.crc32(word[-3:]) % ENDINGS


def _hash(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word, 42) >> 1


END = 0                 # stands for the end of a text; no word has this hash in practice


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """(hash, ending, n) of every distinct token, ends of texts included."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                codes, distinct = Words(part.column(text)).encode()
                words = distinct.to_pylist()
                yield pa.RecordBatch.from_arrays([
                    pa.array([END, *map(_hash, words)], pa.int64()), pa.array([-1, *map(_ending, words)], pa.int32()),
                    pa.array(np.concatenate([[part.num_rows], np.bincount(codes, minlength=len(words))]))],
                    ["hash", "ending", "n"])

    counted = docs.select(text).mapInArrow(run, "hash bigint, ending int, n bigint")
    return counted.groupBy("hash").agg(F.first("ending").alias("ending"), F.sum("n").alias("n"))


class Vocabulary:
    """Counts of frequent words, the symbols of the most frequent, and totals by ending."""

    def __init__(self, counts: DataFrame):
        self.tokens, self.types = (int(x or 0) for x in counts.agg(F.sum("n"), F.count("*")).first())
        known = counts.where((F.col("n") >= KNOWN_COUNT * self.tokens) | (F.col("hash") == END)).toPandas()
        known = known.sort_values("hash")
        self.hashes, self.counts = known["hash"].to_numpy(np.int64), known["n"].to_numpy(np.int64)
        own = np.flatnonzero((self.counts >= OWN_SYMBOL * self.tokens) | (self.hashes == END))
        own = own[np.lexsort([self.hashes[own], -self.counts[own]])]
        self.symbols = np.full(len(self.hashes), -1, np.int32)  # -1: shares that of its ending
        self.symbols[own] = np.arange(len(own))
        self.own, self.size = len(own), len(own) + ENDINGS
        rare = counts.where((F.col("n") < OWN_SYMBOL * self.tokens) & (F.col("hash") != END))
        self.ending_tokens, self.ending_types = np.zeros(ENDINGS), np.zeros(ENDINGS)
        for ending, n, types in rare.groupBy("ending").agg(F.sum("n"), F.count("*")).collect():
            self.ending_tokens[ending], self.ending_types[ending] = n, types

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count (-1 if not among the frequent) and own symbol (or -1) of each word."""
        if not len(self.hashes):
            return np.full(len(hashes), -1, np.int64), np.full(len(hashes), -1, np.int32)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        found = self.hashes[at] == hashes
        return np.where(found, self.counts[at], -1), np.where(found, self.symbols[at], -1)

    def base_log(self, counts: np.ndarray) -> np.ndarray:
        return np.log10((counts + 1) / (self.tokens + self.types + 1))

    def within_ending(self, endings: np.ndarray) -> np.ndarray:
        """What a word's count plus UNSEEN is divided by, given its ending."""
        return self.ending_tokens[endings] + UNSEEN * (self.ending_types[endings] + 1)


ENCODED = ("symbols binary, n_tokens bigint, n_known bigint, base double, within double, "
           "rare array<struct<hash:bigint,n:int>>")


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """Replace ``text`` by its symbols and what its frequent words add to the scores.

    ``rare`` lists the words whose counts must be looked up elsewhere.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    rest = [c for c in docs.columns if c != text]
    rare_type = pa.struct([("hash", pa.int64()), ("n", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for part in slices(batch, text):
                words = Words(part.column(text))
                codes, distinct = words.encode()
                named = distinct.to_pylist()
                hashes = np.array([END, *map(_hash, named)], np.int64)
                endings = np.array([0, *map(_ending, named)], np.int64)
                counts, symbols = known.find(hashes)
                sharing = symbols < 0
                symbols = np.where(sharing, known.own + endings, symbols).astype(np.int32)
                frequent = counts >= 0
                base = np.where(frequent, known.base_log(np.maximum(counts, 0)), 0)
                within = np.where(sharing, -np.log10(known.within_ending(endings)), 0)
                within += np.where(sharing & frequent, np.log10(np.maximum(counts, 0) + UNSEEN), 0)
                # Each text's words, then its end.
                codes = np.insert(codes + 1, words.first[1:], 0)
                first = words.first + np.arange(len(words.first))
                owner = np.repeat(np.arange(part.num_rows), np.diff(first))

                def total(values: np.ndarray) -> pa.Array:
                    return pa.array(np.bincount(owner, values[codes], part.num_rows))

                far = np.flatnonzero(~frequent[codes])
                pairs, times = np.unique(owner[far] * len(hashes) + codes[far], return_counts=True)
                rare = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(pairs // len(hashes), np.arange(part.num_rows + 1)), pa.int32()),
                    pa.StructArray.from_arrays([pa.array(hashes[pairs % len(hashes)]), pa.array(times.astype(np.int32))],
                                               fields=list(rare_type)))
                laid = pa.Array.from_buffers(pa.binary(), part.num_rows, [
                    None, pa.py_buffer((first * 4).astype(np.int32)), pa.py_buffer(symbols[codes])])
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in rest), laid, pa.array(np.diff(first)),
                     total(frequent & (counts > 0)).cast(pa.int64()), total(base), total(within), rare],
                    [*rest, "symbols", "n_tokens", "n_known", "base", "within", "rare"])

    schema = docs.select(*rest).schema
    names = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    return docs.select(*rest, text).mapInArrow(run, f"{names}, {ENCODED}")


def _steps(lengths: np.ndarray) -> Iterator[tuple[int, int]]:
    """(position, sequences that reach it) for sequences sorted by falling length."""
    reach = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")
    yield from enumerate(reach.tolist())


class HiddenMarkovModel:
    def __init__(self, start: np.ndarray, moves: np.ndarray, emissions: np.ndarray):
        self.start, self.moves = start, moves
        self.emissions = np.ascontiguousarray(emissions.T)  # a line for each symbol

    def score(self, symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
        """log10 probability of each sequence ``symbols[first[i]:first[i + 1]]``."""
        order = np.argsort(-np.diff(first), kind="stable")
        begin, logs = first[:-1][order], np.zeros(len(order))
        ahead = np.broadcast_to(self.start, (len(order), len(self.start)))
        for t, n in _steps(np.diff(first)[order]):
            ahead = (ahead if t == 0 else ahead[:n] @ self.moves)[:n] * self.emissions[symbols[begin[:n] + t]]
            scale = ahead.sum(axis=1)
            logs[:n] += np.log10(scale)
            ahead = ahead / scale[:, None]
        out = np.empty(len(order))
        out[order] = logs
        return out

    def expect(self, symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected starts, moves and emissions (a line for each state) of the sequences."""
        order = np.argsort(-np.diff(first), kind="stable")
        begin, lengths, k = first[:-1][order], np.diff(first)[order], len(self.start)
        steps, kept = list(_steps(lengths)), []
        ahead = np.broadcast_to(self.start, (len(order), k))
        for t, n in steps:
            given = self.emissions[symbols[begin[:n] + t]]
            ahead = (ahead if t == 0 else ahead[:n] @ self.moves)[:n] * given
            scale = ahead.sum(axis=1)[:, None]
            ahead = ahead / scale
            kept.append((ahead, given / scale))
        weights, moves = np.empty((k, len(symbols))), np.zeros((k, k))
        behind = np.ones((len(order), k))
        for t, n in reversed(steps):
            after = steps[t + 1][1] if t + 1 < len(steps) else 0
            if after:
                onward = behind[:after] * kept[t + 1][1]
                moves += kept[t][0][:after].T @ onward
                behind[:after] = onward @ self.moves.T
            weights[:, begin[:n] + t] = (kept[t][0] * behind[:n]).T
        return (weights[:, begin].sum(axis=1), moves * self.moves,
                np.stack([np.bincount(symbols, w, self.emissions.shape[0]) for w in weights]))


def _sequences(batches: Iterator[pa.RecordBatch], cut: int | None) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Symbols of many texts at a time, with where each sequence begins and the batches they came from."""
    held, size = [], 0
    for batch in batches:
        start = 0
        ends = np.frombuffer(batch.column("symbols").buffers()[1], np.int32)[
            batch.column("symbols").offset:][:batch.num_rows + 1] if batch.num_rows else np.zeros(1, np.int32)
        while start < batch.num_rows:
            stop = int(np.searchsorted(ends, ends[start] + 4 * BATCH_TOKENS, side="right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            held.append(batch.slice(start, stop - start))
            size += int(ends[stop] - ends[start]) // 4
            start = stop
            if size >= BATCH_TOKENS:
                yield _laid(held, cut)
                held, size = [], 0
    if held:
        yield _laid(held, cut)


def _laid(held: list, cut: int | None) -> tuple[list, np.ndarray, np.ndarray]:
    texts = [x for batch in held for x in batch.column("symbols").to_pylist()]
    first = np.cumsum([0, *(len(x) // 4 for x in texts)])
    if cut:
        first = np.unique(np.concatenate([first, *(np.arange(a, b, cut) for a, b in zip(first[:-1], first[1:]) if b - a > cut)]))
    return held, np.frombuffer(b"".join(texts), np.int32), first


def _summed(found: DataFrame, states: int, size: int) -> np.ndarray:
    """Expected counts of all tasks by line: emissions by symbol, then moves, then starts."""
    rows = found.groupBy("line").agg(*(F.sum(f"s{k}").alias(f"s{k}") for k in range(states))).toPandas()
    out = np.zeros((size + states + 1, states))
    out[rows["line"].to_numpy()] = rows.drop(columns="line").to_numpy()
    return out


def train(encoded: DataFrame, size: int, states: int = STATES) -> HiddenMarkovModel:
    """Baum-Welch over all of ``encoded`` (symbols), for ``size`` symbols.

    The first pass takes each sequence's most frequent symbol as a hint of its state.
    """
    schema = "line int, " + ", ".join(f"s{k} double" for k in range(states))

    def learn(expect: Callable) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((size + states + 1, states))
            for _, symbols, first in _sequences(batches, TRAINED_TOKENS):
                starts, moves, emissions = expect(symbols, first)
                total[:size] += emissions.T
                total[size:-1] += moves
                total[-1] += starts
            lines = np.flatnonzero(total.any(axis=1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(lines), *(pa.array(np.ascontiguousarray(c)) for c in total[lines].T)],
                                             ["line", *(f"s{k}" for k in range(states))])
        return run

    def hint(symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        state = np.minimum.reduceat(np.where(symbols > 0, symbols, size), first[:-1]) % states
        emissions = np.bincount(np.repeat(state, np.diff(first)) * size + symbols, minlength=states * size)
        return np.bincount(state, minlength=states), np.eye(states) * len(symbols), emissions.reshape(states, size)

    model, texts = None, encoded.select("symbols")
    for _ in range(PASSES):
        if model is None:
            expect = hint
        else:
            shared = encoded.sparkSession.sparkContext.broadcast(model)
            expect = lambda symbols, first, shared=shared: shared.value.expect(symbols, first)
        total = _summed(texts.mapInArrow(learn(expect), schema), states, size)
        emissions, moves, starts = total[:size].T, total[size:-1], total[-1]
        common = (emissions.sum(axis=0) + 0.5) / (emissions.sum() + 0.5 * size)
        emissions = emissions + 50 * common  # unseen symbols keep a little of their common share
        moves = moves + 0.02 * moves.sum(axis=1, keepdims=True) / states + 0.1
        starts = starts + 0.1
        model = HiddenMarkovModel(starts / starts.sum(), moves / moves.sum(axis=1, keepdims=True),
                                  emissions / emissions.sum(axis=1, keepdims=True))
    return model


def score_texts(docs: DataFrame, learned: str, text: str = "text") -> DataFrame:
    """Score every row's ``text`` after learning from the rows where ``learned`` is true.

    Adds n_tokens, n_known, train_tokens, base_score (add-one unigram model) and score,
    both log10 probabilities of the whole text and its end; ``text`` goes, and so do columns
    named like those added. Null texts count as empty. With nothing to learn from, every word is unseen.
    """
    spark = docs.sparkSession
    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kept_names = [c for c in docs.columns if c not in (text, *added)]
    names = [f"c{i}" for i in range(len(kept_names))]
    docs = docs.select(*kept_names, F.expr(learned), text).toDF(*names, "learned", "text")
    counts = stored(count_words(docs.where("learned")), "language_model")
    vocabulary = Vocabulary(counts)
    rows = encode_texts(docs.withColumn("row", F.monotonically_increasing_id()), vocabulary)
    rows = stored(rows, "language_model")
    model = spark.sparkContext.broadcast(train(rows.where("learned"), vocabulary.size))
    kept = [c for c in rows.columns if c not in ("symbols", "rare")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held, symbols, first in _sequences(batches, None):
            scores, at = model.value.score(symbols, first), 0
            for batch in held:
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in kept), pa.array(scores[at:at + batch.num_rows])], [*kept, "chain"])
                at += batch.num_rows

    scored = rows.select(*kept, "symbols").mapInArrow(run, rows.select(*kept, F.lit(0.0).alias("chain")).schema)
    # Rare words: look up their counts, and sum what they add for each text.
    rare = rows.select("row", F.explode("rare").alias("word")).select("row", "word.hash", F.col("word.n").alias("times"))
    count = F.coalesce("n", F.lit(0))
    looked_up = (rare.join(counts.select("hash", "n"), "hash", "left").groupBy("row").agg(
        F.sum(F.when(count > 0, F.col("times")).otherwise(0)).alias("more_known"),
        F.sum(F.col("times") * F.log10((count + 1) / F.lit(float(vocabulary.tokens + vocabulary.types + 1)))).alias("more_base"),
        F.sum(F.col("times") * F.log10(count + UNSEEN)).alias("more_within")))
    more = {c: F.coalesce(c, F.lit(0)) for c in ("more_known", "more_base", "more_within")}
    return scored.join(looked_up, "row", "left").select(
        *names, "n_tokens", F.col("n_known") + more["more_known"], F.lit(vocabulary.tokens).cast("bigint"),
        F.col("base") + more["more_base"], F.col("chain") + F.col("within") + more["more_within"]).toDF(*kept_names, *added)


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by a model that saw six in seven of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    docs = read_table(spark, folder, "documents").select("doc_id", held_out.alias("held_out"), "text")
    return score_texts(docs, "NOT held_out")
