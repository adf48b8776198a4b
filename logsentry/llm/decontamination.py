"""Benchmark passages in training documents, found through an FM-index per shard.

A shard's words become numbers: those that no phrase has all count as a gap, and
stretches too short for any phrase are left out. Over the rest stands an FM-index,
whose ranks come from a wavelet matrix. Phrases are searched backwards, all at
once, and their places are found by stepping back to sampled suffix positions.
Places are merged into spans for each document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from logsentry.llm.storage import stored
from logsentry.llm.words import ALPHANUMERIC, Words, slices
from logsentry.sources.tables import read_table

SPANS = "array<struct<begin:bigint,end:bigint>>"


class FmIndex:
    """Backward search and location over numbers from 1 to ``largest``; zeros part texts that no match crosses."""

    def __init__(self, symbols: np.ndarray, largest: int, sample: int = 8):
        text = np.append(symbols, 0).astype(np.int64)
        suffixes = _suffix_array(text)
        before = text[suffixes - 1]
        self.starts = np.searchsorted(np.sort(text), np.arange(largest + 2))
        self._before = before
        # Sampled: every few positions, and where a gap comes before.
        kept = (suffixes % sample == 0) | (before == 0)
        self._kept, self._at, self._suffixes = kept, np.cumsum(kept) - 1, suffixes[kept]
        # Wavelet matrix: per bit, ones so far; zeros move to the front for the next bit.
        self._levels = []
        for bit in range(largest.bit_length() - 1, -1, -1):
            ones = (before >> bit & 1).astype(bool)
            self._levels.append((bit, np.concatenate([[0], np.cumsum(ones)]), int((~ones).sum())))
            before = np.concatenate([before[~ones], before[ones]])

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often ``symbol`` comes before a suffix in the rows up to ``row``."""
        low = np.zeros_like(row)
        for bit, ones, zeros in self._levels:
            one = (symbol >> bit & 1).astype(bool)
            low = np.where(one, zeros + ones[low], low - ones[low])
            row = np.where(one, zeros + ones[row], row - ones[row])
        return row - low

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First row and the row after the last for each phrase, one phrase a line."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self._before), np.int64)
        for column in range(phrases.shape[1] - 1, -1, -1):
            symbol = phrases[:, column]
            low = self.starts[symbol] + self.rank(symbol, low)
            high = np.maximum(self.starts[symbol] + self.rank(symbol, high), low)
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of each row's suffix."""
        rows, steps = rows.copy(), np.zeros_like(rows)
        while len(open_ := np.flatnonzero(~self._kept[rows])):
            symbol = self._before[rows[open_]]
            rows[open_] = self.starts[symbol] + self.rank(symbol, rows[open_])
            steps[open_] += 1
        return self._suffixes[self._at[rows]] + steps


def _suffix_array(text: np.ndarray) -> np.ndarray:
    """Positions by suffix. Each zero counts as a mark of its own, so suffixes end there."""
    n, gaps = len(text), text == 0
    rank = np.where(gaps, np.cumsum(gaps) - 1, text + gaps.sum())
    step = 1
    while True:
        after = np.zeros(n, np.int64)
        after[:-step or n] = rank[step:] + 1
        after[gaps] = 0
        key = rank * (max(n, int(rank.max())) + 2) + after
        order = np.argsort(key, kind="stable")
        new = np.cumsum(np.concatenate([[0], key[order][1:] != key[order][:-1]]))
        rank = np.empty(n, np.int64)
        rank[order] = new
        if new[-1] == n - 1 or step >= n:
            return order
        step *= 2


def _phrases(items: list[tuple[str, str]], window: int) -> tuple[pa.Array, dict[int, np.ndarray], dict[int, np.ndarray]]:
    """The items' distinct words; by length, the distinct windows; and (window, item) pairs."""
    words = Words(pa.array([text or "" for _, text in items], pa.string()), ALPHANUMERIC)
    codes, distinct = words.encode()
    by: dict[int, list] = {}
    for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
        length = min(window, b - a)
        if length:
            rows = np.lib.stride_tricks.sliding_window_view(codes[a:b], length) + 1
            by.setdefault(length, []).append((rows, np.full(len(rows), i)))
    windows, owners = {}, {}
    for length, parts in by.items():
        rows, owner = (np.concatenate(x) for x in zip(*parts))
        windows[length], which = np.unique(rows.astype(np.int64), axis=0, return_inverse=True)
        owners[length] = np.unique(np.stack([which.ravel(), owner], axis=1), axis=0)
    return distinct, windows, owners


def _find(texts: pa.Array, vocabulary: pa.Array, windows: dict[int, np.ndarray],
          owners: dict[int, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words per text; hit flag per word; distinct (text, item) pairs."""
    words = Words(texts, ALPHANUMERIC)
    counts, hit = np.diff(words.first), np.zeros(len(words) + 1, np.int64)
    none = np.zeros((0, 2), np.int64)
    if not windows or not len(words):
        return counts, hit[:-1] > 0, none
    codes, distinct = words.encode()
    known = pc.fill_null(pc.index_in(distinct, value_set=vocabulary), -1).to_numpy(zero_copy_only=False) + 1
    symbols = np.insert(known[codes], words.first[1:-1], 0).astype(np.int64)  # a gap between texts
    places = np.insert(np.arange(len(words)), words.first[1:-1], -1)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], symbols > 0, [0]]).astype(np.int8)))
    begin, end = edges[::2], edges[1::2]
    long_ = end - begin >= min(windows)
    keep = np.zeros(len(symbols) + 2, np.int8)
    np.add.at(keep, begin[long_], 1)
    np.add.at(keep, end[long_] + 1, -1)  # with the gap after it
    keep = np.cumsum(keep[:-1])[:len(symbols)] > 0
    symbols, places = symbols[keep], places[keep]
    if not len(symbols):
        return counts, hit[:-1] > 0, none
    index, pairs = FmIndex(symbols, len(vocabulary)), []
    for length, phrases in windows.items():
        low, high = index.search(phrases)
        size = high - low
        which = np.repeat(np.arange(len(phrases)), size)
        rows = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(low, size)
        at = places[index.locate(rows)]
        np.add.at(hit, at, 1)
        np.add.at(hit, at + length, -1)
        text = np.searchsorted(words.first, at, side="right") - 1
        seen = np.unique(np.stack([text, which], axis=1), axis=0)
        owner = owners[length]
        first, last = (np.searchsorted(owner[:, 0], seen[:, 1], side=s) for s in ("left", "right"))
        times = last - first
        of = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(first, times)
        pairs.append(np.stack([np.repeat(seen[:, 0], times), owner[of, 1]], axis=1))
    return counts, np.cumsum(hit)[:-1] > 0, np.unique(np.concatenate(pairs), axis=0)


def _lists(owner: np.ndarray, count: int, values: pa.Array) -> pa.Array:
    """Values, sorted by owner, as one list for each of ``count`` owners."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(count + 1)), pa.int32()), values)


def _hits(texts: pa.Array, ids: pa.Array, phrases: tuple) -> list[pa.Array]:
    """For each text its number of words, the spans hit and the items that they come from."""
    counts, hit, pairs = _find(texts, *phrases)
    first = np.concatenate([[0], np.cumsum(counts)])
    before = np.concatenate([[False], hit[:-1]])[:len(hit)]
    after = np.concatenate([hit[1:], [False]])[:len(hit)]
    heads, tails = np.zeros(len(hit), bool), np.zeros(len(hit), bool)
    heads[first[:-1][counts > 0]], tails[first[1:][counts > 0] - 1] = True, True
    begin = np.flatnonzero(hit & (heads | ~before))
    end = np.flatnonzero(hit & (tails | ~after)) + 1
    owner = np.searchsorted(first, begin, side="right") - 1
    spans = pa.StructArray.from_arrays([pa.array(begin - first[owner]), pa.array(end - first[owner])], ["begin", "end"])
    named = ids.take(pa.array(pairs[:, 1])) if len(pairs) else ids.slice(0, 0)
    return [pa.array(counts.astype(np.int64)), _lists(owner, len(counts), spans), _lists(pairs[:, 0], len(counts), named)]


ADDED = ["n_words", "hit_spans", "hit_items"]


def _search(docs: DataFrame, text: str, items: Broadcast, window: int) -> DataFrame:
    """``docs`` with ``ADDED`` for the items of one block."""
    schema = docs.select("*", F.lit(0).cast("bigint").alias("n_words"), F.array().cast(SPANS).alias("hit_spans"),
                         F.array().cast("array<string>").alias("hit_items")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = pa.array([i for i, _ in items.value], pa.string())
        phrases = _phrases(items.value, window)
        for batch in batches:
            for part in slices(batch, text):
                yield pa.RecordBatch.from_arrays([*part.columns, *_hits(part.column(text), ids, phrases)],
                                                 [*part.schema.names, *ADDED])

    return docs.mapInArrow(run, schema)


def find_phrases(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                 item_text: str = "text", window: int = 13, keep_text: bool = True,
                 block_bytes: int = 8 << 20) -> DataFrame:
    """Add ``n_words``, ``hit_spans`` and ``hit_items`` to every document, in place of columns so named.

    A phrase is any ``window`` consecutive words of an item, or all words of a shorter
    one. Words are runs of ASCII letters and digits and non-ASCII characters, A-Z
    lower-cased. ``hit_spans`` are word positions (end excluded) covered by phrases,
    merged; ``hit_items`` the ids, as strings, of the items they come from. Items go
    to the tasks in blocks of about ``block_bytes``, each searched in all documents. Where
    there are several, a block's hits are stored before the next block is sent out.
    Null texts have no words. Items without an id are searched too, but ``hit_items`` can't name them.
    """
    items = items.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text")).dropna(subset="text").distinct()
    whole = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(whole / block_bytes) or 1
    names = [f"c{i}" for i in range(len(docs.columns))]
    said, rows = names[docs.columns.index(text)], docs.toDF(*names)
    kept = {new: old for new, old in zip(names, docs.columns) if old not in ADDED and (keep_text or new != said)}

    def sent(block: int) -> Broadcast:
        own = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        return docs.sparkSession.sparkContext.broadcast([(r["id"], r["text"]) for r in own])

    if blocks == 1:
        found = _search(rows, said, sent(0), window)
    else:
        rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "decontamination")
        hits = []
        for block in range(blocks):
            shared = sent(block)
            own = _search(rows.select("row", said), said, shared, window).select("row", *ADDED)
            hits.append(stored(own if block == 0 else own.where(F.size("hit_spans") > 0), "decontamination"))
            shared.destroy()
        together = reduce(DataFrame.unionByName, hits).groupBy("row").agg(
            F.max("n_words").alias("n_words"), merged_spans(F.flatten(F.collect_list("hit_spans"))).alias("hit_spans"),
            F.flatten(F.collect_list("hit_items")).alias("hit_items"))
        found = rows.join(together, "row")
    return found.select(*kept, "n_words", "hit_spans", F.array_compact(F.array_distinct("hit_items")).alias("hit_items")) \
        .toDF(*kept.values(), *ADDED)


def merged_spans(spans: Column) -> Column:
    """Sorted spans with overlapping and touching ones joined."""
    def add(done: Column, s: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        grown = F.struct(last["begin"].alias("begin"), F.greatest(last["end"], s["end"]).alias("end"))
        return F.when(s["begin"] <= last["end"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(grown))) \
            .otherwise(F.concat(done, F.array(s)))
    return F.aggregate(F.sort_array(spans), F.array().cast(SPANS), add)


def with_verdict(found: DataFrame) -> DataFrame:
    """Add ``n_hit`` and ``contaminated``: phrases cover a twentieth of the document's words or more."""
    n_hit = F.aggregate("hit_spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["begin"])
    return found.withColumn("n_hit", n_hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def drop_contaminated(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """The documents that aren't contaminated, whole and with their columns as they are."""
    names = [f"c{i}" for i in range(len(docs.columns))]
    found = find_phrases(docs.toDF(*names), items, names[docs.columns.index(text)])
    return with_verdict(found).where(~F.col("contaminated")).select(*names).toDF(*docs.columns)


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark words and items found in every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = with_verdict(find_phrases(docs, read_table(spark, folder, "benchmark"), keep_text=False))
    return found.select("doc_id", "n_words", "n_hit", F.size("hit_items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("hit_items"), ","), 256).alias("items_sha256"),
                        "contaminated", "hit_spans")
