"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering.

A document's fingerprint has a bit set where over half of its word shingles'
64-bit hashes have it set. Two documents are linked when their fingerprints
differ in few bits, and linked documents form groups.

Candidates come from the pigeonring principle. The 64 bits form a ring of eight
segments. If two fingerprints differ in at most three bits, then from some
segment on, every chain of consecutive segments stays within its share of the
differences: ``l`` segments differ in at most ``3 * l / 8`` bits. So the first two
segments of that chain are equal and the first five differ in one bit at most,
which leaves two of the third to fifth equal as well. Each fingerprint is filed
under the 24 keys of 32 bits that this allows. Those that share a key are held
against the budgets of the chain that the key begins, and only what stays within
them is compared in full. A near pair meets under the key of its own chain. Where
too many share a key, its other bits are parted in four: three differences leave
one part equal, which makes four longer keys of fewer fingerprints each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from logsentry.llm.components import connected_components
from logsentry.llm.storage import stored
from logsentry.llm.words import Words, slices
from logsentry.sources.tables import read_table

SEGMENTS, MAX_BITS = 8, 3
_CHAIN_PICKS = ((0, 1, 2, 3), (0, 1, 2, 4), (0, 1, 3, 4))
CROWDED = 4096  # fingerprints under a key that are compared with each other at most


def fingerprint_texts(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """SimHash of each text as uint64; a text without words has fingerprint 0.

    Shingles are lower-cased, joined by single spaces and hashed with XXH64 of
    seed 42; repeated shingles count each time. A text of fewer words than a
    shingle has one shingle, all its words.
    """
    words = Words(texts)
    counts = np.diff(words.first)
    shingles = np.where(counts > 0, np.maximum(counts - shingle_words + 1, 1), 0)
    starts = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(shingles, out=starts[1:])
    owner = np.repeat(np.arange(len(counts)), shingles)
    head = words.first[owner] + np.arange(starts[-1]) - starts[owner]
    tail = np.minimum(head + shingle_words, words.first[owner + 1]) - 1
    # The words again, with exactly one space after each.
    lengths = words.end - words.begin + 1
    begin = np.zeros(len(words) + 1, np.int64)
    np.cumsum(lengths, out=begin[1:])
    joined = np.full(int(begin[-1]), 32, np.uint8)
    gaps = np.zeros(int(begin[-1]), bool)
    gaps[begin[1:] - 1] = True
    joined[~gaps] = words.data[words._inside]
    raw, digest = joined.tobytes(), xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(raw[b:e], 42) for b, e in
                          zip(begin[head].tolist(), (begin[tail + 1] - 1).tolist())),
                         np.uint64, len(head))
    out = np.zeros(len(counts), np.uint64)
    some = np.flatnonzero(shingles)
    step = 1 << 18  # shingles unpacked at a time
    votes = np.zeros((len(counts), 64), np.int64)
    for at in range(0, len(hashes), step):
        part = hashes[at:at + step]
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        own = owner[at:at + step]
        edges = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
        votes[own[edges]] += np.add.reduceat(bits, edges, axis=0, dtype=np.int32)
    set_bits = (2 * votes[some] > shingles[some][:, None]).astype(np.uint8)
    out[some] = np.packbits(set_bits, axis=1, bitorder="little").view(np.uint64).ravel()
    return out


def with_fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = 3,
                      into: str = "fingerprint") -> DataFrame:
    """Add the SimHash of ``text`` as a bigint column; other columns stay as they are."""
    schema = docs.select("*", F.lit(0).cast("bigint").alias(into)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                found = fingerprint_texts(part.column(text), shingle_words).view(np.int64)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found)],
                                                 [*part.schema.names, into])

    return docs.mapInArrow(run, schema)


def near_in_chain(apart: np.ndarray, start: int) -> tuple[np.ndarray, ...]:
    """Where differences ``apart`` have at most three bits, by the chain from segment ``start``.

    Chains grow by the lengths at which the budget is about to rise. Each step looks only at
    what the one before left; the last is the comparison in full.
    """
    left = None
    for length in (2, 5, 7, 8):
        chain = np.uint64(sum(255 << 8 * ((start + s) % SEGMENTS) for s in range(length)))
        within = np.bitwise_count((apart if left is None else apart[left]) & chain) <= MAX_BITS * length // SEGMENTS
        left = np.nonzero(within) if left is None else tuple(x[within] for x in left)
    return left


def bucket_links(prints: np.ndarray, start: int, block: int = 512) -> list[tuple[int, int]]:
    """Links that connect the distinct fingerprints of one key as all near pairs of its chain would.

    Works outwards: each fingerprint reached looks for its neighbours among those
    not yet reached, so a bucket gives fewer links than it has fingerprints.
    """
    links, left = [], prints
    while len(left) > 1:
        front, left = left[:1], left[1:]
        while len(front) and len(left):
            here, front = front[:block], front[block:]
            rows, columns = near_in_chain(here[:, None] ^ left[None, :], start)
            reached, first = np.unique(columns, return_index=True)
            links += zip(here[rows[first]].tolist(), left[reached].tolist())
            front = np.r_[front, left[reached]]
            left = np.delete(left, reached)
    return links


def _near_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of pairs (a, b) under a key of the chain from ``start``, those that are near."""
    for batch in batches:
        a, b = (batch.column(k).to_numpy().view(np.uint64) for k in range(2))
        starts = batch.column(2).to_numpy()
        for start in np.unique(starts):
            own = np.flatnonzero(starts == start)
            near, = near_in_chain(a[own] ^ b[own], int(start))
            yield batch.select(["a", "b"]).take(pa.array(own[near]))


def _near_in_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for prints, start in zip(batch.column(0), batch.column(1).to_pylist()):
            links = np.array(bucket_links(np.sort(prints.values.to_numpy().view(np.uint64)), start), np.uint64)
            a, b = links.reshape(-1, 2).T.copy().view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def _longer_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each (print, mask, start) four times, with a quarter of the bits outside the mask added to it."""
    for batch in batches:
        prints, masks, starts = (batch.column(k).to_numpy() for k in range(3))
        for mask in np.unique(masks):
            own = masks == mask
            for part in np.array_split([b for b in range(64) if not int(mask) >> b & 1], 4):
                longer = np.uint64(int(mask) % (1 << 64) | sum(1 << int(b) for b in part)).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(prints[own]), pa.array(np.full(own.sum(), longer)), pa.array(starts[own])],
                                                 ["print", "mask", "start"])


def fingerprint_links(prints: DataFrame, column: str = "fingerprint", crowded: int = CROWDED) -> DataFrame:
    """Links (a, b) between distinct fingerprints at three or fewer differing bits.

    The links connect exactly the fingerprints that all near pairs connect. ``prints``
    lists each fingerprint once.
    """
    masks = [(sum(255 << 8 * ((start + s) % SEGMENTS) for s in chain), start) for start in range(SEGMENTS) for chain in _CHAIN_PICKS]
    ways = F.array(*(F.struct(F.lit(int(np.uint64(m).view(np.int64))).cast("bigint").alias("mask"), F.lit(start).alias("start"))
                     for m, start in masks))
    filed = prints.select(F.col(column).alias("print"), F.inline(ways))
    key, links = ["mask", "start", "held"], []
    while True:
        keyed = filed.select("print", "mask", "start", F.col("print").bitwiseAND(F.col("mask")).alias("held"))
        shared = stored(keyed.groupBy(key).agg(F.count("*").alias("n"), F.min("print").alias("a"), F.max("print").alias("b"))
                        .where("n > 1"), "simhash")
        several = keyed.join(shared.where((F.col("n") > 2) & (F.col("n") <= crowded)).select(key), key, "left_semi")
        links += [shared.where("n = 2").select("a", "b", "start").mapInArrow(_near_pairs, "a bigint, b bigint"),
                  several.groupBy(key).agg(F.collect_list("print").alias("prints")).select("prints", "start")
                  .mapInArrow(_near_in_buckets, "a bigint, b bigint")]
        full = shared.where(F.col("n") > crowded).select(key)
        if full.isEmpty():
            return reduce(DataFrame.unionByName, links).distinct()
        filed = stored(keyed.join(full, key, "left_semi").select("print", "mask", "start")
                       .mapInArrow(_longer_keys, "print bigint, mask bigint, start int").distinct(), "simhash")


def near_duplicate_groups(prints: DataFrame, member: str = "doc_id",
                          column: str = "fingerprint") -> DataFrame:
    """(fingerprint, component, group) for every distinct fingerprint.

    ``prints`` has a row per document. Components are closed under links, and
    ``group`` is the smallest ``member`` of any document in the component; null
    members are passed over unless there is no other.
    """
    own = stored(prints.groupBy(column).agg(F.min(member).alias("smallest")), "simhash")
    linked = connected_components(fingerprint_links(own, column))
    labelled = (own.join(linked, own[column] == linked["node"], "left")
                .select(own[column], "smallest", F.coalesce("component", own[column]).alias("component")))
    groups = labelled.groupBy("component").agg(F.min("smallest").alias("group"))
    return stored(labelled.join(groups, "component").select(column, "component", "group"), "simhash")


def drop_near_duplicates(docs: DataFrame, text: str = "text", order: str = "doc_id",
                         shingle_words: int = 3) -> DataFrame:
    """Keep one document of each near-duplicate group, that with the smallest ``order``.

    Columns stay as they are, whatever their names. Of equal rows one stays; null
    texts count as empty, and all empty texts form a group.
    """
    names = [f"c{i}" for i in range(len(docs.columns))]
    at = {name: names[docs.columns.index(name)] for name in (text, order)}
    rows = docs.toDF(*names).withColumn("row", F.monotonically_increasing_id())
    rows = stored(with_fingerprints(rows, at[text], shingle_words), "simhash")
    narrow = rows.select("row", F.col(at[order]).alias("member"), "fingerprint")
    groups = near_duplicate_groups(narrow, "member")
    first = F.min(F.struct(F.col("member").isNull(), "member", "row"))
    winners = (narrow.join(groups, "fingerprint")
               .groupBy("component").agg(first["row"].alias("row")))
    return rows.join(winners.select("row"), "row", "left_semi").select(*names).toDF(*docs.columns)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document, named by its smallest doc_id."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    prints = stored(with_fingerprints(docs).drop("text"), "simhash")
    groups = near_duplicate_groups(prints)
    return (prints.join(groups, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    F.col("group").alias("component_id")))
