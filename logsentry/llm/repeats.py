"""Remove long byte strings that repeat anywhere in the corpus, by merging sorted suffixes.

Whether a string of ``LENGTH`` bytes starts at two places is decided by suffixes that
begin at anchors. Every such string picks one anchor inside itself by its content
alone, so equal strings pick the same, and only about one position in 150 is one.
Tasks sort the suffixes at their anchors into runs and front-code them: of each, only
what differs from the one before is exchanged. Loser trees then merge the runs. They
know how much each head shares with the last suffix written, and compare bytes only
after that. Suffixes that lie together share a known prefix; with the bytes before
their anchors this tells which strings are equal.

A passage that very many texts share in different surroundings would bring all of
them to one merge. Where an anchor is that common, the strings around it are counted
by their hashes instead, which Spark adds up in every task first.
"""

from __future__ import annotations

import hashlib
import math
import uuid
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from logsentry.llm.storage import stored
from logsentry.llm.words import slices, text_bytes
from logsentry.sources.tables import read_table

LENGTH = 400                    # bytes of a string that counts as a repeat
GRAM = 100                      # bytes after an anchor that decide whether it is picked
REACH = LENGTH - GRAM + 1       # places in a string at which its anchor can be
CHUNK = 1 << 20                 # positions looked at together
RUN_BYTES = 24 << 20            # suffix bytes sorted together in a task
ENTRIES_A_BUCKET = 20_000
CROWDED = 20_000                # anchors alike from which on their strings are counted by hash

_MIX = np.random.default_rng(20).integers(1, 2**63, 256, np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_POWERS = np.cumprod(np.full(CHUNK + 2 * LENGTH, _BASE, np.uint64))
_INVERSES = np.cumprod(np.full(CHUNK + 2 * LENGTH, pow(_BASE, -1, 1 << 64), np.uint64))


def _scrambled(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def find_anchors(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Lines of anchor position, first and last string start that pick it, and hash of its gram.

    ``raw`` holds texts one after the other from ``offsets``; strings don't cross texts.
    """
    found = []
    ends = offsets[1:]
    for at in range(0, len(raw) - LENGTH + 1, CHUNK):
        part = raw[at:at + CHUNK + LENGTH - 1]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_MIX[part] * _POWERS[:len(part)], out=sums[1:])
        grams = _scrambled((sums[GRAM:] - sums[:-GRAM]) * _INVERSES[:len(part) - GRAM + 1])
        # The smallest gram in reach of each start; the leftmost of equal ones.
        low = np.uint64((1 << 21) - 1)
        keys = np.full(-(-len(grams) // REACH) * REACH, ~np.uint64(0))
        keys[:len(grams)] = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
        blocks = keys.reshape(-1, REACH)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        starts = len(part) - LENGTH + 1
        picked = (np.minimum(behind[:starts], ahead[REACH - 1:REACH - 1 + starts]) & low).astype(np.int64)
        inside = np.zeros(starts + 1, np.int64)  # starts of strings that end inside their text
        first = np.clip(offsets[:-1] - at, 0, starts)
        last = np.clip(np.maximum(ends - LENGTH + 1, offsets[:-1]) - at, 0, starts)
        np.add.at(inside, first, 1)
        np.add.at(inside, last, -1)
        good = np.cumsum(inside[:-1]) > 0
        change = np.concatenate([[True], (picked[1:] != picked[:-1]) | (good[1:] != good[:-1]), [True]])
        edges = np.flatnonzero(change)
        begin, end = edges[:-1], edges[1:] - 1
        begin, end = begin[good[begin]], end[good[begin]]
        anchor = picked[begin]
        found.append(np.stack([anchor + at, begin + at, end + at, grams[anchor].view(np.int64)], axis=1))
    return np.concatenate(found) if found else np.zeros((0, 4), np.int64)


ANCHOR = "array<struct<at:int,first:int,last:int,gram:bigint>>"
_ANCHOR = pa.struct([("at", pa.int32()), ("first", pa.int32()), ("last", pa.int32()), ("gram", pa.int64())])


def _with_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            offsets, raw = text_bytes(part.column("text"))
            found = find_anchors(raw, offsets)
            owner = np.searchsorted(offsets, found[:, 1], side="right") - 1
            inner = [pa.array((found[:, k] - offsets[owner]).astype(np.int32)) for k in range(3)]
            anchors = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(owner, np.arange(part.num_rows + 1)), pa.int32()),
                pa.StructArray.from_arrays([*inner, pa.array(found[:, 3])], fields=list(_ANCHOR)))
            yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(np.diff(offsets)), anchors],
                                             ["key", "size", "anchors"])


def shared_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """How many bytes ``a`` and ``b`` start with alike; the first ``known`` are not compared."""
    end = min(len(a), len(b))
    x, y = a[known:end], b[known:end]
    if x == y:
        return end
    apart = int.from_bytes(x, "big") ^ int.from_bytes(y, "big")
    return end - (apart.bit_length() + 7) // 8


RUNS = ("bucket int, run string, shared array<int>, rest array<binary>, before array<binary>, "
        "nearest array<int>, times array<int>, entry array<int>, gram bigint, begin int, strings array<bigint>, "
        "places array<struct<entry:int,key:binary,at:int>>")


def _string_hashes(raw: bytes) -> np.ndarray:
    """A hash of each string of ``LENGTH`` bytes in ``raw``."""
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_MIX[np.frombuffer(raw, np.uint8)] * _POWERS[:len(raw)], out=sums[1:])
    return _scrambled((sums[LENGTH:] - sums[:-LENGTH]) * _INVERSES[:len(raw) - LENGTH + 1]).view(np.int64)


def _sorted_runs(held: dict, buckets: int) -> Iterator[dict]:
    """A front-coded run for each bucket, and the places of its entries."""
    run, by, places = uuid.uuid4().hex, defaultdict(list), []
    for entry, ((after, before, nearest, gram, crowded), at) in enumerate(held.items()):
        if crowded:
            yield {"bucket": -2, "run": run, "entry": [entry], "times": [len(at)], "gram": gram,
                   "begin": -len(before), "strings": _string_hashes(before + after)}
        else:
            by[gram % buckets].append((after, before, nearest, len(at), entry))
        places += [{"entry": entry, "key": key, "at": x} for key, x in at]
    for bucket, entries in by.items():
        entries.sort()
        last, shared, rest = b"", [], []
        for after, *_ in entries:
            shared.append(shared_prefix(last, after))
            rest.append(after[shared[-1]:])
            last = after
        _, before, nearest, times, entry = zip(*entries)
        yield {"bucket": bucket, "run": run, "shared": shared, "rest": rest, "before": before,
               "nearest": nearest, "times": times, "entry": entry}
    for at in range(0, len(places), 10_000):
        yield {"bucket": -1, "run": run, "places": places[at:at + 10_000]}


def merged(runs: list[tuple[list[int], list[bytes]]]) -> Iterator[tuple[int, int, int]]:
    """(run, index, bytes shared with the suffix before) in sorted order, by a loser tree."""
    count = len(runs)
    heads, known, at = [b""] * count, [0] * count, [0] * count
    for i, (_, rest) in enumerate(runs):
        heads[i], known[i] = (rest[0], 0) if rest else (b"", -1)  # -1: the run has ended

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; what the loser shares with the winner is known from then on."""
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        if known[a] < 0:
            return a, b
        x, y = heads[a], heads[b]
        same = shared_prefix(x, y, known[a])
        if x[same:same + 1] > y[same:same + 1]:
            a, b = b, a
        known[b] = same
        return a, b

    losers, winners = [0] * count, [0] * count + list(range(count))
    for node in range(count - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1]
    while known[best] >= 0:
        yield best, at[best], known[best]
        at[best] += 1
        shared, rest = runs[best]
        if at[best] < len(rest):
            known[best] = shared[at[best]]
            heads[best] = heads[best][:known[best]] + rest[at[best]]
        else:
            known[best] = -1
        node = (best + count) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2


def _repeated(shared: np.ndarray, before: list[bytes], nearest: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted suffixes: how far before its anchor each one's first and last repeated string starts.

    -1 where none repeats.
    """
    farthest = np.array([len(b) for b in before])
    back = np.zeros((len(before), REACH), np.uint64)
    for i, b in enumerate(before):
        back[i, 1:len(b) + 1] = _MIX[np.frombuffer(b, np.uint8)[::-1]]
    back[:, 1:] *= _POWERS[:REACH - 1]
    np.cumsum(back, axis=1, out=back)
    first, last = np.full(len(before), -1), np.full(len(before), -1)
    for d in range(REACH):
        rows = np.flatnonzero((nearest <= d) & (d <= farthest))
        if not len(rows):
            continue
        group = np.cumsum(shared < LENGTH - d)[rows].astype(np.uint64)  # equal from the anchor on
        _, which = np.unique(_scrambled(back[rows, d] + group * np.uint64(_BASE)), return_inverse=True)
        rows = rows[np.bincount(which, times[rows])[which] > 1]
        first[rows] = d
        last[rows] = np.where(last[rows] < 0, d, last[rows])
    return first, last


def _merge_bucket(table: pa.Table) -> pa.Table:
    rows = table.to_pylist()
    runs = [(r["shared"], r["rest"]) for r in rows]
    out: list[tuple[str, int, int, int]] = []
    held: list[tuple[int, int, int]] = []

    def settle() -> None:
        part = [(rows[r], i) for r, i, _ in held]
        first, last = _repeated(np.array([s for *_, s in held]), [r["before"][i] for r, i in part],
                                np.array([r["nearest"][i] for r, i in part]), np.array([r["times"][i] for r, i in part]))
        for k in np.flatnonzero(first >= 0):
            row, i = part[k]
            out.append((row["run"], row["entry"][i], -int(first[k]), LENGTH - int(last[k])))
        held.clear()

    for one in merged(runs):
        if one[2] < GRAM and len(held) >= 2_000:  # nothing before can equal what follows
            settle()
        held.append(one)
    if held:
        settle()
    columns = list(zip(*out)) or [()] * 4
    return pa.table({"run": pa.array(columns[0], pa.string()), **{
        n: pa.array(c, pa.int32()) for n, c in zip(("entry", "begin", "end"), columns[1:])}})


def _counted_strings(runs: DataFrame) -> DataFrame:
    """(run, entry, begin, end) of the repeated strings around crowded anchors."""
    strings = runs.where("bucket = -2").select(
        "run", F.get("entry", F.lit(0)).alias("entry"), F.get("times", F.lit(0)).alias("times"), "gram",
        F.col("begin").alias("from"), F.posexplode("strings").alias("at", "string"))
    again = stored(strings.groupBy("gram", "string").agg(F.sum("times").alias("n")).where("n > 1").drop("n"), "repeats")
    begin = F.col("from") + F.col("at")
    return strings.join(again, ["gram", "string"], "left_semi").groupBy("run", "entry").agg(
        F.min(begin).alias("begin"), (F.max(begin) + LENGTH).alias("end"))


def repeated_spans(docs: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """(key, spans) of the texts with repeated strings, from rows of key and text.

    ``key`` must be equal for equal texts only. Spans are byte positions, end excluded,
    unsorted and overlapping; null texts are empty.
    """
    table = stored(docs.select("key", "text").mapInArrow(_with_anchors, f"key binary, size bigint, anchors {ANCHOR}"), "repeats")
    # Texts that occur twice are repeated from end to end.
    copies = (table.where(F.col("size") >= LENGTH).groupBy("key").agg(F.count("*").alias("n"), F.first("size").alias("size"))
              .where("n > 1").select("key", F.lit(0).alias("begin"), F.col("size").cast("int").alias("end")))
    # An anchor whose gram is seen once has no repeated string.
    grams = table.select(F.explode("anchors.gram").alias("gram")).groupBy("gram").agg(F.count("*").alias("n"))
    grams = stored(grams.where("n > 1").select("gram", (F.col("n") >= crowded).alias("crowded")), "repeats")
    likely = table.select("key", F.explode("anchors").alias("anchor")).select("key", "anchor", "anchor.gram")
    likely = stored(likely.join(grams, "gram").groupBy("key")
                    .agg(F.collect_set(F.struct("anchor.*", "crowded")).alias("anchors")), "repeats")
    entries = likely.agg(F.sum(F.size("anchors"))).first()[0] or 0
    buckets = math.ceil(entries / ENTRIES_A_BUCKET) or 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, held, size, last = None, defaultdict(list), 0, None

        def written() -> Iterator[pa.RecordBatch]:
            for row in _sorted_runs(held, buckets):
                yield pa.RecordBatch.from_pylist([row], schema=_RUNS)

        for batch in batches:
            for key, text, anchors in zip(*(batch.column(c) for c in ("key", "text", "anchors"))):
                if (key := key.as_py()) == last:  # the same text again
                    continue
                last, raw = key, text.as_py().encode()
                for a in anchors.as_py():
                    at, first = a["at"], a["first"]
                    one = (raw[at:a["last"] + LENGTH], raw[first:at], at - a["last"], a["gram"], a["crowded"])
                    size += 0 if one in held else len(one[0]) + len(one[1])
                    held[one].append((key, at))
                if size >= RUN_BYTES:
                    yield from written()
                    held, size = defaultdict(list), 0
        yield from written()

    runs = stored(docs.select("key", "text").join(likely, "key").mapInArrow(run, RUNS), "repeats")
    found = runs.where("bucket >= 0").drop("places", "gram", "begin", "strings").groupBy("bucket").applyInArrow(
        _merge_bucket, "run string, entry int, begin int, end int")
    places = runs.where("bucket = -1").select("run", F.explode("places").alias("place")).select("run", "place.*")
    spans = (places.join(stored(found.unionByName(_counted_strings(runs)), "repeats"), ["run", "entry"])
             .select("key", (F.col("at") + F.col("begin")).alias("begin"), (F.col("at") + F.col("end")).alias("end")))
    return stored(spans.unionByName(copies).groupBy("key")
                  .agg(F.collect_set(F.struct("begin", "end")).alias("spans")), "repeats")


_RUNS = pa.schema([
    ("bucket", pa.int32()), ("run", pa.string()), ("shared", pa.list_(pa.int32())), ("rest", pa.list_(pa.binary())),
    ("before", pa.list_(pa.binary())), ("nearest", pa.list_(pa.int32())), ("times", pa.list_(pa.int32())),
    ("entry", pa.list_(pa.int32())),
    ("gram", pa.int64()), ("begin", pa.int32()), ("strings", pa.list_(pa.int64())),
    ("places", pa.list_(pa.struct([("entry", pa.int32()), ("key", pa.binary()), ("at", pa.int32())])))])


def cut(raw: bytes, spans: list[dict] | None) -> tuple[bytes, int]:
    """What is left without ``spans``, and how many separate pieces went."""
    left, at, pieces = [], 0, 0
    for begin, end in sorted((s["begin"], s["end"]) for s in spans or ()):
        if begin > at or not pieces:
            left.append(raw[at:begin])
            pieces += 1
        at = max(at, end)
    return b"".join([*left, raw[at:]]), pieces


def _cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            texts = [(t.as_py() or "").encode() for t in part.column("text")]
            done = [cut(t, s.as_py()) for t, s in zip(texts, part.column("spans"))]
            rest = [c for c in part.schema.names if c not in ("text", "spans")]
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in rest), pa.array([len(t) for t in texts], pa.int64()),
                 pa.array([len(t) - len(d) for t, (d, _) in zip(texts, done)], pa.int64()),
                 pa.array([n for _, n in done], pa.int64()),
                 pa.array([hashlib.sha256(d).hexdigest() for d, _ in done]),
                 pa.array([d.decode(errors="ignore") for d, _ in done], pa.string())],
                [*rest, "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"])


def remove_repeats(docs: DataFrame, text: str = "text", crowded: int = CROWDED) -> DataFrame:
    """Add ``kept_text``, each text without its repeated strings, with counts of bytes and pieces.

    All copies of a string go, also inside one text. ``kept_sha256`` is of the bytes left;
    ``kept_text`` leaves out characters that a cut went through. ``text`` goes, and so do
    columns named like those added.
    """
    added = ("n_bytes bigint", "n_removed bigint", "n_spans bigint", "kept_sha256 string", "kept_text string")
    rest = [c for c in docs.columns if c not in (text, *(a.split()[0] for a in added))]
    names = [f"c{i}" for i in range(len(rest))]
    rows = docs.select(*rest, text).toDF(*names, "text").withColumn(
        "key", F.unhex(F.md5(F.coalesce("text", F.lit("")))))
    spans = repeated_spans(rows, crowded)
    joined = rows.join(spans, "key", "left").select(*names, "text", "spans")
    kinds = ", ".join([*(f"{n} {f.dataType.simpleString()}" for n, f in zip(names, docs.select(*rest).schema)), *added])
    return joined.mapInArrow(_cut_texts, kinds).toDF(*rest, *(a.split()[0] for a in added))


def repeat_report(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated strings of 400 bytes leaves of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeats(docs)
