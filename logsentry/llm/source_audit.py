"""How the vocabulary of each source departs from the rest of its language.

A source that writes unlike the others may hold spam, boilerplate or text in another
language. The audit compares smoothed term frequencies: between every two sources of a
language, and between a source and its whole language, term by term.

Texts become terms by one pass of ``bytes.translate``, which lowers letters and blanks
separators, and one ``bytes.split``; a ``Counter`` per document gives the sparse counts
that Arrow sums within a task and Spark across tasks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from logsentry.llm.storage import stored
from logsentry.llm.words import slices
from logsentry.sources.tables import read_table

SCALE = 1_000_000_000  # frequencies are whole numbers of billionths
SMOOTHING = 5
LEAST_DOCS = 30        # a term counts if so many documents of its language have it
TOP_TERMS = 50

# Terms are runs of ASCII letters and non-ASCII characters.
_TERM_BYTES = bytes(byte + 32 if 0x41 <= byte <= 0x5A else byte if byte >= 0x80 or 0x61 <= byte <= 0x7A else 0x20
                    for byte in range(256))
_COUNTS = "lang string, source string, term string, docs bigint, n bigint"
_SUMS = "lang string, a int, b int, value bigint"


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents and occurrences of every term by language and source, summed per slice of texts."""
    for batch in batches:
        for part in slices(batch, "text"):
            groups: dict[tuple[str, str], int] = {}
            of, terms, counts = [], [], []
            for lang, source, text in zip(*(column.to_pylist() for column in part.columns)):
                found = Counter(text.translate(_TERM_BYTES).split())
                of += [groups.setdefault((lang, source), len(groups))] * len(found)
                terms += found
                counts += found.values()
            table = pa.table({"of": pa.array(of, pa.int32()), "term": pa.array(terms, pa.binary()),
                              "n": pa.array(counts, pa.int64())})
            summed = table.group_by(["of", "term"], use_threads=False).aggregate([("n", "count"), ("n", "sum")])
            langs, sources = (pa.array([g[i] for g in groups], pa.string()).take(summed["of"]) for i in (0, 1))
            yield from pa.table({"lang": langs, "source": sources, "term": summed["term"].cast(pa.string()),
                                 "docs": summed["n_count"], "n": summed["n_sum"]}).to_batches()


def _frequency(count: Column, total: Column, terms: Column) -> Column:
    """``1 + floor(SCALE * (count + SMOOTHING) / (total + SMOOTHING * terms))`` in whole numbers."""
    above = (count + SMOOTHING).cast("decimal(24,0)") * F.lit(SCALE).cast("decimal(10,0)")
    below = (total + SMOOTHING * terms).cast("decimal(24,0)")
    return F.call_function("div", above, below) + 1


def _pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Summed differences of every two sources of a language over the terms of a batch.

    A row is a term: ``given`` lists its frequency in the sources that have it, and
    ``bases`` the frequency of an absent term in each source.
    """
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        for lang in set(langs):
            rows = batch.filter(pa.array(langs == lang))
            bases = np.array(rows.column("bases")[0].as_py(), np.int64)
            size = max(1, (8 << 20) // (8 * len(bases)))  # a block of frequencies takes 8 MB
            for start in range(0, rows.num_rows, size):
                given = rows.column("given").slice(start, size)
                dense = np.repeat(bases[None], len(given), 0)
                cells = given.flatten()
                lengths = given.value_lengths().to_numpy()
                dense[np.repeat(np.arange(len(given)), lengths), cells.field("i").to_numpy()] = cells.field("p").to_numpy()
                for a in range(len(bases) - 1):
                    sums = np.abs(dense[:, a + 1:] - dense[:, a:a + 1]).sum(0)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(sums), pa.string()), pa.array(np.full(len(sums), a), pa.int32()),
                         pa.array(np.arange(a + 1, len(bases)), pa.int32()), pa.array(sums)],
                        names=["lang", "a", "b", "value"])


def source_divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                      least_docs: int = LEAST_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank): how each source differs, in two parts.

    ``pair`` rows hold the distance to every other source of the language, summed over
    its terms, largest first. ``term`` rows hold the ``top_terms`` terms that the source
    uses more than its language does, by how much more. Equal values rank by item.

    Null texts, languages and sources count as ''. Every source of a language is listed
    against the others even if no text of it has a term; a language without a term in
    ``least_docs`` documents has distances of 0. Repeated rows count as often as they
    occur, other columns don't matter, and an empty table gives no rows.
    """
    rows = docs.select(F.coalesce(F.col(lang), F.lit("")).alias("lang"), F.coalesce(F.col(source), F.lit("")).alias("source"),
                       F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    counted = (rows.mapInArrow(_count_terms, _COUNTS)
               .groupBy("lang", "source", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n")))
    # One entry for each source that has the term, never more than the language has sources.
    kept = stored(counted.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("sources"))
        .where(F.col("docs") >= least_docs), "source_audit")
    uses = kept.select("lang", "term", F.col("n").alias("lang_n"), F.inline("sources"))
    languages = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    totals = uses.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = stored(
        rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(languages, "lang", "left")
        .select("*", (F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1).alias("i"))
        .fillna(0, ["total", "terms", "lang_total"]), "source_audit")

    cells = uses.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "i", _frequency(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
        _frequency(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("q"))
    terms = cells.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                        (F.col("p") - F.col("q")).alias("value"))

    absent = groups.where("terms > 0").groupBy("lang").agg(F.transform(
        F.sort_array(F.collect_list(F.struct("i", _frequency(F.lit(0), F.col("total"), F.col("terms")).alias("p")))),
        lambda x: x["p"]).alias("bases"))
    sums = (cells.groupBy("lang", "term").agg(F.collect_list(F.struct("i", "p")).alias("given"))
            .join(absent, "lang").select("lang", "given", "bases")
            .mapInArrow(_pair_sums, _SUMS).groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))
    both = sums.unionByName(sums.select("lang", F.col("b").alias("a"), F.col("a").alias("b"), "value"))
    one, other = (groups.select("lang", F.col("source").alias(name), F.col("i").alias(place))
                  for name, place in (("source", "a"), ("item", "b")))
    pairs = (one.join(other, "lang").where("a <> b").join(both, ["lang", "a", "b"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [part.withColumn("rank", F.row_number().over(order)) for part in (pairs, terms)]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= top_terms))


def source_report(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of the ``documents`` table."""
    return source_divergence(read_table(spark, folder, "documents"))
