"""Quality rules whose limits adapt to each language and source.

Fixed cutoffs suit one kind of text. Here every measure's limit comes from the
quartiles of the documents of the same language and source, read from mergeable
quantile sketches. The fewer documents a source has, the more its quartiles lean
towards those of its language, and a small language's towards the whole corpus's.
Documents are then joined to their limits. Everything is a Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from logsentry.llm.storage import stored
from logsentry.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
# Each measure with the least distance from its upper quartile to its limit, so
# that a source of nearly equal documents doesn't reject ordinary ones.
MEASURES = {"symbol_share": 0.05, "upper_share": 0.15, "dup_line_share": 0.3,
            "repeat_share": 0.2, "word_length": 3.0}
SPREADS = 3.0   # limit: the upper quartile plus so many times the distance between quartiles
LEANING = 50    # the larger group's quartiles weigh as much as so many documents


def with_measures(docs: DataFrame, text: str = "text", into: str = "measures") -> DataFrame:
    """Add a struct of counts and shares over the whole text; null texts count as empty."""
    value = F.coalesce(F.col(text), F.lit(""))
    # Each step names its results, so that the next ones use them without computing them again.
    split = docs.select(
        "*", F.translate(value, "\t\n\x0b\x0c\r", "     ").alias("_spaced"),
        F.filter(F.split(value, "\n"), lambda x: x.rlike(r"[^ \t\x0B\f\r]")).alias("_lines"),
        (F.length(value) - F.length(F.translate(value, SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
        (F.length(value) - F.length(F.translate(value, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))).alias("_upper"))
    worded = split.select(
        *docs.columns, "n_symbols", "_upper", F.array_remove(F.split("_spaced", " "), "").alias("_words"),
        F.length(F.replace("_spaced", F.lit(" "), F.lit(""))).cast("bigint").alias("word_chars"),
        F.size("_lines").alias("_n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"))
    counts = [*docs.columns, "n_symbols", "_upper", "word_chars", "_n_lines", "n_dup_lines"]
    hashed = worded.select(*counts, F.size("_words").cast("bigint").alias("n_words"), F.when(
        F.size("_words") >= 3, F.transform(
            F.sequence(F.lit(0), F.size("_words") - 3),
            lambda i: F.xxhash64(*(F.get("_words", i + k) for k in range(3))))).alias("_windows"))
    counts.append("n_words")
    # Equal windows lie next to each other once sorted with their positions.
    ordered = hashed.select(*counts, F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))).alias("_ordered"))
    repeated = ordered.select(*counts, F.sort_array(F.transform(F.filter("_ordered", lambda x, i: (
        x["h"].eqNullSafe(F.get("_ordered", i - 1)["h"]) | x["h"].eqNullSafe(F.get("_ordered", i + 1)["h"]))),
        lambda x: x["i"])).alias("_at"))
    covered = repeated.select(*counts, F.coalesce(F.aggregate(
        F.transform("_at", lambda p, i: F.least(F.lit(3), F.coalesce(F.get("_at", i + 1) - p, F.lit(3)))),
        F.lit(0).cast("bigint"), lambda total, n: total + n), F.lit(0).cast("bigint")).alias("n_repeat_words"))

    def share(a: str, b: str, name: str) -> Column:
        return F.coalesce(F.try_divide(F.col(a).cast("double"), F.col(b)), F.lit(0.0)).alias(name)

    return covered.select(*docs.columns, F.struct(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        share("n_symbols", "word_chars", "symbol_share"), share("_upper", "word_chars", "upper_share"),
        share("n_dup_lines", "_n_lines", "dup_line_share"), share("n_repeat_words", "n_words", "repeat_share"),
        share("word_chars", "n_words", "word_length"),
        ((F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))).alias("base_failed")).alias(into))


def adaptive_limits(measured: DataFrame, lang: str = "lang", source: str = "source",
                    measures: str = "measures") -> DataFrame:
    """(lang, source, limits): the highest acceptable value of each measure.

    One sketch per language, source and measure is built where the rows are and
    merged across tasks. Documents that fail the base rule don't count.
    """
    part = F.col(measures)
    sketches = stored(
        measured.where(~part["base_failed"]).groupBy(F.col(lang).alias("lang"), F.col(source).alias("source"))
        .agg(F.count("*").alias("n"), *(F.kll_sketch_agg_double(part[m]).alias(m) for m in MEASURES)), "quality")
    merge = [F.sum("n").alias("n"), *(F.kll_merge_agg_double(m).alias(m) for m in MEASURES)]
    ends = {f"{m}_{end}": (m, q) for m in MEASURES for end, q in (("low", 0.25), ("high", 0.75))}

    def quartiles(sketch: DataFrame) -> DataFrame:
        return sketch.select(*(c for c in ("lang", "source") if c in sketch.columns), "n", F.struct(
            *(F.kll_sketch_get_quantile_double(m, F.lit(q)).alias(end) for end, (m, q) in ends.items())).alias("own"))

    def leaning(n: Column, own: Column, larger: Column) -> Column:
        return F.struct(*(((n * own[end] + LEANING * larger[end]) / (n + LEANING)).alias(end) for end in ends))

    corpus = quartiles(sketches.groupBy().agg(*merge).where("n > 0")).first()
    whole = F.struct(*(F.lit(corpus["own"][end] if corpus else None).cast("double").alias(end) for end in ends))
    by_lang = quartiles(sketches.groupBy("lang").agg(*merge)).select("lang", leaning(F.col("n"), F.col("own"), whole).alias("larger"))
    leant = (quartiles(sketches).alias("o").join(by_lang.alias("l"), F.expr("o.lang <=> l.lang"))
             .select("o.lang", "o.source", leaning(F.col("n"), F.col("own"), F.col("larger")).alias("at")))
    limits = ((F.col("at")[f"{m}_high"] + F.greatest(F.lit(least), SPREADS * (F.col("at")[f"{m}_high"] - F.col("at")[f"{m}_low"])))
              .alias(m) for m, least in MEASURES.items())
    return stored(leant.select("lang", "source", F.struct(*limits).alias("limits")), "quality")


def judge(measured: DataFrame, limits: DataFrame, lang: str = "lang", source: str = "source",
          measures: str = "measures", into: str = "kept") -> DataFrame:
    """Add whether each document passes the base rule and its group's limits."""
    right = limits.toDF("__lang", "__source", "__limits")
    over = F.lit(False)
    for m in MEASURES:
        over = over | F.coalesce(F.col(measures)[m] > F.col("__limits")[m], F.lit(False))
    return (measured.join(right, measured[lang].eqNullSafe(right["__lang"])
                          & measured[source].eqNullSafe(right["__source"]), "left")
            .withColumn(into, F.when(over, False).otherwise(~F.col(measures)["base_failed"]))
            .drop("__lang", "__source", "__limits"))


def keep_good_documents(docs: DataFrame, text: str = "text", lang: str = "lang",
                        source: str = "source") -> DataFrame:
    """The documents that pass, with their columns as they are, whatever their names.

    Null languages and sources are groups of their own; null or empty texts fail.
    """
    names = [f"c{i}" for i in range(len(docs.columns))]
    text, lang, source = (names[docs.columns.index(x)] for x in (text, lang, source))
    measured = stored(with_measures(docs.toDF(*names), text), "quality")
    judged = judge(measured, adaptive_limits(measured, lang, source), lang, source)
    return judged.where("kept").select(*names).toDF(*docs.columns)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    measured = stored(with_measures(docs).drop("text"), "quality")
    return judge(measured, adaptive_limits(measured)).select(
        "doc_id", "measures.n_words", "measures.word_chars", "measures.n_symbols", "measures.n_dup_lines",
        "measures.n_repeat_words", "measures.base_failed", "kept", "lang", "source")
