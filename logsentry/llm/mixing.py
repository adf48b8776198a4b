"""Mix sources to target weights by hash thresholds, without sorting documents.

Every document draws a ticket, a hash of its content. A source's share is taken by
keeping the tickets below a threshold. To find it, sizes are summed by source and
leading ticket bits; only the bucket in which the budget runs out is looked at
again, by its next bits. A larger budget always keeps what a smaller one kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from logsentry.llm.storage import stored
from logsentry.sources.tables import read_table

TICKET_BITS, LEVEL_BITS, LEVELS = 36, 12, 3


def word_count(text: Column) -> Column:
    """Words between white space; null for none is 0."""
    spaced = F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\x0c\r", "     ")
    return F.size(F.array_remove(F.split(spaced, " "), "")).cast("bigint")


def ticket(*columns: Column) -> Column:
    """A number below 2^36 that depends on the given values alone."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - TICKET_BITS)


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """(source, source_size, target) from rows of source and size.

    Sources in code point order, null last, take ``weights`` in turn. The targets
    come to ``share`` times all sizes, in proportion to the weights, but stop at
    ``most`` times their source's size; what is over goes to the others by weight.
    """
    totals = stored(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "mixing")
    whole = totals.agg(F.sum("source_size")).first()[0] or 0
    # Windows without partitions: one row for each source.
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = totals.withColumn("weight", F.element_at(
        F.array(*(F.lit(float(w)) for w in weights)), (turn % len(weights) + 1).cast("int")))
    weighed = weighed.withColumn("limit", most * F.col("source_size"))
    # The target is the limit or the weight times a common level. Sources reach their
    # limits in order of limit per weight; the level is the first that the next one holds.
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    level = (share * whole - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    levels = stored(weighed.withColumn("level", level), "mixing")
    common = levels.where(F.col("level") * F.col("weight") <= F.col("limit")).agg(F.max("level")).first()[0]
    target = F.col("limit") if common is None else F.least("limit", common * F.col("weight"))
    return stored(levels.select("source", "source_size", target.alias("target")), "mixing")


def mixing_plan(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                most: int = 2) -> DataFrame:
    """(source, source_size, target, whole_copies, threshold) from rows of source, size and ticket.

    A document is taken ``whole_copies`` times, and once more if its ticket is below
    ``threshold``.
    """
    targets = source_targets(sizes, weights, share, most)
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = targets.select("*", copies.cast("int").alias("whole_copies"), F.lit(0).cast("bigint").alias("threshold")) \
        .withColumn("rest", F.col("target") - F.col("whole_copies") * F.col("source_size"))
    for depth in range(1, LEVELS + 1):
        left = TICKET_BITS - depth * LEVEL_BITS
        # Only documents whose leading bits are those of the boundary count here.
        edge = plan.select(F.col("source").alias("of"), "threshold", "rest").where("rest > 0")
        inside = sizes.join(edge, sizes["source"].eqNullSafe(edge["of"]) & (
            F.shiftright("ticket", left + LEVEL_BITS) == F.shiftright("threshold", left + LEVEL_BITS)))
        sums = inside.groupBy("source", F.shiftright("ticket", left).alias("bucket")).agg(
            F.sum("size").alias("held"), F.first("rest").alias("rest"))
        below = F.sum("held").over(Window.partitionBy("source").orderBy("bucket")) - F.col("held")
        # The bucket in which the budget runs out, or the last if rounding leaves some.
        boundary = (sums.withColumn("below", below).where("below < rest").groupBy(F.col("source").alias("of"))
                    .agg(F.max_by(F.struct("bucket", "below", "held"), "bucket").alias("edge")))
        found = plan.join(boundary, plan["source"].eqNullSafe(boundary["of"]), "left")
        rest = F.coalesce(F.col("rest") - F.col("edge.below"), F.lit(0.0))
        bucket = F.col("edge.bucket")
        if depth == LEVELS:  # take the last bucket if that comes nearer to the target
            bucket = bucket + F.when(2 * rest >= F.col("edge.held"), 1).otherwise(0)
        plan = stored(found.select(
            "source", "source_size", "target", "whole_copies",
            F.coalesce(F.shiftleft(bucket, left), "threshold").alias("threshold"), rest.alias("rest")), "mixing")
    return plan.drop("rest")


def with_copies(docs: DataFrame, plan: DataFrame, source: str = "source", drawn: str = "ticket",
                into: str = "copies") -> DataFrame:
    """Add how often the mix takes each document."""
    plan = plan.withColumnRenamed("source", "__source")
    return (docs.join(plan, docs[source].eqNullSafe(plan["__source"]), "left")
            .withColumn(into, F.col("whole_copies") + F.when(F.col(drawn) < F.col("threshold"), 1).otherwise(0))
            .drop("__source"))


def mix_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                  text: str = "text", source: str = "source", key: str = "doc_id") -> DataFrame:
    """The mixed corpus: each document as many times as the mix takes it, columns unchanged.

    Equal rows are taken or left together. Documents without words are left out only
    where their ticket is not drawn; a null source is a source of its own.
    """
    names = [f"c{i}" for i in range(len(docs.columns))]
    text, source, key = (names[docs.columns.index(x)] for x in (text, source, key))
    rows = docs.toDF(*names).withColumn("ticket", ticket(F.col(key), F.col(text)))
    sizes = stored(rows.select(F.col(source).alias("source"), word_count(F.col(text)).alias("size"), "ticket"), "mixing")
    mixed = with_copies(rows, mixing_plan(sizes, weights, share), source).where("copies > 0")
    return (mixed.select(*names, F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
            .select(*names).toDF(*docs.columns))


def mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Size, source target and words taken of every document."""
    docs = read_table(spark, folder, "documents")
    rows = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                              ticket(F.col("doc_id"), F.col("text")).alias("ticket")), "mixing")
    mixed = with_copies(rows, mixing_plan(rows.drop("doc_id")))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
