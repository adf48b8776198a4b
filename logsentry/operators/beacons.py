"""Pairs of addresses that meet at regular intervals, as malware does when it calls home."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsentry.operators.gaps import with_previous

PAIR = ["src_ip", "dst_ip"]


def beacons(contacts: DataFrame, least_gaps: int = 10, percent: int = 80, tolerance: int = 30) -> DataFrame:
    """Pairs whose contacts are a ``period`` apart, with their number and the first and last time.

    ``contacts`` has src_ip, dst_ip and ``second``, seconds since 1970; contacts of one pair in one
    second count once. A pair needs ``least_gaps`` gaps between neighbouring contacts, ``percent`` %
    of them within ``tolerance`` seconds of their median, the ``period``. Rows with a null take no part.

    The median comes from a histogram of each pair's gaps, so a pair in constant contact is never
    sorted as a whole. Gaps are counted by day, where they are found, and only the counts are gathered
    by pair. They also tell the first contact, for all gaps together lead from it to the last one.
    """
    once = contacts.select(*PAIR, "second").dropna().distinct()
    daily = (with_previous(once, PAIR).where(F.col("previous").isNotNull())
             .groupBy(*PAIR, "day", (F.col("second") - F.col("previous")).alias("gap"))
             .agg(F.count(F.lit(1)).alias("n"), F.max("second").alias("last")))
    gaps = daily.repartition(*PAIR).groupBy(*PAIR, "gap").agg(F.sum("n").alias("n"), F.max("last").alias("last"))
    pair = Window.partitionBy(*PAIR)
    counted = gaps.select("*", F.sum("n").over(pair).alias("gaps"), F.sum("n").over(pair.orderBy("gap")).alias("upto")) \
        .where(F.col("gaps") >= least_gaps)
    lower, upper = (F.min(F.when(2 * F.col("upto") >= F.col("gaps") + more, F.col("gap"))).over(pair) for more in (0, 1))
    regular = (counted.withColumn("period", (lower + upper) / 2)
               .groupBy(*PAIR, "period", "gaps")
               .agg(F.sum(F.when(F.abs(F.col("gap") - F.col("period")) <= tolerance, F.col("n")).otherwise(0)).alias("regular"),
                    F.max("last").alias("last"), F.sum(F.col("gap") * F.col("n")).alias("span"))
               .where(100 * F.col("regular") >= percent * F.col("gaps")))
    return regular.select(
        *PAIR, (F.col("gaps") + 1).alias("contacts"), "period",
        F.timestamp_seconds(F.col("last") - F.col("span")).alias("first_seen"), F.timestamp_seconds("last").alias("last_seen"))
