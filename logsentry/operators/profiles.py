"""One profile per address of all it did and suffered in any log."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sightings(rows: DataFrame, kind: str, source: str, target: str, micros: Column) -> DataFrame:
    """(ip, kind, micros): each record once for its source and once for its target."""
    ends = F.array(F.struct(F.col(source).alias("ip"), F.lit(f"{kind}_from").alias("kind")),
                   F.struct(F.col(target).alias("ip"), F.lit(f"{kind}_to").alias("kind")))
    return rows.select(micros.alias("micros"), F.inline(ends)).where(F.col("ip").isNotNull())


def address_profiles(parts: list[DataFrame], kinds: list[str], blocked: DataFrame) -> DataFrame:
    """Counts per kind and side, first and last time, and whether the address is ``blocked`` (each ip once).

    ``parts`` are tables of :func:`sightings`. Tasks add up their own records first, so an address
    that is in most records costs one row a task.
    """
    seen = reduce(DataFrame.unionByName, parts)
    counts = [F.count(F.when(F.col("kind") == f"{kind}_{side}", 1)).alias(f"{kind}_{side}") for kind in kinds for side in ("from", "to")]
    profiles = seen.groupBy("ip").agg(F.timestamp_micros(F.min("micros")).alias("first_seen"),
                                      F.timestamp_micros(F.max("micros")).alias("last_seen"), *counts)
    return profiles.join(blocked, F.col("ip") == F.col("blocked_ip"), "left") \
        .withColumn("blocklisted", F.col("blocked_ip").isNotNull()).drop("blocked_ip")
