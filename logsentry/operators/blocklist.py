"""Matching connections, logons and flow records against an IP blocklist.

Addresses compare exactly as text: padding spaces and case matter and nothing
is trimmed. A small blocklist is broadcast, so that the large side is filtered in
place without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsentry.operators.joins import lookup
from logsentry.operators.relational import subtract_values


def blocked_ips(blocklist: DataFrame) -> DataFrame:
    """Distinct non-null blocklisted addresses as ``blocked_ip``."""
    return (blocklist.where(F.col("ip").isNotNull())
            .select(F.col("ip").alias("blocked_ip")).distinct())


def join_blocklist(rows: DataFrame, blocklist: DataFrame, ip_col: str) -> DataFrame:
    """Every row once per matching blocklist entry (an IP listed twice gives two rows)."""
    entries = blocklist.where(F.col("ip").isNotNull()).select(F.col("ip").alias("blocked_ip"))
    return lookup(rows, entries, {ip_col: "blocked_ip"}).drop("blocked_ip")


def keep_blocklisted(rows: DataFrame, blocklist: DataFrame, ip_col: str) -> DataFrame:
    """Rows whose address is blocklisted, each once however often it is listed."""
    return lookup(rows, blocked_ips(blocklist), {ip_col: "blocked_ip"}, "left_semi")


def drop_blocklisted(rows: DataFrame, blocklist: DataFrame, ip_col: str) -> DataFrame:
    """Rows whose address equals no blocklisted address, repeats kept.

    Null equals null here, so a null address is dropped only if the list
    itself holds a null entry.
    """
    return subtract_values(rows, blocklist, [ip_col], ["ip"])


def blocklisted_values(values: DataFrame, blocklist: DataFrame, ip_col: str) -> DataFrame:
    """The distinct addresses of ``values[ip_col]`` that are blocklisted, as ``ip``.

    The semi join filters the large side against the broadcast list before the
    distinct, so only matching addresses are shuffled.
    """
    return (keep_blocklisted(values.select(ip_col), blocklist, ip_col)
            .distinct().withColumnRenamed(ip_col, "ip"))


def hits_by_department(hits: DataFrame) -> DataFrame:
    """Per asset department: joined hits, distinct connections and distinct IPs."""
    return (hits.groupBy("asset_department")
            .agg(F.count(F.lit(1)).alias("hits"),
                 F.count_distinct("id").alias("connections"),
                 F.count_distinct("dst_ip").alias("distinct_ips")))


def hits_by_list_source(rows: DataFrame, blocklist: DataFrame, ip_col: str,
                        id_col: str = "id") -> DataFrame:
    """Per blocklist source: joined hits and distinct matching rows (by ``id_col``)."""
    entries = blocklist.where(F.col("ip").isNotNull()) \
        .select(F.col("ip").alias("blocked_ip"), "list_source")
    joined = lookup(rows, entries, {ip_col: "blocked_ip"})
    return (joined.groupBy("list_source")
            .agg(F.count(F.lit(1)).alias("hits"),
                 F.count_distinct(id_col).alias("connections")))
