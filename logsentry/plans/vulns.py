"""Jobs that attach known vulnerabilities to assets and read search replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsentry.operators import vulns as ops
from logsentry.operators.blocklist import blocked_ips
from logsentry.session import new_run_dir
from logsentry.sinks.tables import append_and_read
from logsentry.sources.tables import read_table

DEFAULT_TERMS = "linux 7"
DEFAULT_SIZE = 10


def vulnerability_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every asset's best-matching known vulnerability: title, type and score level."""
    assets = read_table(spark, base_dir, "host_assets").select("asset_id", "osname", "osversion")
    return ops.lookup_assets(assets, read_table(spark, base_dir, "vuln_catalog"))


def asset_vuln_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Assets per type and score level of their best match, unmatched included."""
    return ops.summary_by_type(vulnerability_lookup(spark, base_dir))


def asset_exposure_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per asset: best vulnerability, suspicious connections and how many reach blocklisted IPs."""
    assets = read_table(spark, base_dir, "host_assets").select("asset_id", "asset_name",
                                                                "osname", "osversion")
    vulns = ops.lookup_assets(assets, read_table(spark, base_dir, "vuln_catalog"))
    ips = blocked_ips(read_table(spark, base_dir, "ip_blocklist"))
    conns = read_table(spark, base_dir, "connections").select("asset_id", "dst_ip")
    flagged = conns.join(ips, conns["dst_ip"] == ips["blocked_ip"], "left")
    per_asset = (flagged.groupBy("asset_id")
                 .agg(F.count(F.lit(1)).alias("connections"),
                      F.count("blocked_ip").alias("blocklisted")))
    return (vulns.join(per_asset, "asset_id", "left")
            .select("asset_id", "asset_name", "title", "score_level",
                    F.coalesce("connections", F.lit(0)).alias("connections"),
                    F.coalesce("blocklisted", F.lit(0)).alias("blocklisted")))


def term_search(spark: SparkSession, base_dir: str, terms: str = DEFAULT_TERMS,
                size: int = DEFAULT_SIZE) -> DataFrame:
    """The best ``size`` catalogue documents holding every token of ``terms``."""
    return ops.term_search(read_table(spark, base_dir, "vuln_catalog"), terms, size)


def search_first_hit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Title, type and score level of the first hit of every saved search reply."""
    return ops.first_hit(read_table(spark, base_dir, "search_responses"))


def vuln_search_ranked(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most relevant catalogue documents for every OS in the inventory, from a stored search index."""
    index = append_and_read(spark, ops.search_index(read_table(spark, base_dir, "vuln_catalog")),
                            f"{new_run_dir(spark, 'search_index')}/tokens")
    return ops.ranked_search(ops.os_queries(read_table(spark, base_dir, "host_assets")), index)
