"""Jobs that match connections, logons and flow records against the IP blocklist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsentry.operators import blocklist as ops
from logsentry.operators.messages import PARSED, of_topic, parsed_objects
from logsentry.schemas import NETSTDS_FIELDS
from logsentry.sources.tables import read_table


def _blocklist(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ip_blocklist")


def blocklist_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Suspicious connections to blocklisted IPs, once per matching entry."""
    return ops.join_blocklist(read_table(spark, base_dir, "connections"),
                              _blocklist(spark, base_dir), "dst_ip")


def blocklist_hits_by_department(spark: SparkSession, base_dir: str) -> DataFrame:
    """Blocklisted connection hits per asset department."""
    connections = read_table(spark, base_dir, "connections").select("id", "dst_ip", "asset_department")
    return ops.hits_by_department(ops.join_blocklist(connections, _blocklist(spark, base_dir), "dst_ip"))


def connections_not_blocklisted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Suspicious connections whose destination is not blocklisted."""
    return ops.drop_blocklisted(read_table(spark, base_dir, "connections"),
                                _blocklist(spark, base_dir), "dst_ip")


def blocked_ips_seen_in_logins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Blocklisted addresses that also appear as logon sources."""
    return ops.blocklisted_values(read_table(spark, base_dir, "login_events"),
                                  _blocklist(spark, base_dir), "srcip")


def blocklisted_login_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logon records whose source address is blocklisted."""
    return ops.keep_blocklisted(read_table(spark, base_dir, "login_events"),
                                _blocklist(spark, base_dir), "srcip")


def netstds_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """netstds messages whose value is a JSON object, with the flow fields parsed."""
    messages = of_topic(read_table(spark, base_dir, "topic_messages"), "netstds")
    return parsed_objects(messages, NETSTDS_FIELDS).withColumn("_ip", F.col(PARSED)["ip"])


def blocklist_semi(spark: SparkSession, base_dir: str) -> DataFrame:
    """netstds records whose ip is blocklisted, raw."""
    hits = ops.keep_blocklisted(netstds_records(spark, base_dir), _blocklist(spark, base_dir), "_ip")
    return hits.select("kafka_partition", "kafka_offset", "value")


def blocklist_hit_rows(records: DataFrame) -> DataFrame:
    """The stored columns of a flow-record hit; numbers become bigint."""
    p = F.col(PARSED)
    return records.select(
        "kafka_partition", "kafka_offset",
        p["ip"].alias("ip"), p["port"].try_cast("bigint").alias("port"),
        p["proto"].alias("proto"), p["bytes"].try_cast("bigint").alias("bytes"),
        p["time"].alias("time"))


def blocklist_hits_by_source_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Blocklisted connection hits per blocklist source, each connection once per source."""
    return ops.hits_by_list_source(read_table(spark, base_dir, "connections").select("id", "dst_ip"),
                                   _blocklist(spark, base_dir), "dst_ip")
