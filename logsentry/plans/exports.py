"""Jobs that deliver results to other systems: search indexes, topics, SQL stores, consoles.

Each job writes under a fresh folder of the session's checkpoint root and
returns what it wrote, read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from logsentry.operators.alerts import alert_documents, network_alerts
from logsentry.operators.blocklist import keep_blocklisted
from logsentry.operators.bursts import detect_login_bursts
from logsentry.operators.vulns import keyed_documents
from logsentry.plans.blocklist import blocklist_hit_rows, netstds_records
from logsentry.session import new_run_dir
from logsentry.sinks import console, search, sql, topics
from logsentry.sources.tables import read_table

ALERT_TOPIC = "forcebreak_alerts"


def index_alert_docs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every normalised network alert as one JSON document, null fields left out."""
    docs = alert_documents(network_alerts(read_table(spark, base_dir, "topic_messages")))
    path = f"{new_run_dir(spark, 'alert_index')}/alerts"
    search.write_documents(docs, path)
    return search.read_documents(spark, path)


def search_docs_keyed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The vulnerability catalogue as documents keyed by doc_id, nulls kept."""
    docs = keyed_documents(read_table(spark, base_dir, "vuln_catalog"))
    path = f"{new_run_dir(spark, 'vuln_index')}/vulnerabilities"
    search.write_keyed_documents(docs, path)
    return search.read_keyed_documents(spark, path)


def publish_alerts_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every brute-force alert as a message on the alert topic."""
    alerts = detect_login_bursts(read_table(spark, base_dir, "login_events"))
    folder = new_run_dir(spark, "topics")
    topics.publish_files(topics.as_messages(alerts), folder, ALERT_TOPIC)
    return topics.read_topic_files(spark, folder, ALERT_TOPIC)


def sink_console_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Print every brute-force alert to the console; returns the alerts printed."""
    alerts = detect_login_bursts(read_table(spark, base_dir, "login_events"))
    console.print_rows(alerts)
    return alerts


def export_blocklist_hits(spark: SparkSession, base_dir: str, url: str | None = None,
                          table: str = "blocklist_hits") -> DataFrame:
    """netstds records with a blocklisted ip, parsed and appended to a SQL table.

    With ``url`` the table is in that JDBC store; otherwise it is a table of
    the session catalog under this run's folder.
    """
    records = netstds_records(spark, base_dir)
    hits = blocklist_hit_rows(keep_blocklisted(records, read_table(spark, base_dir, "ip_blocklist"),
                                               "_ip"))
    run_dir = new_run_dir(spark, "sql_exports")
    name = table if url else f"{table}_{uuid.uuid4().hex[:8]}"
    return sql.append_sql_table(hits, name, f"{run_dir}/{table}", url=url)
