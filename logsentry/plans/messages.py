"""Jobs over raw log-topic messages (``topic_messages``, Kafka's columns)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsentry.operators import messages as ops
from logsentry.operators.rules import tag_records
from logsentry.schemas import WEBURL_FIELDS
from logsentry.sources.tables import read_table


def _messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "topic_messages")


def parse_login_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """windowslogin messages read into the logon fields, malformed ones kept aside."""
    return ops.parse_logins(ops.of_topic(_messages(spark, base_dir), "windowslogin"))


def quarantine_bad_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages of any topic whose value is not a JSON object."""
    return ops.bad_messages(_messages(spark, base_dir))


def dedupe_redeliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each (topic, partition, offset) once."""
    return ops.drop_redeliveries(_messages(spark, base_dir))


def count_by_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic: messages, distinct messages and bad messages."""
    return ops.counts_by_topic(_messages(spark, base_dir))


def late_messages_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic: how far broker time lags behind the event time in the message."""
    return ops.lateness_by_topic(_messages(spark, base_dir))


def topic_schema_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic and top-level JSON key: how many messages carry it, with which kinds."""
    return ops.field_profile(_messages(spark, base_dir))


def json_field_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """The url field of every weburl message as text."""
    parsed = ops.with_parsed(ops.of_topic(_messages(spark, base_dir), "weburl"), ["url"])
    return parsed.select("kafka_partition", "kafka_offset", F.col(ops.PARSED)["url"].alias("url"))


def tag_requests_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every weburl JSON record with attacktype set to its URL label."""
    records = ops.parsed_objects(ops.of_topic(_messages(spark, base_dir), "weburl"), WEBURL_FIELDS)
    tagged = tag_records(records, read_table(spark, base_dir, "url_rules"))
    return tagged.select("kafka_partition", "kafka_offset", "value")
