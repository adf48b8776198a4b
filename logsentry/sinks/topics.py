"""Publishing rows as messages on a topic.

With brokers configured, rows go to Kafka through Spark's Kafka sink with
``acks=all``, so a write returns only after every in-sync replica has the
messages. Where no broker is reachable the same ``key, value`` messages are
written as Parquet under a folder per topic, which the file-based topic
reader (``logsentry.sources.topics``) replays like a topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def as_messages(df: DataFrame, key: str | None = None, keep_nulls: bool = True) -> DataFrame:
    """``key, value``: each row as a JSON object; null fields are JSON null when ``keep_nulls``."""
    options = {"ignoreNullFields": "false" if keep_nulls else "true"}
    key_col = F.col(key).cast("string") if key else F.lit(None).cast("string")
    return df.select(key_col.alias("key"),
                     F.to_json(F.struct(*df.columns), options).alias("value"))


def publish_kafka(messages: DataFrame, bootstrap_servers: str, topic: str,
                  options: dict[str, str] | None = None) -> None:
    """Write ``key, value`` messages to ``topic`` and wait for all replicas."""
    writer = (messages.write.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("kafka.acks", "all")
              .option("topic", topic))
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()


def publish_files(messages: DataFrame, folder: str, topic: str) -> None:
    """Append ``key, value`` messages to the file-backed topic ``<folder>/<topic>``."""
    messages.select("key", "value").write.mode("append").parquet(f"{folder}/{topic}")


def read_topic_files(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{topic}")
