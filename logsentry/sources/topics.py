"""Log topics as streams, in the columns the jobs use.

Every stream has ``topic, kafka_partition, kafka_offset, msg_key, value,
msg_time``. In production it comes from Kafka; a Parquet table with those
columns can be replayed as a stream of files with the same schema, which is
how the jobs are run over stored topics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsentry.sources.tables import table_path


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topics: list[str],
                 starting_offsets: str = "earliest",
                 options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to ``topics`` and keep key and value as text, with the broker time."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(sorted(set(topics))))
              .option("startingOffsets", starting_offsets))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    raw = reader.load()
    return raw.select("topic", F.col("partition").alias("kafka_partition"),
                      F.col("offset").alias("kafka_offset"),
                      F.col("key").cast("string").alias("msg_key"),
                      F.col("value").cast("string").alias("value"),
                      F.col("timestamp").alias("msg_time"))


def socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Text lines from a TCP socket (column ``value``); for trials, not for production."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def table_stream(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay table ``name`` of ``base_dir`` as a stream of its Parquet files.

    The table is either one file ``<name>.parquet`` in the folder or a folder
    of that name. Its schema comes from the stored files.
    """
    path = table_path(base_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stored = spark._jvm.org.apache.hadoop.fs.Path(path)
    if stored.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(stored).isFile():
        # A stream reads folders, so this one is told to take a single file of its folder.
        return reader.option("pathGlobFilter", stored.getName()).parquet(stored.getParent().toString())
    return reader.parquet(path)
