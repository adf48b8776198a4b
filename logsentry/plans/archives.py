"""Jobs over archived logon tables and exported files.

These take the location of what they read: an hour-partitioned logon archive
(as written by ``logsentry.sinks.archive``) or a CSV export of findings.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsentry.session import new_run_dir
from logsentry.sinks.archive import HOUR_PARTITIONS, compact_partitions, partition_files
from logsentry.sinks.sql import append_sql_table
from logsentry.sinks.tables import append_and_read
from logsentry.sources.archive import read_archive_hour
from logsentry.sources.files import read_csv_text
from logsentry.streaming.batches import BATCH, replace_batches, stored_parts

DEFAULT_HOUR = dt.datetime(2024, 3, 15, 13)


def login_archive_hour(spark: SparkSession, archive_path: str,
                       hour: dt.datetime = DEFAULT_HOUR) -> DataFrame:
    """The logon records archived under one UTC hour, with the partition columns."""
    return read_archive_hour(spark, archive_path, hour)


def export_archive_to_sql(spark: SparkSession, archive_path: str, table: str = "login_archive",
                          url: str | None = None, atomic: bool = False) -> DataFrame:
    """Copy an archived logon table into a SQL table unchanged; returns the table.

    With ``url`` the table is in that JDBC store and written in parallel; name a staging table
    there, from which the store takes the rows in one statement once all have arrived. A small
    archive can go into its table at once with ``atomic``, in a single transaction. Without ``url`` it is a session
    catalog table under this run's folder, whose files appear only when the
    whole write commits.
    """
    archive = spark.read.parquet(archive_path)
    name = table if url else f"{table}_{uuid.uuid4().hex[:8]}"
    path = f"{new_run_dir(spark, 'sql_exports')}/{table}"
    return append_sql_table(archive, name, path, url=url, atomic=atomic)


def scan_csv_findings(spark: SparkSession, csv_path: str) -> DataFrame:
    """Suspicious-connection findings from a CSV file with a header, all columns as text."""
    return read_csv_text(spark, csv_path, multiline=True)


def compact_topic_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """Merge the small files that stream batches left per topic and hour; returns what each partition now holds.

    ``archive_path`` is a batch store partitioned by topic and hour. The large files take the place
    of the small ones at once, after the row counts were compared; until then, and after any
    failure, readers see the old files. Batches that arrive later are merged by the next run.
    """
    keys = ["topic", *HOUR_PARTITIONS]

    def write(parts: list[DataFrame], folder: str) -> DataFrame:
        columns = [c for c in parts[0].columns if c not in BATCH]
        # Listing the files reads the whole archive, so the list is stored for all who need it.
        files = append_and_read(spark, partition_files(parts, [*keys, *BATCH]), f"{new_run_dir(spark, 'archive_compaction')}/files")
        compact_partitions([p.select(*columns) for p in parts], files, folder, keys)
        return files.where(F.col("batch_id").isNotNull())

    replace_batches(spark, archive_path, write)
    return reduce(DataFrame.unionByName, [
        p.select(*keys, "value", "_metadata.file_path") for p in stored_parts(spark, archive_path)]).groupBy(*keys).agg(
            F.count(F.lit(1)).alias("messages"),
            F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("bigint").alias("value_bytes"),
            F.count_distinct("file_path").cast("int").alias("files"))
