"""Appending tables to SQL stores.

With a JDBC URL the rows go through Spark's JDBC writer; a failing write
raises and fails the job. Spark commits each partition in its own
transaction, in parallel; ``atomic=True`` writes through a single partition (one
transaction, all rows or none), which suits small tables only. Without a URL the rows are appended to a table of the session catalog
stored at ``path``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                batch_size: int = 1000, num_partitions: int | None = None,
                atomic: bool = False, isolation_level: str = "READ_COMMITTED") -> None:
    """Append ``df`` to ``table`` at the full JDBC ``url``, batching inserts."""
    writer = (df.write.format("jdbc").mode("append")
              .option("url", url).option("dbtable", table)
              .option("batchsize", str(batch_size))
              .option("isolationLevel", isolation_level))
    if atomic:
        writer = writer.option("numPartitions", "1")
    elif num_partitions:
        writer = writer.option("numPartitions", str(num_partitions))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def read_jdbc(spark: SparkSession, url: str, table: str,
              properties: dict[str, str] | None = None) -> DataFrame:
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def append_catalog_table(df: DataFrame, table: str, path: str) -> DataFrame:
    """Append ``df`` to catalog table ``table`` and return the table; a new one is stored at ``path``."""
    writer = df.write.mode("append").format("parquet")
    if not df.sparkSession.catalog.tableExists(table):
        writer = writer.option("path", path)
    writer.saveAsTable(table)
    return df.sparkSession.table(table)


def add_batch(spark: SparkSession, table: str, path: str, query: str, batch_id: int) -> None:
    """Add a batch that ``write_batch`` stored under ``path`` to catalog table ``table``, once.

    The table is made with the first batch. It has the rows' columns and ``query, batch_id``,
    and can take batches from several folders.
    """
    if not spark.catalog.tableExists(table):
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} USING parquet LOCATION '{path}'")
    batch = f"query='{query}', batch_id={int(batch_id)}"
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION ({batch}) LOCATION '{path}/query={query}/batch_id={int(batch_id)}'")


def append_sql_table(df: DataFrame, table: str, path: str, url: str | None = None,
                     properties: dict[str, str] | None = None, atomic: bool = False) -> DataFrame:
    """Append to ``table`` in the store at ``url`` (JDBC) or in the session catalog.

    Returns the table as stored after the append. JDBC writes run in parallel, so that a
    failure can leave a part of the rows: let ``table`` be a staging table there, from which the
    store takes the rows in one statement. ``atomic`` writes all rows through one connection instead.
    """
    if url:
        append_jdbc(df, url, table, properties, atomic=atomic)
        return read_jdbc(df.sparkSession, url, table, properties)
    return append_catalog_table(df, table, path)
