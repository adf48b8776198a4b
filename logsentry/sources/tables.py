"""Named Parquet tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``.

    Only the columns and rows a query uses are read: Catalyst pushes column
    pruning and filters into the Parquet scan.
    """
    return spark.read.parquet(table_path(base_dir, name))


def register_views(spark: SparkSession, base_dir: str, names: list[str]) -> None:
    """Register each table as a temporary view of the same name for SQL."""
    for name in names:
        read_table(spark, base_dir, name).createOrReplaceTempView(name)
