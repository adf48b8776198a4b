"""Appending result rows to Parquet tables and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def append_parquet(df: DataFrame, path: str) -> None:
    """Append ``df`` to the Parquet table at ``path`` (created on first write)."""
    df.write.mode("append").parquet(path)


def append_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Append ``df`` to ``path`` and return the table as now stored."""
    append_parquet(df, path)
    return spark.read.parquet(path)
