"""Jobs that read documents as lines and count their words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logsentry.operators import text as ops
from logsentry.sources.tables import read_table


def _documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "documents").select("doc_id", "text")


def scan_text_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line of every document, numbered from 1."""
    return ops.lines(_documents(spark, base_dir))


def split_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every comma-separated token of every document line."""
    return ops.tokens(ops.lines(_documents(spark, base_dir)), ",")


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every space-separated word over all document lines."""
    return ops.word_counts(ops.lines(_documents(spark, base_dir)))
