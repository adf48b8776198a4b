"""CSV, text and JSON files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_csv_text(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """A CSV file with a header, every column as text.

    An empty unquoted field reads as null and a quoted empty field as an empty
    string; spaces inside values are kept. ``multiline`` allows quoted values
    spanning lines, at the cost of reading each file in one task. Quotes inside
    quoted values are doubled, and backslashes stand for themselves.
    """
    return (spark.read.option("header", True).option("inferSchema", False)
            .option("multiLine", multiline).option("encoding", "UTF-8")
            .option("escape", '"').option("emptyValue", "").option("nullValue", "\u0001")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path`` (column ``value``)."""
    return spark.read.text(path)


def read_json_records(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """JSON-lines files; malformed lines are kept in ``_corrupt_record``."""
    reader = spark.read.option("mode", "PERMISSIVE") \
        .option("columnNameOfCorruptRecord", "_corrupt_record")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)
