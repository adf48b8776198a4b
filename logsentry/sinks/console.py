"""Printing rows as a side effect."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame


def _print_partition(rows) -> None:
    for row in rows:
        print(json.dumps(row.asDict(), default=str, ensure_ascii=False))


def print_rows(df: DataFrame) -> None:
    """Print every row as one JSON line on the console of the task that holds it.

    Rows are printed where they are, by each task, never gathered on the
    Spark driver.
    """
    df.foreachPartition(_print_partition)


def print_stream(stream: DataFrame, checkpoint: str, trigger_seconds: int | None = None):
    """Start printing every row of a stream to the console; returns the running query."""
    writer = stream.writeStream.format("console").option("truncate", False) \
        .option("checkpointLocation", checkpoint).outputMode("append")
    if trigger_seconds:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()
