"""Reports over HTTP requests seen at the edge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsentry.functions.periods import utc_hour_label, utc_parts


def calendar_parts(requests: DataFrame) -> DataFrame:
    """Year, month, day and hour of each request time, in UTC."""
    parts = utc_parts(F.col("req_time"))
    return requests.select("request_id", *[c.alias(n) for n, c in parts.items()])


def bytes_totals(requests: DataFrame) -> DataFrame:
    """Per method: the byte total three ways (sum, sum from zero, sum with count).

    One aggregate computes all of them: ``sum`` (null when no bytes),
    ``coalesce(sum, 0)`` and ``sum / count`` over non-null bytes.
    """
    total = F.sum("bytes")
    return (requests.groupBy("method")
            .agg(total.alias("total_bytes"),
                 F.coalesce(total, F.lit(0)).cast("bigint").alias("total_bytes_or_zero"),
                 F.count(F.lit(1)).alias("requests"),
                 F.count("bytes").alias("bytes_rows"))
            .withColumn("mean_bytes", F.try_divide(F.col("total_bytes").cast("double"),
                                                   F.col("bytes_rows"))))


def labelled_counts_per_hour(labelled: DataFrame) -> DataFrame:
    """Requests per UTC hour and label, for labels other than 'no'."""
    return (labelled.where(F.col("label") != F.lit("no"))
            .groupBy(utc_hour_label(F.col("req_time")).alias("time_hour"), "label")
            .agg(F.count(F.lit(1)).alias("requests")))
