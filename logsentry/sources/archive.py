"""Reading hour-partitioned Parquet archives."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The whole archive, with ``year, month, day, hour`` as int columns."""
    return spark.read.option("basePath", path).parquet(path)


def read_archive_hour(spark: SparkSession, path: str, hour: dt.datetime) -> DataFrame:
    """The rows of one archived UTC hour; only that hour's folder is read.

    The filter is on the partition columns, so Spark prunes every other
    folder before listing files.
    """
    archive = read_archive(spark, path)
    return archive.where((F.col("year") == hour.year) & (F.col("month") == hour.month)
                         & (F.col("day") == hour.day) & (F.col("hour") == hour.hour))


# Folder names of an archive laid out as bare <year>/<month>/<day>/<hour>/ paths.
_BARE_HOUR_PATH = r"/([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})/([0-9]{1,2})/[^/]*$"


def read_bare_hour_tree(spark: SparkSession, path: str) -> DataFrame:
    """An archive stored as ``<path>/<year>/<month>/<day>/<hour>/`` folders without
    ``key=value`` names, with ``year, month, day, hour`` taken from each file's path.

    The files are found recursively; the parts come from the file path Spark
    records for every row, so no listing happens on the Spark driver.
    """
    rows = spark.read.option("recursiveFileLookup", "true").parquet(path)
    file_path = F.col("_metadata.file_path")
    parts = {name: F.regexp_extract(file_path, _BARE_HOUR_PATH, i).cast("int")
             for i, name in enumerate(["year", "month", "day", "hour"], start=1)}
    return rows.select(*rows.columns, *[c.alias(n) for n, c in parts.items()])
