"""The event before each event of a group, for groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400


def with_previous(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``day`` and ``previous``: the latest ``second`` of the group up to that of the row, another row's.

    A busy group is cut into days: within a day rows are compared in order, and one more row per
    group and day, sorted before all others, carries the last second over from the day with rows before.
    Rows without one of the keys or a second are left out.
    """
    by_day = [*keys, "day"]
    dated = rows.withColumn("day", F.floor(F.col("second") / DAY)).dropna(subset=by_day)
    carried = (dated.groupBy(*by_day).agg(F.max("second").alias("last"))
               .select(*by_day, F.lag("last").over(Window.partitionBy(*keys).orderBy("day")).alias("second"), F.lit(True).alias("carried"))
               .where(F.col("second").isNotNull()))
    in_day = Window.partitionBy(*by_day).orderBy("second")
    return (dated.unionByName(carried, allowMissingColumns=True).withColumn("previous", F.lag("second").over(in_day))
            .where(F.col("carried").isNull())
            .select(*by_day, *(c for c in rows.columns if c not in by_day), "previous"))
