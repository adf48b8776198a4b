"""Attack-count series: points, latest points, growth rates and one-step forecasts.

A metric table has a period column (``time_hour`` or ``time_day``) and one
int column per attack metric. Each metric is a series; a null value reads 0
and rows of the same period add up into one point. Gaps between periods are
ignored: the point before another is the latest earlier period present.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsentry.functions.periods import MICROS_PER_HOUR, text_time_micros, utc_hour_label
from logsentry.schemas import METRICS


def metric_points(table: DataFrame, period: str, metrics: Iterable[str] = METRICS) -> DataFrame:
    """``attack_type, <period>, value``: one point per metric and period.

    The metric columns are unpivoted in place (no shuffle) and the points
    summed per (metric, period) with map-side partial sums.
    """
    metrics = list(metrics)
    long = table.unpivot([period], metrics, "attack_type", "value")
    return (long.groupBy("attack_type", period)
            .agg(F.sum(F.coalesce(F.col("value").cast("bigint"), F.lit(0))).alias("value")))


def latest_points(points: DataFrame, period: str, n: int = 2) -> DataFrame:
    """The ``n`` latest points of every series, ``pos`` 1 for the latest.

    ``row_number() <= n`` lets Spark keep only ``n`` rows per series in every
    task before the shuffle, so a long series never lands whole in one task.
    """
    order = Window.partitionBy("attack_type").orderBy(F.col(period).desc())
    return (points.withColumn("pos", F.row_number().over(order))
            .where(F.col("pos") <= n))


def predict_next(cur: Column, prev: Column) -> Column:
    """Apply the latest growth rate once more: ``trunc(cur * (1 + (cur - prev) / prev))``.

    One point (no ``prev``) predicts ``cur``; ``cur = 0`` predicts 0; ``prev =
    0`` with ``cur`` not 0 has no finite rate and predicts null. The rate is
    computed in doubles in this order and truncated toward zero.
    """
    c = cur.cast("double")
    p = prev.cast("double")
    rate = c * (F.lit(1.0) + (c - p) / p)
    return (F.when(prev.isNull(), cur)
            .when(cur == 0, F.lit(0).cast("bigint"))
            .when(prev == 0, F.lit(None).cast("bigint"))
            .otherwise(rate.try_cast("bigint")))


def forecast(points: DataFrame, period: str) -> DataFrame:
    """One forecast row per series that has a point.

    ``id`` repeats the prediction, ``business_sys`` is '0', the period is the
    last observed one and ``real_count`` its value.
    """
    last2 = latest_points(points, period, 2)
    pairs = (last2.groupBy("attack_type")
             .agg(F.max(F.when(F.col("pos") == 1, F.col(period))).alias(period),
                  F.max(F.when(F.col("pos") == 1, F.col("value"))).alias("cur"),
                  F.max(F.when(F.col("pos") == 2, F.col("value"))).alias("prev")))
    predicted = predict_next(F.col("cur"), F.col("prev"))
    return pairs.select(predicted.alias("id"), F.lit("0").alias("business_sys"), F.col(period),
                        "attack_type", F.col("cur").alias("real_count"),
                        predicted.alias("predict_count"))


def previous_points(points: DataFrame, period: str, bucket: Column) -> DataFrame:
    """Every point with the series' previous point (``prev_<period>``, ``prev_value``).

    A plain ``lag`` over a whole series would sort all of its history in one
    task. Instead the series is cut into buckets (for example the month of the
    period): ``lag`` runs inside each (series, bucket), and the first point of
    a bucket takes the last point of the latest earlier bucket, found from a
    table of one row per bucket.
    """
    bucketed = points.withColumn("_bucket", bucket)
    in_bucket = Window.partitionBy("attack_type", "_bucket").orderBy(period)
    pts = (bucketed.withColumn(f"prev_{period}", F.lag(period).over(in_bucket))
           .withColumn("prev_value", F.lag("value").over(in_bucket)))
    bucket_last = (bucketed.groupBy("attack_type", "_bucket")
                   .agg(F.max(F.struct(period, "value")).alias("_last")))
    by_bucket = Window.partitionBy("attack_type").orderBy("_bucket")
    carried = (bucket_last
               .withColumn("_carry", F.lag("_last").over(by_bucket))
               .select("attack_type", "_bucket", "_carry"))
    first_of_bucket = F.col(f"prev_{period}").isNull()
    joined = pts.join(carried, ["attack_type", "_bucket"], "left")
    return joined.select(
        "attack_type", period, "value",
        F.when(first_of_bucket, F.col("_carry")[period]).otherwise(F.col(f"prev_{period}"))
        .alias(f"prev_{period}"),
        F.when(first_of_bucket, F.col("_carry")["value"]).otherwise(F.col("prev_value"))
        .alias("prev_value"))


def growth_rates(points: DataFrame, period: str, bucket: Column) -> DataFrame:
    """Relative change from the previous point, for every point that has one."""
    with_prev = previous_points(points, period, bucket).where(F.col("prev_value").isNotNull())
    growth = F.when(F.col("prev_value") != 0,
                    (F.col("value") - F.col("prev_value")).cast("double")
                    / F.col("prev_value").cast("double"))
    return with_prev.select("attack_type", period, F.col("prev_value").alias("prev_count"),
                            F.col("value").alias("real_count"), growth.alias("growth"))


def forecast_history(points: DataFrame, period: str) -> DataFrame:
    """The forecast that :func:`forecast` would have made after every point, with the value that came next.

    A series has one row per period, so its whole history is small enough to sort in one task.
    """
    order = Window.partitionBy("attack_type").orderBy(period)
    around = points.select("*", F.lag("value").over(order).alias("prev"), F.lead("value").over(order).alias("next_count"))
    predicted = predict_next(F.col("value"), F.col("prev"))
    return around.select(predicted.alias("id"), F.lit("0").alias("business_sys"), period, "attack_type",
                         F.col("value").alias("real_count"), predicted.alias("predict_count"), "next_count")


def forecast_errors(history: DataFrame) -> DataFrame:
    """Per series: forecasts made and scored, and how far they and the latest value were off on average."""
    scored = F.col("predict_count").isNotNull() & F.col("next_count").isNotNull()

    def off(guess: str) -> Column:
        return F.avg(F.when(scored, F.abs(F.col("next_count") - F.col(guess))))

    return history.groupBy("attack_type").agg(
        F.count(F.lit(1)).alias("forecasts"), F.count(F.when(scored, 1)).alias("scored"),
        off("predict_count").alias("mean_error"), off("real_count").alias("repeat_error"))


SEASON_DAYS = 28      # days that a seasonal forecast looks back
SEASON_DECAY = 0.9    # weight of a day relative to the one after it


def seasonal_forecasts(points: DataFrame, period: str = "time_hour", past_hours: int = 168, next_hours: int = 24) -> DataFrame:
    """Forecasts of hourly series from the same hour of earlier days, weighted by age.

    One row per series for the hours present among its last ``past_hours``, with what was
    observed as ``real_count``, and for the ``next_hours`` hours after them, with null. Every
    forecast uses only hours before its own; where no earlier day has the hour, it repeats the
    latest value. The first point of a series has no forecast and no row. Periods that are not
    'yyyy-MM-dd HH:00:00' with a real date and hour take no part.
    """
    micros = text_time_micros(F.col(period))
    timed = (points.where(micros % MICROS_PER_HOUR == 0)
             .select("attack_type", F.floor(micros / MICROS_PER_HOUR).alias("hour"), "value"))
    last = timed.groupBy("attack_type").agg(F.max("hour").alias("last"))
    # From here on a series has a fixed number of rows.
    recent = timed.join(last, "attack_type").where(F.col("hour") > F.col("last") - past_hours - 24 * SEASON_DAYS - 24)
    ahead = last.select("attack_type", F.explode(F.sequence(F.col("last") + 1, F.col("last") + next_hours)).alias("hour"),
                        F.lit(None).cast("bigint").alias("value"), "last")
    day = F.floor(F.col("hour") / 24)
    weight = F.when(F.col("value").isNotNull(), F.pow(F.lit(SEASON_DECAY), F.floor(F.col("last") / 24) - day))
    same_hour = Window.partitionBy("attack_type", F.col("hour") % 24).orderBy(day).rangeBetween(-SEASON_DAYS, -1)
    before = Window.partitionBy("attack_type").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    seasonal = F.try_divide(F.sum(F.col("value") * weight).over(same_hour), F.sum(weight).over(same_hour))
    told = recent.unionByName(ahead).select(
        "attack_type", "hour", "last", F.col("value").alias("real_count"),
        F.coalesce(seasonal, F.last("value", ignorenulls=True).over(before).cast("double")).alias("forecast"))
    return (told.where((F.col("hour") > F.col("last") - past_hours) & F.col("forecast").isNotNull())
            .select("attack_type", utc_hour_label(F.timestamp_seconds(F.col("hour") * 3600)).alias(period), "real_count", "forecast"))
