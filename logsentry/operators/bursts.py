"""Brute-force detection over logon records.

A burst is a group of logon records that agree on every burst key; a group of
``threshold`` or more records raises one ``forcebreak`` alert. Keys compare
exactly (case, white space and the text of ``collecttime`` matter) and nulls
group together. Groups that differ only in ``loginresult`` or
``collectequpip`` give identical alert rows, and all of them are kept.

The grouping is one hash aggregate: each task counts its own rows per key
(map-side combine), so a source that sends a large share of all records costs
one partial row per task and key, not a hot shuffle partition.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsentry.functions.periods import MICROS_PER_HOUR, MICROS_PER_SECOND, text_time_hour_label, text_time_micros
from logsentry.schemas import ALERT_COLUMNS, BURST_KEYS
from logsentry.session import new_run_dir
from logsentry.sinks.tables import append_and_read

DEFAULT_THRESHOLD = 3

# Where each alert column comes from: a logon field or a constant.
_ALERT_FROM_LOGIN = {
    "attack_time": "collecttime",
    "dst_ip": "destip",
    "src_ip": "srcip",
    "src_country_code": "srccountrycode",
    "src_country": "srccountry",
    "src_city": "srccity",
    "dst_country_code": "destcountrycode",
    "dst_country": "destcountry",
    "dst_city": "destcity",
    "src_latitude": "srclatitude",
    "src_longitude": "srclongitude",
    "dst_latitude": "destlatitude",
    "dst_longitude": "destlongitude",
    "end_time": "collecttime",
}
_BURST_CONSTANTS = {
    "id": "0",
    "attack_type": "forcebreak",
    "asset_id": "0",
    "asset_name": "name",
    "alert_level": "0",
}


def burst_alert_columns() -> list[Column]:
    """The 19 alert columns of a burst, from logon fields and constants."""
    cols = []
    for name in ALERT_COLUMNS:
        if name in _BURST_CONSTANTS:
            cols.append(F.lit(_BURST_CONSTANTS[name]).alias(name))
        else:
            cols.append(F.col(_ALERT_FROM_LOGIN[name]).alias(name))
    return cols


def group_counts(records: DataFrame, keys: Iterable[str], threshold: int = DEFAULT_THRESHOLD,
                 count_name: str = "count") -> DataFrame:
    """Rows per group of ``keys`` that holds at least ``threshold`` records."""
    keys = list(keys)
    return (records.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) >= threshold))


def detect_login_bursts(logins: DataFrame, threshold: int = DEFAULT_THRESHOLD,
                        keys: Iterable[str] = BURST_KEYS,
                        result_codes: Iterable[str] | None = None,
                        with_count: bool = False,
                        extra_group_columns: Iterable[str] = ()) -> DataFrame:
    """One ``forcebreak`` alert per burst of logon records.

    ``result_codes`` keeps only records with one of those ``loginresult``
    values before grouping. ``with_count`` adds ``login_count``, the size of
    the group. ``extra_group_columns`` are grouped on as well and kept in front
    of the alert columns; a stream uses it for its batch window.
    """
    records = logins
    if result_codes is not None:
        records = records.where(F.col("loginresult").isin(list(result_codes)))
    extra = list(extra_group_columns)
    groups = group_counts(records, extra + list(keys), threshold, "login_count")
    out = [F.col(c) for c in extra] + burst_alert_columns()
    if with_count:
        out.append(F.col("login_count"))
    return groups.select(*out)


# The burst keys other than the event time, for bursts that span several seconds.
SPAN_KEYS = [k for k in BURST_KEYS if k != "collecttime"]
DEFAULT_SPAN_SECONDS = 60


def sliding_login_bursts(logins: DataFrame, threshold: int = DEFAULT_THRESHOLD,
                         span_seconds: int = DEFAULT_SPAN_SECONDS,
                         keys: Iterable[str] = SPAN_KEYS) -> DataFrame:
    """Bursts of equal logon records spread over up to ``span_seconds`` seconds.

    One row per group of ``keys`` and second ``span_end`` at which the
    ``span_seconds`` seconds ending there (``span_end`` included) hold at least
    ``threshold`` records of the group; ``span_records`` is that number. A
    burst that straddles a minute boundary is caught, unlike the exact-second
    grouping of :func:`detect_login_bursts`. ``collecttime`` may use '/' as the
    date separator; records whose time is null or not a valid time are left
    out, as they belong to no span.

    Records are first counted per group and second (map-side combine), so a
    source sending a large share of all rows gives one row per second. Each
    counted second is then placed in its own ``span_seconds``-wide bucket and
    copied into the next one; a window over one group and bucket thus sees
    every second that can fall into a span ending inside the bucket, and holds
    at most ``2 * span_seconds`` rows however hot the group.
    """
    keys = list(keys)
    sec = F.floor(text_time_micros(F.col("span_end")) / MICROS_PER_SECOND)
    per_second = (logins.select(*keys, F.translate("collecttime", "/", "-").alias("span_end"))
                  .withColumn("_sec", sec)
                  .where(F.col("_sec").isNotNull())
                  .groupBy(*keys, "span_end", "_sec")
                  .agg(F.count(F.lit(1)).alias("_n")))
    copies = per_second.select(
        "*", F.explode(F.array(F.lit(0), F.lit(1))).alias("_shift"))
    copies = copies.withColumn(
        "_bucket", F.floor(F.col("_sec") / span_seconds) + F.col("_shift"))
    span = (Window.partitionBy(*keys, "_bucket").orderBy("_sec")
            .rangeBetween(-(span_seconds - 1), 0))
    counted = copies.withColumn("span_records", F.sum("_n").over(span))
    return (counted.where((F.col("_shift") == 0) & (F.col("span_records") >= threshold))
            .select(*keys, "span_end", "span_records"))


def bursts_by_collector(logins: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Records per collector, collect time and status code, for groups of ``threshold`` or more."""
    return group_counts(logins, ["collectequp", "collecttime", "statuscode"], threshold, "sum")


FAILURE_CODES = ["529", "537"]
SUCCESS_CODE = "528"


def failed_logins(logins: DataFrame, codes: Iterable[str] = FAILURE_CODES) -> DataFrame:
    """Logon records that failed: bad password (529) or another failure (537)."""
    return logins.where(F.col("loginresult").isin(list(codes)))


def failure_ratio_by_target(logins: DataFrame, codes: Iterable[str] = FAILURE_CODES) -> DataFrame:
    """Per target host: attempts, failures and the failure share."""
    failed = F.col("loginresult").isin(list(codes))
    return (logins.groupBy("destip")
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.count(F.when(failed, F.lit(1))).alias("failures"))
            .withColumn("ratio", F.col("failures").cast("double") / F.col("attempts")))


def result_frequency(logins: DataFrame) -> DataFrame:
    """Records per result code, null as its own code."""
    return logins.groupBy("loginresult").agg(F.count(F.lit(1)).alias("records"))


def break_in_suspects(logins: DataFrame, threshold: int = DEFAULT_THRESHOLD,
                      window_seconds: int = 86_400) -> DataFrame:
    """Successful logons whose source had failed ``threshold`` times or more shortly before.

    One row per source, target and time of a success: ``failures`` is the number of failed
    logons of the source, on any target, in the ``window_seconds`` before that time (the
    same second left out), and ``last_failure`` the latest of them. Records without a valid
    time or a source take no part.

    Failures are counted per source and second first. Each counted second is placed in its
    own ``window_seconds``-wide bucket, and in the next one at the time when it is no longer
    recent, so that no task needs a busy source's whole history. Running totals then give the
    recent failures at any time in one pass over a bucket, however many it holds.
    """
    def timed(records: DataFrame) -> DataFrame:
        return (records.select("srcip", "destip", "collecttime",
                               F.floor(text_time_micros(F.col("collecttime")) / MICROS_PER_SECOND).alias("_sec"))
                .where(F.col("_sec").isNotNull() & F.col("srcip").isNotNull()))

    bucket = F.floor(F.col("_sec") / window_seconds).alias("_bucket")
    counts = timed(failed_logins(logins)).groupBy("srcip", "collecttime", "_sec").agg(F.count(F.lit(1)).alias("_n"))
    # All failures of the bucket before are recent when a bucket begins; each one's step down ends that.
    past = F.col("_past") == 1
    steps = (counts.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("_past"))
             .select("srcip", (F.col("_sec") + F.col("_past") * window_seconds).alias("_sec"),
                     F.when(past, -F.col("_n")).otherwise(F.col("_n")).alias("_step"),
                     F.when(past, F.col("_n")).alias("_carried"),
                     F.when(~past, F.col("collecttime")).alias("_failed"),
                     F.when(past, F.col("collecttime")).alias("_failed_before"))
             .select("*", bucket))
    successes = timed(logins.where(F.col("loginresult") == SUCCESS_CODE)).distinct().select("*", bucket)
    in_order = Window.partitionBy("srcip", "_bucket").orderBy("_sec")
    before = in_order.rangeBetween(Window.unboundedPreceding, -1)
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    counted = successes.unionByName(steps, allowMissingColumns=True).select(
        "srcip", "destip", "collecttime",
        (F.coalesce(F.sum("_carried").over(whole), F.lit(0)) + F.coalesce(F.sum("_step").over(before), F.lit(0))).alias("failures"),
        F.coalesce(F.max("_failed").over(before), F.max("_failed_before").over(whole)).alias("last_failure"))
    return counted.where(F.col("collecttime").isNotNull() & (F.col("failures") >= max(threshold, 1)))


def break_in_spread(logins: DataFrame, threshold: int = DEFAULT_THRESHOLD, window_seconds: int = 86_400) -> DataFrame:
    """Successful logons that start from a host broken into shortly before, however many hosts on.

    Suspected break-ins (:func:`break_in_suspects`) have 0 ``hops``. A later success has one more
    than the least of the tainted successes whose target it comes from, at most ``window_seconds`` and
    at least a second earlier. Each round finds the next hop of all chains at once and is stored.

    A success is never paired with all earlier ones: both are put in order by host, and a busy host is
    cut into spans of ``window_seconds``, with tainted successes counting in the next span as well.
    """
    spark, key = logins.sparkSession, ["srcip", "destip", "collecttime"]
    run = new_run_dir(spark, "break_in_spread")
    second = F.floor(text_time_micros(F.col("collecttime")) / MICROS_PER_SECOND)
    successes = (logins.where(F.col("loginresult") == SUCCESS_CODE).select(*key, second.alias("second"))
                 .where(F.col("second").isNotNull() & F.col("srcip").isNotNull()).distinct())
    first = break_in_suspects(logins, threshold, window_seconds).select(*key, F.lit(0).alias("hops"))
    same = F.expr("l.srcip <=> r.srcip AND l.destip <=> r.destip AND l.collecttime <=> r.collecttime")
    joined = successes.alias("l").join(first.alias("r"), same, "left").select("l.*", "r.hops")
    state = append_and_read(spark, joined, f"{run}/hops=0")
    tainted, hops = [state.where("hops = 0")], 0
    span = F.floor(F.col("second") / window_seconds)
    before = Window.partitionBy("host", "span").orderBy("second").rangeBetween(-window_seconds, -1)
    while not tainted[-1].isEmpty():
        hops += 1
        reached = (tainted[-1].where(F.col("destip").isNotNull()).select(F.col("destip").alias("host"), "second").distinct()
                   .select("*", F.explode(F.array(span, span + 1)).alias("span"), F.lit(1).alias("reached")))
        waiting = state.where("hops is null").select("*", F.col("srcip").alias("host"), span.alias("span"))
        told = waiting.unionByName(reached, allowMissingColumns=True).withColumn("near", F.max("reached").over(before))
        state = append_and_read(spark, told.where("reached is null").select(
            *key, "second", F.when(F.col("near") == 1, hops).alias("hops")), f"{run}/round={hops}")
        tainted.append(state.where("hops is not null"))
    return reduce(DataFrame.unionByName, tainted).select(*key, "hops")


def burst_corrections(messages: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Groups of equal logon messages that one-minute batches judge otherwise than a full count.

    ``messages`` are parsed logon messages with kafka_partition, kafka_offset and msg_time.
    ``messages`` of the result counts redelivered copies once; the batches count them each time.
    'missed' groups reach ``threshold`` only over all batches, 'false' ones only through copies.
    """
    minute = F.floor(F.unix_micros("msg_time") / (60 * MICROS_PER_SECOND)).alias("minute")
    per_message = messages.groupBy(*BURST_KEYS, minute, "kafka_partition", "kafka_offset").agg(F.count(F.lit(1)).alias("copies"))
    per_minute = per_message.groupBy(*BURST_KEYS, "minute").agg(F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("messages"))
    groups = per_minute.groupBy(*BURST_KEYS).agg(F.max("copies").alias("most"), F.sum("messages").alias("messages"))
    alerted, many = F.col("most") >= threshold, F.col("messages") >= threshold
    return groups.withColumn("correction", F.when(many & ~alerted, "missed").when(alerted & ~many, "false")) \
        .where(F.col("correction").isNotNull()).drop("most")


def abnormal_hours(logins: DataFrame, baseline_hours: int = 168) -> DataFrame:
    """Every target's logons per hour, held against its own ``baseline_hours`` hours before.

    Hours without logons count 0 in the baseline. ``score`` is the distance from the
    baseline's ``mean`` in standard deviations; it is null where all baseline hours are
    equal. All three are null until the table covers a whole baseline.
    """
    hour = F.floor(text_time_micros(F.col("collecttime")) / MICROS_PER_HOUR)
    counts = (logins.select("destip", text_time_hour_label(F.col("collecttime")).alias("time_hour"), hour.alias("_hour"))
              .where(F.col("_hour").isNotNull())
              .groupBy("destip", "time_hour", "_hour").agg(F.count(F.lit(1)).alias("logons")))
    first = logins.agg(F.min(hour)).scalar()
    # One row per target and hour by now. Sums are exact decimals, so equal hours deviate by exactly 0.
    before = Window.partitionBy("destip").orderBy("_hour").rangeBetween(-baseline_hours, -1)
    n, none = F.col("logons").cast("decimal(14,0)"), F.lit(0).cast("decimal(38,0)")
    total = F.coalesce(F.sum(n).over(before).cast("decimal(18,0)"), none.cast("decimal(18,0)"))
    squares = F.coalesce(F.sum(n * n).over(before).cast("decimal(33,0)"), none.cast("decimal(33,0)"))
    sums = counts.select("*", total.alias("_total"), squares.alias("_squares"),
                         (F.col("_hour") - baseline_hours >= first).alias("_covered"))
    spread = (F.col("_squares") * baseline_hours - F.col("_total") * F.col("_total")).cast("double")
    scored = sums.select(
        "destip", "time_hour", "logons",
        F.when(F.col("_covered"), F.col("_total").cast("double") / baseline_hours).alias("mean"),
        F.when(F.col("_covered"), F.sqrt(spread) / baseline_hours).alias("deviation"))
    return scored.withColumn("score", F.when(F.col("deviation") > 0, (F.col("logons") - F.col("mean")) / F.col("deviation")))
