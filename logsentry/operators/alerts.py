"""Alert rows from the three detectors, and the reports built on them.

Every detector yields the same 19-column alert row (see
``logsentry.schemas.ALERT_COLUMNS``): brute-force bursts from logon records,
normalised network alerts from ``netstdsonline`` messages, and URL alerts
from ``weburl`` messages labelled by the URL rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from logsentry.functions.periods import MICROS_PER_SECOND, text_time_day_label, text_time_hour_label, text_time_micros
from logsentry.operators.components import components
from logsentry.operators.gaps import DAY, with_previous
from logsentry.operators.messages import PARSED, of_topic, parsed_objects
from logsentry.operators.rules import best_rule_per_url
from logsentry.operators.joins import lookup
from logsentry.schemas import ALERT_COLUMNS, ALERT_DOUBLE_COLUMNS, NET_ALERT_FIELDS, WEBURL_FIELDS

NETWORK_TOPIC = "netstdsonline"
WEBURL_TOPIC = "weburl"


def _typed(col, name: str):
    return (col.try_cast("double") if name in ALERT_DOUBLE_COLUMNS else col).alias(name)


def normalize_network_alerts(records: DataFrame) -> DataFrame:
    """Alert rows from parsed network records (``_parsed`` holding the 17 fields).

    Fields are copied, numbers in text fields keep their decimal text,
    missing fields are null; ``id`` is '0' and ``attack_type`` 'mal_operation'.
    """
    cols = []
    for name in ALERT_COLUMNS:
        if name == "id":
            cols.append(F.lit("0").alias(name))
        elif name == "attack_type":
            cols.append(F.lit("mal_operation").alias(name))
        else:
            cols.append(_typed(F.col(PARSED)[name], name))
    return records.select(*cols)


def network_alerts(messages: DataFrame) -> DataFrame:
    """One alert per ``netstdsonline`` message whose value is a JSON object."""
    return normalize_network_alerts(parsed_objects(of_topic(messages, NETWORK_TOPIC),
                                                   NET_ALERT_FIELDS))


def url_alerts_from_records(records: DataFrame, rules: DataFrame) -> DataFrame:
    """Alert rows for parsed web records whose url matches a rule exactly.

    ``records`` carry ``_parsed`` with the web fields. The label is the rule
    with the lowest priority for that url; records without a match give no
    row, and a stale ``attacktype`` in the record is ignored.
    """
    best = best_rule_per_url(rules)
    with_url = records.select(F.col(PARSED).alias("_r"), F.col(PARSED)["url"].alias("_url")) \
        .where(F.col("_url").isNotNull())
    joined = lookup(with_url, best, {"_url": "rule_url"})
    values = {
        "id": F.lit("0"),
        "attack_time": F.col("_r.time"),
        "end_time": F.col("_r.time"),
        "src_ip": F.col("_r.src_ip"),
        "dst_ip": F.col("_r.dst_ip"),
        "attack_type": F.col("label"),
    }
    cols = []
    for name in ALERT_COLUMNS:
        value = values.get(name)
        if value is None:
            value = F.lit(None).cast("double" if name in ALERT_DOUBLE_COLUMNS else "string")
        cols.append(value.alias(name))
    return joined.select(*cols)


def url_alerts(messages: DataFrame, rules: DataFrame) -> DataFrame:
    """URL alerts over all ``weburl`` messages read as a table."""
    return url_alerts_from_records(parsed_objects(of_topic(messages, WEBURL_TOPIC), WEBURL_FIELDS),
                                   rules)


def union_alerts(*parts: DataFrame) -> DataFrame:
    """The multiset union of alert tables, matched by column name."""
    out = parts[0].select(*ALERT_COLUMNS)
    for part in parts[1:]:
        out = out.unionByName(part.select(*ALERT_COLUMNS))
    return out


def counts_per_hour(alerts: DataFrame, by: str, count_name: str = "alerts") -> DataFrame:
    """Alerts per hour of ``attack_time`` and one more column.

    Only rows whose ``attack_time`` is 'yyyy-MM-dd HH:mm:ss' with a real date
    and time count; hours without alerts are absent.
    """
    hour = text_time_hour_label(F.col("attack_time"))
    return (alerts.select(hour.alias("time_hour"), F.col(by))
            .where(F.col("time_hour").isNotNull())
            .groupBy("time_hour", by)
            .agg(F.count(F.lit(1)).alias(count_name)))


def flows(alerts: DataFrame) -> DataFrame:
    """Alerts and distinct sources per (source country, destination country)."""
    return (alerts.groupBy("src_country_code", "dst_country_code")
            .agg(F.count(F.lit(1)).alias("alerts"),
                 F.count_distinct("src_ip").alias("sources")))


def top_sources_per_day(alerts: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the ``k`` sources with the most alerts (ties by source IP).

    The day comes from a valid 'yyyy-MM-dd HH:mm:ss' ``attack_time``. The
    ``row_number() <= k`` filter lets Spark keep only the top ``k`` per day in
    every task before the shuffle (a window group limit), so a busy day never
    sends all its sources to one task.
    """
    per_source = (alerts.select(text_time_day_label(F.col("attack_time")).alias("day"), "src_ip")
                  .where(F.col("day").isNotNull())
                  .groupBy("day", "src_ip")
                  .agg(F.count(F.lit(1)).alias("alerts")))
    order = Window.partitionBy("day").orderBy(F.col("alerts").desc(), F.col("src_ip").asc())
    return (per_source.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("day", "rank", "src_ip", "alerts"))


def target_summary(alerts: DataFrame) -> DataFrame:
    """Per destination: alerts, distinct sources, first and last alert time."""
    return (alerts.groupBy("dst_ip")
            .agg(F.count(F.lit(1)).alias("alerts"),
                 F.count_distinct("src_ip").alias("sources"),
                 F.min("attack_time").alias("first_seen"),
                 F.max("attack_time").alias("last_seen")))


def alert_documents(alerts: DataFrame, keep_nulls: bool = False) -> DataFrame:
    """Each alert as one JSON document; null fields are left out unless ``keep_nulls``."""
    options = {"ignoreNullFields": "false" if keep_nulls else "true"}
    return alerts.select(F.to_json(F.struct(*ALERT_COLUMNS), options).alias("doc"))


def timed_alert_counts(alerts: DataFrame) -> DataFrame:
    """Alerts per source, second, target and type, for those with a source and a valid time."""
    second = F.floor(text_time_micros(F.col("attack_time")) / MICROS_PER_SECOND)
    return (alerts.select("src_ip", "attack_time", second.alias("second"), "dst_ip", "attack_type")
            .where(F.col("src_ip").isNotNull() & F.col("second").isNotNull())
            .groupBy("src_ip", "attack_time", "second", "dst_ip", "attack_type")
            .agg(F.count(F.lit(1)).alias("n")))


def _with_incident(counted: DataFrame, gap_seconds: int) -> DataFrame:
    """``counted`` with ``incident``, the second in which the run that each alert belongs to begins.

    A busy source is cut into days; a table of one row per source and day carries the last
    beginning over to later days.
    """
    in_day = Window.partitionBy("src_ip", "day").orderBy("second")
    by_day = Window.partitionBy("src_ip").orderBy("day")
    marked = with_previous(counted, ["src_ip"]).withColumn("begins", F.when(
        F.col("previous").isNull() | (F.col("second") - F.col("previous") > gap_seconds), F.col("second")))
    carried = (marked.groupBy("src_ip", "day").agg(F.max("begins").alias("begun"))
               .select("src_ip", "day", F.max("begun").over(by_day.rowsBetween(Window.unboundedPreceding, -1)).alias("carried")))
    return (marked.withColumn("own", F.max("begins").over(in_day)).join(carried, ["src_ip", "day"])
            .select(*counted.columns, F.coalesce("own", "carried").alias("incident")))


def incidents(counted: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Runs of alerts of one source, none more than ``gap_seconds`` after the one before it.

    ``counted`` comes from :func:`timed_alert_counts`.
    """
    return (_with_incident(counted, gap_seconds).groupBy("src_ip", "incident")
            .agg(F.min("attack_time").alias("first_seen"), F.max("attack_time").alias("last_seen"),
                 F.sum("n").alias("alerts"), F.count_distinct("dst_ip").alias("targets"),
                 F.sort_array(F.collect_set("attack_type")).alias("attack_types"))
            .drop("incident"))


def connections_during_incidents(connections: DataFrame, counted: DataFrame, after_seconds: int = 3600,
                                 gap_seconds: int = 1800) -> DataFrame:
    """Connections that a target of an incident opened from its first alert to ``after_seconds`` after its last.

    One row per connection and incident. Both sides meet by host and day, so that a host's
    connections are compared only with incidents of the same day.
    """
    told = _with_incident(counted, gap_seconds)
    spans = told.groupBy("src_ip", "incident").agg(
        F.min("attack_time").alias("first_seen"), F.max("attack_time").alias("last_seen"), F.max("second").alias("last"))
    targets = told.where(F.col("dst_ip").isNotNull()).select("src_ip", "incident", F.col("dst_ip").alias("host")).distinct()
    until = F.col("last") + after_seconds
    days = F.sequence(F.floor(F.col("incident") / 86_400), F.floor(until / 86_400))
    attacked = spans.join(targets, ["src_ip", "incident"]).select(
        "host", F.col("src_ip").alias("attacker"), "first_seen", "last_seen", F.col("incident").alias("since"), until.alias("until"),
        F.explode(days).alias("day"))
    second = F.floor(text_time_micros(F.col("analyze_time")) / MICROS_PER_SECOND)
    opened = (connections.select("id", "analyze_time", "dst_ip", F.col("src_ip").alias("host"), second.alias("second"))
              .where(F.col("second").isNotNull()).withColumn("day", F.floor(F.col("second") / 86_400)))
    return (opened.join(attacked, ["host", "day"]).where(F.col("second").between(F.col("since"), F.col("until")))
            .select("id", "analyze_time", "host", "dst_ip", "attacker", "first_seen", "last_seen"))


def shared_target_links(counted: DataFrame, gap_seconds: int = 600) -> DataFrame:
    """(a, b): sources with neighbouring alerts on one target at most ``gap_seconds`` apart.

    Only neighbours in time are linked. That connects the same sources as linking all alerts
    within the gap, because whatever lies between two such alerts is as close to both. A busy target is
    cut into days, and alerts late in a day count in the next one too.
    """
    alerts = counted.where(F.col("dst_ip").isNotNull()).select("dst_ip", "second", "src_ip").distinct()
    days = F.sequence(F.floor(F.col("second") / DAY), F.floor((F.col("second") + gap_seconds) / DAY))
    order = Window.partitionBy("dst_ip", "day").orderBy("second", "src_ip")
    before = alerts.withColumn("day", F.explode(days)).select(
        F.col("src_ip").alias("b"), F.lag("src_ip").over(order).alias("a"), (F.col("second") - F.lag("second").over(order)).alias("gap"))
    return before.where((F.col("a") != F.col("b")) & (F.col("gap") <= gap_seconds)).select("a", "b").distinct()


def campaigns(counted: DataFrame, gap_seconds: int = 600) -> DataFrame:
    """Sources that act together, because they attack the same targets at nearly the same time.

    One row per source that is linked to another, directly or through others. ``campaign`` is
    the least source of the group.
    """
    groups = components(shared_target_links(counted, gap_seconds))
    totals = (counted.where(F.col("dst_ip").isNotNull()).groupBy("src_ip")
              .agg(F.sum("n").alias("alerts"), F.count_distinct("dst_ip").alias("targets")))
    return groups.join(totals, F.col("node") == F.col("src_ip")).select(F.col("component").alias("campaign"), "src_ip", "alerts", "targets")


def enrich_alerts(alerts: DataFrame, assets: DataFrame, blocked: DataFrame) -> DataFrame:
    """Alerts with their target asset's data and whether their source is blocklisted.

    ``assets`` has ip, asset_id, asset_name, department and score_level; of several assets
    with one address the lowest asset_id counts. An alert's own asset fields give way only
    where its asset_id is null or the placeholder '0'. ``blocked`` lists each ``blocked_ip`` once.
    """
    fields = ["asset_id", "asset_name", "department", "score_level"]
    targets = (assets.where(F.col("ip").isNotNull()).groupBy(F.col("ip").alias("target_ip"))
               .agg(F.min_by(F.struct(*fields), "asset_id").alias("target")))
    found = lookup(lookup(alerts, targets, {"dst_ip": "target_ip"}, "left"), blocked, {"src_ip": "blocked_ip"}, "left")
    open_ = F.col("target").isNotNull() & (F.col("asset_id").isNull() | (F.col("asset_id") == "0"))
    filled = {c: F.when(open_, F.col("target")[c].cast("string")).otherwise(F.col(c)).alias(c)
              for c in ("asset_id", "asset_name")}
    return found.select(*(filled.get(c, F.col(c)) for c in ALERT_COLUMNS), "target.department", "target.score_level",
                        F.col("blocked_ip").isNotNull().alias("source_blocklisted"))
