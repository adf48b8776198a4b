"""URL attack rules: the winning label per URL, request labelling and JSON tagging.

Rules are ``(url, label, priority)``; a URL listed under several labels takes
the label with the lowest priority (sql 0, xss 1, file 2, command 3, struts 4,
path 5, fuzzy 6). URLs match exactly: case, white space and percent-encoding
matter and nothing is decoded or trimmed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsentry.functions.json import object_entries
from logsentry.operators.joins import lookup

NO_LABEL = "no"


def best_rule_per_url(rules: DataFrame) -> DataFrame:
    """``(rule_url, label)``: each rule URL once, with its lowest-priority label.

    Repeated rules change nothing.
    """
    return (rules.where(F.col("url").isNotNull())
            .groupBy(F.col("url").alias("rule_url"))
            .agg(F.min_by("label", F.struct("priority", "label")).alias("label")))


def classify_urls(requests: DataFrame, rules: DataFrame, url_col: str = "url") -> DataFrame:
    """Add ``label``: the winning rule label of the row's url, or 'no'."""
    best = best_rule_per_url(rules)
    joined = lookup(requests, best, {url_col: "rule_url"}, "left")
    return joined.withColumn("label", F.coalesce(F.col("label"), F.lit(NO_LABEL))).drop("rule_url")


def label_conflicts(rules: DataFrame) -> DataFrame:
    """Rule URLs listed under two or more distinct labels, with the winning label.

    A URL has at most seven labels, so collecting them per URL stays small.
    """
    return (rules.groupBy("url")
            .agg(F.sort_array(F.collect_set("label")).alias("labels"),
                 F.min_by("label", F.struct("priority", "label")).alias("chosen"))
            .where(F.size("labels") >= 2))


def set_json_field(value, key: str, new_value):
    """``value`` (a JSON object as text) with ``key`` set to ``new_value``.

    ``value`` must be a JSON object. Where it lacks ``key``, the field is put in front
    and the rest of the text stays as it is. Else the object is written anew without the
    old field; numbers of over 38 digits are then rounded.
    """
    added = F.to_json(F.struct(new_value.alias(key)), {"ignoreNullFields": "false"})
    opened = F.substr(added, F.lit(1), F.length(added) - 1)
    rest = F.regexp_replace(value, r"^\s*\{\s*", "")
    in_front = F.concat(opened, F.when(rest.startswith("}"), "").otherwise(","), rest)
    others = F.filter(object_entries(value), lambda x: x["key"] != key)
    anew = F.to_json(F.map_from_entries(F.concat(
        others, F.array(F.struct(F.lit(key).alias("key"), new_value.cast("variant").alias("value"))))))
    return F.when(F.array_contains(F.json_object_keys(value), key), anew).otherwise(in_front)


def tag_records(records, rules: DataFrame, key: str = "attacktype") -> DataFrame:
    """Set ``key`` in every parsed web record's JSON to its URL label.

    ``records`` carry ``value`` and ``_parsed`` (with ``url``). The label is
    the winning rule for the url, or 'no' when none matches or url is missing.
    """
    labelled = classify_urls(records.withColumn("_url", F.col("_parsed.url")), rules, "_url")
    return labelled.withColumn("value", set_json_field(F.col("value"), key, F.col("label")))
