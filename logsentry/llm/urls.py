"""Allow and block rules for URLs, matched by equal hashes instead of pattern scans.

Each URL is expanded into every host suffix combined with every path prefix that a
rule could name. Expressions meet rules on the first 32 bits of their SHA-256
digests; the full digest then confirms the match, and the longest rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from logsentry.llm.storage import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def apply_url_rules(pages: DataFrame, rules: DataFrame, url: str = "url",
                    default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``action``. A rule fits its host and all
    subdomains where the URL's path starts with the rule's path. The longest
    fitting rule wins; of equally long ones the block rule, then the first by code
    point. Without one, ``rule`` is null and ``verdict`` is ``default``. Rules with a
    null part are left out. Columns of ``pages`` named like these four are replaced.
    """
    added = ["host", "path", "rule", "verdict"]
    names = [f"c{i}" for i in range(len(pages.columns))]
    kept = {new: old for new, old in zip(names, pages.columns) if old not in added}
    url, pages = names[pages.columns.index(url)], pages.toDF(*names)
    # A rule is filed under its path up to the last slash; the rest is checked on the match.
    folder = F.regexp_extract("path", r"(?s)^(.*/)?", 0)
    filed = (rules.dropna(subset=["host", "path", "action"]).distinct()
             .select(F.concat("host", "path").alias("rule"), F.col("path").alias("rule_path"), "action",
                     F.sha2(F.concat("host", folder), 256).alias("rule_digest"),
                     F.size(F.split("host", r"\.")).alias("labels"),
                     F.size(F.split(folder, "/")).alias("depth"))
             .withColumn("prefix", F.substring("rule_digest", 1, 8)))
    most_labels, most_depth = (x or 1 for x in filed.agg(F.max("labels"), F.max("depth")).first())
    labels, pieces = F.split("host", r"\."), F.split("path", "/")
    hosts = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(most_labels))),
                        lambda k: F.array_join(F.slice(labels, -k, k), "."))
    folders = F.transform(F.sequence(F.lit(1), F.least(F.size(pieces), F.lit(most_depth))),
                          lambda k: F.array_join(F.concat(F.slice(pieces, 1, k - 1), F.array(F.lit(""))), "/"))
    parts = pages.select(F.col(url).alias("seen")).distinct().select(
        "seen", url_host(F.col("seen")).alias("host"), url_path(F.col("seen")).alias("path"))
    expressions = (parts.select("seen", "path", F.explode(hosts).alias("suffix"), folders.alias("folders"))
                   .select("seen", "path", "suffix", F.explode("folders").alias("folder"))
                   .select("seen", "path", F.sha2(F.concat("suffix", "folder"), 256).alias("digest"))
                   .withColumn("prefix", F.substring("digest", 1, 8)))
    best = F.min(F.struct(-F.length("rule"), F.col("action") != "block", "rule", "action"))
    fitting = (expressions.join(filed, "prefix")
               .where((F.col("digest") == F.col("rule_digest")) & F.startswith("path", "rule_path"))
               .groupBy("seen").agg(best.alias("best")))
    # Stored, so that Spark shuffles it anew and can split a URL that many pages share.
    fitting = stored(fitting, "urls")
    return (pages.join(fitting, pages[url] == fitting["seen"], "left")
            .select(*kept, url_host(F.col(url)), url_path(F.col(url)), "best.rule", F.coalesce("best.action", F.lit(default)))
            .toDF(*kept.values(), *added))
