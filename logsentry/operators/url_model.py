"""A trained model of attack URLs, for URLs that no rule lists.

The model counts, for every label, how many URLs have each feature: three-letter pieces of
the text, and pieces of its shape (runs of letters, runs of digits, signs). A URL gets the
label under which its features are most likely (naive Bayes). As the model is made of
counts, a known URL can be taken out of it exactly by subtracting its own features, so
every URL is judged by a model that never saw it, after a single training.

Features are hashed to a fixed number, which bounds the model whatever the number of URLs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsentry.operators.rules import NO_LABEL

FEATURES = 1 << 16
RARE = 0.01  # what a feature counts that a label's URLs never have


def url_key(url: Column) -> Column:
    """The form in which URLs are compared: lower case, without spaces around it."""
    return F.trim(F.lower(url))


def labelled_urls(rules: DataFrame, requests: DataFrame) -> DataFrame:
    """(url, label): every distinct URL of both tables once, 'no' if no rule lists it."""
    known = rules.select(url_key(F.col("url")).alias("url"), "label", F.struct("priority", "label").alias("rank"))
    seen = requests.select(url_key(F.col("url")).alias("url"))
    return (known.unionByName(seen, allowMissingColumns=True).where(F.col("url").isNotNull())
            .groupBy("url").agg(F.coalesce(F.min_by("label", "rank"), F.lit(NO_LABEL)).alias("label")))


def _pieces(text: Column, size: int, kind: str) -> Column:
    def cut(letters: Column) -> Column:
        return F.transform(letters, lambda c, i: F.concat(
            F.lit(kind), c, *(F.coalesce(F.get(letters, i + k), F.lit("")) for k in range(1, size))))

    # Bound to a lambda variable, so that the text is split once and not for every letter.
    return F.flatten(F.transform(F.array(F.split(text, "")), cut))


def url_features(url: Column) -> Column:
    """The distinct features of a URL as numbers below FEATURES. Which digits it has doesn't matter."""
    text = F.regexp_replace(url, "[0-9]", "0")
    shape = F.regexp_replace(F.regexp_replace(text, r"\p{L}+", "a"), "0+", "0")
    pieces = F.concat(_pieces(text, 3, "t"), _pieces(shape, 4, "s"))
    return F.array_distinct(F.transform(pieces, lambda p: F.pmod(F.xxhash64(p), F.lit(FEATURES)).cast("int")))


def train_url_model(labelled: DataFrame) -> DataFrame:
    """(feature, label, urls): URLs of a label with a feature; a null feature counts all of them."""
    each = F.concat(url_features(F.col("url")), F.array(F.lit(None).cast("int")))
    return labelled.select("label", F.explode(each).alias("feature")).groupBy("feature", "label").agg(F.count(F.lit(1)).alias("urls"))


def predict_labels(urls: DataFrame, model: DataFrame, known: str | None = None) -> DataFrame:
    """Add ``predicted`` to distinct ``urls``: 'no' or the likeliest attack label.

    With ``known``, a column that holds the label under which the model learned the URL, the
    URL is first taken out of the model. Without anything to learn from, all URLs are 'no'.
    """
    sizes = {r["label"]: r["urls"] for r in model.where("feature is null").orderBy("label").collect()}
    if not sizes:
        return urls.withColumn("predicted", F.lit(NO_LABEL))

    def own(label: str) -> Column:
        return F.when(F.col(known) == label, 1).otherwise(0) if known else F.lit(0)

    wide = (model.where("feature is not null").groupBy("feature")
            .agg(*(F.sum(F.when(F.col("label") == x, F.col("urls")).otherwise(0)).alias(f"_n{i}") for i, x in enumerate(sizes))))
    rows = urls.select("*", F.explode(url_features(F.col("url"))).alias("feature"))
    # FEATURES rows at most.
    joined = rows.join(F.broadcast(wide), "feature", "left")
    fits = [F.sum(F.log(F.coalesce(f"_n{i}", F.lit(0)) - own(x) + RARE)).alias(f"_fit{i}") for i, x in enumerate(sizes)]
    summed = joined.groupBy(*urls.columns).agg(F.count(F.lit(1)).alias("_features"), *fits)

    def score(i: int, label: str) -> Column:
        others = F.lit(sizes[label]) - own(label)
        return F.when(others > 0, F.log(others) + F.col(f"_fit{i}") - F.col("_features") * F.log(others + 2 * RARE))

    best = F.array_max(F.array(*(F.struct(score(i, x).alias("score"), F.lit(x).alias("label")) for i, x in enumerate(sizes))))
    return summed.select(*urls.columns, F.when(best["score"].isNull(), NO_LABEL).otherwise(best["label"]).alias("predicted"))
