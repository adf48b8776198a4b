"""The URL model: every URL judged as if the model had been trained without it."""

from pyspark.sql import functions as F

from logsentry.operators.url_model import labelled_urls, predict_labels, train_url_model
from logsentry.plans.web import url_attack_model

# Made-up rules and requests.
RULES = [("/a?id=1' OR 1=1", "sql", 0), (" /A?id=1' or 1=1", "xss", 1), ("/b?id=22' OR 1=1", "sql", 0), ("/c?q=<script>", "xss", 1),
         ("/d?q=<script>x", "xss", 1), ("/d?q=<script>x", "xss", 1), (None, "sql", 0)]
REQUESTS = ["/shop/1", "/shop/23 ", "/SHOP/23", "/news/5", "/news/übersicht", "/b?id=22' or 1=1", "", None]


def _tables(spark):
    return (spark.createDataFrame(RULES, "url string, label string, priority int"),
            spark.createDataFrame([(u, 0) for u in REQUESTS], "url string, status int"))


def test_each_url_is_left_out_of_its_own_model(spark):
    labelled = labelled_urls(*_tables(spark)).cache()
    assert {tuple(r) for r in labelled.collect()} == {
        ("/a?id=1' or 1=1", "sql"), ("/b?id=22' or 1=1", "sql"), ("/c?q=<script>", "xss"), ("/d?q=<script>x", "xss"),
        ("/shop/1", "no"), ("/shop/23", "no"), ("/news/5", "no"), ("/news/übersicht", "no"), ("", "no")}
    predicted = {r["url"]: r["predicted"] for r in predict_labels(labelled, train_url_model(labelled), known="label").collect()}
    for url in predicted:
        others = train_url_model(labelled.where(F.col("url") != url))
        alone = labelled.where(F.col("url") == url).select("url")
        assert predict_labels(alone, others).first()["predicted"] == predicted[url]
    assert predicted["/a?id=1' or 1=1"] == "sql" and predicted["/c?q=<script>"] == "xss" and predicted["/shop/1"] == "no"


def test_nothing_to_learn_from(spark):
    rules, requests = _tables(spark)
    labelled = labelled_urls(rules.limit(0), requests.limit(1))
    assert [tuple(r) for r in predict_labels(labelled, train_url_model(labelled), known="label").collect()] == [("/shop/1", "no", "no")]
    assert [r["predicted"] for r in predict_labels(labelled, train_url_model(labelled.limit(0))).collect()] == ["no"]


def test_most_unlisted_attacks_are_recognised(spark, data_root):
    rows = url_attack_model(spark, f"{data_root}/sf0.1").groupBy((F.col("label") != "no").alias("attack")) \
        .agg(F.avg((F.col("label") == F.col("predicted")).cast("int")).alias("share"), F.count(F.lit(1)).alias("n")).collect()
    share = {r["attack"]: r["share"] for r in rows}
    assert share[True] >= 0.8 and share[False] >= 0.9
