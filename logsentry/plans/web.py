"""Jobs over HTTP requests and the URL attack rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logsentry.operators import requests as ops
from logsentry.operators.rules import classify_urls, label_conflicts
from logsentry.operators.url_model import labelled_urls, predict_labels, train_url_model
from logsentry.session import new_run_dir
from logsentry.sinks.tables import append_and_read
from logsentry.sources.tables import read_table


def url_classify(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every request labelled by the first attack list holding its URL, or 'no'."""
    requests = read_table(spark, base_dir, "web_requests").select("request_id", "url")
    return classify_urls(requests, read_table(spark, base_dir, "url_rules")) \
        .select("request_id", "url", "label")


def url_attack_counts_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled attack requests per hour and label."""
    requests = read_table(spark, base_dir, "web_requests").select("url", "req_time")
    return ops.labelled_counts_per_hour(
        classify_urls(requests, read_table(spark, base_dir, "url_rules")))


def url_label_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule URLs listed under several labels, with the label that wins."""
    return label_conflicts(read_table(spark, base_dir, "url_rules"))


def calendar_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year, month, day and hour of every request time in UTC."""
    return ops.calendar_parts(read_table(spark, base_dir, "web_requests"))


def request_bytes_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per method: byte totals and counts."""
    return ops.bytes_totals(read_table(spark, base_dir, "web_requests"))


def url_attack_model(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Every distinct URL with its known label and the one that a model of all other URLs gives it.

    The model of all URLs is saved at ``model_path``, by default in a new folder; read back, it
    labels new requests through ``predict_labels``.
    """
    run = new_run_dir(spark, "url_attack_model")
    labelled = append_and_read(spark, labelled_urls(read_table(spark, base_dir, "url_rules"),
                                                    read_table(spark, base_dir, "web_requests")), f"{run}/urls")
    path = model_path or f"{run}/model"
    train_url_model(labelled).write.mode("errorifexists").parquet(path)
    return predict_labels(labelled, spark.read.parquet(path), known="label")
