"""From raw documents to balanced training shards, one stored table after another.

``STAGES`` lists the steps in order. Each takes (spark, docs, folder) and returns the
documents it keeps; the last one adds the shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logsentry.llm.decontamination import drop_contaminated
from logsentry.llm.mixing import mix_documents
from logsentry.llm.quality import keep_good_documents
from logsentry.llm.shards import shard_documents
from logsentry.llm.simhash import drop_near_duplicates
from logsentry.llm.storage import stored
from logsentry.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the base rule or their group's limits."""
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that benchmark passages make up to a twentieth or more."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source's documents as often as its target asks."""
    return mix_documents(docs)


def sharding(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deal the documents out to 40 shards of nearly equal bytes."""
    return shard_documents(docs)


STAGES = [("quality rules", quality_rules), ("near duplicates", near_duplicates),
          ("decontamination", decontamination), ("mixing", mixing), ("sharding", sharding)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline/{name.replace(' ', '_')}")
    return docs
