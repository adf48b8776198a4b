"""Documents for a search index.

With an index reachable, documents go through the search connector
(``format`` given by the caller, with its node, TLS and auth options). Where
no index is reachable they are written as newline-delimited JSON files:
one document per line, or for keyed documents one ``{"_id", "_source"}``
envelope per line, which a bulk loader can send as-is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_documents(docs: DataFrame, path: str, doc_col: str = "doc") -> None:
    """One JSON document per line under ``path``."""
    docs.select(F.col(doc_col).alias("value")).write.mode("append").text(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).select(F.col("value").alias("doc"))


def write_keyed_documents(docs: DataFrame, path: str, id_col: str = "doc_id",
                          doc_col: str = "doc") -> None:
    """One ``{"_id": <id>, "_source": <doc>}`` line per document under ``path``."""
    # The id as a JSON value: serialise a one-element array and unwrap it.
    id_json = F.regexp_extract(F.to_json(F.array(F.col(id_col))), r"^\[(.*)\]$", 1)
    line = F.concat(F.lit('{"_id":'), id_json, F.lit(',"_source":'), F.col(doc_col), F.lit("}"))
    docs.select(line.alias("value")).write.mode("append").text(path)


def read_keyed_documents(spark: SparkSession, path: str, id_type: str = "bigint") -> DataFrame:
    """``doc_id, doc`` from the envelopes written by :func:`write_keyed_documents`."""
    lines = spark.read.text(path)
    return lines.select(F.get_json_object("value", "$._id").cast(id_type).alias("doc_id"),
                        F.get_json_object("value", "$._source").alias("doc"))


def write_to_index(docs: DataFrame, resource: str, fmt: str, options: dict[str, str],
                   id_col: str | None = None) -> None:
    """Index documents through a deployed search connector (``fmt``), e.g. with
    ``es.nodes``, ``es.net.ssl``, ``es.net.http.auth.user`` and
    ``es.nodes.wan.only`` options; ``id_col`` maps the document id."""
    writer = docs.write.format(fmt).mode("append")
    for key, value in options.items():
        writer = writer.option(key, value)
    if id_col:
        writer = writer.option("es.mapping.id", id_col)
    writer.save(resource)
