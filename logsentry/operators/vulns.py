"""Matching host OS names and versions to a vulnerability catalogue.

Both sides are reduced to search tokens (lower-cased, split on anything that
is not a Unicode letter or digit). A catalogue document matches a query when
its ``product_type`` tokens include every query token; the best match has
the fewest distinct tokens and then the lowest ``doc_id``.

Joining on every query token would pair a common token such as ``linux``
with much of the catalogue. Instead each distinct query is joined only on
its rarest token (by catalogue document frequency), and the remaining tokens
are checked with ``array_except`` on the joined rows. Every true match holds
the rarest token, so no match is lost, and the candidates per query are the
fewest any single token can give. The best match per query is a ``min`` over
a struct, which Spark aggregates partially in every task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsentry.functions.text import search_terms, search_tokens
from logsentry.operators.joins import lookup

RESULT_FIELDS = ["title", "vul_type", "score_level"]


def catalogue_tokens(catalog: DataFrame) -> DataFrame:
    """``doc_id, ptoks, ntok`` and the result fields for every catalogue document."""
    toks = search_tokens(F.col("product_type"))
    return catalog.select("doc_id", "product_type", toks.alias("ptoks"),
                          F.size(toks).alias("ntok"), *RESULT_FIELDS)


def _query_key(tokens_col: Column) -> Column:
    return F.array_join(F.array_sort(tokens_col), "\u0001")


def best_matches(queries: DataFrame, catalog: DataFrame) -> DataFrame:
    """Best catalogue match per distinct query token set.

    ``queries`` has a ``qtoks`` array column. Returns ``qkey`` (the sorted
    tokens joined) with ``doc_id``, ``ntok`` and the result fields of the
    best match; queries without a match or without tokens are absent.
    """
    docs = catalogue_tokens(catalog)
    postings = docs.select("doc_id", F.explode("ptoks").alias("token"), "ptoks", "ntok",
                           *RESULT_FIELDS)
    doc_freq = postings.groupBy("token").agg(F.count(F.lit(1)).alias("df"))
    distinct_queries = (queries.where(F.size("qtoks") > 0)
                        .select(_query_key(F.col("qtoks")).alias("qkey"), "qtoks")
                        .dropDuplicates(["qkey"]))
    query_tokens = distinct_queries.select("qkey", "qtoks", F.explode("qtoks").alias("token"))
    # A query token absent from the catalogue has frequency 0 and is chosen;
    # it then joins nothing, which is right: no document can match.
    rarest = (query_tokens.join(doc_freq, "token", "left")
              .groupBy("qkey", "qtoks")
              .agg(F.min_by("token", F.struct(F.coalesce("df", F.lit(0)), "token")).alias("token")))
    candidates = rarest.join(postings, "token", "inner") \
        .where(F.size(F.array_except("qtoks", "ptoks")) == 0)
    best = (candidates.groupBy("qkey")
            .agg(F.min(F.struct("ntok", "doc_id", *RESULT_FIELDS)).alias("best")))
    return best.select("qkey", "best.*")


def lookup_assets(assets: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every asset with the title, type and score level of its best match.

    The query is ``osname`` and ``osversion`` joined by a space (a null part
    adds nothing). All three fields are null when nothing matches, when the
    query has no tokens, or when the best match lacks any of them.
    """
    with_q = assets.withColumn(
        "qtoks", search_tokens(F.concat_ws(" ", F.col("osname"), F.col("osversion"))))
    best = best_matches(with_q, catalog)
    keyed = with_q.withColumn("asset_key", _query_key(F.col("qtoks")))
    joined = lookup(keyed, best, {"asset_key": "qkey"}, "left")
    complete = F.col("title").isNotNull() & F.col("vul_type").isNotNull() \
        & F.col("score_level").isNotNull()
    return joined.select(*assets.columns,
                         *[F.when(complete, F.col(c)).alias(c) for c in RESULT_FIELDS])


def term_search(catalog: DataFrame, terms: str, size: int) -> DataFrame:
    """The first ``size`` documents holding every token of ``terms``, ranked.

    Ranking is by the number of distinct ``product_type`` tokens, then
    ``doc_id``. An empty token set matches nothing. ``orderBy().limit()``
    keeps a top-``size`` per task instead of sorting all matches.
    """
    docs = catalogue_tokens(catalog)
    wanted = search_tokens(F.lit(terms))
    matches = docs.where((F.size(wanted) > 0) & (F.size(F.array_except(wanted, "ptoks")) == 0))
    top = matches.orderBy("ntok", "doc_id").limit(size)
    return top.select(F.row_number().over(Window.orderBy("ntok", "doc_id")).alias("rank"),
                      "doc_id", "product_type")


def first_hit(responses: DataFrame) -> DataFrame:
    """Title, type and score level from the first hit of each saved search reply.

    All three are null if the reply is null or not valid JSON, has no hits,
    or its first hit lacks any of them. Later hits are never used.
    """
    reply = F.try_parse_json("response")
    src = {c: F.try_variant_get(reply, f"$.hits.hits[0]._source.{c}", "string") for c in RESULT_FIELDS}
    complete = F.lit(True)
    for value in src.values():
        complete = complete & value.isNotNull()
    return responses.select("resp_id", *[F.when(complete, src[c]).alias(c) for c in RESULT_FIELDS])


def summary_by_type(lookups: DataFrame) -> DataFrame:
    """Assets per (vul_type, score_level) of their best match; nulls hold the unmatched."""
    return lookups.groupBy("vul_type", "score_level").agg(F.count(F.lit(1)).alias("assets"))


def keyed_documents(catalog: DataFrame) -> DataFrame:
    """``doc_id`` and the document JSON, with null fields written as JSON null."""
    doc = F.to_json(F.struct("product_type", "title", "vul_type", "score_level"),
                    {"ignoreNullFields": "false"})
    return catalog.select("doc_id", doc.alias("doc"))


def search_index(catalog: DataFrame) -> DataFrame:
    """An inverted index of title and product_type: one row per document and token.

    ``uses`` counts the token in the document and ``terms`` all its tokens, repeats included.
    Documents without tokens are left out.
    """
    terms = catalog.select("doc_id", F.concat(search_terms(F.col("title")), search_terms(F.col("product_type"))).alias("all"))
    return (terms.select("doc_id", F.size("all").alias("terms"), F.explode("all").alias("token"))
            .groupBy("token", "doc_id", "terms").agg(F.count(F.lit(1)).alias("uses")))


def os_queries(assets: DataFrame) -> DataFrame:
    """The distinct token sets of the assets' OS names and versions, as sorted text."""
    tokens = search_tokens(F.concat_ws(" ", "osname", "osversion"))
    return assets.select(F.array_join(F.array_sort(tokens), " ").alias("query")).where(F.col("query") != "").distinct()


def ranked_search(queries: DataFrame, index: DataFrame, size: int = 10, saturation: float = 1.2, by_length: float = 0.75) -> DataFrame:
    """The ``size`` most relevant documents for each ``query``, by BM25 over a stored ``search_index``.

    A document needs only one of the query's tokens. Equal scores, rounded to 6 decimals, rank by doc_id.
    The window filter keeps the best of each query in every task before the shuffle.
    """
    totals = index.groupBy("doc_id").agg(F.first("terms").alias("terms")).agg(F.count(F.lit(1)).alias("n"), F.avg("terms").alias("mean")).first()
    held = index.groupBy("token").agg(F.count(F.lit(1)).alias("docs"))
    wanted = queries.select("query", F.explode(F.split("query", " ")).alias("token")).join(held, "token")
    rarity = F.log(1 + (totals["n"] - F.col("docs") + 0.5) / (F.col("docs") + 0.5))
    length = 1 - by_length + by_length * F.col("terms") / (totals["mean"] or 1.0)
    part = rarity * F.col("uses") * (saturation + 1) / (F.col("uses") + saturation * length)
    # Some tokens are in most documents and most queries.
    scored = lookup(index, wanted.withColumnRenamed("token", "wanted"), {"token": "wanted"}).groupBy("query", "doc_id").agg(F.round(F.sum(part), 6).alias("score"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
            .select("query", "rank", "doc_id", "score"))
