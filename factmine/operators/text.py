"""Inverted index and conjunctive term search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def inverted_index(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(term, doc id, tf): one posting per distinct term and document.

    Text is split at every U+0020 space; empty pieces are dropped; everything else
    (case, punctuation, other whitespace) stays in the term. Null text gives no rows.
    """
    terms = docs.where(F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("doc_id"), F.explode(F.split(F.col(text_col), " ")).alias("term"))
    return terms.where(F.col("term") != "").groupBy("term", "doc_id").agg(F.count(F.lit(1)).alias("tf"))


def search_all_terms(spark: SparkSession, index: DataFrame, queries: dict[str, list[str]]) -> DataFrame:
    """(query, doc id) for documents holding every distinct term of the query."""
    pairs = sorted({(q, t) for q, terms in queries.items() for t in terms})
    wanted = spark.createDataFrame(pairs, "query string, term string")
    need = wanted.groupBy("query").agg(F.count(F.lit(1)).alias("_need"))
    hits = index.select("term", "doc_id").join(F.broadcast(wanted), "term")
    found = hits.groupBy("query", "doc_id").agg(F.count_distinct("term").alias("_have"))
    return found.join(F.broadcast(need), "query").where(F.col("_have") == F.col("_need")).select("query", "doc_id")
