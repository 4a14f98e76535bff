"""Exact duplicates of whole texts."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold_case(text: Column) -> Column:
    """The text with A-Z lower-cased and every other character as it is; null becomes empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)  # there, lower() changes A-Z alone and is much faster
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", salts: int = 16) -> DataFrame:
    """The group of equal texts that each document belongs to; of each group the largest id stays.

    Texts are equal when they are identical after lower-casing A-Z. Each task first combines its own copies,
    then copies of one salted digest meet, then the salts' winners; all three compare the full texts, and two
    texts with one digest stop the job. So a text that a third of all documents share arrives as at most
    `salts` rows in the last step.

    Returns doc_id, keep_id, group_size, kept and text_sha256 (of the lower-cased text), one row per input
    row. A null text is empty. Rows that repeat the largest id are all kept; a null id only stays if its
    group has no other.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), fold_case(F.col(text_column)).alias("text"))
    texts = texts.withColumn("text_sha256", F.sha2("text", 256))
    salted = texts.groupBy("text_sha256", F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt"), "text").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("size"))
    winners = salted.repartition("text_sha256").groupBy("text_sha256", "text").agg(
        F.max("keep_id").alias("keep_id"), F.sum("size").alias("size"))
    groups = winners.groupBy("text_sha256").agg(
        F.max("keep_id").alias("keep_id"), F.sum("size").alias("size"), F.count("*").alias("texts"))
    groups = groups.select(
        # A new key makes both sides of the join exchange, so that Spark can split a large group's rows.
        F.unhex("text_sha256").alias("key"), "keep_id",
        F.when(F.col("texts") == 1, F.col("size")).otherwise(
            F.raise_error(F.lit("two different texts have the same SHA-256"))).alias("group_size"))
    members = texts.select("doc_id", "text_sha256", F.unhex("text_sha256").alias("key"))
    return members.join(groups, "key").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
