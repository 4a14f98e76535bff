"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes (spark, docs, folder), works on all documents that the stage before it kept, and returns them
with the columns they came with; the last adds the token ids. `run` applies them to the folder's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factmine.llm.benchmark_overlap import benchmark_overlap
from factmine.llm.bpe import add_token_ids
from factmine.llm.exact_copies import exact_copies, fold_case
from factmine.llm.jobs import default_tokenizer, send_small_batches, shared_folder
from factmine.llm.near_copies import near_copies, row_key
from factmine.llm.quality import fit_quality
from factmine.sources.tables import load_table


def free_name(docs: DataFrame, name: str) -> str:
    """The name, with underscores behind it until no column has it."""
    while name.lower() in (c.lower() for c in docs.columns):
        name += "_"
    return name


def without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The documents whose row key is not among the keys; rows that only share an id stay."""
    name = free_name(docs, "row_key")
    gone = keys.toDF(name).distinct()
    return docs.withColumn(name, row_key("doc_id", "text")).join(gone, name, "left_anti").select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop what the quality classifier rejects: junk, insults and documents without words. Each row is judged by its text."""
    send_small_batches(spark)
    model, score = fit_quality(docs, load_table(spark, folder, "labels")), free_name(docs, "quality")
    return model.score(docs, score_column=score).where(F.col(score) >= 0.5).drop(score)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each exact text, that with the largest id; a repeated row stays once."""
    digest, place = free_name(docs, "text_digest"), free_name(docs, "place")
    kept = exact_copies(docs).where("kept").select(F.col("keep_id").alias("kept_id"), F.col("text_sha256").alias("kept_digest")).distinct()
    marked = docs.withColumn(digest, F.sha2(fold_case(F.col("text")), 256)).alias("docs")
    same = (F.col(f"docs.{digest}") == kept["kept_digest"]) & F.col("docs.doc_id").eqNullSafe(kept["kept_id"])
    first = Window.partitionBy(digest).orderBy(digest)  # all rows of a text that are left have one id
    return marked.join(kept, same, "left_semi").withColumn(place, F.row_number().over(first)).where(F.col(place) == 1).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies, that with the smallest id; texts without words stay."""
    return without(docs, near_copies(docs).where("not kept").select("row_key"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark passage; null and empty texts hold none."""
    texts = docs.select(row_key("doc_id", "text").alias("doc_id"), "text")
    return without(docs, benchmark_overlap(texts, load_table(spark, folder, "benchmark")).select("doc_id"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the token ids of each text."""
    return add_token_ids(docs, default_tokenizer())


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; what a stage keeps is written and read again by the next."""
    docs, out = load_table(spark, folder, "documents"), shared_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, folder)
        if number < len(STAGES) - 1:
            docs.write.parquet(f"{out}/{number}")
            docs = spark.read.parquet(f"{out}/{number}")
    return docs
