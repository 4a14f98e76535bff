"""Jobs over a folder of tables, one function (spark, folder) -> DataFrame each."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factmine.llm.benchmark_overlap import benchmark_overlap
from factmine.llm.bpe import add_decoded_text, add_token_ids
from factmine.llm.exact_copies import exact_copies
from factmine.llm.main_text import main_text
from factmine.llm.near_copies import near_copies
from factmine.llm.quality import fit_quality
from factmine.llm.ranked_search import ranked_documents
from factmine.llm.repeated_lines import drop_repeated_lines
from factmine.llm.repeated_spans import drop_repeated_spans
from factmine.llm.source_divergence import source_divergence
from factmine.llm.token_files import file_starts, read_token_files, write_token_files
from factmine.llm.toxicity import fit_toxicity
from factmine.session import ensure_checkpoint_dir
from factmine.sources.tables import load_table


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the checkpoint folder that driver and executors share."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def send_small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Let the session send at most this many texts at a time to Python; the usual 10,000 take much memory on both sides."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= rows:
        spark.conf.set(key, rows)


def document_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that three or more of them share; each such line stays in its last document."""
    rows = drop_repeated_lines(load_table(spark, folder, "documents"))
    return rows.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, which of its exact copies stays."""
    return exact_copies(load_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    docs = load_table(spark, folder, "documents").select("doc_id", "text")
    ids = add_token_ids(docs, default_tokenizer()).select("doc_id", "ids")
    return add_decoded_text(ids, default_tokenizer()).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back, and report each record's place and checksum."""
    send_small_batches(spark)
    out = shared_folder(spark, "tokens")
    write_token_files(load_table(spark, folder, "documents"), out, default_tokenizer())
    rows = read_token_files(spark, out).select("doc_id", "file", "tokens_before", "n_tokens", F.crc32("ids").alias("ids_crc32"))
    return rows.join(file_starts(spark, out), "file").select(
        "doc_id", (F.col("file_start") + F.col("tokens_before")).alias("start"), "n_tokens", "ids_crc32")


def document_span_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the passages of 35 or more words that occur more than once."""
    rows = drop_repeated_spans(load_table(spark, folder, "documents"))
    return rows.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the group of near copies it belongs to; one document of each group is kept."""
    return near_copies(load_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page as plain text."""
    pages = main_text(load_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def good_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that the quality classifier keeps, with the probability that each is good."""
    docs = load_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_quality(docs, load_table(spark, folder, "labels"))
    return model.score(docs).where("quality_score >= 0.5").select("doc_id", "quality_score")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark passage, with the passage and the share of it that they cover."""
    return benchmark_overlap(load_table(spark, folder, "documents"), load_table(spark, folder, "benchmark"))


def document_toxicity(spark: SparkSession, folder: str, threshold: float = 0.7) -> DataFrame:
    """The chance of every document to be toxic. A third of the documents never teach the model, so that it can be tested."""
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1, F.lit(False))
    docs = load_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, load_table(spark, folder, "labels").where(~held_out))
    return model.score(docs).select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                                    (F.col("toxicity") >= threshold).cast("int").alias("predicted"), "toxic_spans")


def source_word_use(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that mark each source."""
    return source_divergence(load_table(spark, folder, "documents"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return ranked_documents(load_table(spark, folder, "documents"), load_table(spark, folder, "benchmark"))
