"""A quality classifier trained from overlapping, imperfect labellers.

Each labeller votes keep, reject or nothing on a document. Expectation-maximisation over the votes of all
documents estimates how often each labeller is right, and so how likely each document is good. A linear model
on hashed words learns from those probabilities and then scores every document, voted on or not.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from factmine.llm.bpe import with_column
from factmine.llm.words import Words, find_words, mix, slices, text_buffer
from factmine.session import scratch_path

KEEP, REJECT, NONE = 1, 0, -1
FEATURE_BITS = 16
#: Words that begin with one of these letters in this many bytes share a feature, for inflections and compounds.
PREFIX_BYTES = (4, 5)
#: Labelled documents that the linear model is fitted on, about; votes are counted over all documents.
TRAINING_DOCS = 20_000

#: Common English insults; a document with one of them gets a vote against it.
INSULTS = ("bastard", "clown", "cretin", "dimwit", "disgusting", "dumb", "fool", "garbage", "idiot", "imbecile", "jerk",
           "loser", "moron", "pathetic", "scum", "stupid", "trash", "vermin", "worthless")

LABELLERS = ("reviewed", "insults", "repetition", "capitals", "marks", "faultless")


def _table(kinds: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(kinds.encode())] = True
    return table


_CAPITALS = _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_SMALL = _table("abcdefghijklmnopqrstuvwxyz")
_MARKS = _table("!#$%&*+/<=>@[\\]^_`{|}~")


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values)])
    return total[bounds[1:]] - total[bounds[:-1]]


def text_votes(words: Words, offsets: np.ndarray, insults: np.ndarray) -> dict[str, np.ndarray]:
    """The votes of all labellers that read the text, one array of votes each."""
    hashes, bounds = words.hashes(lower=True), words.bounds
    n = np.maximum(np.diff(bounds), 1)
    again = np.concatenate([[False], hashes[1:] == hashes[:-1]]) if len(hashes) else np.zeros(0, bool)
    repeated = _sums(again, bounds) / n
    capitals = _sums(_CAPITALS[words.data], offsets)
    letters = np.maximum(capitals + _sums(_SMALL[words.data], offsets), 1)
    shouting = capitals / letters
    marks = _sums(_MARKS[words.data], offsets) / n
    insulting = _sums(np.isin(hashes, insults), bounds) > 0
    faults = {"insults": insulting, "repetition": repeated > 0.2, "capitals": shouting > 0.5, "marks": marks > 0.4}
    clean = ~np.any(list(faults.values()), axis=0) & (np.diff(bounds) > 0)
    return {name: np.where(found, REJECT, NONE) for name, found in faults.items()} | {"faultless": np.where(clean, KEEP, NONE)}


def features(words: Words, offsets: np.ndarray, votes: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed features of each text: whole words, word beginnings and what the text labellers said."""
    n, shift = len(words.bounds) - 1, np.uint64(64 - FEATURE_BITS)
    doc = np.repeat(np.arange(n, dtype=np.int64), np.diff(words.bounds)) << FEATURE_BITS
    parts = [doc | (words.hashes(lower=True) >> shift).astype(np.int64)]
    parts += [doc | (mix(words.prefix_hashes(size) + np.uint64(size)) >> shift).astype(np.int64) for size in PREFIX_BYTES]
    for i, (name, vote) in enumerate(votes.items()):
        if name != "insults":  # the words say that themselves
            parts.append((np.arange(n, dtype=np.int64) << FEATURE_BITS) | int(mix(np.array([i * 3 + 7], np.uint64))[0] >> shift) + (vote == NONE))
    both = np.unique(np.concatenate(parts))
    return both & ((1 << FEATURE_BITS) - 1), np.searchsorted(both >> FEATURE_BITS, np.arange(n + 1))


def sparse_vectors(index: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Vectors that are 1 at the given features of each text, in the form in which Spark stores sparse vectors."""
    n, at = len(bounds) - 1, pa.array(bounds, pa.int32())
    parts = {"type": pa.array(np.zeros(n, np.int8)), "size": pa.array(np.full(n, 1 << FEATURE_BITS, np.int32)),
             "indices": pa.ListArray.from_arrays(at, pa.array(index, pa.int32())),
             "values": pa.ListArray.from_arrays(at, pa.array(np.ones(len(index))))}
    return pa.StructArray.from_arrays(list(parts.values()), list(parts))


def estimate_accuracies(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that a document is good for each vote pattern (rows of KEEP, REJECT or NONE), by EM.

    Labellers err independently, each with one rate, which only documents with several votes tell. Silence says
    nothing, and both classes are equally likely beforehand. The first guess trusts votes to reject, since labellers that look for one fault each know nothing
    of the others; no accuracy leaves 0.55 to 0.99, so no labeller is ever turned round or taken as the truth.
    """
    good = np.where((patterns == REJECT).any(1), 0.05, np.where((patterns == KEEP).any(1), 0.95, 0.5))
    overlap = (patterns != NONE).sum(1) > 1
    for _ in range(rounds):
        odds = np.zeros(len(patterns))
        for votes in patterns.T:
            right = np.where(votes == KEEP, good, 1 - good)
            voted = (votes != NONE) & overlap
            accuracy = np.clip(((counts * right)[voted].sum() + 4) / (counts[voted].sum() + 5), 0.55, 0.99)
            odds += np.log(accuracy / (1 - accuracy)) * np.where(votes == KEEP, 1, np.where(votes == REJECT, -1, 0))
        good = 1 / (1 + np.exp(-odds))
    return good


@dataclass
class QualityModel:
    """Weights of the hashed features; a document is good if its sum of weights is above 0."""

    weights: np.ndarray
    intercept: float

    def score(self, docs: DataFrame, text_column: str = "text", score_column: str = "quality_score") -> DataFrame:
        """Add the estimated probability that a document is good; a text without words gets 0."""
        docs = docs.drop(score_column)
        shared = docs.sparkSession.sparkContext.broadcast((self.weights, self.intercept, _insult_hashes()))

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            weights, intercept, insults = shared.value
            for batch in batches:
                data, offsets = text_buffer(batch.column(text_column))
                for a, b in slices(offsets):
                    at = offsets[a:b + 1] - offsets[a]
                    words = find_words(data[offsets[a]:offsets[b]], at)
                    index, bounds = features(words, at, text_votes(words, at, insults))
                    sums = _sums(weights[index], bounds) + intercept
                    chance = np.where(np.diff(words.bounds) > 0, 1 / (1 + np.exp(-np.clip(sums, -30, 30))), 0.0)
                    yield pa.RecordBatch.from_arrays([*batch.slice(a, b - a).columns, pa.array(chance)],
                                                     [*batch.schema.names, score_column])

        return docs.mapInArrow(score, with_column(docs, score_column, "double"))


def _insult_hashes() -> np.ndarray:
    data, offsets = text_buffer(pa.array(INSULTS))
    return find_words(data, offsets).hashes(lower=True)


def fit_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                training_docs: int = TRAINING_DOCS) -> QualityModel:
    """Fit the classifier on documents and the reviewed ones among them.

    `labels` has the document id, `quality` (1 good, 0 bad) and `toxic` (1 yes, 0 no); the review is one more
    labeller: it votes to keep what is good and not toxic. Repeated or contradicting reviews count as against.
    Votes of all documents are counted; the linear model is fitted on about `training_docs` documents that a
    review or a vote to reject covers, chosen by a hash of the id. Documents that merely show no fault are used
    for it only if no review is in favour of any.
    Without any document to learn from, every text with words is kept.
    """
    reviews = labels.where(F.col(id_column).isNotNull()).groupBy(F.col(id_column).alias("doc_id")).agg(
        F.min(F.when((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0), KEEP).otherwise(REJECT)).alias("reviewed"))
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(_insult_hashes())

    def vote(batches: Iterator[pa.RecordBatch], with_features: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column("text"))
            for a, b in slices(offsets):
                at = offsets[a:b + 1] - offsets[a]
                words = find_words(data[offsets[a]:offsets[b]], at)
                votes = text_votes(words, at, shared.value)
                columns = [batch.column("doc_id").slice(a, b - a), *(pa.array(x, pa.int32()) for x in votes.values())]
                names = ["doc_id", *votes]
                if with_features:
                    index, bounds = features(words, at, votes)
                    columns = [*batch.slice(a, b - a).columns[1:-1], sparse_vectors(index, bounds), *columns[1:]]
                    names = ["reviewed", "features", *votes]
                yield pa.RecordBatch.from_arrays(columns, names)

    kinds = ", ".join(f"{x} int" for x in LABELLERS[1:])
    id_kind = texts.schema["doc_id"].dataType.simpleString()
    votes = texts.mapInArrow(lambda x: vote(x, False), f"doc_id {id_kind}, {kinds}").join(reviews, "doc_id", "left")
    counted = votes.fillna(NONE, ["reviewed"]).groupBy(*LABELLERS).count().toPandas()  # at most 3 ** 6 patterns
    if counted.empty:
        return QualityModel(np.zeros(1 << FEATURE_BITS), 1.0)
    counted["good"] = estimate_accuracies(counted[list(LABELLERS)].to_numpy(), counted["count"].to_numpy())
    covered = counted[(counted.reviewed != NONE) | (counted[list(LABELLERS)] == REJECT).any(axis=1)]
    if (covered.good < 0.5).all():  # no review in favour: what has no fault must do
        covered = counted
    share = min(1.0, training_docs / max(1, covered["count"].sum()))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("training")), F.lit(1_000_000)) < int(share * 1_000_000)
    sample = texts.where(drawn).join(reviews, "doc_id", "left").select("doc_id", F.coalesce("reviewed", F.lit(NONE)).alias("reviewed"), "text")
    good = docs.sparkSession.createDataFrame(covered[[*LABELLERS, "good"]])
    rows = sample.mapInArrow(lambda x: vote(x, True), f"reviewed int, features {VectorUDT.sqlType().simpleString()}, {kinds}").join(
        F.broadcast(good), list(LABELLERS))  # one row a pattern
    # Written with plain columns and read back as vectors, which costs no Python and survives lost executors.
    path = scratch_path(docs.sparkSession, "training")
    rows.select("features", "good").write.parquet(path)
    rows = docs.sparkSession.read.schema(StructType().add("features", VectorUDT()).add("good", "double")).parquet(path)
    rows = rows.select("features", F.explode(F.array(
        F.struct(F.lit(1.0).alias("label"), F.col("good").alias("weight")),
        F.struct(F.lit(0.0).alias("label"), (1 - F.col("good")).alias("weight")))).alias("target"))
    rows = rows.select("features", "target.*").where("weight > 0.01")
    if rows.select("label").distinct().count() < 2:
        return QualityModel(np.zeros(1 << FEATURE_BITS), 1.0)
    model = LogisticRegression(weightCol="weight", maxIter=25, regParam=3e-4, elasticNetParam=1.0, standardization=False).fit(rows)
    return QualityModel(model.coefficients.toArray(), model.intercept)
