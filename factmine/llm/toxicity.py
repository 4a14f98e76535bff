"""Toxic passages, tagged by a linear-chain conditional random field over the words of a text.

Reviews only say which documents are toxic. Words that occur in toxic documents far more often than chance
allows become the labelled tokens; the field then learns from them how toxic words begin and follow each other.
Forward and backward passes give each word's chance of being toxic within its whole text; these give the
document's score and the offending places.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from factmine.llm.bpe import with_column
from factmine.llm.words import NO_ALPHANUMERIC, Words, find_words, mix, slices, text_buffer
from factmine.session import ensure_checkpoint_dir

FEATURE_BITS = 20
#: Beside the whole word, its first bytes are features, for inflections and compounds.
PREFIX_BYTES = (4, 5, 6)
#: Reviewed documents that the field is fitted on, about: toxic ones and others.
TRAINING_DOCS = (4_000, 12_000)
#: Tasks that share the fitting.
FIT_TASKS = 8
#: A word is a labelled toxic token if at least this share of the documents with one of its features is toxic.
TOXIC_SHARE = 0.9
STEPS = 40


def features(words: Words) -> np.ndarray:
    """One row of hashed features for each word."""
    shift = np.uint64(64 - FEATURE_BITS)
    parts = [words.hashes(lower=True), *(mix(words.prefix_hashes(size) + np.uint64(size)) for size in PREFIX_BYTES)]
    return np.stack([(x >> shift).astype(np.int32) for x in parts], axis=1)


def follow(a: np.ndarray, b: np.ndarray, c: np.ndarray, d: np.ndarray, block: int = 64) -> np.ndarray:
    """x[t] = (a[t] + b[t] * x[t - 1]) / (c[t] + d[t] * x[t - 1]) for all t, starting from 0.

    Each step is a 2 x 2 matrix, so blocks of steps are first combined side by side, then linked, then filled in.
    """
    n = len(a)
    a, b, c, d = (np.concatenate([x, np.full(-n % block, end)]).reshape(-1, block).T for x, end in ((a, 0.), (b, 1.), (c, 1.), (d, 0.)))
    p, q, r, s = (np.full(a.shape[1], x) for x in (1., 0., 0., 1.))
    for k in range(block):
        p, q, r, s = b[k] * p + a[k] * r, b[k] * q + a[k] * s, d[k] * p + c[k] * r, d[k] * q + c[k] * s
        size = p + q + r + s
        p, q, r, s = p / size, q / size, r / size, s / size
    entry, x = np.zeros(a.shape[1]), 0.0
    for i, (p1, q1, r1, s1) in enumerate(zip(p.tolist(), q.tolist(), r.tolist(), s.tolist())):
        entry[i] = x
        x = (p1 * x + q1) / (r1 * x + s1)
    out, x = np.empty_like(a), entry
    for k in range(block):
        x = out[k] = (a[k] + b[k] * x) / (c[k] + d[k] * x)
    return out.T.ravel()[:n]


@dataclass
class Field:
    """Log weights: of features, of any toxic word, of a toxic first word, and of label pairs (clean 0, toxic 1)."""

    weights: np.ndarray
    bias: float
    first: float
    pairs: np.ndarray

    def odds(self, index: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For each word toxic to clean, as odds: its own, those of all words up to it, those behind it; and first words."""
        own = np.exp(np.clip(self.weights[index].sum(1) + self.bias, -30, 30))
        pairs, first = np.exp(self.pairs), np.zeros(len(own), bool)
        first[bounds[:-1][np.diff(bounds) > 0]] = True
        last = np.roll(first, -1)
        before = follow(own * np.where(first, np.exp(self.first), pairs[0, 1]), np.where(first, 0, own * pairs[1, 1]),
                        np.where(first, 1, pairs[0, 0]), np.where(first, 0, pairs[1, 0]))
        after = np.roll(own, -1)
        behind = follow(*(x[::-1] for x in (np.where(last, 1, pairs[1, 0]), np.where(last, 0, after * pairs[1, 1]),
                                            np.where(last, 1, pairs[0, 0]), np.where(last, 0, after * pairs[0, 1]))))[::-1]
        return own, before, behind, first

    def chances(self, index: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Probability of each word to be toxic, given its whole text."""
        _, before, behind, _ = self.odds(index, bounds)
        return before * behind / (1 + before * behind)

    def gradient(self, index: np.ndarray, bounds: np.ndarray, toxic: np.ndarray) -> np.ndarray:
        """Observed minus expected counts of features, toxic words, toxic first words and the four label pairs."""
        own, before, behind, first = self.odds(index, bounds)
        miss = toxic - before * behind / (1 + before * behind)
        at = np.flatnonzero(~first)
        left = np.stack([np.ones(len(at)), before[at - 1]])
        right = np.stack([np.ones(len(at)), own[at] * behind[at]])
        both = left[:, None] * np.exp(self.pairs)[:, :, None] * right[None]
        seen = np.bincount(toxic[at - 1] * 2 + toxic[at], minlength=4)
        expected = (both / both.sum((0, 1))).sum(2).ravel()
        counts = np.bincount(index.ravel(), np.repeat(miss, index.shape[1]), len(self.weights))
        return np.concatenate([counts, [miss.sum(), miss[first].sum()], seen - expected])


def _split(batch: pa.RecordBatch, column: str) -> Iterator[tuple[int, int, Words]]:
    data, offsets = text_buffer(batch.column(column))
    for a, b in slices(offsets):
        yield a, b, find_words(data[offsets[a]:offsets[b]], offsets[a:b + 1], NO_ALPHANUMERIC)


def _climb(gradient: np.ndarray, state: list[np.ndarray], step: int) -> np.ndarray:
    """The next move uphill (Adam), with moves that shrink towards the end."""
    state[0] = 0.8 * state[0] + 0.2 * gradient
    state[1] = 0.95 * state[1] + 0.05 * gradient * gradient
    size = 0.6 * (1 - step / STEPS) + 0.05
    return size * (state[0] / (1 - 0.8 ** (step + 1))) / (np.sqrt(state[1] / (1 - 0.95 ** (step + 1))) + 1e-6)


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 training_docs: tuple[int, int] = TRAINING_DOCS) -> "ToxicityModel":
    """Fit the field on reviewed documents: `labels` has the document id and `toxic` (1 yes, 0 no).

    About `training_docs` toxic and other documents are used, chosen by a hash of the id. Reviews without an
    answer or without a document are left out; of contradicting reviews, a toxic one counts. Without toxic
    documents to learn from, every text gets the score 0.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    reviews = labels.where(F.col(id_column).isNotNull() & F.col("toxic").isNotNull()).groupBy(F.col(id_column).alias("_id")).agg(
        F.max("toxic").cast("int").alias("toxic"))
    sizes = dict(reviews.groupBy("toxic").count().collect())  # two rows
    shares = {kind: min(1.0, most / max(1, sizes.get(kind, 0))) for kind, most in zip((1, 0), training_docs)}
    drawn = F.pmod(F.xxhash64("_id", F.lit("toxic")), F.lit(1_000_000)) < F.when(F.col("toxic") == 1, int(1e6 * shares[1])).otherwise(int(1e6 * shares[0]))
    texts = docs.select(F.col(id_column).alias("_id"), F.col(text_column).cast("string").alias("text"))
    sample = texts.join(F.broadcast(reviews.where(drawn)), "_id").select("toxic", "text")  # as many rows as training_docs allows
    sample = sample.repartition(FIT_TASKS).checkpoint()

    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column("toxic").to_numpy()
            for a, b, words in _split(batch, "text"):
                doc = np.repeat(np.arange(b - a, dtype=np.int64), np.diff(words.bounds))
                both = np.unique((doc[:, None] << FEATURE_BITS) | features(words))
                feature, at = np.unique(both & ((1 << FEATURE_BITS) - 1), return_inverse=True)
                bad = np.bincount(at, toxic[a:b][both >> FEATURE_BITS], len(feature)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(feature), pa.array(np.bincount(at, minlength=len(feature))), pa.array(bad)],
                                                 ["feature", "docs", "toxic"])

    counts = sample.mapInArrow(holders, "feature long, docs long, toxic long").groupBy("feature").agg(
        F.sum("docs").alias("docs"), F.sum("toxic").alias("toxic")).where("docs > 2").toArrow()  # at most 2 ** FEATURE_BITS rows
    known, n, bad = (counts[c].to_numpy() for c in ("feature", "docs", "toxic"))
    usual = dict(sample.groupBy("toxic").count().collect())
    usual = usual.get(1, 0) / max(1, sum(usual.values()))
    share = bad / np.maximum(n, 1)
    with np.errstate(divide="ignore", invalid="ignore"):  # how surprising the share is if the feature says nothing
        surprise = n * (share * np.log(share / usual) + np.where(share < 1, (1 - share) * np.log((1 - share) / (1 - usual)), 0))
    telling = (share >= TOXIC_SHARE) & (surprise > np.log(max(1, len(known))))
    number = np.zeros(1 << FEATURE_BITS, np.int32)  # 0 is any rare feature
    number[known] = np.arange(1, len(known) + 1)
    shared = spark.sparkContext.broadcast((number, np.concatenate([[False], telling])))

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, marked = shared.value
        for batch in batches:
            toxic = batch.column("toxic").to_numpy()
            for a, b, words in _split(batch, "text"):
                index = numbers[features(words)]
                label = marked[index].any(1) & (np.repeat(toxic[a:b], np.diff(words.bounds)) == 1)
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in (index, words.bounds, label)],
                                                 ["features", "bounds", "labels"])

    field = Field(np.zeros(len(known) + 1), -5.0, -5.0, np.zeros((2, 2)))
    if telling.any():
        rows = sample.mapInArrow(tokens, "features binary, bounds binary, labels binary").checkpoint()
        state = [np.zeros(len(known) + 7), np.zeros(len(known) + 7)]
        for step in range(STEPS):
            gradient = _gradient(rows, field)
            everything = np.concatenate([field.weights, [field.bias, field.first], field.pairs.ravel()])
            everything += _climb(gradient - 0.1 * everything, state, step)
            everything[0] = 0
            field = Field(everything[:-6], everything[-6], everything[-5], everything[-4:].reshape(2, 2))
    else:
        field.bias = field.first = -30.0
    field.weights = np.where(number > 0, field.weights[number], 0).astype(np.float32)
    return ToxicityModel(field)


def _gradient(rows: DataFrame, field: Field) -> np.ndarray:
    """The gradient over all training texts; each task sends one vector."""
    shared = rows.sparkSession.sparkContext.broadcast(field)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for index, bounds, toxic in zip(*(batch.column(c).to_pylist() for c in ("features", "bounds", "labels"))):
                index = np.frombuffer(index, np.int32).reshape(-1, 1 + len(PREFIX_BYTES))
                if len(index):
                    total += shared.value.gradient(index, np.frombuffer(bounds, np.int64), np.frombuffer(toxic, np.uint8))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["gradient"])

    parts = rows.mapInArrow(add, "gradient binary").collect()  # FIT_TASKS rows
    shared.destroy()
    return sum(np.frombuffer(x.gradient) for x in parts)


@dataclass
class ToxicityModel:
    """A fitted field; it reads nothing but the text."""

    field: Field

    def score(self, docs: DataFrame, text_column: str = "text", score_column: str = "toxicity", spans_column: str = "toxic_spans") -> DataFrame:
        """Add the score of each text (0 to 1) and its toxic places as [first, end) offsets in code points.

        The score is the chance of the most suspicious word. A null text or one without words gets 0 and no places.
        Earlier columns of these names are replaced; all others stay.
        """
        docs = docs.drop(score_column, spans_column)
        shared = docs.sparkSession.sparkContext.broadcast(self.field)

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for a, b, words in _split(batch, text_column):
                    chances = shared.value.chances(features(words), words.bounds)
                    full = np.flatnonzero(np.diff(words.bounds))
                    scores = np.zeros(b - a)
                    if len(full):
                        scores[full] = np.maximum.reduceat(chances, words.bounds[full])
                    columns = [*batch.slice(a, b - a).columns, pa.array(scores), toxic_spans(words, chances >= 0.5, text_buffer(batch.column(text_column).slice(a, b - a))[1])]
                    yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, score_column, spans_column])

        return docs.mapInArrow(score, with_column(docs, score_column, "double").add(spans_column, ArrayType(ArrayType(IntegerType()))))


def toxic_spans(words: Words, toxic: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Runs of toxic words of each text, as offsets in code points."""
    at = np.flatnonzero(toxic)
    doc = np.searchsorted(words.bounds, at, side="right") - 1
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) > 1) | (np.diff(doc) > 0)
    begins, ends = np.flatnonzero(new), np.append(np.flatnonzero(new)[1:], len(at)) - 1 if len(at) else np.zeros(0, int)
    points = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
    zero = points[offsets[doc[begins]]]
    spans = np.stack([points[words.starts[at[begins]]] - zero, points[words.ends[at[ends]]] - zero], axis=1).astype(np.int32)
    inner = pa.ListArray.from_arrays(pa.array(np.arange(0, 2 * len(spans) + 1, 2), pa.int32()), pa.array(spans.ravel()))
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(doc[begins], np.arange(len(offsets))), pa.int32()), inner)
