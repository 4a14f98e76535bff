"""The best documents for each of a set of query texts, ranked by exact integer scores.

The terms of the queries form a compact vocabulary. Each task turns its documents into tiles of term impacts,
multiplies them by the tiles of query weights, and keeps the best documents of each query; only those are
merged. All numbers are integers in float64 matrices: sums stay below 2**53, so every product is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factmine.llm.words import NO_ALPHANUMERIC, find_terms

#: Documents and terms of a tile.
TILE_DOCS, TILE_TERMS = 512, 2048
#: Bits of a query weight in one product: 2048 terms * 2**20 * an impact of at most 10**6 stays below 2**53.
WEIGHT_BITS = 20
#: Queries and bytes of query text that are searched together; more take several passes over the documents.
PASS_ITEMS, PASS_BYTES = 512, 128 << 10

#: Share of the document length in the score in percent, and the constant of saturation in hundredths of a 1000th.
LENGTH_PERCENT, SATURATION = 25, 12


def impacts(tf: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What `tf` occurrences of a term in a document of relative length `length` (percent) add for each unit of weight."""
    return 1_000_000_000 * tf // (1000 * tf + SATURATION * length)


class QueryWeights:
    """Query weights (rows are queries) cut into tiles of terms, each as digits: one float64 matrix a digit."""

    def __init__(self, weights: np.ndarray):
        self.queries, self.terms, self.bits, self.docs = len(weights), TILE_TERMS, WEIGHT_BITS, TILE_DOCS
        self.tiles = []
        for at in range(0, weights.shape[1], self.terms):
            left, digits = weights[:, at:at + self.terms], []
            while left.any():
                digits.append((left & ((1 << self.bits) - 1)).astype(float))
                left = left >> self.bits
            self.tiles.append(digits)

    def scores(self, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, docs: int) -> np.ndarray:
        """Scores of all queries for the documents 0..docs-1, whose entries (doc, term, impact) are given."""
        scores = np.zeros((self.queries, docs), np.int64)
        for number, digits in enumerate(self.tiles):
            here = term // self.terms == number
            if digits and here.any():
                dense = np.zeros((digits[0].shape[1], docs))
                dense[term[here] % self.terms, doc[here]] = impact[here]
                for place, digit in enumerate(digits):
                    scores += (digit @ dense).astype(np.int64) << (self.bits * place)
        return scores


class Best:
    """The `top` best rows of each query so far: equal scores by ascending id, a missing id last."""

    def __init__(self, queries: int, top: int):
        self.top, self.least = top, np.ones(queries, np.int64)
        self.rows = [np.zeros(0, np.int64)] * 4  # query, score, whether the id is missing, id

    def add(self, scores: np.ndarray, missing: np.ndarray, ids: np.ndarray) -> None:
        query, doc = np.nonzero(scores >= self.least[:, None])  # ties with the last place stay until ids decide
        if len(query):
            new = [query, scores[query, doc], missing[doc], ids[doc]]
            query, score, missing, ids = (np.concatenate(x) for x in zip(self.rows, new))
            order = np.lexsort((ids, missing, -score, query))
            place = np.arange(len(order)) - np.searchsorted(query[order], query[order])
            order = order[place < self.top]
            self.rows = [x[order] for x in (query, score, missing, ids)]
            last = place[place < self.top] == self.top - 1
            self.least[self.rows[0][last]] = self.rows[1][last]


def ranked_documents(docs: DataFrame, queries: DataFrame, top: int = 20, id_column: str = "doc_id", text_column: str = "text",
                     query_column: str = "item_id", query_text_column: str = "text") -> DataFrame:
    """The `top` documents of each query with a score above 0: item_id, rank (from 1), doc_id and score.

    Terms are runs of letters and digits with A-Z lower-cased; every character beyond ASCII counts as a letter. A
    term weighs more the fewer documents hold it; repeated occurrences and long documents add less and less.

    Equal scores are ranked by ascending document id, a null id last. Null and empty texts match nothing. Each
    row of `queries` is a query of its own, also if its id is null or repeated, and each row of `docs` is a document.
    """
    queries = queries.select(F.col(query_column).alias("item_id"), F.col(query_text_column).cast("string").alias("text"))
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    rows, size = queries.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    passes = max(rows // PASS_ITEMS, size // PASS_BYTES) + 1
    found = [_search(texts, queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == n), top) for n in range(passes)]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def _search(texts: DataFrame, queries: DataFrame, top: int) -> DataFrame:
    table = queries.toArrow().combine_chunks()
    names = table["item_id"].chunk(0) if len(table) else pa.array([], table.schema.field("item_id").type)
    parts = [(np.repeat(np.arange(a, b), np.diff(bounds)), terms) for a, b, bounds, terms in find_terms(table["text"], NO_ALPHANUMERIC)]
    query = np.concatenate([np.zeros(0, np.int64), *(x[0] for x in parts)])
    terms = pa.chunked_array([x[1] for x in parts], pa.string()).combine_chunks()
    terms = terms if isinstance(terms, pa.Array) else terms.chunk(0)
    vocabulary = terms.unique()
    counts = np.zeros((len(table), len(vocabulary)), np.int64)
    np.add.at(counts, (query, pc.index_in(terms, value_set=vocabulary).to_numpy()), 1)
    context = texts.sparkSession.sparkContext
    shared_terms = context.broadcast(vocabulary)

    def postings(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """For each slice: first text, terms of each text, and the entries (text, term, occurrences) of query terms."""
        known = shared_terms.value
        for a, b, bounds, terms in find_terms(batch.column("text"), NO_ALPHANUMERIC):
            term = pc.fill_null(pc.index_in(terms, value_set=known), -1).to_numpy()
            doc = np.repeat(np.arange(b - a), np.diff(bounds))
            both, tf = np.unique(doc[term >= 0] * np.int64(len(known) or 1) + term[term >= 0], return_counts=True)
            yield a, np.diff(bounds), both // (len(known) or 1), both % (len(known) or 1), tf

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders = np.zeros(len(shared_terms.value) + 2, np.int64)  # then the documents with terms, and all their terms
        for batch in batches:
            for _, lengths, _, term, _ in postings(batch):
                np.add.at(holders, term, 1)
                holders[-2:] += [np.count_nonzero(lengths), lengths.sum()]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(holders))), pa.array(holders)], ["term", "holders"])

    held = dict(texts.select("text").mapInArrow(count, "term long, holders long").groupBy("term").agg(F.sum("holders")).collect())
    *holders, n_docs, n_terms = [held.get(i, 0) for i in range(len(vocabulary) + 2)]  # one number for each query term
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * x + 1))) for x in holders], np.int64)
    shared = context.broadcast(QueryWeights(counts * weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, queries = Best(len(names), top), shared.value
        for batch in batches:
            missing, ids = (pc.is_null(batch.column("doc_id")).to_numpy(zero_copy_only=False).astype(np.int64),
                            pc.fill_null(batch.column("doc_id"), 0).to_numpy())
            for first, lengths, doc, term, tf in postings(batch):
                holding, doc = np.unique(doc, return_inverse=True)
                length = np.array([100 - LENGTH_PERCENT + LENGTH_PERCENT * n * n_docs // n_terms for n in lengths[holding].tolist()], np.int64)
                impact = impacts(tf, length[doc])
                for at in range(0, len(holding), queries.docs):
                    a, b = np.searchsorted(doc, [at, at + queries.docs])
                    rows = first + holding[at:at + queries.docs]
                    best.add(queries.scores(doc[a:b] - at, term[a:b], impact[a:b], len(rows)), missing[rows], ids[rows])
        query, score, missing, ids = best.rows
        yield pa.RecordBatch.from_arrays(
            [pa.array(query), names.take(pa.array(query)), pa.array(ids, mask=missing.astype(bool)), pa.array(score)],
            ["query", "item_id", "doc_id", "score"])

    kind = queries.schema["item_id"].dataType.simpleString()
    rows = texts.mapInArrow(search, f"query long, item_id {kind}, doc_id long, score long")
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    # Every task sends its best documents of a query; with very many tasks, groups of tasks are merged first.
    rows = rows.withColumn("group", F.spark_partition_id() % 200)
    some = rows.withColumn("place", F.row_number().over(Window.partitionBy("query", "group").orderBy(*order))).where(F.col("place") <= top)
    ranked = some.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("rank") <= top)
    return ranked.select("item_id", "rank", "doc_id", "score")
