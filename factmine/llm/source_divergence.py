"""How far the sources of each language differ in their use of words.

Term counts of every source form a segment tree over term numbers. Equal subtrees, of one source or of several,
are one shared node. Two sources are compared by walking both trees at once, and a pair of nodes that comes up
again is priced once. Languages with many terms are cut into sections, each a task with small trees of its own.
All arithmetic is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factmine.llm.words import NO_LETTER, find_terms
from factmine.session import ensure_checkpoint_dir

#: Counts (terms times sources) in the trees of one task.
SECTION_COUNTS = 1 << 17
#: Bytes of text whose counts are added up before they leave a task.
COUNTED_BYTES = 8 << 20


class CountTrees:
    """One segment tree for each row of a matrix of counts; equal subtrees are one node."""

    def __init__(self, counts: np.ndarray):
        width = 1 << max(0, counts.shape[1] - 1).bit_length()
        padded = np.full((len(counts), width), -1, np.int64)
        padded[:, :counts.shape[1]] = counts
        self.leaves, node = np.unique(padded, return_inverse=True)
        self.levels: list[tuple[np.ndarray, np.ndarray, int]] = []
        node, size = node.reshape(padded.shape), len(self.leaves)
        while node.shape[1] > 1:
            children, above = np.unique(node[:, ::2] * size + node[:, 1::2], return_inverse=True)
            self.levels.append((children // size, children % size, size))
            node, size = above.reshape(len(counts), -1), len(children)
        self.roots = node[:, 0]

    def total(self, a: int, b: int, price: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> int:
        """Sum of price(count in row a, count in row b) over all terms; equal pairs of nodes are visited once."""
        left, right, steps = self.roots[[a]], self.roots[[b]], []
        for first, second, size in reversed(self.levels):
            pairs = np.concatenate([first[left] * size + first[right], second[left] * size + second[right]])
            distinct, at = np.unique(pairs, return_inverse=True)
            steps.append(at.reshape(2, -1))
            left, right = distinct // size, distinct % size
        value = np.where(self.leaves[left] < 0, 0, price(self.leaves[left], self.leaves[right]))
        for at in reversed(steps):
            value = value[at].sum(0)
        return int(value[0])


def chance(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    """1 + floor(10**9 * (count + 2) / (total + 2 * terms)), three decimal digits at a time so that nothing overflows."""
    whole, rest = max(1, total + 2 * terms), counts + 2
    out = np.zeros(len(counts), np.int64)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, whole)
        out = out * 1000 + digits
    return 1 + out


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


def count_terms(texts: DataFrame) -> DataFrame:
    """Rows (lang, source, term, count, docs): occurrences of a term, and the documents holding it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, sources = batch.column("lang").dictionary_encode(), batch.column("source").dictionary_encode()
            group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
            for a, b, bounds, terms in find_terms(batch.column("text"), NO_LETTER, COUNTED_BYTES):
                terms = terms.dictionary_encode()
                size = len(terms.dictionary) or 1
                holder, uses = np.unique(np.repeat(np.arange(b - a), np.diff(bounds)) * size + terms.indices.to_numpy(), return_counts=True)
                key, at = np.unique(group[a:b][holder // size] * size + holder % size, return_inverse=True)
                counts = np.zeros((2, len(key)), np.int64)
                np.add.at(counts, (slice(None), at), [uses, np.ones_like(uses)])
                group_of = key // size
                yield pa.RecordBatch.from_arrays(
                    [langs.dictionary.take(pa.array(group_of // len(sources.dictionary))),
                     sources.dictionary.take(pa.array(group_of % len(sources.dictionary))),
                     terms.dictionary.take(pa.array(key % size)), pa.array(counts[0]), pa.array(counts[1])],
                    ["lang", "source", "term", "count", "docs"])

    rows = texts.mapInArrow(count, "lang string, source string, term string, count long, docs long")
    return rows.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))


def source_divergence(docs: DataFrame, text_column: str = "text", lang_column: str = "lang", source_column: str = "source",
                      min_docs: int = 10, top: int = 10) -> DataFrame:
    """Compare the term use of the sources of each language, and of each source with its language.

    Terms are runs of letters with A-Z lower-cased; characters beyond ASCII count as letters. A language keeps the
    terms that at least `min_docs` of its documents hold. Each has a smoothed chance in every source, in billionths.

    Returns lang, source, part, item, value and rank. Part `pair` has a row for each other source (item) of the
    language with their divergence over all kept terms. Part `term` has the `top` terms that the source uses more
    than its language does, by divergence. Ranks start at 1; equal values are ranked by item.

    A null text, language or source counts as empty. A source without any kept term is compared like all others.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in
                          ((lang_column, "lang"), (source_column, "source"), (text_column, "text"))])
    ensure_checkpoint_dir(docs.sparkSession)
    kept = count_terms(texts).groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "count")).alias("uses"))  # one entry a source
    kept = kept.where(F.col("docs") >= min_docs).select("lang", "term", "uses").checkpoint()
    totals = kept.select("lang", F.explode("uses").alias("use")).groupBy("lang", "use.source").agg(F.sum("use.count").alias("total"))
    sources = texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").fillna(0, ["total"])
    langs = sources.groupBy("lang").agg(F.count("*").alias("sources")).join(
        kept.groupBy("lang").agg(F.count("*").alias("terms")), "lang", "left").fillna(0, ["terms"])
    langs = langs.select("lang", "terms", F.greatest(F.lit(1), F.ceil(F.col("terms") * F.col("sources") / SECTION_COUNTS)).alias("sections"))
    cut = kept.join(langs.select("lang", "sections"), "lang").select(
        "lang", F.pmod(F.xxhash64("term"), "sections").alias("section"), "term", "uses")
    everywhere = sources.join(langs, "lang").select(
        "lang", F.explode(F.sequence(F.lit(0).cast("long"), F.col("sections") - 1)).alias("section"), "source", "total", "terms")

    def compare(key: tuple, terms: pa.Table, groups: pa.Table) -> pa.Table:
        terms, groups = terms.sort_by("term"), groups.sort_by("source")  # both by UTF-8 bytes
        names, words, n_terms = groups["source"].to_pylist(), terms["term"].to_pylist(), groups["terms"][0].as_py()
        totals = groups["total"].to_pylist()
        row, counts = {name: i for i, name in enumerate(names)}, np.zeros((len(names), len(words)), np.int64)
        for column, uses in enumerate(terms["uses"].to_pylist()):
            for use in uses:
                counts[row[use["source"]], column] = use["count"]
        trees, found = CountTrees(counts), []
        for a in range(len(names)):
            for b in range(a):
                value = trees.total(a, b, lambda x, y: divergence(chance(x, totals[a], n_terms), chance(y, totals[b], n_terms)))
                found += [(names[a], "pair", names[b], value), (names[b], "pair", names[a], value)]
        usual = chance(counts.sum(0), sum(totals), n_terms)
        for name, own, total in zip(names, counts, totals):
            p = chance(own, total, n_terms)
            more = np.flatnonzero((own > 0) & (p > usual))
            value = divergence(p[more], usual[more])
            found += [(name, "term", words[more[i]], int(value[i])) for i in np.argsort(-value, kind="stable")[:top]]
        source, part, item, value = zip(*found) if found else ((), (), (), ())
        return pa.table({"lang": pa.array([key[0].as_py()] * len(found), pa.string()), "source": pa.array(source, pa.string()),
                         "part": pa.array(part, pa.string()), "item": pa.array(item, pa.string()), "value": pa.array(value, pa.int64())})

    found = cut.groupBy("lang", "section").cogroup(everywhere.groupBy("lang", "section")).applyInArrow(
        compare, "lang string, source string, part string, item string, value long")
    found = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return found.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= top))
