"""Groups of documents whose sets of word shingles are nearly the same.

1. Each text becomes its set of five-word shingles and a MinHash signature. Equal sets are one node.
2. Nodes are posted under every (coordinate, value) pair of their signature. Two nodes that agree in at least
   `least_matches` coordinates share one of their rarest pairs, so only that prefix of each node's pairs is kept;
   frequent pairs, which unrelated texts with a common passage share, are skipped.
3. Inside each posting list, signatures are compared and matches above the threshold are linked; only a tree
   of links leaves a list, never all its pairs. Linked nodes form families.
4. Inside each family the full shingle sets are compared, and the confirmed links give the groups.

Long lists and large families are cut into blocks, and each pair of blocks is a task of bounded size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factmine.llm.bpe import gather
from factmine.llm.components import components
from factmine.llm.words import find_words, slices, span_hashes, text_buffer, window_hashes
from factmine.session import ensure_checkpoint_dir

COORDINATES = 64
#: Nodes of one posting list, and shingles of one family, that a task compares with another such block.
LIST_BLOCK = 8192
FAMILY_BLOCK = 2_000_000

_FACTORS = np.random.default_rng(20).integers(1, 1 << 62, COORDINATES).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted distinct shingle hashes of the texts, slice by slice, and the bounds of each text's set.

    A text of fewer than `size` words has one shingle, its whole sequence; one without words has none.
    """
    data, offsets = text_buffer(texts)
    for a, b in slices(offsets):
        words = find_words(data[offsets[a]:offsets[b]], offsets[a:b + 1])
        hashes = words.hashes(lower=True)
        shingles, first = window_hashes(hashes, words.bounds, size)
        bounds = np.searchsorted(first, words.bounds)
        counts = np.diff(words.bounds)
        short = np.flatnonzero((counts > 0) & (counts < size))
        whole = dict(zip(short.tolist(), span_hashes(hashes, words.bounds[short], words.bounds[short + 1])))
        sets = [np.array([whole[i]], np.uint64) if i in whole else np.unique(shingles[bounds[i]:bounds[i + 1]])
                for i in range(b - a)]
        yield np.concatenate(sets), np.concatenate([[0], np.cumsum([len(x) for x in sets])])


def node_of(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def signatures(sets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of COORDINATES 32-bit minima for each set; an empty set has zeros."""
    out = np.zeros((len(bounds) - 1, COORDINATES), np.uint32)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        for k, factor in enumerate(_FACTORS):
            out[full, k] = np.minimum.reduceat((sets * factor) >> np.uint64(32), bounds[full])
    return out


def tree_links(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that join the nodes 0..n-1 as all pairs would; near(i, left) tells which of `left` node i reaches."""
    links, left, reached = [], np.arange(n), []
    while len(left):
        if not reached:
            root, left = int(left[0]), left[1:]
            reached = [root]
        if len(left):
            hit = near(reached.pop(), left)
            found = left[hit].tolist()
            links += [(root, i) for i in found]
            reached += found
            left = left[~hit]
        else:
            break
    return links


def in_blocks(rows: DataFrame, key: str, node: str, blocks: str) -> DataFrame:
    """Copy each row to every pair of blocks that its own block is in; one block is one copy."""
    own = F.pmod(F.xxhash64(node), F.col(blocks)).cast("int")
    rows = rows.select("*", own.alias("own"), F.explode(F.sequence(F.lit(0), (F.col(blocks) - 1).cast("int"))).alias("other"))
    return rows.withColumn("task", F.xxhash64(key, F.least("own", "other"), F.greatest("own", "other"))).drop("own", "other")


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that the rows of one `task` are never apart."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        task = batch.column("task").to_numpy()
        if not len(task):
            continue
        cut = int(np.searchsorted(task, task[-1]))
        if held and (cut or held[-1].column("task")[-1].as_py() != task[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def link_groups(rows: DataFrame, linker: Callable[[pa.Table], list[tuple[int, int]]]) -> DataFrame:
    """Run `linker` on the rows of each task; returns its links (a, b)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            task = table["task"].to_numpy()
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(task)) + 1, [len(task)]])
            links = [x for a, b in zip(cuts, cuts[1:]) if b - a > 1 for x in linker(table.slice(a, b - a))]
            if links:
                a, b = zip(*links)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return rows.repartition("task").sortWithinPartitions("task").mapInArrow(run, "a long, b long")


def row_key(id_column: str, text_column: str) -> Column:
    """Tells rows apart whose ids are null or repeated; equal rows have one key."""
    return F.xxhash64(F.col(id_column).cast("long"), F.col(text_column).cast("string"))


def near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 5,
                percent: int = 75, least_matches: int = 32) -> DataFrame:
    """Link documents whose shingle sets share at least `percent` of their union, and label the groups.

    Words are compared with A-Z lower-cased. A pair at exactly 75% agrees in fewer than 32 of 64 signature
    coordinates, and is missed, about three times in a million; a more similar pair far less often.

    Returns doc_id, n_shingles, component_id (the smallest id that can be reached), kept (whether that is
    the row's own id) and `row_key`, one row per input row. A null text or one without words has no shingles and stands alone.
    Rows that repeat the smallest id are all kept. A null id is never a component's id unless all its ids are null.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    texts = texts.withColumn("row_key", row_key("doc_id", "text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for sets, bounds in shingle_sets(batch.column("text"), shingle):
                n = len(bounds) - 1
                nodes = [node_of(sets[a:b]) if b > a else None for a, b in zip(bounds, bounds[1:])]
                raw = signatures(sets, bounds)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(done, n), batch.column("row_key").slice(done, n), pa.array(np.diff(bounds), pa.int64()),
                     pa.array(nodes, pa.int64()), pa.array([x.tobytes() for x in raw], pa.binary())],
                    ["doc_id", "row_key", "n_shingles", "node", "signature"])
                done += n

    described = texts.mapInArrow(describe, "doc_id long, row_key long, n_shingles long, node long, signature binary")
    ensure_checkpoint_dir(docs.sparkSession)
    described = described.checkpoint()
    nodes = described.where("node is not null").groupBy("node").agg(
        F.min("row_key").alias("row_key"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"))

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 2000):
                part = batch.slice(at, 2000)
                values = np.frombuffer(b"".join(part.column("signature").to_pylist()), np.uint32).astype(np.int64)
                pairs = values.reshape(-1, COORDINATES) * COORDINATES + np.arange(COORDINATES)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(pairs.ravel()), pa.array(np.repeat(part.column("node").to_numpy(), COORDINATES))], ["pair", "node"])

    postings = nodes.select("node", "signature").mapInArrow(post, "pair long, node long")
    shared = postings.groupBy("pair").agg(F.count("*").alias("holders")).where("holders > 1")
    prefix = postings.join(shared, "pair").groupBy("node").agg(
        F.sort_array(F.collect_list(F.struct("holders", "pair"))).alias("pairs"))  # at most one for each coordinate
    prefix = prefix.where(F.size("pairs") >= least_matches).select(
        "node", F.explode(F.slice("pairs", F.lit(1), F.size("pairs") - (least_matches - 1))).alias("at"))
    lists = prefix.join(nodes.select("node", "signature"), "node").select(
        F.col("at.pair").alias("pair"), F.ceil(F.col("at.holders") / LIST_BLOCK).alias("blocks"), "node", "signature")

    def link_signatures(table: pa.Table) -> list[tuple[int, int]]:
        ids = table["node"].to_pylist()
        rows = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint32).reshape(-1, COORDINATES)
        found = tree_links(len(ids), lambda i, left: (rows[left] == rows[i]).sum(1) >= least_matches)
        return [(ids[a], ids[b]) for a, b in found]

    families = components(link_groups(in_blocks(lists, "pair", "node", "blocks"), link_signatures))
    members = families.join(nodes.select("node", "row_key", "n_shingles"), "node")
    blocks = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / FAMILY_BLOCK).alias("blocks"))
    members = members.join(blocks, "component").select("component", "node", "blocks", "row_key")
    members = members.join(texts.select("row_key", "text"), "row_key")

    def link_sets(table: pa.Table) -> list[tuple[int, int]]:
        sets = {}
        for hashes, bounds in shingle_sets(table["text"], shingle):
            sets |= {node_of(x): x for x in (hashes[a:b] for a, b in zip(bounds, bounds[1:]))}
        wanted = set(table["node"].to_pylist())  # a repeated id may have brought another text
        ids = sorted(wanted & sets.keys())
        if len(ids) < 2:
            return []
        sizes = np.array([len(sets[i]) for i in ids])
        _, terms = np.unique(np.concatenate([sets[i] for i in ids]), return_inverse=True)
        ends = np.cumsum(sizes)
        owner = np.repeat(np.arange(len(ids)), sizes)
        index: dict = {}

        def near(i: int, left: np.ndarray) -> np.ndarray:
            if not index or len(left) < index["size"] / 2:  # an inverted index of the sets not yet reached
                inside = np.isin(owner, left)
                order = np.argsort(terms[inside], kind="stable")
                held = terms[inside][order]
                index.update(size=len(left), docs=owner[inside][order], starts=np.searchsorted(held, np.arange(terms.max() + 2)))
            mine = terms[ends[i] - sizes[i]:ends[i]]
            starts = index["starts"][mine]
            common = np.bincount(gather(index["docs"], starts, index["starts"][mine + 1] - starts), minlength=len(ids))[left]
            return 100 * common >= percent * (sizes[i] + sizes[left] - common)

        return [(ids[a], ids[b]) for a, b in tree_links(len(ids), near)]

    groups = components(link_groups(in_blocks(members, "component", "node", "blocks"), link_sets))
    labelled = described.drop("signature").join(groups, "node", "left").withColumn("label", F.coalesce("component", "node"))
    smallest = labelled.where("label is not null").groupBy("label").agg(F.min("doc_id").alias("component_id"))
    joined = labelled.join(smallest, "label", "left")
    component = F.when(F.col("label").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return joined.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"), "row_key")
