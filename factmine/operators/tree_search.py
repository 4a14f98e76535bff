"""Cross-validation of very many decision trees, grown together.

All trees read the same rows and grow level by level: one job adds up, for every open node
of every tree, how the classes spread over the binned features, and picks each node's best
split where the sums meet. Only the splits come back, so a level costs one job however many
trees there are.

A depth limit or a larger least size for a split only cuts a tree back, without changing the
splits above the cut. So one tree per fold and leaf limit answers for all of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factmine.session import ensure_checkpoint_dir

BINS = 32


@dataclass
class Forest:
    """Nodes of all trees; the root of tree t is node t. A leaf has child 0, else its children are child and child + 1."""

    trees: int
    tree: np.ndarray = field(init=False)
    feature: np.ndarray = field(init=False)
    cut: np.ndarray = field(init=False)
    child: np.ndarray = field(init=False)
    size: np.ndarray = field(init=False)
    ones: np.ndarray = field(init=False)

    def __post_init__(self):
        self.tree = np.arange(self.trees)
        self.feature, self.cut, self.child, self.size, self.ones = (np.zeros(self.trees, np.int64) for _ in range(5))

    def grow(self, splits: dict[str, np.ndarray]) -> np.ndarray:
        """Add two children to each split node and return the numbers of the new nodes."""
        node, first = splits["node"], len(self.tree)
        self.size[node], self.ones[node] = splits["size"], splits["ones"]
        found = splits["feature"] >= 0
        node, left_size, left_ones = node[found], splits["left_size"][found], splits["left_ones"][found]
        self.feature[node], self.cut[node] = splits["feature"][found], splits["cut"][found]
        self.child[node] = first + 2 * np.arange(len(node))
        pairs = {"tree": (self.tree[node],) * 2, "size": (left_size, self.size[node] - left_size), "ones": (left_ones, self.ones[node] - left_ones)}
        for name in ("tree", "feature", "cut", "child", "size", "ones"):
            new = np.stack(pairs[name], axis=1).ravel() if name in pairs else np.zeros(2 * len(node), np.int64)
            setattr(self, name, np.concatenate([getattr(self, name), new]))
        return np.arange(first, len(self.tree))

    def step(self, node: np.ndarray, bins: np.ndarray, may_split: np.ndarray) -> np.ndarray:
        """Move every row (first axis) of every tree (second axis) down by one split where its node has one."""
        right = np.take_along_axis(bins, self.feature[node], axis=1) > self.cut[node]
        return np.where((self.child[node] > 0) & may_split[node], self.child[node] + right, node)


def best_splits(node: np.ndarray, counts: np.ndarray, least: np.ndarray) -> dict[str, np.ndarray]:
    """For each node the split with the lowest Gini impurity that leaves ``least`` rows on both sides; feature -1 if none.

    ``counts`` has the axes node, feature, bin and class.
    """
    left = counts.cumsum(axis=2)[:, :, :-1]
    total = counts[:, 0].sum(axis=1)
    right = total[:, None, None] - left
    a, b = left.sum(axis=3), right.sum(axis=3)
    with np.errstate(divide="ignore", invalid="ignore"):
        purity = (left ** 2).sum(axis=3) / a + (right ** 2).sum(axis=3) / b
    size = total.sum(axis=1)
    allowed = (a >= least[:, None, None]) & (b >= least[:, None, None]) & (a > 0) & (b > 0)
    purity = np.where(allowed, purity, -1.0).reshape(len(node), -1)
    best = purity.argmax(axis=1)
    gain = purity[np.arange(len(node)), best] - (total ** 2).sum(axis=1) / np.maximum(size, 1)
    feature, cut = np.divmod(best, counts.shape[2] - 1)
    chosen = left[np.arange(len(node)), feature, cut]
    return {"node": node, "size": size, "ones": total[:, 1], "feature": np.where(gain > 1e-9, feature, -1), "cut": cut,
            "left_size": chosen.sum(axis=1), "left_ones": chosen[:, 1]}


@dataclass
class Search:
    """The trees to grow: for each, the repeat and fold it leaves out (-1: none, it is scored on the test rows) and its leaf limit."""

    repeat: np.ndarray
    fold: np.ndarray
    min_leaf: np.ndarray

    def unseen(self, folds: np.ndarray, test: np.ndarray) -> np.ndarray:
        """Which rows (first axis) score which trees (second axis)."""
        return np.where(self.repeat < 0, test[:, None], (folds[:, self.repeat] == self.fold) & ~test[:, None])


def _rows(batches: Iterator[pa.RecordBatch], size: int = 2048) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Bins, folds, targets and test flags of at most ``size`` rows at a time, since each row stands in every tree."""
    for part in (batch.slice(at, size) for batch in batches for at in range(0, len(batch), size)):
        bins, folds = (np.frombuffer(b"".join(part.column(c).to_pylist()), np.uint8).reshape(len(part), -1).astype(np.int64) for c in ("bins", "folds"))
        yield bins, folds, part.column("target").to_numpy(), part.column("test").to_numpy(zero_copy_only=False)


def tree_search(rows: DataFrame, features: str, target: str, folds: str, test: str, depths: list[int | None],
                min_splits: list[float], min_leaves: list[float], repeats: int, n_folds: int) -> DataFrame:
    """(max_depth, min_split, min_leaf, repeat, fold, rows, correct) for every setting, repeat and fold.

    ``rows`` has an array of numbers, a target of 0 or 1, an array with the row's fold in each
    repeat, and a flag for test rows, which train no tree. ``min_split`` and ``min_leaf`` are
    shares of a tree's training rows, rounded up: the least size of a node that may be split, and
    of each child. Each setting is also trained on all training rows and scored on the test rows;
    those results have a null repeat and fold. Features are cut into at most 32 bins of equal
    frequency. Equally good splits are decided by the order of features, ties in a leaf by class 0.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    size = len((rows.select(features).first() or [[]])[0])
    names = [f"f{i}" for i in range(size)]
    edges = rows.where(~F.col(test)).select(*[F.col(features)[i].alias(c) for i, c in enumerate(names)]).approxQuantile(
        names, [k / BINS for k in range(1, BINS)], 0.001) if size else []
    edges = [np.unique(x) for x in edges]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array(batch.column("values").to_pylist(), float).reshape(len(batch), -1)
            bins = np.stack([np.searchsorted(e, v) for e, v in zip(edges, values.T)], axis=1).astype(np.uint8)
            own = np.array(batch.column("folds").to_pylist(), np.uint8).reshape(len(batch), -1)
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in bins], pa.binary()), pa.array([x.tobytes() for x in own], pa.binary()),
                                              batch.column("target"), batch.column("test")], ["bins", "folds", "target", "test"])

    data = rows.select(F.col(features).alias("values"), F.col(folds).alias("folds"), F.col(target).cast("int").alias("target"), F.col(test).alias("test"))
    data = data.mapInArrow(cut, "bins binary, folds binary, target int, test boolean").checkpoint()
    plan = [(r, f, leaf) for leaf in min_leaves for r, f in [(-1, -1), *((r, f) for r in range(repeats) for f in range(n_folds))]]
    search, forest = Search(*(np.array(x) for x in zip(*plan))), Forest(len(plan))
    open_nodes, level = np.arange(len(plan)) if size else np.zeros(0, np.int64), 0
    while len(open_nodes):
        found = _level(data, search, forest, open_nodes, level, size)
        fresh = forest.grow(found)
        own, n = forest.tree[fresh], forest.size[fresh]
        whole = forest.size[own]
        least = np.maximum(2 * np.ceil(search.min_leaf[own] * whole - 1e-9), np.ceil(min(min_splits) * whole - 1e-9))
        open_nodes = fresh[(n >= np.maximum(least, 2)) & (forest.ones[fresh] > 0) & (forest.ones[fresh] < n)]
        level += 1
    return _scores(data, search, forest, depths, min_splits, level)


def _level(data: DataFrame, search: Search, forest: Forest, open_nodes: np.ndarray, level: int, size: int) -> dict[str, np.ndarray]:
    """The best split of every open node; one row a node comes back."""
    place = np.full(len(forest.tree), -1)
    place[open_nodes] = np.arange(len(open_nodes))
    shared = data.sparkSession.sparkContext.broadcast((search, forest, place))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search, forest, place = shared.value
        for bins, folds, target, test in _rows(batches):
            node = np.tile(np.arange(forest.trees), (len(target), 1))
            for _ in range(level):
                node = forest.step(node, bins, np.ones(len(forest.tree), bool))
            learns = ~search.unseen(folds, test) & ~test[:, None] & (place[node] >= 0)
            cells = (np.arange(size) * BINS + bins) * 2 + target[:, None]
            for tree in np.flatnonzero(learns.any(axis=0)):
                here = learns[:, tree]
                nodes, at = np.unique(node[here, tree], return_inverse=True)
                counts = np.bincount((at[:, None] * (size * BINS * 2) + cells[here]).ravel(), minlength=len(nodes) * size * BINS * 2)
                packed = counts.astype(np.int32).reshape(len(nodes), -1)
                yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array([x.tobytes() for x in packed], pa.binary())], ["node", "counts"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search, forest, _ = shared.value
        table = pa.Table.from_batches(batches, schema=pa.schema([("node", pa.int64()), ("counts", pa.binary())]))
        if len(table):
            nodes, at = np.unique(table["node"].to_numpy(), return_inverse=True)
            counts = np.zeros((len(nodes), size * BINS * 2), np.int64)
            for i, packed in zip(at, table["counts"].to_pylist()):
                counts[i] += np.frombuffer(packed, np.int32)
            counts = counts.reshape(len(nodes), size, BINS, 2)
            tree = forest.tree[nodes]
            whole = np.where(nodes < forest.trees, counts[:, 0].sum(axis=(1, 2)), forest.size[tree])
            found = best_splits(nodes, counts, np.maximum(1, np.ceil(search.min_leaf[tree] * whole - 1e-9)))
            yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in found.values()], list(found))

    columns = ("node", "size", "ones", "feature", "cut", "left_size", "left_ones")
    splits = data.mapInArrow(count, "node long, counts binary").repartition("node").mapInArrow(choose, ", ".join(f"{c} long" for c in columns))
    table = splits.toArrow().sort_by("node")  # at most one row for each tree and 1 / min_leaf
    return {c: table[c].to_numpy().copy() for c in columns}


def _scores(data: DataFrame, search: Search, forest: Forest, depths: list[int | None], min_splits: list[float], levels: int) -> DataFrame:
    """Rows and right predictions of every setting, from one walk down the trees for each least size of a split."""
    spark = data.sparkSession
    shared = spark.sparkContext.broadcast((search, forest))
    limits = [levels if d is None else min(d, levels) for d in depths]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search, forest = shared.value
        answer = 2 * forest.ones > forest.size
        found = np.zeros((len(min_splits), len(depths), forest.trees), np.int64)
        rows = np.zeros(forest.trees, np.int64)
        for bins, folds, target, test in _rows(batches):
            unseen = search.unseen(folds, test)
            rows += unseen.sum(axis=0)
            for i, share in enumerate(min_splits):
                may_split = forest.size >= np.ceil(share * forest.size[forest.tree] - 1e-9)
                node = np.tile(np.arange(forest.trees), (len(target), 1))
                for depth in range(levels + 1):
                    right = ((answer[node] == (target[:, None] == 1)) & unseen).sum(axis=0)
                    for j in [j for j, limit in enumerate(limits) if limit == depth]:
                        found[i, j] += right
                    node = forest.step(node, bins, may_split)
        i, j, tree = (x.ravel() for x in np.indices(found.shape))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (i, j, tree, rows[tree], found.ravel())], ["i", "j", "tree", "rows", "correct"])

    sums = data.mapInArrow(score, "i long, j long, tree long, rows long, correct long").groupBy("i", "j", "tree").agg(
        F.sum("rows").alias("rows"), F.sum("correct").alias("correct")).where("rows > 0")
    plan = [(t, None if r < 0 else int(r), None if r < 0 else int(f), float(leaf)) for t, (r, f, leaf) in enumerate(zip(search.repeat, search.fold, search.min_leaf))]
    trees = spark.createDataFrame(plan, "tree long, repeat int, fold int, min_leaf double")
    pick = lambda values, kind, at: F.element_at(F.array(*[F.lit(v).cast(kind) for v in values]), (F.col(at) + 1).cast("int"))
    return sums.join(F.broadcast(trees), "tree").select(  # one row a tree
        pick(depths, "int", "j").alias("max_depth"), pick(min_splits, "double", "i").alias("min_split"), "min_leaf", "repeat", "fold", "rows", "correct")
