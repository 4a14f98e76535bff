"""Many trees grown together against one tree at a time."""

import math

import numpy as np

from factmine.operators.tree_search import tree_search


def plain_tree(x, y, depth, least_split, least_leaf):
    """A Gini tree as nested tuples (feature, cut, left, right), or the class of a leaf."""
    leaf, best = int(2 * y.sum() > len(y)), (1e-9, 0, 0)
    purity = lambda t: (t.sum() ** 2 + (len(t) - t.sum()) ** 2) / len(t)
    if depth == 0 or len(y) < least_split:
        return leaf
    for f in range(x.shape[1]):
        for cut in sorted(set(x[:, f]))[:-1]:
            left = x[:, f] <= cut
            if min(left.sum(), (~left).sum()) >= least_leaf:
                gain = purity(y[left]) + purity(y[~left]) - purity(y)
                if gain > best[0] + 1e-9:
                    best = (gain, f, cut)
    if best[0] <= 1e-9:
        return leaf
    _, f, cut = best
    left = x[:, f] <= cut
    return f, cut, *(plain_tree(x[m], y[m], depth - 1, least_split, least_leaf) for m in (left, ~left))


def answer(tree, row):
    while isinstance(tree, tuple):
        tree = tree[2] if row[tree[0]] <= tree[1] else tree[3]
    return tree


def test_all_settings_match_single_trees(spark):
    rng = np.random.default_rng(11)
    n = 160
    x = rng.integers(0, 9, (n, 3)).astype(float)
    y = ((x[:, 0] > 4) ^ (x[:, 1] > 2) ^ (rng.random(n) < 0.15)).astype(int)
    folds, test = rng.integers(0, 3, (n, 2)), rng.random(n) < 0.2
    rows = spark.createDataFrame([(a.tolist(), int(b), f.tolist(), bool(t)) for a, b, f, t in zip(x, y, folds, test)],
                                 "v array<double>, y int, folds array<int>, test boolean").repartition(3)
    depths, splits, leaves = [1, 3, None], [0.01, 0.3], [0.02, 0.1]
    got = {(r.max_depth, r.min_split, r.min_leaf, r.repeat, r.fold): (r.rows, r.correct)
           for r in tree_search(rows, "v", "y", "folds", "test", depths, splits, leaves, 2, 3).collect()}
    assert len(got) == 3 * 2 * 2 * 7
    for (depth, split, leaf, repeat, fold), found in got.items():
        unseen = test if repeat is None else (folds[:, repeat] == fold) & ~test
        learns = ~test & ~unseen
        size = learns.sum()
        tree = plain_tree(x[learns], y[learns], depth or 99, math.ceil(split * size), math.ceil(leaf * size))
        assert found == (unseen.sum(), sum(answer(tree, a) == b for a, b in zip(x[unseen], y[unseen])))
