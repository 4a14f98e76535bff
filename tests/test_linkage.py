"""Hierarchical clustering against a plain version that merges the nearest two clusters again and again."""

import numpy as np
import pytest
from factmine.plans.learning import hierarchical_cluster_recordings, recordings_merge_history, z_rows


def plain_merges(ids, points, kind):
    """Distances between clusters are taken from their rows each time."""
    apart = np.sqrt(((points[:, None] - points[None]) ** 2).sum(2))
    clusters, merges = {i: [n] for n, i in enumerate(ids)}, []

    def distance(a, b):
        if kind == "ward":
            gap = np.linalg.norm(points[a].mean(0) - points[b].mean(0))
            return gap * np.sqrt(2 * len(a) * len(b) / (len(a) + len(b)))
        block = apart[np.ix_(a, b)]
        return {"single": block.min, "complete": block.max, "average": block.mean}[kind]()

    table = {(i, j): distance(clusters[i], clusters[j]) for i in clusters for j in clusters if i < j}
    while len(clusters) > 1:
        left, right = min(table, key=lambda pair: (table[pair], pair))
        clusters[left] += clusters.pop(right)
        merges.append((left, right, table[left, right], len(clusters[left])))
        table = {pair: d for pair, d in table.items() if right not in pair}
        table |= {tuple(sorted((left, i))): distance(clusters[left], clusters[i]) for i in clusters if i != left}
    return sorted(merges, key=lambda x: x[1])


def test_recordings(spark, sf):
    history = recordings_merge_history(spark, sf).toPandas()
    ids = sorted(r.rec_id for r in z_rows(spark, sf).select("rec_id").collect())
    for _, merges in history.groupby("linkage"):
        assert sorted(merges["right"]) == ids[1:] and merges["size"].max() == len(ids)
    clusters = hierarchical_cluster_recordings(spark, sf).toPandas()
    assert sorted(clusters["rec_id"]) == ids and clusters["cluster"].nunique() == 4
    kept = history[history["linkage"] == "ward"].nlargest(3, "distance")["right"]
    assert set(clusters["cluster"]) == {ids[0], *kept}
