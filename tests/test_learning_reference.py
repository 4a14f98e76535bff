"""Recordings clustering and classifiers: exact jobs against brute-force SQL, models by their laws."""

import numpy as np
import pytest
from factmine.plans import learning as m
from factmine.plans import learning_sql as q
from tests.compare import assert_same

CASES = [
    ("emotion_cluster_profile", m.emotion_cluster_profile, q.EMOTION_CLUSTER_PROFILE),
    ("emotion_silhouette", m.emotion_silhouette, q.EMOTION_SILHOUETTE),
    ("recordings_k_distance", m.recordings_k_distance, q.RECORDINGS_K_DISTANCE),
    ("dbscan_recordings", m.dbscan_recordings, q.DBSCAN_RECORDINGS),
    ("knn_classify_intensity", m.knn_classify_intensity, q.KNN_CLASSIFY_INTENSITY),
    ("gaussian_nb_intensity", m.gaussian_nb_intensity, q.GAUSSIAN_NB_INTENSITY),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, sf, name, job, sql):
    assert_same(job(spark, sf), sql, sf)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_on_odd_rows(spark, odd, name, job, sql):
    assert_same(job(spark, odd), sql, odd)


def _planted(spark, seed=1):
    rng = np.random.default_rng(seed)
    centres = np.array([[0, 0, 0], [8, 8, 0], [0, 9, 9]], dtype=float)
    pts = np.vstack([c + rng.normal(scale=0.6, size=(40, 3)) for c in centres] + [rng.uniform(-20, 30, size=(6, 3))])
    truth = [0] * 40 + [1] * 40 + [2] * 40 + [-1] * 6
    df = spark.createDataFrame([(i, [float(x) for x in p], t) for i, (p, t) in enumerate(zip(pts, truth))],
                               "id long, v array<double>, truth int")
    return df, pts


def _brute_dbscan(pts, eps, min_samples):
    d = np.sqrt(((pts[:, None, :] - pts[None, :, :]) ** 2).sum(2))
    core = (d <= eps).sum(1) >= min_samples
    label = {}
    for i in np.nonzero(core)[0]:
        if i in label:
            continue
        comp, stack = {i}, [i]
        while stack:
            u = stack.pop()
            for w in np.nonzero((d[u] <= eps) & core)[0]:
                if w not in comp:
                    comp.add(w)
                    stack.append(w)
        for u in comp:
            label[u] = min(comp)
    out = {}
    for i in range(len(pts)):
        if core[i]:
            out[i] = (label[i], "core")
        else:
            near = [label[j] for j in np.nonzero((d[i] <= eps) & core)[0]]
            out[i] = (min(near), "border") if near else (-1, "noise")
    return out


def test_dbscan_matches_brute_force_across_blocks(spark):
    df, pts = _planted(spark)
    want = _brute_dbscan(pts, 1.2, 5)
    got = {r.id: (r.cluster, r.kind) for r in m.dbscan(df, "id", "v", 1.2, 5, block_rows=16).collect()}
    assert got == {int(k): (int(v[0]), v[1]) for k, v in want.items()}
    assert len({c for c, k in got.values() if k == "core"}) == 3


def test_hierarchical_recovers_planted_groups(spark):
    df, _ = _planted(spark, 3)
    df = df.where("truth >= 0")
    for method in ("single", "complete", "average", "ward"):
        history = m.merge_history(df, "id", "v", method).cache()
        got = {r.id: r.cluster for r in m.cut_clusters(df, "id", history, 3).collect()}
        groups = {i // 40: set() for i in range(120)}
        for i, c in got.items():
            groups[i // 40].add(c)
        assert all(len(g) == 1 for g in groups.values()) and len({min(g) for g in groups.values()}) == 3
        assert history.count() == 119


def test_kmeans_recovers_planted_groups(spark):
    df, _ = _planted(spark, 5)
    model = m.kmeans_best(df.where("truth >= 0"), "v", 3, starts=3)
    assert model.summary.trainingCost < 120 * 3 * 0.6 ** 2 * 1.5


@pytest.mark.parametrize("job", [m.decision_tree_intensity, m.linear_classifier_intensity,
                                 m.tree_ensemble_intensity, m.knn_classify_intensity, m.gaussian_nb_intensity])
def test_classifiers_beat_the_majority_class(spark, sf, job):
    out = job(spark, sf).toPandas()
    for _, part in out.groupby(out["kind"] if "kind" in out else np.zeros(len(out))):
        majority = max(part.target.mean(), 1 - part.target.mean())
        assert (part.predicted == part.target).mean() > majority
        if "prob_strong" in part:
            assert part.prob_strong.between(0, 1).all()
            assert ((part.prob_strong > 0.5).astype(int) == part.predicted).all()
