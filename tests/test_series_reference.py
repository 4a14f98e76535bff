"""Event series jobs against brute-force SQL; forced large-series paths; kernels against NumPy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from factmine.operators.series import kernel_features, motifs_discords, positions, random_kernels
from factmine.plans import series as s
from factmine.plans import series_sql as q
from tests.compare import assert_same

CASES = [
    ("events_series_vectors", s.events_series_vectors, q.EVENTS_SERIES_VECTORS),
    ("events_shapelet_features", s.events_shapelet_features, q.EVENTS_SHAPELET_FEATURES),
    ("events_series_motifs", s.events_series_motifs, q.EVENTS_SERIES_MOTIFS),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, sf, name, job, sql):
    assert_same(job(spark, sf), sql, sf)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_on_odd_rows(spark, odd, name, job, sql):
    assert_same(job(spark, odd), sql, odd)


def _series(spark, values_by_id):
    rows = [(sid, p, float(v)) for sid, vals in values_by_id.items() for p, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "sid long, t long, value double")
    return positions(df, "sid", ["t"], "t")


def test_positions_split_large_series(spark):
    rng = np.random.default_rng(3)
    data = {1: rng.normal(size=500), 2: rng.normal(size=40), 3: rng.normal(size=7)}
    df = spark.createDataFrame([(k, int(t), float(v)) for k, vals in data.items() for t, v in enumerate(vals)],
                               "sid long, t long, value double")
    small = {(r.sid, r.t): (r.pos, r.n) for r in positions(df, "sid", ["t"], "t").collect()}
    split = {(r.sid, r.t): (r.pos, r.n) for r in positions(df, "sid", ["t"], "t", rows_per_task=30).collect()}
    assert small == split
    assert all(pos == t for (sid, t), (pos, n) in small.items())


def test_motifs_do_not_depend_on_block_size(spark):
    rng = np.random.default_rng(5)
    series = _series(spark, {1: rng.normal(size=150), 2: rng.normal(size=33), 3: rng.normal(size=20)})
    whole = {tuple(r) for r in motifs_discords(series, "sid", "pos", "value", "n", 16).collect()}
    blocks = {tuple(r) for r in motifs_discords(series, "sid", "pos", "value", "n", 16, block=20).collect()}
    assert {r[0] for r in whole} == {1, 2}
    assert len(whole) == len(blocks)
    for a, b in zip(sorted(whole), sorted(blocks)):
        assert a[:3] == b[:3] and a[4] == b[4]
        assert abs(a[3] - b[3]) < 1e-9 and abs(a[5] - b[5]) < 1e-9


def test_kernel_features_match_numpy(spark):
    rng = np.random.default_rng(11)
    data = {1: rng.normal(size=60), 2: rng.normal(size=25), 3: rng.normal(size=5)}
    kernels = random_kernels(6, 7)
    got = {(r.sid, r.kernel): (r["max"], r.ppv)
           for r in kernel_features(_series(spark, data), "sid", "pos", "value", "n", kernels).collect()}
    for sid, x in data.items():
        for k in kernels:
            w, d = np.array(k["weights"]), k["dilation"]
            span = d * (len(w) - 1)
            outs = [float(np.dot(w, x[i:i + span + 1:d]) + k["bias"]) for i in range(len(x) - span)]
            mx, ppv = got[(sid, k["kernel"])]
            if not outs:
                assert mx is None and ppv is None
            else:
                assert abs(mx - max(outs)) < 1e-9 and abs(ppv - np.mean(np.array(outs) > 0)) < 1e-12


def test_kernel_job_covers_every_user(spark, sf):
    out = s.events_kernel_features(spark, sf)
    users = spark.read.parquet(f"{sf}/events.parquet").where(F.col("user_id").isNotNull()).select(
        "user_id").distinct().count()
    assert out.count() == users * s.KERNELS
