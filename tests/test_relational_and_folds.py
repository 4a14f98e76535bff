"""Conditional split, null-safe merge join, projection, fold assignment and the DBSCAN sweep."""

import numpy as np
from pyspark.sql import functions as F

from factmine.operators.relational import conditional_split, merge_join, project
from factmine.plans.learning import dbscan_sweep


def test_conditional_split_takes_the_first_match(spark):
    df = spark.createDataFrame([(1, 5), (2, 15), (3, None), (4, 25)], "id int, x int")
    out = conditional_split(df, [("big", F.col("x") > 20), ("mid", F.col("x") > 10)], "rest")
    got = {k: sorted(r.id for r in v.collect()) for k, v in out.items()}
    assert got == {"big": [4], "mid": [2], "rest": [1, 3]}


def test_merge_join_matches_null_keys(spark):
    a = spark.createDataFrame([(1, "a"), (None, "n"), (3, "c")], "k int, va string")
    b = spark.createDataFrame([(1, "x"), (None, "y"), (4, "z")], "k int, vb string")
    full = {(r.k, r.va, r.vb) for r in merge_join(a, b, ["k"], "full").collect()}
    assert full == {(1, "a", "x"), (None, "n", "y"), (3, "c", None), (4, None, "z")}
    inner = {(r.k, r.va, r.vb) for r in merge_join(a, b, ["k"], "inner").collect()}
    assert inner == {(1, "a", "x"), (None, "n", "y")}


def test_project_by_substring(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "participant_age int, participant_type int, gun int, x int")
    assert project(df, contains=["participant"], drop=["participant_type"], rename={"participant_age": "age"}
                   ).columns == ["age"]


def test_dbscan_sweep_counts_noise(spark):
    rng = np.random.default_rng(0)
    pts = np.vstack([rng.normal(0, 0.3, (30, 2)), rng.normal(5, 0.3, (30, 2)), [[20.0, 20.0]]])
    df = spark.createDataFrame([(i, [float(x) for x in p]) for i, p in enumerate(pts)], "id long, v array<double>")
    out = {(r.eps, r.min_samples): r for r in dbscan_sweep(df, "id", "v", [1.0], [4, 100]).collect()}
    assert out[(1.0, 4)].clusters == 2 and out[(1.0, 4)].noise == 1 and out[(1.0, 4)].silhouette > 0.5
    assert out[(1.0, 100)].clusters == 0 and out[(1.0, 100)].noise == 61


def test_epoch_micros_ignores_the_session_time_zone(spark):
    import datetime
    from factmine.operators.ordering import epoch_micros
    vals = [datetime.datetime(2024, 3, 10, 2, 30), datetime.datetime(2024, 3, 10, 3, 30),
            datetime.datetime(1969, 12, 31, 23, 59, 59, 5)]
    df = spark.createDataFrame([(v,) for v in vals], "t timestamp_ntz")
    want = [(v - datetime.datetime(1970, 1, 1)) // datetime.timedelta(microseconds=1) for v in vals]
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            assert [r[0] for r in df.select(epoch_micros("t", "timestamp_ntz")).collect()] == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
