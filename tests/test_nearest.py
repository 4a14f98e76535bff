"""The nearest-place search: shipping the table and searching tiles agree, ties to the smaller id; keys of dimensions."""

import numpy as np
from pyspark.sql import functions as F

from factmine.operators.joins import closest, nearest_join, nearest_shipped
from factmine.operators.star import build_dimension


def test_grid_and_shipped_paths_agree(spark):
    rng = np.random.default_rng(9)
    places = [(i, float(x), float(y), f"c{i}") for i, (x, y) in enumerate(rng.uniform(0, 10, (60, 2)))]
    places.append((100, places[5][1], places[5][2], "twin"))  # made-up twin city on the same spot as id 5
    places.append((101, 500.0, 500.0, "far"))  # a far-away place that stretches the bounding box
    pts = [(float(x), float(y)) for x, y in rng.uniform(-1, 11, (200, 2))] + [(places[5][1], places[5][2]),
                                                                               (None, 1.0)]
    pdf = spark.createDataFrame(places, "place_id long, lat double, lng double, city string")
    ptf = spark.createDataFrame(pts, "latitude double, longitude double")
    a = {(r.latitude, r.longitude): (r.place_id, round(r.distance, 12)) for r in
         nearest_shipped(ptf, pdf, ("latitude", "longitude"), ("lat", "lng"), "place_id", ["city"]).collect()}
    b = {(r.latitude, r.longitude): (r.place_id, round(r.distance, 12)) for r in
         nearest_join(ptf, pdf, ("latitude", "longitude"), ("lat", "lng"), "place_id", ["city"], cell=0.7).collect()}
    assert a == b and len(a) == 201
    assert a[(places[5][1], places[5][2])] == (5, 0.0)


def test_closest_place_skips_none_that_matters():
    rng = np.random.default_rng(4)
    x, y = rng.integers(0, 60, (2, 3000)).astype(float)  # whole numbers give many ties
    qx, qy = rng.integers(0, 60, (2, 500)).astype(float)
    x[7], qx[3] = np.nan, 1e9
    best, dist = closest(x, y, qx, qy)
    d = np.sqrt((x[:, None] - qx) ** 2 + (y[:, None] - qy) ** 2)
    assert (best == d.argmin(axis=1)).all()
    np.testing.assert_array_equal(dist, d[np.arange(len(x)), best])


def test_dimension_reads_its_rows_once(spark):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def see(x):
        seen.add(1)
        return x

    rows = spark.range(100).select(see("id").alias("first"), (F.col("id") % 7).alias("kind"))
    assert [r.kind for r in build_dimension(rows, ["kind"], "key", "first").orderBy("key").collect()] == list(range(7))
    assert seen.value == 100


def test_points_keep_their_key_in_both_searches(spark):
    x, y = np.random.default_rng(5).uniform(0, 10, (2, 300))
    places = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(zip(x[:80], y[:80]))], "place_id long, lat double, lng double")
    points = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(zip(x, y))] + [(300, None, 1.0)], "key long, latitude double, longitude double")
    best = np.hypot(x[:, None] - x[:80], y[:, None] - y[:80]).argmin(axis=1)
    for cell in (None, 2.0):
        found = nearest_join(points, places, ("latitude", "longitude"), ("lat", "lng"), "place_id", [], cell=cell, keep=["key"])
        assert {r.key: r.place_id for r in found.collect()} == dict(enumerate(best.tolist()))


def test_large_dimension_is_numbered_in_parts(spark, monkeypatch):
    monkeypatch.setattr("factmine.operators.star.PART_MEMBERS", 100)
    rows = spark.range(1000).select(F.col("id").alias("first"), (F.col("id") * 7 % 1000).alias("kind"))
    found = build_dimension(rows, ["kind"], "key", "first").withColumn("part", F.spark_partition_id()).collect()
    assert [r.kind for r in sorted(found, key=lambda r: r.key)] == [i * 7 % 1000 for i in range(1000)]
