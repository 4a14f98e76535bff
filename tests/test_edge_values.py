"""Values at the edge of what the operators take: full support, odd JSON, blanks in CSV, large ids and counts."""

import pytest
from pyspark.sql import functions as F

from factmine.operators.joins import lookup_join
from factmine.operators.metrics import auc_all
from factmine.operators.patterns import support_sweep
from factmine.operators.profile import correlation_matrix
from factmine.operators.star import Star, check_star_keys
from factmine.plans.warehouse import broken_weight_files, read_star, write_star
from factmine.sources.files import parse_json_objects, path_exists, read_csv_tables, write_csv_tables


def test_sets_in_every_transaction_count_at_every_threshold(spark):
    tx = spark.createDataFrame([(i, ["a", "b"]) for i in range(10)], "id long, items array<string>")
    assert {r.frequent for r in support_sweep(tx, 0.02, 40).collect()} == {1}


def test_text_that_is_not_one_json_object(spark):
    """The broken texts are made up."""
    texts = [("good", '{"x": 1, "y": 2}'), ("trailing", '{"x":1} trailing'), ("two", '{"x":1}{"y":2}'), ("list", '{"x":1},{"y":2}')]
    df = spark.createDataFrame(texts, "dict_name string, json_text string")
    assert {r.dict_name for r in parse_json_objects(df, "dict_name", "json_text").collect()} == {"good"}
    assert {r.dict_name for r in broken_weight_files(df).collect()} == {"trailing", "two", "list"}


def test_csv_keeps_text_as_it_is(spark, tmp_path):
    rows = [(1, " outer blanks "), (2, ""), (3, None), (4, "line\nbreak"), (5, 'a "quoted", part')]
    df = spark.createDataFrame(rows, "id long, text string")
    write_csv_tables({"t": df}, str(tmp_path))
    assert sorted(map(tuple, read_csv_tables(spark, {"t": df.schema}, str(tmp_path))["t"].collect())) == rows


def test_constant_column_has_no_correlation(spark):
    df = spark.createDataFrame([(0.1, float(i)) for i in range(7)], "a double, b double")
    assert {r["corr"] for r in correlation_matrix(df, ["a", "b"]).collect()} == {None}


def test_lookup_miss_stops_the_job(spark):
    fact, dim = spark.createDataFrame([(1,), (2,)], "k long"), spark.createDataFrame([(1, "a")], "id long, name string")
    with pytest.raises(Exception, match="lookup miss"):
        lookup_join(fact, dim, [("k", "id")], ["name"], on_miss="error").select("k").collect()


def test_area_under_the_curve_with_billions_of_cases(spark, monkeypatch):
    from factmine.operators import metrics
    counts = spark.createDataFrame([("m", 0.2, 0, 4 * 10**9), ("m", 0.8, 4 * 10**9, 0)], "model string, score double, _p long, _n long")
    monkeypatch.setattr(metrics, "score_counts", lambda *_: counts)
    row = auc_all(counts, ["model"], "label", "score").first()
    assert row.auc_trapezoid == row.auc_concordance == 1 and abs(row.auc_rank_sum - 1) < 1e-6


def test_orphans_are_reported(spark, tmp_path):
    dims = {name: (spark.createDataFrame([(1,)], f"{key} long"), key) for name, key in
            [("participant", "participant_id"), ("gun", "gun_id"), ("geography", "geo_id")]}
    dims["date"] = (spark.createDataFrame([(1, 2013)], "date_id long, year int"), "date_id")
    keys = {name: key for name, (_, key) in dims.items()}
    columns = "custody_id long, participant_id long, gun_id long, geo_id long, date_id long, incident_id long, crime_gravity long"
    write_star(Star(spark.createDataFrame([(1, 1, 1, 1, 1, 1, 5), (2, 1, 7, 1, 1, 1, 5)], columns), "custody_id", dims, keys), f"{tmp_path}/a")
    found = {r.check: r.n for r in check_star_keys(read_star(spark, f"{tmp_path}/a"), "custody").where(F.col("n") > 0).collect()}
    assert found == {"orphan_gun": 1}
    with pytest.raises(Exception, match="without a dimension row"):
        write_star(Star(spark.createDataFrame([(1, 1, 1, 1, 99, 1, 5)], columns), "custody_id", dims, keys), f"{tmp_path}/b")


def test_paths_of_other_file_systems(spark, tmp_path):
    spark.sparkContext._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.edge.link./t", f"file://{tmp_path}")
    assert path_exists(spark, "viewfs://edge/t") and not path_exists(spark, "viewfs://edge/t/none")
