"""Events whose id occurs in several rows, some of them with nulls (all made up for the tests)."""

from datetime import datetime

from factmine.plans.algorithms import event_interval_selection
from factmine.plans.series import events_series_vectors

AT = [datetime(2024, 1, 1, 0, 0, k) for k in range(10)]


def write_events(spark, folder, rows):
    schema = "event_id long, ts timestamp_ntz, user_id long, event_type string, value double, props string"
    spark.createDataFrame([(e, ts, user, "view", value, None) for e, ts, user, value in rows], schema).write.parquet(f"{folder}/events.parquet")
    return str(folder)


def test_a_row_with_a_null_does_not_hide_its_event(spark, tmp_path):
    folder = write_events(spark, tmp_path, [(1, AT[0], 7, None), (1, AT[3], 7, 2.0), (2, AT[1], None, 1.0), (2, AT[6], 7, 1.0), (3, None, 7, 1.0)])
    assert sorted((r.event_id, r.start) for r in event_interval_selection(spark, folder).collect()) == [(1, AT[3]), (2, AT[6])]


def test_values_of_one_event_and_time_are_ordered(spark, tmp_path):
    folder = write_events(spark, tmp_path, [(1, AT[0], 7, float(v)) for v in (5, 3, 8, 1, 7, 2, 6, 4)])
    assert events_series_vectors(spark, folder).first().vector == [1, 2, 3, 4, 5, 6, 7, 8]
