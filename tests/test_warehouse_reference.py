"""Warehouse jobs against their reference SQL at the small scale."""

import pytest

from factmine.plans import warehouse as w
from factmine.plans import warehouse_sql as q
from tests.compare import assert_same

CASES = [
    ("parse_gravity_weights", w.parse_gravity_weights, q.PARSE_GRAVITY_WEIGHTS),
    ("parse_city_places", w.parse_city_places, q.PARSE_CITY_PLACES),
    ("build_date_dimension", w.build_date_dimension, q.BUILD_DATE_DIMENSION),
    ("compute_crime_gravity", w.compute_crime_gravity, q.COMPUTE_CRIME_GRAVITY),
    ("custody_quarantine", w.custody_quarantine, q.CUSTODY_QUARANTINE),
    ("build_participant_dimension", w.build_participant_dimension, q.BUILD_PARTICIPANT_DIMENSION),
    ("build_gun_dimension", w.build_gun_dimension, q.BUILD_GUN_DIMENSION),
    ("build_geography_dimension", w.build_geography_dimension, q.BUILD_GEOGRAPHY_DIMENSION),
    ("build_custody_star", w.build_custody_star, q.BUILD_CUSTODY_STAR),
    ("check_star_keys", w.check_star_keys_query, q.CHECK_STAR_KEYS),
    ("report_custody_counts", w.report_custody_counts, q.REPORT_CUSTODY_COUNTS),
    ("report_stolen_gravity_share", w.report_stolen_gravity_share, q.REPORT_STOLEN_GRAVITY_SHARE),
    ("report_monthly_gravity_share", w.report_monthly_gravity_share, q.REPORT_MONTHLY_GRAVITY_SHARE),
    ("city_state_gravity", w.city_state_gravity, q.CITY_STATE_GRAVITY),
    ("date_hierarchy_rollup", w.date_hierarchy_rollup, q.DATE_HIERARCHY_ROLLUP),
    ("geography_rollup", w.geography_rollup, q.GEOGRAPHY_ROLLUP),
    ("gravity_cube", w.gravity_cube, q.GRAVITY_CUBE),
    ("dense_age_year_grid", w.dense_age_year_grid, q.DENSE_AGE_YEAR_GRID),
    ("age_group_yearly_change", w.age_group_yearly_change, q.AGE_GROUP_YEARLY_CHANGE),
    ("gravity_year_ratio", w.gravity_year_ratio, q.GRAVITY_YEAR_RATIO),
    ("incident_participant_index", w.incident_participant_index, q.INCIDENT_PARTICIPANT_INDEX),
    ("custody_insert_only_merge", w.custody_insert_only_merge, q.CUSTODY_INSERT_ONLY_MERGE),
    ("custody_upsert_merge", w.custody_upsert_merge, q.CUSTODY_UPSERT_MERGE),
    ("export_star_csv", w.export_star_csv, q.EXPORT_STAR_CSV),
    ("star_database_roundtrip", w.star_database_roundtrip, q.STAR_DATABASE_ROUNDTRIP),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, sf, name, job, sql):
    assert_same(job(spark, sf), sql, sf)


@pytest.mark.parametrize("name,job,sql", CASES[:12], ids=[c[0] for c in CASES[:12]])
def test_matches_reference_on_odd_rows(spark, odd, name, job, sql):
    assert_same(job(spark, odd), sql, odd)
