"""Recordings profiling and preparation jobs against their reference SQL."""

import pytest

from factmine.plans import mining as m
from factmine.plans import mining_sql as q
from tests.compare import assert_same, duck

CASES = [
    ("recordings_null_profile", m.recordings_null_profile, q.RECORDINGS_NULL_PROFILE),
    ("recordings_value_counts", m.recordings_value_counts, q.RECORDINGS_VALUE_COUNTS),
    ("recordings_crosstab", m.recordings_crosstab, q.RECORDINGS_CROSSTAB),
    ("recordings_summary", m.recordings_summary, q.RECORDINGS_SUMMARY),
    ("recordings_outlier_profile", m.recordings_outlier_profile, q.RECORDINGS_OUTLIER_PROFILE),
    ("recordings_histogram", m.recordings_histogram, q.RECORDINGS_HISTOGRAM),
    ("recordings_constant_columns", m.recordings_constant_columns, q.RECORDINGS_CONSTANT_COLUMNS),
    ("recordings_correlation_matrix", m.recordings_correlation_matrix, q.RECORDINGS_CORRELATION_MATRIX),
    ("clean_recordings", m.clean_recordings, q.CLEAN_RECORDINGS),
    ("impute_intensity_regression", m.impute_intensity_regression, q.IMPUTE_INTENSITY_REGRESSION),
    ("scale_recordings_features", m.scale_recordings_features, q.SCALE_RECORDINGS_FEATURES),
    ("encode_recordings_categories", m.encode_recordings_categories, q.ENCODE_RECORDINGS_CATEGORIES),
    ("recordings_quantile_bins", m.recordings_quantile_bins, q.RECORDINGS_QUANTILE_BINS),
    ("recordings_transactions", m.recordings_transactions, q.RECORDINGS_TRANSACTIONS),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, sf, name, job, sql):
    assert_same(job(spark, sf), sql, sf)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_on_odd_rows(spark, odd, name, job, sql):
    assert_same(job(spark, odd), sql, odd)


def test_prune_correlated_matches_a_direct_walk(spark, sf):
    corr = duck(q.RECORDINGS_CORRELATION_MATRIX, sf)
    pairs = {(a, b): c for a, b, c in corr.itertuples(index=False)}
    cols = [c for c in q.NUMERIC if c in set(corr.col_a)]
    kept, want = [], {}
    for c in cols:
        hits = [k for k in kept if pairs.get((k, c)) is not None and abs(pairs[(k, c)]) >= 0.9]
        if hits:
            best = max(hits, key=lambda k: (abs(pairs[(k, c)]), -kept.index(k)))
            want[c] = best
        else:
            kept.append(c)
    got = {r.column_name: r.kept_by for r in m.recordings_prune_correlated(spark, sf).collect()}
    assert got == want
