"""Ranking, interval, set and text jobs against their reference SQL."""

import pytest

from factmine.plans import algorithms as a
from factmine.plans import algorithms_sql as q
from tests.compare import assert_same

CASES = [
    ("part_top_k", a.part_top_k, q.PART_TOP_K),
    ("part_skyline", a.part_skyline, q.PART_SKYLINE),
    ("part_budget_allocation", a.part_budget_allocation, q.PART_BUDGET_ALLOCATION),
    ("part_sort_custom", a.part_sort_custom, q.PART_SORT_CUSTOM),
    ("event_interval_selection", a.event_interval_selection, q.EVENT_INTERVAL_SELECTION),
    ("event_asof_neighbours", a.event_asof_neighbours, q.EVENT_ASOF_NEIGHBOURS),
    ("order_customer_set_operations", a.order_customer_set_operations, q.ORDER_CUSTOMER_SET_OPERATIONS),
    ("order_key_checks", a.order_key_checks, q.ORDER_KEY_CHECKS),
    ("document_inverted_index", a.document_inverted_index, q.DOCUMENT_INVERTED_INDEX),
    ("search_all_terms", a.search_all_terms, q.SEARCH_ALL_TERMS),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, sf, name, job, sql):
    assert_same(job(spark, sf), sql, sf)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_on_odd_rows(spark, odd, name, job, sql):
    assert_same(job(spark, odd), sql, odd)
