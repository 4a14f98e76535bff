"""Process-graph jobs against recursive reference SQL; the large-graph path is forced too."""

import pytest
from factmine.plans import process as p
from factmine.plans import process_sql as q
from tests.compare import assert_same

CASES = [
    ("process_graph_validation", p.process_graph_validation, q.PROCESS_GRAPH_VALIDATION),
    ("workflow_structure", p.workflow_structure, q.WORKFLOW_STRUCTURE),
    ("reachable_from_start", p.reachable_from_start, q.REACHABLE_FROM_START),
    ("process_strong_components", p.process_strong_components, q.PROCESS_STRONG_COMPONENTS),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, sf, name, job, sql):
    assert_same(job(spark, sf), sql, sf)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_on_odd_rows(spark, odd, name, job, sql):
    assert_same(job(spark, odd), sql, odd)


def test_iterative_reachability_matches_grouped(spark, data_root):
    tiny = f"{data_root}/sf0.001"
    grouped = {tuple(r) for r in p.reachable_from_start(spark, tiny).collect()}
    iterative = {tuple(r) for r in p.reachable_from_start(spark, tiny, limit=0).collect()}
    assert grouped == iterative
