"""Imports of files kept as text, conversion to nets, late arrivals, thresholds and neighbour search."""

import numpy as np
import pandas as pd
import pytest

from factmine.plans import evaluation, evaluation_sql, imports, process, process_sql, warehouse, warehouse_sql
from tests.compare import assert_same

CASES = [(process.bpmn_to_workflow_net, process_sql.BPMN_TO_WORKFLOW_NET),
         (warehouse.custody_late_share_by_state, warehouse_sql.CUSTODY_LATE_SHARE_BY_STATE),
         (evaluation.model_threshold_sweep, evaluation_sql.MODEL_THRESHOLD_SWEEP)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, sf, odd, job, sql):
    for folder in (sf, odd):
        assert_same(job(spark, folder), sql, folder)


def test_custody_files(spark, tmp_path):
    # The records are made up for this test; the second file is broken on purpose.
    body = ('custody_id,narrative,latitude\r\n1,"a, ""b""\nc",1.5\r\n\r\n2,,\r\nx,bad id,1\r\n3,too,1,many\r\n4, kept ,-2e1')
    rows = [(1, "a.csv", body), (2, "b.csv", "narrative,custody_id\n,7\nwords,n/a\n"), (3, "c.csv", "custody_id\n"), (4, "d.csv", None), (5, "e.csv", "")]
    spark.createDataFrame(rows, "file_id long, file_name string, body string").write.parquet(f"{tmp_path}/custody_files.parquet")
    out = f"{tmp_path}/out"
    got = imports.import_custody_files(spark, str(tmp_path), out).orderBy("file_id", "record")
    assert [tuple(r) for r in got.select("file_id", "record", "custody_id", "latitude", "narrative").collect()] == [
        (1, 1, 1, 1.5, 'a, "b"\nc'), (1, 2, 2, None, None), (1, 5, 4, -20.0, " kept "), (2, 1, 7, None, None)]
    bad = spark.read.parquet(out).where("faulty = 1").orderBy("file_id", "record")
    assert [(r.file_id, r.record) for r in bad.collect()] == [(1, 3), (1, 4), (2, 2)]


def test_process_models(spark, tmp_path):
    bpmn = ('<b:definitions xmlns:b="urn:b" xmlns:d="urn:d"><b:process id="p"><b:userTask id="t" name=" A &amp;&#10;B "/>'
            '<b:boundaryEvent id="e" attachedToRef="t"><b:timerEventDefinition id="x"/></b:boundaryEvent><b:eventBasedGateway id="g" name=""/>'
            '<b:sequenceFlow id="f" sourceRef="t" targetRef="g"/></b:process><d:task id="other"/></b:definitions>')
    pnml = ('<pnml><net><place id="s"><name><text>start</text></name><initialMarking><text>1</text></initialMarking></place>'
            '<transition id="t"/><arc id="a" source="s" target="t"/></net></pnml>')
    rows = [(1, "bpmn", bpmn), (2, "pnml", pnml), (3, "pnml", pnml[:90]), (4, "bpmn", None)]
    spark.createDataFrame(rows, "file_id long, notation string, xml_text string").write.parquet(f"{tmp_path}/process_files.parquet")
    out = f"{tmp_path}/out"
    got = {tuple(r) for r in imports.import_process_models(spark, str(tmp_path), out).collect()}
    assert got == {(1, "t", "user_task", "A &\nB", None, None, None, None, None), (1, "e", "boundary_event", None, None, None, "t", None, None),
                   (1, "g", "event_based_gateway", None, None, None, None, None, None), (1, "f", "sequence_flow", None, "t", "g", None, None, None),
                   (2, "s", "place", "start", None, None, None, 1, None), (2, "t", "transition", None, None, None, None, None, None),
                   (2, "a", "arc", None, "s", "t", None, None, 1)}
    assert {r.file_id for r in spark.read.parquet(out).where("faulty = 1").collect()} == {3, 4}
