"""Reading PNML and BPMN files into node and edge tables, then checking their structure."""

import os
import tempfile
from factmine.sources.process_xml import read_process_graphs

# Small made-up models: a Petri net with a rework loop, and a two-pool BPMN diagram.
PNML = """<?xml version="1.0" encoding="UTF-8"?>
<pnml><net id="net1" type="http://www.pnml.org/version-2009/grammar/ptnet"><page id="page1">
<place id="p1"><name><text>start</text></name><initialMarking><text>1</text></initialMarking></place>
<place id="p2"><name><text>middle</text></name></place>
<place id="p3"><name><text>end</text></name></place>
<transition id="t1"><name><text>register</text></name></transition>
<transition id="t2"><name><text>check</text></name></transition>
<transition id="t3"><name><text>rework</text></name></transition>
<arc id="a1" source="p1" target="t1"><inscription><text>1</text></inscription></arc>
<arc id="a2" source="t1" target="p2"/>
<arc id="a3" source="p2" target="t2"/>
<arc id="a4" source="t2" target="p3"/>
<arc id="a5" source="p2" target="t3"/>
<arc id="a6" source="t3" target="p1"><inscription><text>2</text></inscription></arc>
</page></net></pnml>
"""

BPMN = """<?xml version="1.0" encoding="UTF-8"?>
<bpmn:definitions xmlns:bpmn="http://www.omg.org/spec/BPMN/20100524/MODEL" id="d1">
<bpmn:collaboration id="c1"><bpmn:messageFlow id="m1" sourceRef="t1" targetRef="t2"/></bpmn:collaboration>
<bpmn:process id="pa">
<bpmn:startEvent id="s1" name="Order"/><bpmn:task id="t1" name="Send"/><bpmn:endEvent id="e1" name="Done"/>
<bpmn:sequenceFlow id="f1" sourceRef="s1" targetRef="t1"/><bpmn:sequenceFlow id="f2" sourceRef="t1" targetRef="e1"/>
</bpmn:process>
<bpmn:process id="pb">
<bpmn:startEvent id="s2" name="Receive"/><bpmn:task id="t2" name="Ship"/><bpmn:exclusiveGateway id="g1"/>
<bpmn:endEvent id="e2"/>
<bpmn:sequenceFlow id="f3" sourceRef="s2" targetRef="t2"/><bpmn:sequenceFlow id="f4" sourceRef="t2" targetRef="g1"/>
<bpmn:sequenceFlow id="f5" sourceRef="g1" targetRef="e2"/><bpmn:sequenceFlow id="f6" sourceRef="g1" targetRef="ghost"/>
</bpmn:process>
</bpmn:definitions>
"""


def _folder():
    d = tempfile.mkdtemp(prefix="models-")
    with open(os.path.join(d, "loop.pnml"), "w") as f:
        f.write(PNML)
    with open(os.path.join(d, "order.bpmn"), "w") as f:
        f.write(BPMN)
    return d


def test_pnml_nodes_and_arcs(spark):
    nodes, edges = read_process_graphs(spark, _folder(), "pnml")
    n = {r.xml_id: (r.kind, r.name, r.tokens) for r in nodes.collect()}
    assert n == {"p1": ("place", "start", 1), "p2": ("place", "middle", None), "p3": ("place", "end", None),
                 "t1": ("transition", "register", None), "t2": ("transition", "check", None),
                 "t3": ("transition", "rework", None)}
    e = edges.collect()
    assert len(e) == 6 and sorted(r.weight for r in e) == [1, 1, 1, 1, 1, 2]
    assert len({r.graph_id for r in e} | {r.graph_id for r in nodes.collect()}) == 1
