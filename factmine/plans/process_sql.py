"""Reference SQL (DuckDB dialect) for the process-graph jobs, using recursive CTEs."""

_EDGES = """
e AS (
  SELECT DISTINCT x.graph_id, x.src, x.dst FROM process_edges x
  JOIN process_nodes s ON s.node_id = x.src AND s.graph_id = x.graph_id
  JOIN process_nodes d ON d.node_id = x.dst AND d.graph_id = x.graph_id
  {where}
)
"""

PROCESS_GRAPH_VALIDATION = """
WITH k AS (SELECT graph_id, kind, count(*) AS c FROM process_nodes GROUP BY ALL),
n AS (SELECT graph_id, sum(c) AS nodes, map_from_entries(list((kind, c))) AS kind_counts FROM k GROUP BY graph_id),
ed AS (
  SELECT x.graph_id, count(*) AS edges,
         count(*) FILTER (WHERE s.node_id IS NULL OR d.node_id IS NULL) AS dangling
  FROM process_edges x
  LEFT JOIN process_nodes s ON s.node_id = x.src AND s.graph_id = x.graph_id
  LEFT JOIN process_nodes d ON d.node_id = x.dst AND d.graph_id = x.graph_id
  GROUP BY x.graph_id
),
r AS (SELECT graph_id, sum(c - 1) AS repeated FROM (SELECT graph_id, src, dst, kind, count(*) AS c
      FROM process_edges GROUP BY ALL) GROUP BY graph_id)
SELECT n.graph_id, CAST(n.nodes AS BIGINT) AS nodes, coalesce(ed.edges, 0) AS edges, n.kind_counts,
       coalesce(ed.dangling, 0) AS dangling, CAST(coalesce(r.repeated, 0) AS BIGINT) AS repeated
FROM n LEFT JOIN ed USING (graph_id) LEFT JOIN r USING (graph_id)
"""

WORKFLOW_STRUCTURE = "WITH RECURSIVE " + _EDGES.format(where="WHERE x.kind <> 'message_flow'") + """,
src AS (SELECT graph_id, node_id FROM process_nodes p WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.dst = p.node_id)),
snk AS (SELECT graph_id, node_id FROM process_nodes p WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.src = p.node_id)),
fwd(node_id) AS (SELECT node_id FROM src UNION SELECT e.dst FROM fwd JOIN e ON e.src = fwd.node_id),
bwd(node_id) AS (SELECT node_id FROM snk UNION SELECT e.src FROM bwd JOIN e ON e.dst = bwd.node_id),
per AS (
  SELECT p.graph_id,
    count(*) FILTER (WHERE p.node_id IN (SELECT node_id FROM src)) AS sources,
    count(*) FILTER (WHERE p.node_id IN (SELECT node_id FROM snk)) AS sinks,
    count(*) AS nodes,
    count(*) FILTER (WHERE p.node_id IN (SELECT node_id FROM fwd) AND p.node_id IN (SELECT node_id FROM bwd)) AS on_path
  FROM process_nodes p GROUP BY p.graph_id
)
SELECT graph_id, sources, sinks, nodes, on_path, sources = 1 AND sinks = 1 AND on_path = nodes AS well_formed FROM per
"""

REACHABLE_FROM_START = "WITH RECURSIVE " + _EDGES.format(where="") + """,
fwd(node_id) AS (
  SELECT node_id FROM process_nodes WHERE (kind = 'place' AND name = 'start') OR kind = 'start_event'
  UNION SELECT e.dst FROM fwd JOIN e ON e.src = fwd.node_id),
bwd(node_id) AS (
  SELECT node_id FROM process_nodes WHERE (kind = 'place' AND name = 'end') OR kind = 'end_event'
  UNION SELECT e.src FROM bwd JOIN e ON e.dst = bwd.node_id)
SELECT node_id, graph_id, node_id IN (SELECT node_id FROM fwd) AS forward, node_id IN (SELECT node_id FROM bwd) AS backward
FROM process_nodes
"""

PROCESS_STRONG_COMPONENTS = "WITH RECURSIVE " + _EDGES.format(where="") + """,
r(a, b) AS (SELECT node_id, node_id FROM process_nodes UNION SELECT r.a, e.dst FROM r JOIN e ON e.src = r.b),
c AS (SELECT x.a AS node_id, min(x.b) AS component FROM r x JOIN r y ON y.a = x.b AND y.b = x.a GROUP BY x.a)
SELECT node_id, component, count(*) OVER (PARTITION BY component) AS size FROM c
"""

BPMN_TO_WORKFLOW_NET = """
WITH n AS (SELECT DISTINCT graph_id, node_id, kind FROM process_nodes WHERE notation = 'bpmn'),
f AS (
  SELECT e.graph_id, e.src, e.dst, e.kind, 'flow:' || min(e.edge_id) AS place
  FROM process_edges e JOIN n a ON a.graph_id = e.graph_id AND a.node_id = e.src
  JOIN n b ON b.graph_id = e.graph_id AND b.node_id = e.dst GROUP BY ALL
),
i AS (SELECT n.*, coalesce(f.place, 'start:' || n.node_id) AS input
      FROM n LEFT JOIN f ON f.graph_id = n.graph_id AND f.dst = n.node_id AND f.kind = 'sequence_flow'),
o AS (SELECT n.*, coalesce(f.place, 'end:' || n.node_id) AS output
      FROM n LEFT JOIN f ON f.graph_id = n.graph_id AND f.src = n.node_id AND f.kind = 'sequence_flow'),
t AS (
  SELECT graph_id, node_id, input, output FROM i JOIN o USING (graph_id, node_id) WHERE i.kind = 'exclusive_gateway'
  UNION ALL SELECT graph_id, node_id, input, NULL FROM i WHERE kind <> 'exclusive_gateway'
)
SELECT *, input AS place, 'in' AS direction FROM t
UNION ALL SELECT *, output, 'out' FROM t WHERE output IS NOT NULL
UNION ALL SELECT t.*, o.output, 'out' FROM t JOIN o USING (graph_id, node_id) WHERE t.output IS NULL
UNION ALL SELECT t.*, f.place, 'in' FROM t JOIN f ON f.graph_id = t.graph_id AND f.dst = t.node_id AND f.kind = 'message_flow'
UNION ALL SELECT t.*, f.place, 'out' FROM t JOIN f ON f.graph_id = t.graph_id AND f.src = t.node_id AND f.kind = 'message_flow'
"""
