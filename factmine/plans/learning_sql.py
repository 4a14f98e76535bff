"""Reference SQL (DuckDB dialect) for the exact recordings clustering and classification jobs.

Distances come from an explicit join of every pair of rows: the brute-force statement
the block-pair jobs must agree with.
"""

from factmine.plans.mining_sql import FEATURES, _CLEAN, _q, _z

_DIST = "sqrt(list_sum(list_transform(range(1, 14), lambda k: (a.z[k] - b.z[k]) ** 2)))"

_ZF = _CLEAN + ",\nzf AS (SELECT rec_id, emotion, target, [" + ", ".join(_z(c) for c in FEATURES) + "] AS z FROM clean)"

EMOTION_CLUSTER_PROFILE = _ZF + """,
g AS (SELECT emotion, count(*) AS size,
             list_transform(range(1, 14), lambda k: 0.0) AS zero FROM zf GROUP BY emotion),
c AS (SELECT emotion, [""" + ", ".join(f"avg(z[{i}])" for i in range(1, 14)) + """] AS centroid FROM zf GROUP BY emotion)
SELECT g.emotion, g.size, g.size / sum(g.size) OVER () AS share, c.centroid,
       (SELECT sum(list_sum(list_transform(range(1, 14), lambda k: (x.z[k] - c.centroid[k]) ** 2)))
        FROM zf x WHERE x.emotion = g.emotion) AS sse
FROM g JOIN c USING (emotion)
"""

EMOTION_SILHOUETTE = _ZF + f""",
pd AS (SELECT a.rec_id, a.emotion AS la, b.emotion AS lb, {_DIST} AS d FROM zf a JOIN zf b ON a.rec_id <> b.rec_id),
m AS (SELECT rec_id, la, lb, avg(d) AS md FROM pd GROUP BY ALL),
s AS (SELECT rec_id, la AS emotion, max(md) FILTER (WHERE la = lb) AS a, min(md) FILTER (WHERE la <> lb) AS b
      FROM m GROUP BY ALL),
ss AS (SELECT emotion, CASE WHEN a IS NULL OR b IS NULL OR greatest(a, b) = 0 THEN 0.0
                            ELSE (b - a) / greatest(a, b) END AS s FROM s)
SELECT emotion, count(*) AS size, avg(s) AS silhouette FROM ss GROUP BY emotion
UNION ALL SELECT NULL, count(*), avg(s) FROM ss
"""

RECORDINGS_K_DISTANCE = _ZF + f""",
pd AS (SELECT a.rec_id, {_DIST} AS d, row_number() OVER (PARTITION BY a.rec_id ORDER BY {_DIST}, b.rec_id) AS r
       FROM zf a JOIN zf b ON a.rec_id <> b.rec_id),
kd AS (SELECT CAST(k AS INT) AS k, rec_id, d AS distance FROM pd, (SELECT unnest([3, 5, 10]) AS k) ks WHERE r = k)
SELECT k, rec_id, row_number() OVER (PARTITION BY k ORDER BY distance, rec_id) AS position, distance FROM kd
"""

DBSCAN_RECORDINGS = "WITH RECURSIVE " + _ZF.replace("WITH ", "", 1) + f""",
nb AS (SELECT a.rec_id AS p, b.rec_id AS q FROM zf a JOIN zf b ON {_DIST} <= 1.5),
core AS (SELECT p AS rec_id FROM nb GROUP BY p HAVING count(*) >= 8),
ce AS (SELECT nb.p, nb.q FROM nb JOIN core c1 ON c1.rec_id = nb.p JOIN core c2 ON c2.rec_id = nb.q),
reach(a, b) AS (SELECT rec_id, rec_id FROM core UNION SELECT reach.a, ce.q FROM reach JOIN ce ON ce.p = reach.b),
lab AS (SELECT a AS rec_id, min(b) AS cluster FROM reach GROUP BY a),
border AS (SELECT nb.p AS rec_id, min(lab.cluster) AS cluster FROM nb JOIN lab ON lab.rec_id = nb.q
           WHERE nb.p NOT IN (SELECT rec_id FROM core) GROUP BY nb.p)
SELECT zf.rec_id, CAST(coalesce(lab.cluster, border.cluster, -1) AS BIGINT) AS cluster,
       CASE WHEN lab.rec_id IS NOT NULL THEN 'core' WHEN border.rec_id IS NOT NULL THEN 'border' ELSE 'noise' END AS kind
FROM zf LEFT JOIN lab USING (rec_id) LEFT JOIN border USING (rec_id)
"""


def _train_z(c: str) -> str:
    m = f"avg({_q(c)}) FILTER (WHERE rec_id % 4 <> 0) OVER ()"
    s = f"stddev_pop({_q(c)}) FILTER (WHERE rec_id % 4 <> 0) OVER ()"
    return f"CASE WHEN {s} = 0 THEN 0.0 ELSE ({_q(c)} - {m}) / {s} END"


KNN_CLASSIFY_INTENSITY = _CLEAN + ",\nzt AS (SELECT rec_id, target, rec_id % 4 = 0 AS test, [" + \
    ", ".join(_train_z(c) for c in FEATURES) + f"""] AS z FROM clean),
pd AS (SELECT a.rec_id, a.target, b.target AS t,
              row_number() OVER (PARTITION BY a.rec_id ORDER BY {_DIST}, b.rec_id) AS r
       FROM zt a JOIN zt b ON a.test AND NOT b.test)
SELECT rec_id, CAST(target AS INT) AS target, CAST(avg(t) > 0.5 AS INT) AS predicted, avg(t) AS prob_strong
FROM pd WHERE r <= 5 GROUP BY rec_id, target
"""

_NB_TERMS = " + ".join(
    f"(-0.5 * ln(2 * pi() * (s.v_{i} + e.eps)) - ({_q(c)} - s.m_{i}) ** 2 / (2 * (s.v_{i} + e.eps)))"
    for i, c in enumerate(FEATURES))

GAUSSIAN_NB_INTENSITY = _CLEAN + """,
tr AS (SELECT * FROM clean WHERE rec_id % 4 <> 0),
s AS (SELECT target AS cls, count(*) / (SELECT count(*) FROM tr) AS prior, """ + \
    ", ".join(f"avg({_q(c)}) AS m_{i}, var_pop({_q(c)}) AS v_{i}" for i, c in enumerate(FEATURES)) + """
      FROM tr GROUP BY target),
e AS (SELECT 1e-9 * greatest(""" + ", ".join(f"var_pop({_q(c)})" for c in FEATURES) + """) AS eps FROM tr),
lp AS (SELECT c.rec_id, c.target, s.cls, ln(s.prior) + """ + _NB_TERMS + """ AS l
       FROM clean c, s, e WHERE c.rec_id % 4 = 0),
w AS (SELECT rec_id, target, max(l) FILTER (WHERE cls = 0) AS l0, max(l) FILTER (WHERE cls = 1) AS l1
      FROM lp GROUP BY ALL)
SELECT rec_id, CAST(target AS INT) AS target, CAST(l1 > l0 AS INT) AS predicted, 1 / (1 + exp(l0 - l1)) AS prob_strong
FROM w
"""
