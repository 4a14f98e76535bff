"""Reference SQL (DuckDB dialect) for the per-user event series jobs, by brute force."""

_SERIES = """
WITH s AS (
  SELECT user_id, list(value ORDER BY ts, event_id, value) AS v
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL AND value IS NOT NULL
  GROUP BY user_id
)"""

EVENTS_SERIES_VECTORS = """
WITH s AS (
  SELECT user_id, value, row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id, value) - 1 AS i,
         count(*) OVER (PARTITION BY user_id) AS n
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL AND value IS NOT NULL
),
g AS (SELECT user_id, n, CAST(floor(8 * i / n) AS BIGINT) AS seg, avg(value) AS m FROM s GROUP BY ALL),
l AS (SELECT user_id, n, list({'seg': seg, 'm': m}) AS lst FROM g GROUP BY ALL)
SELECT user_id, n, list_transform(range(8), lambda k: list_filter(lst, lambda e: e.seg = k)[1].m) AS vector FROM l
"""

EVENTS_SHAPELET_FEATURES = _SERIES + """,
sh AS (SELECT * FROM (VALUES ('s1', [0, 1, 2, 3, 2, 1, 0, 1]::DOUBLE[]), ('s2', [5, 5, 0, 0, 5, 5, 0, 0]::DOUBLE[]),
                             ('s3', [1, 1, 1, 1, 9, 1, 1, 1]::DOUBLE[])) t(shapelet, p)),
w AS (
  SELECT s.user_id, sh.shapelet, sh.p, list_slice(s.v, st, st + len(sh.p) - 1) AS win
  FROM s, sh, (SELECT unnest(range(1, 100000)) AS st) r
  WHERE st + len(sh.p) - 1 <= len(s.v)
),
d AS (
  SELECT user_id, shapelet,
         min(sqrt(list_sum(list_transform(range(1, len(p) + 1), lambda k: (win[k] - p[k]) ** 2))) / sqrt(len(p))) AS distance
  FROM w GROUP BY ALL
)
SELECT s.user_id, sh.shapelet, d.distance FROM s CROSS JOIN sh LEFT JOIN d USING (user_id, shapelet)
"""

EVENTS_SERIES_MOTIFS = _SERIES + """,
sub AS (
  SELECT user_id, st - 1 AS i, list_slice(v, st, st + 15) AS w
  FROM s, (SELECT unnest(range(1, 100000)) AS st) r
  WHERE len(v) >= 32 AND st + 15 <= len(v)
),
stat AS (SELECT user_id, i, w, list_avg(w) AS mu FROM sub),
z AS (
  SELECT user_id, i, CASE WHEN sd <= 1e-12 THEN list_transform(w, lambda x: 0.0)
                          ELSE list_transform(w, lambda x: (x - mu) / sd) END AS z
  FROM (SELECT *, sqrt(list_avg(list_transform(w, lambda x: (x - mu) ** 2))) AS sd FROM stat)
),
pairs AS (
  SELECT a.user_id, a.i, b.i AS j,
         sqrt(list_sum(list_transform(range(1, 17), lambda k: (a.z[k] - b.z[k]) ** 2))) AS d
  FROM z a JOIN z b ON a.user_id = b.user_id AND abs(a.i - b.i) >= 8
),
motif AS (
  SELECT user_id, arg_min(i, (d, i, j)) AS motif_i, arg_min(j, (d, i, j)) AS motif_j, min(d) AS motif_dist
  FROM pairs WHERE i < j GROUP BY user_id
),
nn AS (SELECT user_id, i, min(d) AS nn FROM pairs GROUP BY ALL),
discord AS (SELECT user_id, arg_min(i, (-nn, i)) AS discord, max(nn) AS discord_dist FROM nn GROUP BY user_id)
SELECT user_id, CAST(motif_i AS INT) AS motif_i, CAST(motif_j AS INT) AS motif_j, motif_dist,
       CAST(discord AS INT) AS discord, discord_dist
FROM motif JOIN discord USING (user_id)
"""
