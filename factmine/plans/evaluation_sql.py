"""Reference SQL (DuckDB dialect) for the evaluation jobs, written pair-wise where that is clearest."""

_SCORED = """
WITH s AS (SELECT score_id, model, label, score FROM scored_cases WHERE label IS NOT NULL AND score IS NOT NULL)
"""

MODEL_CONFUSION_MATRIX = _SCORED + """,
m AS (SELECT DISTINCT model FROM s),
cells AS (SELECT m.model, t.true_label, p.predicted FROM m, (VALUES (0), (1)) t(true_label), (VALUES (0), (1)) p(predicted))
SELECT c.model, c.true_label, c.predicted, count(s.score_id) AS n
FROM cells c LEFT JOIN s ON s.model = c.model AND s.label = c.true_label
 AND CAST(s.score >= 0.5 AS INT) = c.predicted
GROUP BY c.model, c.true_label, c.predicted
"""

MODEL_CLASSIFICATION_REPORT = _SCORED + """,
k AS (
  SELECT model,
    count(*) FILTER (WHERE label = 0 AND score < 0.5) AS tn, count(*) FILTER (WHERE label = 0 AND score >= 0.5) AS fp,
    count(*) FILTER (WHERE label = 1 AND score < 0.5) AS fn, count(*) FILTER (WHERE label = 1 AND score >= 0.5) AS tp
  FROM s GROUP BY model
),
c AS (
  SELECT model, '0' AS class, CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS precision,
         CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS recall, tn + fp AS support, tn + fp + fn + tp AS total,
         (tn + tp) / (tn + fp + fn + tp) AS acc FROM k
  UNION ALL
  SELECT model, '1', CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END, tp + fn, tn + fp + fn + tp, (tn + tp) / (tn + fp + fn + tp) FROM k
),
f AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM c)
SELECT model, class, precision, recall, f1, CAST(support AS BIGINT) AS support FROM f
UNION ALL SELECT model, 'macro avg', avg(precision), avg(recall), avg(f1), CAST(max(total) AS BIGINT) FROM f GROUP BY model
UNION ALL SELECT model, 'weighted avg', sum(precision * support) / max(total), sum(recall * support) / max(total),
  sum(f1 * support) / max(total), CAST(max(total) AS BIGINT) FROM f GROUP BY model
UNION ALL SELECT model, 'accuracy', max(acc), max(acc), max(acc), CAST(max(total) AS BIGINT) FROM f GROUP BY model
"""

MODEL_ROC_CURVE = _SCORED + """,
tot AS (SELECT model, count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label <> 1) AS n FROM s GROUP BY model),
th AS (SELECT DISTINCT model, score FROM s)
SELECT t.model, CAST(row_number() OVER (PARTITION BY t.model ORDER BY t.score DESC) AS INT) AS step, t.score AS threshold,
  CAST((SELECT count(*) FROM s WHERE s.model = t.model AND s.label <> 1 AND s.score >= t.score) AS DOUBLE) / NULLIF(tot.n, 0) AS fpr,
  CAST((SELECT count(*) FROM s WHERE s.model = t.model AND s.label = 1 AND s.score >= t.score) AS DOUBLE) / NULLIF(tot.p, 0) AS tpr
FROM th t JOIN tot USING (model)
UNION ALL
SELECT model, 0, NULL, CASE WHEN n > 0 THEN 0.0 END, CASE WHEN p > 0 THEN 0.0 END FROM tot
"""

MODEL_AUC = _SCORED + """,
tot AS (SELECT model, count(*) FILTER (WHERE label = 1) AS positives, count(*) FILTER (WHERE label <> 1) AS negatives
        FROM s GROUP BY model),
pairs AS (
  SELECT a.model, sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0.0 END) AS c
  FROM s a JOIN s b ON a.model = b.model AND a.label = 1 AND b.label <> 1 GROUP BY a.model
),
ranked AS (SELECT model, label, rank() OVER (PARTITION BY model ORDER BY score)
                   + (count(*) OVER (PARTITION BY model, score) - 1) / 2.0 AS r FROM s),
rs AS (SELECT model, sum(r) FILTER (WHERE label = 1) AS r FROM ranked GROUP BY model),
pts AS (
  SELECT model, score,
    CAST(count(*) FILTER (WHERE label <> 1) OVER w AS DOUBLE) AS cn,
    CAST(count(*) FILTER (WHERE label = 1) OVER w AS DOUBLE) AS cp
  FROM s WINDOW w AS (PARTITION BY model ORDER BY score DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
roc AS (SELECT DISTINCT model, score, cn, cp FROM pts),
trap AS (
  SELECT r.model, sum((r.cn - coalesce(r.pcn, 0)) * (r.cp + coalesce(r.pcp, 0)) / 2.0) AS area FROM (
    SELECT model, cn, cp, lag(cn) OVER (PARTITION BY model ORDER BY score DESC) AS pcn,
           lag(cp) OVER (PARTITION BY model ORDER BY score DESC) AS pcp FROM roc) r GROUP BY r.model
)
SELECT t.model, t.positives, t.negatives,
  CASE WHEN t.positives > 0 AND t.negatives > 0 THEN trap.area / (t.positives * t.negatives) END AS auc_trapezoid,
  CASE WHEN t.positives > 0 AND t.negatives > 0 THEN pairs.c / (t.positives * t.negatives) END AS auc_concordance,
  CASE WHEN t.positives > 0 AND t.negatives > 0
       THEN (rs.r - t.positives * (t.positives + 1) / 2.0) / (t.positives * t.negatives) END AS auc_rank_sum
FROM tot t LEFT JOIN pairs USING (model) LEFT JOIN rs USING (model) LEFT JOIN trap USING (model)
"""

SCORE_AVERAGE_RANK = """
SELECT score_id, model, score,
  rank() OVER (PARTITION BY model ORDER BY score) + (count(*) OVER (PARTITION BY model, score) - 1) / 2.0 AS rank
FROM scored_cases WHERE score IS NOT NULL
"""

MODEL_THRESHOLD_SWEEP = _SCORED + """,
t AS (SELECT DISTINCT model, score AS threshold FROM s),
c AS (
  SELECT t.model, t.threshold, count(*) FILTER (WHERE s.label = 1 AND s.score >= t.threshold) AS tp,
    count(*) FILTER (WHERE s.label <> 1 AND s.score >= t.threshold) AS fp, count(*) FILTER (WHERE s.label = 1) AS positives
  FROM t JOIN s ON s.model IS NOT DISTINCT FROM t.model GROUP BY ALL
)
SELECT model, threshold, tp, fp, coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
  coalesce(tp / nullif(positives, 0), 0) AS recall, coalesce(2 * tp / nullif(tp + fp + positives, 0), 0) AS f1
FROM c
"""
