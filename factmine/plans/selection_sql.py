"""Reference SQL (DuckDB dialect) for the trial-log jobs and the regression set's activations."""

_LATEST = """
m AS (
  SELECT config_id, fold, split, metric, arg_max(value, (recorded_at, trial_id)) AS value, min(params) AS params
  FROM cv_trials GROUP BY ALL
)"""

_SUMMARY = "WITH " + _LATEST + """,
per AS (
  SELECT config_id, min(params) AS params,
    CAST(count(*) FILTER (WHERE split = 'validation') AS INT) AS folds,
    avg(value) FILTER (WHERE split = 'validation') AS mean,
    stddev_pop(value) FILTER (WHERE split = 'validation') AS std,
    avg(value) FILTER (WHERE split = 'train') AS train_mean
  FROM m WHERE metric = 'mee' GROUP BY config_id
),
w AS (SELECT config_id FROM per WHERE folds = 5 AND NOT isnan(mean) ORDER BY mean, config_id LIMIT 1)
"""

TRIAL_SUMMARY = _SUMMARY + """
SELECT per.*, config_id IN (SELECT config_id FROM w) AS best FROM per
"""

PARAMETER_SENSITIVITY = _SUMMARY + """,
ok AS (SELECT * FROM per WHERE folds = 5 AND NOT isnan(mean)),
long AS (
  SELECT p AS parameter, regexp_extract(params, '"' || p || '"\\s*:\\s*([^,}\\s]+)', 1) AS value, mean
  FROM ok, (SELECT unnest(['eta', 'hidden', 'lambda', 'alpha', 'epochs']) AS p)
),
v AS (SELECT parameter, value, count(*) AS configs, avg(mean) AS mean, stddev_pop(mean) AS std
      FROM long WHERE value <> '' GROUP BY ALL)
SELECT v.*, max(mean) OVER (PARTITION BY parameter) - min(mean) OVER (PARTITION BY parameter) AS spread FROM v
"""

CUP_RESUME_PLAN = """
WITH done AS (
  SELECT config_id, fold FROM cv_trials
  WHERE split IN ('train', 'validation') AND metric IN ('mse', 'mee') AND fold BETWEEN 0 AND 4
  GROUP BY ALL HAVING count(DISTINCT (split, metric)) = 4
)
SELECT c.config_id, CAST(f.fold AS INT) AS fold
FROM (SELECT DISTINCT config_id FROM cv_trials) c, range(0, 5) f(fold)
WHERE NOT EXISTS (SELECT 1 FROM done d WHERE d.config_id = c.config_id AND d.fold = f.fold)
"""

CUP_ACTIVATION_OUTPUTS = """
WITH c AS (SELECT id, features AS f FROM net_samples WHERE dataset = 'cup')
SELECT id, 'sigmoid' AS fn, list_transform(f, lambda x: 1 / (1 + exp(-x))) AS output FROM c
UNION ALL SELECT id, 'tanh', list_transform(f, lambda x: tanh(x)) FROM c
UNION ALL SELECT id, 'softplus', list_transform(f, lambda x: ln(1 + exp(x))) FROM c
UNION ALL SELECT id, 'linear', f FROM c
UNION ALL SELECT id, 'relu', list_transform(f, lambda x: greatest(x, 0.0)) FROM c
UNION ALL SELECT id, 'softmax',
  list_transform(f, lambda x: exp(x - list_max(f)) / list_sum(list_transform(f, lambda y: exp(y - list_max(f))))) FROM c
"""
