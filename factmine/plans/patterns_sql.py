"""Reference SQL (DuckDB dialect) for the pattern-mining jobs.

Itemset counts come from enumerating every subset of every transaction, the brute-force
definition that the FP-growth jobs must agree with.
"""

from factmine.plans.mining_sql import RECORDINGS_TRANSACTIONS

_TX = RECORDINGS_TRANSACTIONS.replace("SELECT c.rec_id, list_sort(", "SELECT c.rec_id, c.target, list_sort(", 1)

# Every itemset that occurs in some transaction, with its count, and the transaction total.
_COUNTS = f"""
WITH t AS ({_TX}),
n AS (SELECT count(*) AS n FROM t),
s AS (
  SELECT list_filter(items, lambda x, i: (m >> (i - 1)) & 1 = 1) AS items
  FROM (SELECT items, unnest(range(1, CAST(2 ** len(items) AS BIGINT))) AS m FROM t)
),
c AS (SELECT items, count(*) AS count, len(items) AS size FROM s GROUP BY items)
"""

FREQUENT_ITEMSETS = _COUNTS + """
SELECT items, CAST(size AS INT) AS size, count, count / n AS support FROM c, n WHERE size >= 2 AND count * 5 >= n
"""

CLOSED_MAXIMAL_ITEMSETS = _COUNTS + """,
f AS (SELECT c.* FROM c, n WHERE count * 5 >= n)
SELECT a.items, a.count,
  NOT EXISTS (SELECT 1 FROM f b WHERE b.size > a.size AND list_has_all(b.items, a.items) AND b.count = a.count) AS closed,
  NOT EXISTS (SELECT 1 FROM f b WHERE b.size > a.size AND list_has_all(b.items, a.items)) AS maximal
FROM f a WHERE a.size >= 2
"""

ITEMSET_SUPPORT_SWEEP = _COUNTS + """,
th AS (SELECT i FROM range(1, 41) r(i)),
f AS (SELECT th.i, c.* FROM c, n, th WHERE c.count * 50 >= th.i * n.n),
flags AS (
  SELECT a.i, a.items,
    NOT EXISTS (SELECT 1 FROM c b WHERE b.size > a.size AND list_has_all(b.items, a.items) AND b.count = a.count) AS closed,
    NOT EXISTS (SELECT 1 FROM f b WHERE b.i = a.i AND b.size > a.size AND list_has_all(b.items, a.items)) AS maximal,
    list_contains(a.items, 'emotional_intensity=strong') AS strong
  FROM f a WHERE a.size >= 2
)
SELECT round(th.i * 0.02, 2) AS min_support,
  count(flags.i) AS frequent, count(*) FILTER (WHERE closed) AS closed,
  count(*) FILTER (WHERE maximal) AS maximal, count(*) FILTER (WHERE strong) AS with_strong
FROM th LEFT JOIN flags USING (i) GROUP BY th.i
"""

# Every single-consequent rule, before any threshold.
_RULES = _COUNTS + """,
r AS (
  SELECT list_filter(c.items, lambda x: x <> k) AS antecedent, k AS consequent, c.count, n.n
  FROM (SELECT items, count, unnest(items) AS k FROM c WHERE size >= 2) c, n
),
rules AS (
  SELECT r.antecedent, r.consequent, r.count, a.count AS ante, k.count AS cons, r.n,
         r.count / r.n AS support, a.count / r.n AS antecedent_support, r.count / a.count AS confidence,
         (r.count / a.count) / (k.count / r.n) AS lift
  FROM r JOIN c a ON a.items = r.antecedent JOIN c k ON k.items = [r.consequent]
)
"""

ASSOCIATION_RULES = _RULES + """
SELECT antecedent, consequent, support, antecedent_support, confidence, lift FROM rules
WHERE ante * 5 >= n AND count * 5 >= 3 * ante
"""

RULE_CONFIDENCE_SWEEP = _RULES + """,
sup AS (SELECT i FROM range(1, 4) r(i)),
conf AS (SELECT j FROM range(2, 80) r(j))
SELECT round(sup.i * 0.1, 1) AS min_support, round(conf.j * 0.01, 2) AS min_confidence,
  count(rules.n) AS n_rules, count(*) FILTER (WHERE consequent = 'emotional_intensity=strong') AS n_strong
FROM sup CROSS JOIN conf
LEFT JOIN rules ON rules.ante * 10 >= sup.i * rules.n AND rules.count * 100 >= conf.j * rules.ante
GROUP BY sup.i, conf.j
"""

RULE_CLASSIFY_INTENSITY = _RULES + """,
good AS (
  SELECT * FROM rules WHERE ante * 5 >= n AND count * 5 >= 3 * ante
    AND consequent IN ('emotional_intensity=strong', 'emotional_intensity=normal')
    AND NOT list_bool_or(list_transform(antecedent, lambda x: starts_with(x, 'emotional_intensity=')))
),
hit AS (
  SELECT t.rec_id, g.consequent,
         row_number() OVER (PARTITION BY t.rec_id ORDER BY g.lift DESC, g.confidence DESC, g.consequent) AS rn
  FROM t JOIN good g ON list_has_all(t.items, g.antecedent)
)
SELECT t.rec_id, CAST(t.target AS INT) AS target,
  CAST(coalesce(h.consequent = 'emotional_intensity=strong', false) AS INT) AS predicted,
  h.consequent IS NOT NULL AS matched
FROM t LEFT JOIN (SELECT * FROM hit WHERE rn = 1) h USING (rec_id)
"""
