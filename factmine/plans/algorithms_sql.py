"""Reference SQL (DuckDB dialect) for the ranking, interval, set and text jobs."""

PART_TOP_K = """
SELECT p_brand, p_partkey, p_retailprice, rank, position FROM (
  SELECT p_brand, p_partkey, p_retailprice,
         CAST(rank() OVER (PARTITION BY p_brand ORDER BY p_retailprice DESC) AS INT) AS rank,
         CAST(row_number() OVER (PARTITION BY p_brand ORDER BY p_retailprice DESC, p_partkey) AS INT) AS position
  FROM part WHERE p_retailprice IS NOT NULL
) WHERE rank <= 5
"""

PART_SKYLINE = """
SELECT a.p_brand, a.p_partkey, a.p_size, a.p_retailprice FROM part a
WHERE a.p_size IS NOT NULL AND a.p_retailprice IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM part b
  WHERE b.p_brand IS NOT DISTINCT FROM a.p_brand AND b.p_size IS NOT NULL AND b.p_retailprice IS NOT NULL
    AND b.p_size >= a.p_size AND b.p_retailprice >= a.p_retailprice
    AND (b.p_size > a.p_size OR b.p_retailprice > a.p_retailprice))
"""

PART_BUDGET_ALLOCATION = """
WITH items AS (
  SELECT p_brand, p_partkey, p_size, p_retailprice,
         coalesce(sum(p_size) OVER (PARTITION BY p_brand ORDER BY p_retailprice / p_size DESC, p_partkey
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS used
  FROM part WHERE p_size > 0 AND p_retailprice IS NOT NULL
), taken AS (
  SELECT p_brand, p_partkey, p_retailprice, least(1.0, greatest(100.0 - used, 0.0) / p_size) AS fraction FROM items
)
SELECT p_brand, p_partkey, fraction, fraction * p_retailprice AS value FROM taken WHERE fraction > 0
"""

PART_SORT_CUSTOM = """
SELECT p_partkey,
  row_number() OVER (ORDER BY CASE WHEN p_size IS NULL THEN 2 WHEN p_size % 2 = 0 THEN 0 ELSE 1 END,
                     CASE WHEN p_size % 2 = 0 THEN p_size ELSE -p_size END, p_partkey) AS size_position,
  row_number() OVER (ORDER BY p_name IS NULL, length(p_name) DESC, p_name DESC, p_partkey) AS name_position
FROM part
"""

# One version per event id, as the jobs choose it.
EVENTS_CANONICAL = """
e AS (
  SELECT * FROM events
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ts IS NULL, ts, user_id IS NULL, user_id,
                             value IS NULL, value, event_type IS NULL, event_type, props IS NULL, props) = 1
)
"""

EVENT_ASOF_NEIGHBOURS = "WITH " + EVENTS_CANONICAL + """
SELECT a.event_id,
  (SELECT arg_max(b.event_id, (b.ts, b.event_id)) FROM e b WHERE b.user_id = a.user_id AND b.ts < a.ts) AS prev_event_id,
  (SELECT arg_min(b.event_id, (b.ts, b.event_id)) FROM e b WHERE b.user_id = a.user_id AND b.ts > a.ts) AS next_event_id,
  EXISTS (SELECT 1 FROM e b WHERE b.user_id = a.user_id AND b.ts = a.ts AND b.event_id <> a.event_id) AS same_time
FROM e a
"""

ORDER_CUSTOMER_SET_OPERATIONS = """
SELECT o_custkey, least(count(*) FILTER (WHERE year(o_orderdate) = 1995),
                        count(*) FILTER (WHERE year(o_orderdate) = 1996)) AS common
FROM orders WHERE o_custkey IS NOT NULL GROUP BY o_custkey
HAVING count(*) FILTER (WHERE year(o_orderdate) = 1995) > 0 AND count(*) FILTER (WHERE year(o_orderdate) = 1996) > 0
"""

ORDER_KEY_CHECKS = """
SELECT 'order' AS kind, o_orderkey AS id, CAST(1 AS BIGINT) AS rows FROM orders o
WHERE NOT EXISTS (SELECT 1 FROM customer c WHERE c.c_custkey = o.o_custkey)
UNION ALL
SELECT 'lineitem', l_orderkey, count(*) FROM lineitem l
WHERE NOT EXISTS (SELECT 1 FROM orders o WHERE o.o_orderkey = l.l_orderkey) GROUP BY l_orderkey
"""

DOCUMENT_INVERTED_INDEX = """
SELECT term, doc_id, count(*) AS tf FROM (
  SELECT doc_id, unnest(string_split(text, ' ')) AS term FROM documents WHERE text IS NOT NULL
) WHERE term <> '' GROUP BY term, doc_id
"""

SEARCH_ALL_TERMS = """
WITH idx AS (
  SELECT DISTINCT doc_id, term FROM (
    SELECT doc_id, unnest(string_split(text, ' ')) AS term FROM documents WHERE text IS NOT NULL) WHERE term <> ''
), q(query, term) AS (VALUES ('q1', 'the'), ('q1', 'of'), ('q2', 'data'), ('q2', 'and'), ('q3', 'The'))
SELECT q.query, idx.doc_id FROM q JOIN idx USING (term)
GROUP BY q.query, idx.doc_id
HAVING count(DISTINCT term) = (SELECT count(DISTINCT term) FROM q q2 WHERE q2.query = q.query)
"""


# The greedy scan by (end, start, event_id): each kept interval is followed by the first later
# interval in that order whose start is at or after its end.
EVENT_INTERVAL_SELECTION = """WITH RECURSIVE e AS (
  SELECT event_id, ts, user_id, value FROM events WHERE value IS NOT NULL AND user_id IS NOT NULL AND ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ts, user_id, value) = 1
),
iv AS (
  SELECT event_id, user_id, ts AS "start",
         ts + to_microseconds(CAST(CAST(abs(value) AS DECIMAL(18, 6)) * 1000000 AS BIGINT)) AS "end"
  FROM e
),
sel AS (
  SELECT event_id, user_id, "start", "end" FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY "end", "start", event_id) AS rn FROM iv) WHERE rn = 1
  UNION ALL
  SELECT nx.event_id, nx.user_id, nx."start", nx."end" FROM sel, LATERAL (
    SELECT i.* FROM iv i
    WHERE i.user_id = sel.user_id AND i."start" >= sel."end"
      AND (i."end" > sel."end" OR (i."end" = sel."end" AND (i."start" > sel."start"
           OR (i."start" = sel."start" AND i.event_id > sel.event_id))))
    ORDER BY i."end", i."start", i.event_id LIMIT 1) nx
)
SELECT event_id, user_id, "start", "end" FROM sel
"""
