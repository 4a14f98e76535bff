"""Reference SQL (DuckDB dialect) for the final tables of the streaming custody jobs."""

from factmine.plans.warehouse_sql import STAR_CTES

CUSTODY_ARRIVALS_STREAM = """
WITH d AS (SELECT date_pk, try_strptime(split_part(date_text, ' ', 1), '%Y-%m-%d')::DATE AS incident_date FROM date_rows),
r AS (SELECT CAST(loaded_at AS DATE) AS arrival_day, d.incident_date
      FROM custody_raw c LEFT JOIN d ON d.date_pk = c.date_fk)
SELECT arrival_day, count(*) AS rows,
  count(*) FILTER (WHERE arrival_day - incident_date > 30) AS late_rows,
  count(*) FILTER (WHERE incident_date IS NULL) AS unknown_rows
FROM r GROUP BY arrival_day
"""

CUSTODY_STREAM_STATE_GRAVITY = STAR_CTES + """
SELECT o.state_name, CAST(d.year AS INT) AS year, CAST(d.month AS INT) AS month,
       CAST(sum(v.crime_gravity) AS BIGINT) AS gravity, count(*) AS custody_count
FROM valid v JOIN dates d ON d.date_id = v.date_fk
LEFT JOIN geography o ON o.latitude IS NOT DISTINCT FROM v.latitude AND o.longitude IS NOT DISTINCT FROM v.longitude
GROUP BY ALL
"""

INGEST_CUSTODY_FEED = STAR_CTES + """
SELECT * EXCLUDE (crime_gravity) FROM valid
"""
