"""Reference SQL (DuckDB dialect) stating what the warehouse jobs return.

Each constant is a complete query over the raw tables registered as views under their
names. They are written for clarity, not scale (the nearest city is a brute-force
search), and serve as an independent statement of the results in tests.
"""

# Valid current custody rows, the weights, the star's dimensions and fact.
STAR_CTES = r"""
WITH cur AS (
  SELECT * FROM custody_raw
  QUALIFY row_number() OVER (PARTITION BY custody_id ORDER BY loaded_at DESC) = 1
),
weights AS (
  SELECT dict_name, k AS category, CAST(json_extract(json_text, '$."' || k || '"') AS BIGINT) AS weight
  FROM gravity_weights, unnest(json_keys(json_text)) AS t(k)
),
checked AS (
  SELECT c.*, a.weight AS aw, t.weight AS tw, s.weight AS sw, d.date_pk AS dk
  FROM cur c
  LEFT JOIN weights a ON a.dict_name = 'age_weights' AND a.category = c.participant_age_group
  LEFT JOIN weights t ON t.dict_name = 'type_weights' AND t.category = c.participant_type
  LEFT JOIN weights s ON s.dict_name = 'status_weights' AND s.category = c.participant_status
  LEFT JOIN date_rows d ON d.date_pk = c.date_fk
),
valid AS (
  SELECT * EXCLUDE (aw, tw, sw, dk, source_file), aw * tw * sw AS crime_gravity
  FROM checked WHERE aw IS NOT NULL AND tw IS NOT NULL AND sw IS NOT NULL AND dk IS NOT NULL
),
places AS (
  SELECT place_id, trim(city) AS city, trim(state_name) AS state_name,
         CAST(trim(lat) AS DOUBLE) AS lat, CAST(trim(lng) AS DOUBLE) AS lng, population
  FROM city_places
  WHERE regexp_full_match(trim(lat), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
    AND regexp_full_match(trim(lng), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
),
participant AS (
  SELECT row_number() OVER (ORDER BY min(custody_id)) - 1 AS participant_id,
         participant_age_group, participant_gender, participant_status, participant_type
  FROM valid GROUP BY participant_age_group, participant_gender, participant_status, participant_type
),
gun AS (
  SELECT row_number() OVER (ORDER BY min(custody_id)) - 1 AS gun_id, gun_stolen, gun_type
  FROM valid GROUP BY gun_stolen, gun_type
),
coords AS (
  SELECT row_number() OVER (ORDER BY min(custody_id)) - 1 AS geo_id, latitude, longitude
  FROM valid GROUP BY latitude, longitude
),
nearest AS (
  SELECT c.geo_id,
         arg_min(p.city, (sqrt(power(c.latitude - p.lat, 2) + power(c.longitude - p.lng, 2)), p.place_id)) AS city,
         arg_min(p.state_name, (sqrt(power(c.latitude - p.lat, 2) + power(c.longitude - p.lng, 2)), p.place_id)) AS state_name
  FROM coords c, places p
  WHERE c.latitude IS NOT NULL AND c.longitude IS NOT NULL
  GROUP BY c.geo_id
),
geography AS (
  SELECT c.geo_id, c.latitude, c.longitude, n.city, n.state_name
  FROM coords c LEFT JOIN nearest n USING (geo_id)
),
dates AS (
  SELECT date_pk AS date_id, day(d) AS day, month(d) AS month, year(d) AS year
  FROM (SELECT date_pk, try_strptime(split_part(date_text, ' ', 1), '%Y-%m-%d') AS d FROM date_rows)
  WHERE d IS NOT NULL
),
fact AS (
  SELECT v.custody_id, p.participant_id, g.gun_id, o.geo_id, v.date_fk AS date_id, v.incident_id, v.crime_gravity
  FROM valid v
  JOIN participant p ON p.participant_age_group IS NOT DISTINCT FROM v.participant_age_group
   AND p.participant_gender IS NOT DISTINCT FROM v.participant_gender
   AND p.participant_status IS NOT DISTINCT FROM v.participant_status
   AND p.participant_type IS NOT DISTINCT FROM v.participant_type
  JOIN gun g ON g.gun_stolen IS NOT DISTINCT FROM v.gun_stolen AND g.gun_type IS NOT DISTINCT FROM v.gun_type
  JOIN coords o ON o.latitude IS NOT DISTINCT FROM v.latitude AND o.longitude IS NOT DISTINCT FROM v.longitude
),
wide AS (
  SELECT f.*, d.year, d.month, d.day, o.state_name, o.city, p.participant_age_group, g.gun_stolen
  FROM fact f JOIN dates d USING (date_id) JOIN geography o USING (geo_id)
  JOIN participant p USING (participant_id) JOIN gun g USING (gun_id)
)
"""

PARSE_GRAVITY_WEIGHTS = STAR_CTES + "SELECT dict_name, category, weight FROM weights"

PARSE_CITY_PLACES = STAR_CTES + "SELECT place_id, city, state_name, lat, lng, population FROM places"

BUILD_DATE_DIMENSION = STAR_CTES + "SELECT date_id, CAST(day AS INT) AS day, CAST(month AS INT) AS month, CAST(year AS INT) AS year FROM dates"

COMPUTE_CRIME_GRAVITY = STAR_CTES + "SELECT custody_id, crime_gravity FROM valid"

CUSTODY_QUARANTINE = STAR_CTES + """
SELECT custody_id, loaded_at,
       CASE WHEN aw IS NULL THEN 'age' WHEN tw IS NULL THEN 'type' WHEN sw IS NULL THEN 'status' ELSE 'date' END AS reason
FROM checked WHERE aw IS NULL OR tw IS NULL OR sw IS NULL OR dk IS NULL
"""

BUILD_PARTICIPANT_DIMENSION = STAR_CTES + "SELECT * FROM participant"
BUILD_GUN_DIMENSION = STAR_CTES + "SELECT * FROM gun"
BUILD_GEOGRAPHY_DIMENSION = STAR_CTES + "SELECT * FROM geography"
BUILD_CUSTODY_STAR = STAR_CTES + "SELECT * FROM fact"
STAR_DATABASE_ROUNDTRIP = BUILD_CUSTODY_STAR

REPORT_CUSTODY_COUNTS = STAR_CTES + """
SELECT CAST(row_number() OVER (ORDER BY year DESC, count(*) DESC, participant_id) AS INT) AS position,
       CAST(year AS INT) AS year, participant_id, count(*) AS custody_count
FROM wide GROUP BY year, participant_id
"""

REPORT_STOLEN_GRAVITY_SHARE = STAR_CTES + """
SELECT state_name,
       CAST(sum(CASE WHEN gun_stolen = 'Stolen' THEN crime_gravity ELSE 0 END) AS DOUBLE)
         / NULLIF(sum(crime_gravity), 0) AS stolen_gravity_idx
FROM wide GROUP BY state_name
"""

REPORT_MONTHLY_GRAVITY_SHARE = STAR_CTES + """
SELECT CAST(year AS INT) AS year, CAST(month AS INT) AS month,
       CAST(sum(crime_gravity) AS DOUBLE) / sum(sum(crime_gravity)) OVER (PARTITION BY year) AS gravity_percentage
FROM wide GROUP BY year, month
"""

CITY_STATE_GRAVITY = STAR_CTES + """
SELECT state_name, city, sum(crime_gravity) AS city_gravity,
       sum(sum(crime_gravity)) OVER (PARTITION BY state_name) AS state_gravity
FROM wide GROUP BY state_name, city
"""

DATE_HIERARCHY_ROLLUP = STAR_CTES + """
SELECT CAST(3 - bit_count(grouping(year, month, day)) AS INT) AS level, CAST(year AS INT) AS year,
       CAST(month AS INT) AS month, CAST(day AS INT) AS day,
       sum(crime_gravity) AS gravity, count(*) AS custody_count
FROM wide GROUP BY ROLLUP (year, month, day)
"""

GEOGRAPHY_ROLLUP = STAR_CTES + """
SELECT CAST(2 - bit_count(grouping(state_name, city)) AS INT) AS level, state_name, city,
       sum(crime_gravity) AS gravity, count(*) AS custody_count
FROM wide GROUP BY ROLLUP (state_name, city)
"""

GRAVITY_CUBE = STAR_CTES + """
SELECT CAST(grouping(year, state_name, participant_age_group, gun_stolen) AS INT) AS grouping_id,
       CAST(year AS INT) AS year, state_name, participant_age_group, gun_stolen,
       sum(crime_gravity) AS gravity, count(*) AS custody_count, count(DISTINCT incident_id) AS incidents
FROM wide GROUP BY CUBE (year, state_name, participant_age_group, gun_stolen)
"""

_AGE_YEAR_GRID = STAR_CTES + """,
grid AS (
  SELECT a.participant_age_group, y.year
  FROM (SELECT DISTINCT participant_age_group FROM participant) a, (SELECT DISTINCT year FROM dates) y
),
cells AS (
  SELECT g.participant_age_group, CAST(g.year AS INT) AS year, count(w.custody_id) AS custody_count,
         coalesce(sum(w.crime_gravity), 0) AS gravity
  FROM grid g LEFT JOIN wide w
    ON w.participant_age_group IS NOT DISTINCT FROM g.participant_age_group AND w.year = g.year
  GROUP BY g.participant_age_group, g.year
)
"""

DENSE_AGE_YEAR_GRID = _AGE_YEAR_GRID + "SELECT participant_age_group, year, custody_count, gravity FROM cells"

AGE_GROUP_YEARLY_CHANGE = _AGE_YEAR_GRID + """
SELECT c.participant_age_group, c.year, c.gravity, p.gravity AS prev_gravity,
       CAST(c.gravity - p.gravity AS DOUBLE) / NULLIF(p.gravity, 0) AS change
FROM cells c LEFT JOIN cells p
  ON p.participant_age_group IS NOT DISTINCT FROM c.participant_age_group AND p.year = c.year - 1
"""

GRAVITY_YEAR_RATIO = STAR_CTES + """,
per_year AS (
  SELECT y.year, coalesce(sum(w.crime_gravity), 0) AS gravity
  FROM (SELECT DISTINCT year FROM dates) y LEFT JOIN wide w ON w.year = y.year GROUP BY y.year
)
SELECT CAST(c.year AS INT) AS year, c.gravity, CAST(c.gravity AS DOUBLE) / NULLIF(p.gravity, 0) AS ratio
FROM per_year c LEFT JOIN per_year p ON p.year = c.year - 1
"""

INCIDENT_PARTICIPANT_INDEX = STAR_CTES + """
SELECT incident_id, count(DISTINCT custody_id) AS n, list_sort(list(DISTINCT custody_id)) AS custody_ids
FROM valid GROUP BY incident_id
"""

_MERGE_SIDES = """
WITH base AS (
  SELECT custody_id, participant_status, loaded_at FROM custody_raw WHERE loaded_at < TIMESTAMP '2017-01-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY custody_id ORDER BY loaded_at DESC) = 1
),
upd AS (
  SELECT custody_id, participant_status, loaded_at FROM custody_raw WHERE loaded_at >= TIMESTAMP '2017-01-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY custody_id ORDER BY loaded_at DESC) = 1
)
"""

CUSTODY_INSERT_ONLY_MERGE = _MERGE_SIDES + """
SELECT custody_id, participant_status, loaded_at, 'base' AS origin FROM base
UNION ALL
SELECT custody_id, participant_status, loaded_at, 'update' FROM upd WHERE custody_id NOT IN (SELECT custody_id FROM base)
"""

CUSTODY_UPSERT_MERGE = _MERGE_SIDES + """
SELECT custody_id, participant_status, loaded_at, 'update' AS origin FROM upd
UNION ALL
SELECT custody_id, participant_status, loaded_at, 'base' FROM base WHERE custody_id NOT IN (SELECT custody_id FROM upd)
"""

CHECK_STAR_KEYS = STAR_CTES + """
SELECT 'custody' AS table_name, 'duplicate_key' AS "check", count(*) - count(DISTINCT custody_id) AS n FROM fact
UNION ALL SELECT 'participant', 'duplicate_key', count(*) - count(DISTINCT participant_id) FROM participant
UNION ALL SELECT 'gun', 'duplicate_key', count(*) - count(DISTINCT gun_id) FROM gun
UNION ALL SELECT 'geography', 'duplicate_key', count(*) - count(DISTINCT geo_id) FROM geography
UNION ALL SELECT 'date', 'duplicate_key', count(*) - count(DISTINCT date_id) FROM dates
UNION ALL SELECT 'custody', 'orphan_participant', count(*) FROM fact WHERE participant_id NOT IN (SELECT participant_id FROM participant)
UNION ALL SELECT 'custody', 'orphan_gun', count(*) FROM fact WHERE gun_id NOT IN (SELECT gun_id FROM gun)
UNION ALL SELECT 'custody', 'orphan_geography', count(*) FROM fact WHERE geo_id NOT IN (SELECT geo_id FROM geography)
UNION ALL SELECT 'custody', 'orphan_date', count(*) FROM fact WHERE date_id NOT IN (SELECT date_id FROM dates)
"""

EXPORT_STAR_CSV = STAR_CTES + """
SELECT 'custody' AS table_name, count(*) AS rows FROM fact
UNION ALL SELECT 'participant', count(*) FROM participant
UNION ALL SELECT 'gun', count(*) FROM gun
UNION ALL SELECT 'geography', count(*) FROM geography
UNION ALL SELECT 'date', count(*) FROM dates
"""

CUSTODY_LATE_SHARE_BY_STATE = STAR_CTES + """,
arrivals AS (
  SELECT o.state_name, CAST(d.year AS INT) AS year,
    CAST(v.loaded_at AS DATE) - make_date(d.year, d.month, d.day) > 30 AS late
  FROM valid v JOIN (SELECT DISTINCT * FROM dates) d ON d.date_id = v.date_fk
  JOIN geography o ON o.latitude IS NOT DISTINCT FROM v.latitude AND o.longitude IS NOT DISTINCT FROM v.longitude
)
SELECT state_name, year, count(*) AS custody_count, count(*) FILTER (WHERE late) AS late_count,
  count(*) FILTER (WHERE late) / count(*) AS late_share
FROM arrivals GROUP BY state_name, year
"""
