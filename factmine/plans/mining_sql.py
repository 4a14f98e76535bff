"""Reference SQL (DuckDB dialect) for the recordings profiling and preparation jobs.

Per-column statements are generated from the column lists below and joined with
UNION ALL; each constant is still one plain query.
"""

TEXT = ["modality", "vocal_channel", "emotion", "emotional_intensity", "statement", "repetition", "sex"]
NUMERIC = ["actor", "channels", "sample_width", "frame_rate", "frame_width", "length_ms", "frame_count", "intensity",
           "zero_crossings_sum", "mean", "std", "min", "max", "kur", "skew", "sc_mean", "sc_std", "sc_min", "sc_max",
           "sc_kur", "sc_skew", "stft_mean", "stft_std", "stft_min", "stft_max", "stft_kur", "stft_skew", "mfcc_mean",
           "mfcc_std", "mfcc_min", "mfcc_max"]
ALL = TEXT + NUMERIC
FEATURES = ["length_ms", "zero_crossings_sum", "intensity", "mfcc_mean", "mfcc_std", "mfcc_min", "mfcc_max",
            "mean", "std", "sc_mean", "sc_std", "stft_mean", "stft_std"]


def _q(c: str) -> str:
    return f'"{c}"'


KEPT = "(SELECT * FROM recordings WHERE frame_count <> -1)"

RECORDINGS_NULL_PROFILE = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_q(c)} IS NULL"
    + (" OR frame_count = -1" if c == "frame_count" else "")
    + ") AS missing, CAST(missing AS DOUBLE) / count(*) AS share FROM recordings" for c in ALL)

RECORDINGS_VALUE_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({_q(c)} AS VARCHAR) AS value, count(*) AS n, "
    f"count(*) / (SELECT count(*) FROM recordings) AS share FROM recordings GROUP BY {_q(c)}" for c in TEXT)

RECORDINGS_CROSSTAB = """
WITH e AS (SELECT DISTINCT emotion FROM recordings), i AS (SELECT DISTINCT emotional_intensity FROM recordings),
c AS (SELECT emotion, emotional_intensity, count(*) AS n FROM recordings GROUP BY ALL)
SELECT e.emotion, i.emotional_intensity, coalesce(c.n, 0) AS n,
       coalesce(c.n, 0) / (SELECT count(*) FROM recordings r WHERE r.emotion = e.emotion) AS row_share
FROM e CROSS JOIN i LEFT JOIN c ON c.emotion = e.emotion AND c.emotional_intensity = i.emotional_intensity
"""

RECORDINGS_SUMMARY = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({_q(c)}) AS n, avg({_q(c)}) AS mean, "
    f"quantile_cont({_q(c)}, 0.5) AS median FROM {KEPT}" for c in NUMERIC)

RECORDINGS_OUTLIER_PROFILE = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper, "
    f"(SELECT count(*) FROM {KEPT} k WHERE k.{_q(c)} < q1 - 1.5 * (q3 - q1) OR k.{_q(c)} > q3 + 1.5 * (q3 - q1)) AS outliers "
    f"FROM (SELECT quantile_cont({_q(c)}, 0.25) AS q1, quantile_cont({_q(c)}, 0.75) AS q3 FROM {KEPT})" for c in NUMERIC)

RECORDINGS_HISTOGRAM = "\nUNION ALL\n".join(f"""
SELECT '{c}' AS column_name, g.emotional_intensity, CAST(b.bin AS INT) AS bin,
       r.mn + (b.bin - 1) * r.w AS lo, r.mn + b.bin * r.w AS hi,
       (SELECT count(*) FROM {KEPT} k WHERE k.emotional_intensity = g.emotional_intensity AND k.{_q(c)} IS NOT NULL
          AND CASE WHEN r.w = 0 THEN b.bin = 1
                   WHEN b.bin = 10 THEN k.{_q(c)} >= r.mn + 9 * r.w
                   ELSE k.{_q(c)} >= r.mn + (b.bin - 1) * r.w AND k.{_q(c)} < r.mn + b.bin * r.w END) AS n
FROM (SELECT min({_q(c)}) AS mn, (max({_q(c)}) - min({_q(c)})) / 10.0 AS w FROM {KEPT}) r,
     (SELECT DISTINCT emotional_intensity FROM {KEPT}) g, range(1, 11) b(bin)""" for c in NUMERIC)

RECORDINGS_CONSTANT_COLUMNS = "SELECT * FROM (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, (SELECT max(n) FROM (SELECT count(*) AS n FROM recordings GROUP BY {_q(c)})) "
    f"/ count(*) AS top_share, (SELECT count(*) FROM (SELECT DISTINCT {_q(c)} FROM recordings)) = 1 AS constant "
    f"FROM recordings" for c in ALL) + ") WHERE top_share >= 0.95"

_NUM_NULLED = ("(SELECT * REPLACE (CASE WHEN frame_count = -1 THEN NULL ELSE frame_count END AS frame_count) "
               "FROM recordings)")

RECORDINGS_CORRELATION_MATRIX = "WITH v AS (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS col, min({_q(c)}) <> max({_q(c)}) AS varies FROM {_NUM_NULLED}" for c in NUMERIC) + "),\n" + \
    "pairs AS (" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN count(*) FILTER (WHERE {_q(a)} IS NOT NULL AND {_q(b)} IS NOT NULL) >= 2 "
    f"THEN corr({_q(a)}, {_q(b)}) END AS corr FROM {_NUM_NULLED}"
    for a in NUMERIC for b in NUMERIC if a != b) + ")\n" + """
SELECT p.col_a, p.col_b, CASE WHEN isnan(p.corr) THEN NULL ELSE p.corr END AS corr
FROM pairs p JOIN v va ON va.col = p.col_a AND va.varies JOIN v vb ON vb.col = p.col_b AND vb.varies
"""

_CLEAN = f"""
WITH kept AS {KEPT},
fit AS (SELECT regr_slope(intensity, mfcc_min) AS b, regr_intercept(intensity, mfcc_min) AS a FROM kept),
mode AS (SELECT vocal_channel AS m FROM kept WHERE vocal_channel IS NOT NULL GROUP BY vocal_channel
         ORDER BY count(*) DESC, vocal_channel LIMIT 1),
clean AS (
  SELECT k.* EXCLUDE (actor, modality, channels, sample_width, frame_rate, frame_width, vocal_channel, intensity),
         coalesce(k.vocal_channel, (SELECT m FROM mode)) AS vocal_channel,
         coalesce(k.intensity, (SELECT a FROM fit) + (SELECT b FROM fit) * k.mfcc_min) AS intensity,
         CAST(k.emotional_intensity = 'strong' AS INT) AS target
  FROM kept k
)
"""

CLEAN_RECORDINGS = _CLEAN + """
SELECT rec_id, vocal_channel, emotion, intensity, mfcc_min, length_ms, zero_crossings_sum, sex, target FROM clean
"""

IMPUTE_INTENSITY_REGRESSION = f"""
WITH kept AS {KEPT},
c AS (SELECT * FROM kept WHERE intensity IS NOT NULL AND mfcc_min IS NOT NULL),
fit AS (SELECT regr_slope(intensity, mfcc_min) AS b, regr_intercept(intensity, mfcc_min) AS a FROM c),
r AS (SELECT intensity, intensity - (fit.a + fit.b * mfcc_min) AS e FROM c, fit)
SELECT count(*) AS n, (SELECT b FROM fit) AS slope, (SELECT a FROM fit) AS intercept,
       1 - sum(e * e) / (var_pop(intensity) * count(*)) AS r2, sum(e * e) / count(*) AS mse, avg(abs(e)) AS mae,
       (SELECT count(*) FROM kept WHERE intensity IS NULL AND mfcc_min IS NOT NULL) AS filled
FROM r
"""


def _z(c: str) -> str:
    return (f"CASE WHEN stddev_pop({_q(c)}) OVER () = 0 THEN 0.0 ELSE "
            f"({_q(c)} - avg({_q(c)}) OVER ()) / stddev_pop({_q(c)}) OVER () END")


def _mm(c: str) -> str:
    return (f"CASE WHEN max({_q(c)}) OVER () = min({_q(c)}) OVER () THEN 0.0 ELSE "
            f"({_q(c)} - min({_q(c)}) OVER ()) / (max({_q(c)}) OVER () - min({_q(c)}) OVER ()) END")


SCALE_RECORDINGS_FEATURES = _CLEAN + "SELECT rec_id, [" + ", ".join(_z(c) for c in FEATURES) + "] AS z, [" + \
    ", ".join(_mm(c) for c in FEATURES) + "] AS mm FROM clean"

ENCODE_RECORDINGS_CATEGORIES = _CLEAN + """,
em AS (SELECT list(emotion ORDER BY emotion) AS l FROM (SELECT DISTINCT emotion FROM clean))
SELECT rec_id,
  CAST(list_position((SELECT l FROM em), emotion) - 1 AS INT) AS emotion_code,
  list_transform((SELECT l FROM em), lambda x: CAST(x = emotion AS INT)) AS emotion_onehot,
  CAST(dense_rank() OVER (ORDER BY sex) - 1 AS INT) AS sex_code,
  CAST(dense_rank() OVER (ORDER BY vocal_channel) - 1 AS INT) AS vocal_code,
  CAST(emotion IN ('angry', 'fearful', 'disgust', 'surprised') AS INT) AS strong_emotion
FROM clean
"""

_BINS = _CLEAN + """,
long AS (
  SELECT rec_id, 'intensity' AS column_name, intensity AS x FROM clean
  UNION ALL SELECT rec_id, 'length_ms', length_ms FROM clean
  UNION ALL SELECT rec_id, 'zero_crossings_sum', zero_crossings_sum FROM clean
),
e AS (
  SELECT column_name, quantile_cont(x, [0.0, 0.25, 0.5, 0.75, 1.0]) AS q FROM long GROUP BY column_name
),
b AS (
  SELECT l.rec_id, l.column_name,
    CASE WHEN l.x IS NOT NULL THEN 1 + CAST(l.x > e.q[2] AS INT) + CAST(l.x > e.q[3] AS INT) + CAST(l.x > e.q[4] AS INT) END AS bin,
    e.q AS q
  FROM long l JOIN e USING (column_name)
)
"""

RECORDINGS_QUANTILE_BINS = _BINS + "SELECT rec_id, column_name, CAST(bin AS INT) AS bin, q[bin] AS lo, q[bin + 1] AS hi FROM b"

RECORDINGS_TRANSACTIONS = _BINS + """
SELECT c.rec_id, list_sort(list_distinct(list_filter([
    'emotional_intensity=' || c.emotional_intensity,
    'strong_emotion=' || CAST(CAST(c.emotion IN ('angry', 'fearful', 'disgust', 'surprised') AS INT) AS VARCHAR),
    'vocal_channel=' || c.vocal_channel, 'sex=' || c.sex,
    (SELECT 'intensity_bin=' || bin FROM b WHERE b.rec_id = c.rec_id AND b.column_name = 'intensity'),
    (SELECT 'length_ms_bin=' || bin FROM b WHERE b.rec_id = c.rec_id AND b.column_name = 'length_ms'),
    (SELECT 'zero_crossings_sum_bin=' || bin FROM b WHERE b.rec_id = c.rec_id AND b.column_name = 'zero_crossings_sum')
  ], lambda x: x IS NOT NULL))) AS items
FROM clean c
"""
