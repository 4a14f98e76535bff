"""Audio-feature mining table: profiling, cleaning, scaling, encoding and binning.

``recordings`` holds one row per recorded utterance. ``frame_count = -1`` is a
missing-value sentinel. The cleaned table drops sentinel rows, the identifier-like
``actor`` and the constant columns, imputes ``vocal_channel`` by its mode and
``intensity`` by a least-squares line on ``mfcc_min``, and encodes the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factmine.operators.olap import dense_axes
from factmine.operators.profile import (constant_columns, correlation_matrix, exact_quantiles, histogram,
                                        null_profile, outlier_profile, summarize, to_long, value_counts)
from factmine.operators.star import encode_labels
from factmine.session import scratch_path
from factmine.sources.tables import load_table

TEXT_COLS = ["modality", "vocal_channel", "emotion", "emotional_intensity", "statement", "repetition", "sex"]
CONSTANT_COLS = ["modality", "channels", "sample_width", "frame_rate", "frame_width"]
# The standard feature vector, in this order.
FEATURES = ["length_ms", "zero_crossings_sum", "intensity", "mfcc_mean", "mfcc_std", "mfcc_min", "mfcc_max",
            "mean", "std", "sc_mean", "sc_std", "stft_mean", "stft_std"]
# Emotions grouped as strong.
STRONG_EMOTIONS = ["angry", "fearful", "disgust", "surprised"]
BIN_COLS = ["intensity", "length_ms", "zero_crossings_sum"]
TARGET = "emotional_intensity"


def sentinel() -> Column:
    """True on rows whose frame count holds the missing-value sentinel."""
    return F.col("frame_count") == -1


def recordings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load_table(spark, sf_dir, "recordings")


def numeric_columns(df: DataFrame) -> list[str]:
    """Every int or double column except the row id, in table order."""
    return [f.name for f in df.schema.fields
            if f.name != "rec_id" and f.dataType.typeName() in ("integer", "long", "double", "float")]


def _kept(df: DataFrame) -> DataFrame:
    return df.where(~sentinel())


def _numeric_long(df: DataFrame) -> DataFrame:
    return to_long(_kept(df), numeric_columns(df))


# ---------------------------------------------------------------- profiling

def recordings_null_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Missing-value count and share of every column (the frame-count sentinel counts as missing)."""
    df = recordings(spark, sf_dir)
    cols = [c for c in df.columns if c != "rec_id"]
    return null_profile(df, cols, {"frame_count": F.col("frame_count").isNull() | sentinel()})


def recordings_value_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count and share of each value of every text column."""
    return value_counts(recordings(spark, sf_dir), TEXT_COLS)


def recordings_crosstab(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Zero-filled emotion x intensity counts with each emotion's row shares."""
    df = recordings(spark, sf_dir)
    levels = [r[0] for r in df.select(TARGET).distinct().orderBy(TARGET).collect()]
    grid = dense_axes(df, "emotion", TARGET, levels, {"n": F.count(F.lit(1))}, {"n": 0})
    return grid.select("emotion", TARGET, F.col("n").cast("long"),
                       F.try_divide(F.col("n").cast("double"),
                                    F.sum("n").over(Window.partitionBy("emotion")).cast("double")).alias("row_share"))


def recordings_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Non-null count, mean and median of every numeric column over rows without the sentinel."""
    return summarize(_numeric_long(recordings(spark, sf_dir)))


def recordings_histogram(spark: SparkSession, sf_dir: str, bins: int = 10) -> DataFrame:
    """Ten equal-width bins per numeric column, counted separately for each emotional intensity."""
    df = recordings(spark, sf_dir)
    long = to_long(_kept(df), numeric_columns(df), ids=[TARGET])
    return histogram(long, TARGET, bins)


def recordings_outlier_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quartiles, 1.5 × IQR fences and the count of values outside them per numeric column."""
    return outlier_profile(_numeric_long(recordings(spark, sf_dir)))


def recordings_constant_columns(spark: SparkSession, sf_dir: str, max_share: float = 0.95) -> DataFrame:
    """Columns whose most common value covers at least the given share of rows."""
    df = recordings(spark, sf_dir)
    return constant_columns(df, [c for c in df.columns if c != "rec_id"], max_share)


def _with_sentinel_null(df: DataFrame) -> DataFrame:
    return df.withColumn("frame_count", F.when(~sentinel(), F.col("frame_count")))


def _varying(df: DataFrame, cols: list[str]) -> list[str]:
    """Columns with more than one distinct non-null value (one small aggregate)."""
    row = df.agg(*[(F.min(c) != F.max(c)).alias(c) for c in cols]).first()
    return [c for c in cols if row[c]]


def recordings_correlation_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pearson correlation of every pair of varying numeric columns."""
    df = _with_sentinel_null(recordings(spark, sf_dir))
    return correlation_matrix(df, _varying(df, numeric_columns(df)))


def recordings_prune_correlated(spark: SparkSession, sf_dir: str, threshold: float = 0.9) -> DataFrame:
    """Columns dropped for correlating at |corr| >= threshold with an earlier kept column.

    The walk over columns is sequential but runs on the column-pair table, whose size
    depends on the schema only.
    """
    df = _with_sentinel_null(recordings(spark, sf_dir))
    cols = _varying(df, numeric_columns(df))
    pairs = {(r.col_a, r.col_b): r.corr for r in correlation_matrix(df, cols).collect()}
    kept, dropped = [], []
    for c in cols:
        strong = [(abs(pairs[(k, c)]), -i, k) for i, k in enumerate(kept)
                  if pairs.get((k, c)) is not None and abs(pairs[(k, c)]) >= threshold]
        if strong:
            _, _, by = max(strong)
            dropped.append((c, by, float(pairs[(by, c)])))
        else:
            kept.append(c)
    return spark.createDataFrame(dropped, "column_name string, kept_by string, corr double")


# ---------------------------------------------------------------- cleaning

def intensity_line(df: DataFrame) -> tuple[float | None, float | None, int]:
    """(slope, intercept, n) of intensity = intercept + slope x mfcc_min over complete kept rows."""
    fit = _kept(df).where(F.col("intensity").isNotNull() & F.col("mfcc_min").isNotNull()).agg(
        F.regr_slope("intensity", "mfcc_min").alias("b"), F.regr_intercept("intensity", "mfcc_min").alias("a"),
        F.count(F.lit(1)).alias("n")).first()
    return fit["b"], fit["a"], fit["n"]


def cleaned(df: DataFrame) -> DataFrame:
    """The cleaned mining table, every remaining column kept."""
    kept = _kept(df)
    mode = kept.agg(F.mode("vocal_channel", True)).first()[0]
    slope, intercept, _ = intensity_line(df)
    fill = F.lit(intercept) + F.lit(slope) * F.col("mfcc_min") if slope is not None else F.lit(None)
    out = kept.drop("actor", *CONSTANT_COLS)
    out = out.withColumn("vocal_channel", F.coalesce(F.col("vocal_channel"), F.lit(mode)))
    out = out.withColumn("intensity", F.coalesce(F.col("intensity"), fill.cast("double")))
    return out.withColumn("target", (F.col(TARGET) == "strong").cast("int"))


def clean_recordings(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the cleaned table and returns its main columns."""
    path = out_dir or scratch_path(spark, "clean_recordings")
    cleaned(recordings(spark, sf_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("rec_id", "vocal_channel", "emotion", "intensity", "mfcc_min",
                                           "length_ms", "zero_crossings_sum", "sex", "target")


def impute_intensity_regression(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The intensity-on-mfcc_min line with its fit quality and the number of rows it fills."""
    df = recordings(spark, sf_dir)
    slope, intercept, _ = intensity_line(df)
    kept = _kept(df)
    complete = kept.where(F.col("intensity").isNotNull() & F.col("mfcc_min").isNotNull())
    res = F.col("intensity") - (F.lit(intercept) + F.lit(slope) * F.col("mfcc_min"))
    quality = complete.agg(F.count(F.lit(1)).alias("n"), F.sum(res * res).alias("_sse"),
                           F.var_pop("intensity").alias("_var"), F.avg(F.abs(res)).alias("mae"))
    filled = kept.agg(F.count_if(F.col("intensity").isNull() & F.col("mfcc_min").isNotNull())).first()[0]
    return quality.select("n", F.lit(slope).cast("double").alias("slope"), F.lit(intercept).cast("double").alias("intercept"),
                      (1 - F.try_divide(F.col("_sse"), F.col("_var") * F.col("n"))).alias("r2"),
                      (F.col("_sse") / F.col("n")).alias("mse"), "mae", F.lit(filled).cast("long").alias("filled"))


# ---------------------------------------------------------------- features

def feature_stats(df: DataFrame, cols: list[str]) -> dict[str, tuple[float, float, float, float]]:
    """(mean, population sd, min, max) per column from one aggregate."""
    row = df.agg(*[e for c in cols for e in (F.avg(c).alias(f"{c}__m"), F.stddev_pop(c).alias(f"{c}__s"),
                                             F.min(c).alias(f"{c}__lo"), F.max(c).alias(f"{c}__hi"))]).first()
    return {c: (row[f"{c}__m"], row[f"{c}__s"], row[f"{c}__lo"], row[f"{c}__hi"]) for c in cols}


def z_vector(cols: list[str], stats: dict) -> Column:
    parts = []
    for c in cols:
        m, s, _, _ = stats[c]
        parts.append(F.lit(0.0) if not s else (F.col(c) - F.lit(m)) / F.lit(s))
    return F.array(*[p.cast("double") for p in parts])


def minmax_vector(cols: list[str], stats: dict) -> Column:
    parts = []
    for c in cols:
        _, _, lo, hi = stats[c]
        parts.append(F.lit(0.0) if lo is None or hi == lo else (F.col(c) - F.lit(lo)) / F.lit(hi - lo))
    return F.array(*[p.cast("double") for p in parts])


def standard_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cleaned rows with the ``z`` and ``mm`` feature vectors (statistics over all cleaned rows)."""
    clean = cleaned(recordings(spark, sf_dir))
    stats = feature_stats(clean, FEATURES)
    return clean.withColumn("z", z_vector(FEATURES, stats)).withColumn("mm", minmax_vector(FEATURES, stats))


def scale_recordings_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Standard (z-score) and min-max scaled feature vectors of the cleaned recordings."""
    return standard_features(spark, sf_dir).select("rec_id", "z", "mm")


def encoded(clean: DataFrame) -> DataFrame:
    emotions = [r[0] for r in clean.select("emotion").distinct().where(F.col("emotion").isNotNull())
                .orderBy("emotion").collect()]
    out = encode_labels(clean, "emotion", "emotion_code")
    out = encode_labels(out, "sex", "sex_code")
    out = encode_labels(out, "vocal_channel", "vocal_code")
    onehot = F.array(*[(F.col("emotion") == F.lit(v)).cast("int") for v in emotions])
    return out.withColumn("emotion_onehot", onehot).withColumn(
        "strong_emotion", F.col("emotion").isin(*STRONG_EMOTIONS).cast("int"))


def encode_recordings_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label codes, one-hot emotion indicators and the strong-emotion flag of each cleaned recording."""
    out = encoded(cleaned(recordings(spark, sf_dir)))
    return out.select("rec_id", "emotion_code", "emotion_onehot", "sex_code", "vocal_code", "strong_emotion")


def quartile_edges(clean: DataFrame, cols: list[str]) -> dict[str, list[float]]:
    """Exact 0, 0.25, 0.5, 0.75 and 1 quantiles per column (interpolated)."""
    qs = exact_quantiles(to_long(clean, cols), [0.0, 0.25, 0.5, 0.75, 1.0]).collect()
    edges: dict[str, list] = {c: [None] * 5 for c in cols}
    for r in qs:
        edges[r.column_name][int(round(r.p * 4))] = r.q
    return edges


def bin_of(c: str, e: list[float]) -> Column:
    """Quartile bin 1..4 of column ``c`` given its five edges; null stays null."""
    inner = sum((F.col(c) > F.lit(x)).cast("int") for x in e[1:4])
    return F.when(F.col(c).isNotNull(), inner + 1).cast("int")


def quartile_bins(clean: DataFrame, cols: list[str]) -> DataFrame:
    """(rec_id, column_name, bin, lo, hi): bin 1 is [e0, e1], bin k > 1 is (e(k-1), ek]."""
    edges = quartile_edges(clean, cols)
    rows = []
    for c in cols:
        e = edges[c]
        b = bin_of(c, e)
        lo = F.element_at(F.array(*[F.lit(x) for x in e[:4]]), b)
        hi = F.element_at(F.array(*[F.lit(x) for x in e[1:]]), b)
        rows.append(F.struct(F.lit(c).alias("column_name"), b.alias("bin"),
                             lo.cast("double").alias("lo"), hi.cast("double").alias("hi")))
    return clean.select("rec_id", F.explode(F.array(*rows)).alias("_b")).select("rec_id", "_b.*")


def recordings_quantile_bins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Equal-frequency, right-closed quartile bins of intensity, length and zero crossings."""
    return quartile_bins(cleaned(recordings(spark, sf_dir)), BIN_COLS)


def transactions(clean: DataFrame) -> DataFrame:
    """One sorted, distinct item list of 'column=value' strings per cleaned recording.

    Quartile edges come from one aggregate; the bins are then plain expressions on each
    row, so building the lists needs no shuffle.
    """
    edges = quartile_edges(clean, BIN_COLS)
    base = clean.withColumn("strong_emotion", F.col("emotion").isin(*STRONG_EMOTIONS).cast("int"))

    def item(name, value):
        return F.when(value.isNotNull(), F.concat(F.lit(f"{name}="), value.cast("string")))

    parts = [item(c, F.col(c)) for c in [TARGET, "strong_emotion", "vocal_channel", "sex"]]
    parts += [item(f"{c}_bin", bin_of(c, edges[c])) for c in BIN_COLS]
    return base.select("rec_id", F.array_sort(F.array_distinct(F.array_compact(F.array(*parts)))).alias("items"))


def recordings_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One sorted item list per cleaned recording, for pattern mining."""
    return transactions(cleaned(recordings(spark, sf_dir)))
