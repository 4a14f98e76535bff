"""Column profiling: missing values, value counts, summaries, exact quantiles, histograms,
outliers, near-constant columns and pairwise correlation.

Column-wise statistics are computed from a long (column_name, value) form so one pass
serves every column; exact quantiles use per-(column, value) counts and running totals
rather than gathering all values of a column in one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factmine.operators.ordering import join_null_safe, running_sums


def to_long(df: DataFrame, cols: list[str], ids: list[str] | None = None, cast: str = "double",
            name: str = "column_name", value: str = "value") -> DataFrame:
    """Unpivot ``cols`` into (ids..., column_name, value), values cast to one type."""
    ids = ids or []
    staged = df.select(*ids, *[F.col(c).cast(cast).alias(c) for c in cols])
    return staged.unpivot(ids, cols, name, value)


def null_profile(df: DataFrame, cols: list[str], missing: dict[str, Column] | None = None) -> DataFrame:
    """(column_name, missing, share) for each column, in one aggregate.

    ``missing`` overrides the missing-value test of a column (for sentinel values).
    """
    missing = missing or {}
    tests = {c: missing.get(c, F.col(c).isNull()) for c in cols}
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(t).alias(f"_m_{c}") for c, t in tests.items()])
    long = agg.select("_rows", F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                                            F.col(f"_m_{c}").alias("missing")) for c in cols])).alias("_r"))
    return long.select("_r.column_name", F.col("_r.missing").cast("long").alias("missing"),
                       F.try_divide(F.col("_r.missing").cast("double"), F.col("_rows").cast("double")).alias("share"))


def value_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, value, n, share) for every value (null included) of text columns.

    The share divides by the column's total, taken over the small table of counts.
    """
    long = to_long(df, cols, cast="string")
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("column_name")))


def exact_quantiles(long: DataFrame, probs: list[float], by: str = "column_name", value: str = "value") -> DataFrame:
    """Exact quantiles with linear interpolation at position p x (n - 1) (0-based).

    ``long`` holds (by, value) rows; nulls are ignored. Returns (by, p, q, n). Works on
    the counts per distinct value: running counts locate the two order statistics
    around each position.
    """
    vals = long.where(F.col(value).isNotNull())
    counts = vals.groupBy(by, value).agg(F.count(F.lit(1)).alias("_c"))
    counts = running_sums(counts, [by], value, ["_c"], prefix="_upto")
    totals = counts.groupBy(by).agg(F.sum("_c").alias("n"))
    counts = join_null_safe(counts, totals, [by])
    at = counts.withColumn("_p", F.explode(F.array(*[F.lit(float(p)) for p in probs])))
    pos = F.col("_p") * (F.col("n") - 1)
    lo, hi = F.floor(pos), F.ceil(pos)
    first = F.col("_upto_c") - F.col("_c")

    def holds(i):
        return (first <= i) & (i < F.col("_upto_c"))

    at = at.withColumn("_pos", pos).withColumn("_lo_v", F.when(holds(lo), F.col(value))).withColumn(
        "_hi_v", F.when(holds(hi), F.col(value)))
    q = at.groupBy(by, F.col("_p").alias("p")).agg(F.max("_lo_v").alias("_a"), F.max("_hi_v").alias("_b"),
                                                    F.first("_pos").alias("_pos"), F.first("n").alias("n"))
    frac = F.col("_pos") - F.floor("_pos")
    return q.select(by, "p", (F.col("_a") + frac * (F.col("_b") - F.col("_a"))).alias("q"), "n")


def summarize(long: DataFrame) -> DataFrame:
    """(column_name, n, mean, median) over non-null values of each column."""
    stats = long.groupBy("column_name").agg(F.count("value").alias("n"), F.avg("value").alias("mean"))
    med = exact_quantiles(long, [0.5]).select("column_name", F.col("q").alias("median"))
    return stats.join(med, "column_name", "left")


def outlier_profile(long: DataFrame) -> DataFrame:
    """Quartiles, 1.5 x IQR fences and the count of values outside them, per column."""
    qs = exact_quantiles(long, [0.25, 0.75]).groupBy("column_name").agg(
        F.max(F.when(F.col("p") == 0.25, F.col("q"))).alias("q1"), F.max(F.when(F.col("p") == 0.75, F.col("q"))).alias("q3"))
    fences = qs.select("column_name", "q1", "q3", (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("lower"),
                       (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("upper"))
    outside = long.join(F.broadcast(fences.select("column_name", "lower", "upper")), "column_name").groupBy(
        "column_name").agg(F.count_if((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper"))).alias("outliers"))
    return fences.join(outside, "column_name", "left").select(
        "column_name", "q1", "q3", "lower", "upper", F.coalesce("outliers", F.lit(0)).cast("long").alias("outliers"))


def histogram(long: DataFrame, by: str, bins: int = 10) -> DataFrame:
    """Equal-width bins over [min, max] of each column, counted per ``by`` value.

    Bin b holds lo <= x < hi; the last bin also holds the maximum; a constant column
    puts everything in bin 1. Every (column, by, bin) appears, empty bins with 0.
    """
    rng = long.groupBy("column_name").agg(F.min("value").alias("_mn"), F.max("value").alias("_mx"))
    width = (F.col("_mx") - F.col("_mn")) / bins
    staged = long.join(F.broadcast(rng), "column_name").withColumn("_w", width)
    raw = F.floor((F.col("value") - F.col("_mn")) / F.col("_w")).cast("int") + 1

    def lo_of(b):
        return F.col("_mn") + (b - 1) * F.col("_w")

    b0 = F.when(F.col("_w") == 0, F.lit(1)).otherwise(F.least(F.greatest(raw, F.lit(1)), F.lit(bins)))
    staged = staged.withColumn("_b0", b0)
    fixed = (F.when((F.col("_w") > 0) & (F.col("_b0") > 1) & (F.col("value") < lo_of(F.col("_b0"))), F.col("_b0") - 1)
             .when((F.col("_w") > 0) & (F.col("_b0") < bins) & (F.col("value") >= lo_of(F.col("_b0") + 1)), F.col("_b0") + 1)
             .otherwise(F.col("_b0")))
    staged = staged.withColumn("bin", F.when(F.col("value").isNotNull(), fixed))
    counts = staged.groupBy("column_name", by).pivot("bin", list(range(1, bins + 1))).agg(F.count(F.lit(1)))
    cells = F.array(*[F.struct(F.lit(b).alias("bin"), F.coalesce(F.col(str(b)), F.lit(0)).cast("long").alias("n"))
                      for b in range(1, bins + 1)])
    long_counts = counts.select("column_name", by, F.explode(cells).alias("_c")).select("column_name", by, "_c.*")
    edges = rng.withColumn("_w", width)
    out = long_counts.join(F.broadcast(edges), "column_name")
    return out.select("column_name", by, F.col("bin").cast("int"),
                      (F.col("_mn") + (F.col("bin") - 1) * F.col("_w")).alias("lo"),
                      (F.col("_mn") + F.col("bin") * F.col("_w")).alias("hi"), "n")


def constant_columns(df: DataFrame, cols: list[str], max_share: float) -> DataFrame:
    """Columns whose most common value (null counted) covers at least ``max_share`` of rows."""
    long = to_long(df, cols, cast="string")
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_c"))
    per_col = counts.groupBy("column_name").agg(F.max("_c").alias("_top"), F.sum("_c").alias("_rows"),
                                                F.count(F.lit(1)).alias("_distinct"))
    return per_col.select("column_name", (F.col("_top") / F.col("_rows")).alias("top_share"),
                          (F.col("_distinct") == 1).alias("constant")).where(F.col("top_share") >= max_share)


def _pair_moments(cols: list[str], shift: list[float]):
    """Per batch, for every column pair over rows where both are present: n, sums, squares, products."""
    k = len(cols)
    centre = np.array(shift, dtype=float)

    def run(batches):
        acc, low, high = None, np.full((k, k), np.inf), np.full((k, k), -np.inf)
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype=float, na_value=np.nan) - centre
            m = ~np.isnan(x)
            x0 = np.where(m, x, 0.0)
            mf = m.astype(float)
            part = (mf.T @ mf, x0.T @ mf, (x0 * x0).T @ mf, x0.T @ x0)
            acc = part if acc is None else tuple(a + b for a, b in zip(acc, part))
            for j in range(k):
                both = m & m[:, [j]]
                low[:, j] = np.minimum(low[:, j], np.where(both, x, np.inf).min(axis=0, initial=np.inf))
                high[:, j] = np.maximum(high[:, j], np.where(both, x, -np.inf).max(axis=0, initial=-np.inf))
        if acc is None:
            return
        n, s, q, p = acc
        ii, jj = np.meshgrid(np.arange(k), np.arange(k), indexing="ij")
        yield pd.DataFrame({"i": ii.ravel(), "j": jj.ravel(), "n": n.ravel(), "sa": s.ravel(), "sb": s.T.ravel(),
                            "qa": q.ravel(), "qb": q.T.ravel(), "p": p.ravel(),
                            "la": low.ravel(), "lb": low.T.ravel(), "ha": high.ravel(), "hb": high.T.ravel()})

    return run


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of distinct columns over complete pairs.

    Each task reduces its rows to moment matrices (counts, sums, squares and cross
    products over rows where both columns are present, on values shifted by the column
    means for accuracy); Spark sums them per pair. Null for fewer than two complete rows
    or a zero deviation.
    """
    means = df.agg(*[F.avg(c).alias(c) for c in cols]).first()
    shift = [float(means[c]) if means[c] is not None else 0.0 for c in cols]
    staged = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    schema = "i long, j long, n double, sa double, sb double, qa double, qb double, p double, " \
             "la double, lb double, ha double, hb double"
    parts = staged.mapInPandas(_pair_moments(cols, shift), schema)
    tot = parts.groupBy("i", "j").agg(*[F.sum(c).alias(c) for c in ["n", "sa", "sb", "qa", "qb", "p"]],
                                      *[F.min(c).alias(c) for c in ["la", "lb"]], *[F.max(c).alias(c) for c in ["ha", "hb"]])
    n = F.col("n")
    cov = F.col("p") / n - (F.col("sa") / n) * (F.col("sb") / n)
    var_a = F.col("qa") / n - F.pow(F.col("sa") / n, 2)
    var_b = F.col("qb") / n - F.pow(F.col("sb") / n, 2)
    varies = (F.col("la") < F.col("ha")) & (F.col("lb") < F.col("hb"))  # a rounded variance need not be 0
    r = F.when((n >= 2) & varies & (var_a > 0) & (var_b > 0), cov / F.sqrt(var_a * var_b))
    names = F.array(*[F.lit(c) for c in cols])
    out = tot.where(F.col("i") != F.col("j")).select(
        F.element_at(names, F.col("i").cast("int") + 1).alias("col_a"),
        F.element_at(names, F.col("j").cast("int") + 1).alias("col_b"),
        F.when(r.isNotNull(), F.least(F.lit(1.0), F.greatest(F.lit(-1.0), r))).alias("corr"))
    return out
