"""Time-series operators over long (series_id, position, value) tables.

No operator gathers a whole series into one task or one row. Positions come from a
per-series numbering that splits very long series into time ranges; windows of a
fixed length are assembled by copying each value to the few windows that contain it;
the motif search compares blocks of subsequences pairwise, one block pair per task,
and only per-subsequence minima leave a task.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factmine.operators.ordering import epoch_micros

# Series longer than this are numbered in time ranges of about this many values.
ROWS_PER_TASK = 1_000_000


def positions(df: DataFrame, by: str, order: list[str], lead: str, out: str = "pos", n_out: str = "n",
              rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """0-based position of each row within its ``by`` group in the total order ``order``,
    and the group's size in ``n_out``.

    Groups up to ``rows_per_task`` rows are numbered by one window each. Larger groups
    are cut into ranges of the numeric ``lead`` column at approximate quantiles (rows
    with equal ``lead`` share a range), numbered per range and shifted by the sizes of
    the earlier ranges, so no task holds a whole large group.
    """
    sizes = df.groupBy(by).agg(F.count(F.lit(1)).alias("_n"))
    heavy = sizes.where(F.col("_n") > rows_per_task)
    kind = dict(df.dtypes)[lead]
    lead_d = epoch_micros(lead, kind).cast("double") if kind.startswith("timestamp") else F.col(lead).cast("double")
    staged = df.withColumn("_lead", lead_d)
    cuts = staged.join(heavy, by, "left_semi").groupBy(by).agg(
        F.percentile_approx("_lead", [i / 64 for i in range(1, 64)], 10_000).alias("_cuts"))
    # At most (all rows / rows_per_task) heavy groups, each with 63 cut points.
    with_cuts = staged.join(F.broadcast(cuts), by, "left")
    bucket = F.coalesce(F.size(F.filter("_cuts", lambda c: c < F.col("_lead"))), F.lit(0))
    staged = with_cuts.withColumn("_bucket", bucket).drop("_cuts")
    within = Window.partitionBy(by, "_bucket").orderBy(*order)
    numbered = staged.withColumn("_p", F.row_number().over(within) - 1)
    counts = staged.groupBy(by, "_bucket").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(by, "_bucket", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"),
                            F.sum("_c").over(Window.partitionBy(by)).cast("long").alias(n_out))
    return (numbered.join(offsets, [by, "_bucket"]).withColumn(out, (F.col("_off") + F.col("_p")).cast("long"))
            .drop("_lead", "_bucket", "_p", "_off"))


def segment_means(series: DataFrame, by: str, pos: str, value: str, n_col: str, segments: int) -> DataFrame:
    """(by, n, vector): means of ``segments`` equal-count segments; value i goes to floor(segments·i / n).

    Empty segments (series shorter than ``segments``) are null.
    """
    seg = F.floor(F.col(pos) * segments / F.col(n_col)).cast("int")
    means = series.groupBy(by, n_col, seg.alias("_s")).agg(F.avg(value).alias("_m"))
    packed = means.groupBy(by, n_col).agg(F.map_from_entries(F.collect_list(F.struct("_s", "_m"))).alias("_mm"))
    vector = F.transform(F.sequence(F.lit(0), F.lit(segments - 1)), lambda i: F.element_at(F.col("_mm"), i))
    return packed.select(by, F.col(n_col).alias("n"), vector.alias("vector"))


def windows(series: DataFrame, by: str, pos: str, value: str, n_col: str, length: int) -> DataFrame:
    """(by, start, w): every full window of ``length`` consecutive values, as an array in order.

    Each value is copied to the ``length`` windows that contain it and the windows are
    grouped by (series, start): the work grows with length × rows, never with a series' size.
    """
    k = F.explode(F.sequence(F.lit(0), F.lit(length - 1))).alias("_k")
    copies = series.select(by, pos, value, n_col, k).withColumn("start", F.col(pos) - F.col("_k"))
    copies = copies.where((F.col("start") >= 0) & (F.col("start") + length <= F.col(n_col)))
    grouped = copies.groupBy(by, "start").agg(F.sort_array(F.collect_list(F.struct("_k", value))).alias("_w"))
    return grouped.select(by, "start", F.transform("_w", lambda s: s[value]).alias("w"))


def euclidean(a: Column, b: Column) -> Column:
    """Euclidean distance between two equal-length arrays."""
    sq = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(sq, F.lit(0.0), lambda acc, x: acc + x))


def shapelet_distances(series: DataFrame, by: str, pos: str, value: str, n_col: str,
                       shapelets: dict[str, list[float]]) -> DataFrame:
    """(by, shapelet, distance): least Euclidean distance ÷ sqrt(length) over the series' windows.

    Null when the series is shorter than the shapelet.
    """
    ids = series.select(by).distinct()
    by_length: dict[int, list[str]] = {}
    for name, shape in shapelets.items():
        by_length.setdefault(len(shape), []).append(name)
    out = None
    for length, names in by_length.items():
        # Windows of one length are built once and compared with every shapelet of that length.
        w = windows(series, by, pos, value, n_col, length)
        dists = [F.min(euclidean(F.col("w"), F.array(*[F.lit(float(x)) for x in shapelets[name]]))
                       / F.lit(math.sqrt(length))).alias(name) for name in names]
        best = w.groupBy(by).agg(*dists)
        long = best.select(by, F.explode(F.array(*[F.struct(F.lit(n).alias("shapelet"), F.col(n).alias("distance"))
                                                   for n in names])).alias("_d")).select(by, "_d.*")
        part = ids.select(by, F.explode(F.array(*[F.lit(n) for n in names])).alias("shapelet")).join(
            long, [by, "shapelet"], "left")
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------- matrix profile by block pairs

def _znorm_rows(w: np.ndarray) -> np.ndarray:
    mu = w.mean(axis=1, keepdims=True)
    sd = w.std(axis=1, keepdims=True)
    flat = sd <= 1e-12
    return np.where(flat, 0.0, (w - mu) / np.where(flat, 1.0, sd))


def _block_pair(m: int, exclusion: int):
    """Per block pair: nearest-match distance of every subsequence of both blocks, and the best pair."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        a_start = int(pdf["a_first"].iloc[0])
        b_start = int(pdf["b_first"].iloc[0])
        a = np.asarray(pdf["a_vals"].iloc[0], dtype=float)
        b = np.asarray(pdf["b_vals"].iloc[0], dtype=float)
        sid = pdf["sid"].iloc[0]
        wa = np.lib.stride_tricks.sliding_window_view(a, m)
        wb = np.lib.stride_tricks.sliding_window_view(b, m)
        za, zb = _znorm_rows(wa), _znorm_rows(wb)
        d = np.empty((len(za), len(zb)))
        for r in range(0, len(za), 64):
            diff = za[r:r + 64, None, :] - zb[None, :, :]
            d[r:r + 64] = np.sqrt((diff * diff).sum(axis=2))
        ia = a_start + np.arange(len(za))
        ib = b_start + np.arange(len(zb))
        d[np.abs(ia[:, None] - ib[None, :]) < exclusion] = np.inf
        rows_a = pd.DataFrame({"sid": sid, "i": ia, "nn": d.min(axis=1)})
        rows_b = pd.DataFrame({"sid": sid, "i": ib, "nn": d.min(axis=0)})
        upper = np.where(ia[:, None] < ib[None, :], d, np.inf)
        flat = int(np.argmin(upper))
        r, c = divmod(flat, upper.shape[1])
        best = pd.DataFrame({"sid": [sid], "i": [-1], "nn": [float(upper[r, c])],
                             "pi": [int(ia[r])], "pj": [int(ib[c])]})
        out = pd.concat([rows_a, rows_b], ignore_index=True)
        out["pi"] = -1
        out["pj"] = -1
        return pd.concat([out, best], ignore_index=True)

    return run


def motifs_discords(series: DataFrame, by: str, pos: str, value: str, n_col: str, m: int,
                    block: int = 2048) -> DataFrame:
    """Per series of at least 2m values: closest non-trivial pair of z-normalised length-m
    subsequences (motif) and the subsequence whose nearest non-trivial match is farthest (discord).

    Subsequence starts are cut into blocks of ``block``; each pair of blocks of one series is
    one group holding only those two stretches of values, and returns per-start minima
    and its best pair. Matches with starts closer than m/2 are excluded.
    """
    exclusion = int(math.ceil(m / 2))
    s = series.where(F.col(n_col) >= 2 * m)
    s = s.withColumn("_blk", F.floor(F.col(pos) / block).cast("long"))
    # A block's values: its own starts plus the m-1 values that follow the last one.
    own = s.select(by, "_blk", pos, value)
    tail = s.where((F.col(pos) % block < m - 1) & (F.col("_blk") > 0)).select(
        by, (F.col("_blk") - 1).alias("_blk"), pos, value)
    stretch = own.unionByName(tail).groupBy(by, "_blk").agg(
        F.sort_array(F.collect_list(F.struct(pos, value))).alias("_v"))
    n_of = s.groupBy(by).agg(F.first(n_col).alias("_n"))
    stretch = stretch.join(n_of, by)
    last = F.col("_n") - m  # last valid start
    stretch = stretch.select(by, "_blk", F.transform("_v", lambda x: x[value]).alias("_vals"),
                             (F.col("_blk") * block).alias("_first"), last.alias("_last"))
    # Keep only values that belong to a full subsequence starting in the block.
    stretch = stretch.withColumn("_cnt", F.least(F.lit(block), F.col("_last") - F.col("_first") + 1))
    stretch = stretch.where(F.col("_cnt") > 0).withColumn("_vals", F.slice("_vals", 1, F.col("_cnt") + m - 1))
    a = stretch.select(F.col(by).alias("sid"), F.col("_blk").alias("a_blk"), F.col("_vals").alias("a_vals"),
                       F.col("_first").alias("a_first"))
    b = stretch.select(F.col(by).alias("sid"), F.col("_blk").alias("b_blk"), F.col("_vals").alias("b_vals"),
                       F.col("_first").alias("b_first"))
    pairs = a.join(b, "sid").where(F.col("a_blk") <= F.col("b_blk"))
    schema = "sid long, i long, nn double, pi long, pj long"
    res = pairs.groupBy("sid", "a_blk", "b_blk").applyInPandas(_block_pair(m, exclusion), schema)
    res = res.persist()
    nn = res.where(F.col("i") >= 0).groupBy("sid", "i").agg(F.min("nn").alias("nn"))
    discord = nn.groupBy("sid").agg(F.min(F.struct((-F.col("nn")).alias("_d"), F.col("i").alias("_i"))).alias("_x"))
    motif = res.where(F.col("i") < 0).groupBy("sid").agg(
        F.min(F.struct("nn", "pi", "pj")).alias("_m"))
    out = motif.join(discord, "sid")
    return out.select(F.col("sid").alias(by), F.col("_m.pi").cast("int").alias("motif_i"),
                      F.col("_m.pj").cast("int").alias("motif_j"), F.col("_m.nn").alias("motif_dist"),
                      F.col("_x._i").cast("int").alias("discord"), (-F.col("_x._d")).alias("discord_dist"))


# ---------------------------------------------------------------- random convolution kernels

def random_kernels(count: int, seed: int, lengths=(7, 9, 11), max_dilation_exp: int = 3) -> list[dict]:
    """ROCKET-style kernels: random length, normal weights centred to mean 0, uniform bias in
    (-1, 1) and an exponential dilation, drawn from a fixed seed."""
    rng = np.random.default_rng(seed)
    out = []
    for k in range(count):
        length = int(rng.choice(lengths))
        w = rng.normal(0.0, 1.0, length)
        out.append({"kernel": k, "weights": (w - w.mean()).tolist(), "bias": float(rng.uniform(-1, 1)),
                    "dilation": int(2 ** rng.integers(0, max_dilation_exp + 1))})
    return out


def kernel_features(series: DataFrame, by: str, pos: str, value: str, n_col: str, kernels: list[dict]) -> DataFrame:
    """(by, kernel, max, ppv): maximum and share of positive outputs of each dilated kernel.

    The convolution is a grouped sum: each value contributes weight × value to the output
    position it feeds for every tap of every kernel. Only outputs whose taps all lie
    inside the series count; a series too short for a kernel has null features.
    """
    taps = F.array(*[F.struct(F.lit(k["kernel"]).alias("kernel"), F.lit(float(w)).alias("weight"),
                              F.lit(k["dilation"] * t).cast("long").alias("shift"),
                              F.lit(k["dilation"] * (len(k["weights"]) - 1)).cast("long").alias("span"),
                              F.lit(float(k["bias"])).alias("bias"))
                     for k in kernels for t, w in enumerate(k["weights"])])
    # Each value is expanded once per tap of the fixed kernel list.
    contrib = series.select(by, pos, value, n_col, F.explode(taps).alias("_t")).select(by, pos, value, n_col, "_t.*")
    contrib = contrib.withColumn("_out", F.col(pos) - F.col("shift"))
    contrib = contrib.where((F.col("_out") >= 0) & (F.col("_out") + F.col("span") < F.col(n_col)))
    conv = contrib.groupBy(by, "kernel", "_out").agg(
        (F.sum(F.col("weight") * F.col(value)) + F.first("bias")).alias("_y"))
    feats = conv.groupBy(by, "kernel").agg(F.max("_y").alias("max"), F.avg((F.col("_y") > 0).cast("double")).alias("ppv"))
    ids = series.select(by).distinct().select(by, F.explode(F.array(*[F.lit(k["kernel"]) for k in kernels]))
                                              .alias("kernel"))
    return ids.join(feats, [by, "kernel"], "left")
