"""Global order without a single-partition window.

A global position (dense key, rank, running total) needs to know how many rows come
before each row. Sorting everything in one task does not scale, so rows are cut into
range buckets by approximate quantiles of the leading order column, numbered inside
each bucket by a window partitioned on the bucket, and shifted by the bucket's offset,
which comes from a tiny table of per-bucket counts broadcast back.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 2_000_000


def _as_cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def join_null_safe(left: DataFrame, right: DataFrame, cols: list[str], how: str = "inner") -> DataFrame:
    """Join on ``cols`` treating null as equal to null; keeps one copy of each key column."""
    side = right.select(*[F.col(c).alias(f"_ns_{c}") for c in cols], *[c for c in right.columns if c not in cols])
    cond = [left[c].eqNullSafe(F.col(f"_ns_{c}")) for c in cols]
    return left.join(side, cond, how).drop(*[f"_ns_{c}" for c in cols])


def range_buckets(df: DataFrame, lead: str, rows_per_bucket: int = ROWS_PER_BUCKET,
                  out: str = "_bucket") -> tuple[DataFrame, int]:
    """Add a bucket number that is monotone in ``lead`` (numeric, non-null).

    Returns the frame and the number of buckets. One bucket when the input is small.
    """
    n = df.count()
    buckets = max(1, math.ceil(n / rows_per_bucket))
    if buckets == 1:
        return df.withColumn(out, F.lit(0.0)), 1
    probs = [i / buckets for i in range(1, buckets)]
    cuts = df.approxQuantile(lead, probs, 0.25 / buckets)
    splits = [-math.inf] + sorted({float(c) for c in cuts}) + [math.inf]
    staged = df.withColumn("_lead_d", F.col(lead).cast("double"))
    bucketed = Bucketizer(splits=splits, inputCol="_lead_d", outputCol=out,
                          handleInvalid="keep").transform(staged).drop("_lead_d")
    return bucketed, len(splits) - 1


def dense_index(df: DataFrame, order: list, out: str = "idx", lead: str | None = None,
                rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """0-based position of every row in the total order ``order`` (ascending columns).

    ``lead`` is the numeric column the buckets are cut on; it defaults to the first
    order column and must not be null. The order must be total (no ties) for the
    positions to be reproducible.
    """
    lead = lead or (order[0] if isinstance(order[0], str) else None)
    if lead is None:
        raise ValueError("dense_index needs a named numeric lead column")
    bucketed, buckets = range_buckets(df, lead, rows_per_bucket)
    within = Window.partitionBy("_bucket").orderBy(*_as_cols(order))
    ranked = bucketed.withColumn("_pos", F.row_number().over(within) - 1)
    if buckets == 1:
        return ranked.withColumn(out, F.col("_pos").cast("long")).drop("_pos", "_bucket")
    counts = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (ranked.join(F.broadcast(offsets), "_bucket")
            .withColumn(out, (F.col("_off") + F.col("_pos")).cast("long"))
            .drop("_pos", "_bucket", "_off"))


def position_column(df: DataFrame, order: list, out: str = "position", lead: str | None = None) -> DataFrame:
    """1-based position in a total order, for sorted reports."""
    return dense_index(df, order, out, lead=lead).withColumn(out, F.col(out) + 1)


def top_k(df: DataFrame, value: str, k: int, by: list[str] | None = None, ties: bool = True,
          tiebreak: list[str] | None = None) -> DataFrame:
    """The k largest ``value`` rows per group; with ``ties`` rows tied at the cut stay.

    ``rank`` is 1 + the number of rows of the group with a strictly larger value and
    ``position`` a row number by value descending, then ``tiebreak`` ascending.
    Null values never qualify. The rank filter is planned as a per-group limit
    (WindowGroupLimit) ahead of the shuffle, so each map task sends at most k rows plus
    ties per group, however large the group.
    """
    by = by or []
    tiebreak = tiebreak or []
    by_value = Window.partitionBy(*by).orderBy(F.col(value).desc())
    by_position = Window.partitionBy(*by).orderBy(F.col(value).desc(), *[F.col(c).asc() for c in tiebreak])
    rows = df.where(F.col(value).isNotNull())
    if ties:
        ranked = rows.withColumn("rank", F.rank().over(by_value)).where(F.col("rank") <= k)
        ranked = ranked.withColumn("position", F.row_number().over(by_position))
    else:
        ranked = rows.withColumn("position", F.row_number().over(by_position)).where(F.col("position") <= k)
        ranked = ranked.withColumn("rank", F.rank().over(by_value))
    return ranked.withColumn("rank", F.col("rank").cast("int")).withColumn("position", F.col("position").cast("int"))


def skyline(df: DataFrame, x: str, y: str, by: list[str] | None = None, strict: bool = False) -> DataFrame:
    """2-D Pareto frontier maximising ``x`` and ``y`` per group.

    Default: a row is dropped when another row is at least as large in both and larger
    in one; rows with identical (x, y) all stay. ``strict=True`` drops only rows that
    another row beats in both coordinates. Works on the per-(group, x) maxima, so the
    window sees one row per distinct x, and joins the frontier back.
    """
    by = by or []
    pts = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    per_x = pts.groupBy(*by, x).agg(F.max(y).alias("_ymax"))
    larger_x = Window.partitionBy(*by).orderBy(F.col(x).desc()).rowsBetween(Window.unboundedPreceding, -1)
    per_x = per_x.withColumn("_best_after", F.max("_ymax").over(larger_x))
    joined = join_null_safe(pts, per_x, by + [x])
    if strict:
        keep = joined.where(F.col("_best_after").isNull() | (F.col(y) >= F.col("_best_after")))
    else:
        keep = joined.where(
            (F.col(y) == F.col("_ymax"))
            & (F.col("_best_after").isNull() | (F.col(y) > F.col("_best_after"))))
    return keep.drop("_ymax", "_best_after")


def running_sums(df: DataFrame, by: list[str], order: str, cols: list[str], prefix: str = "cum_",
                 descending: bool = False, inclusive: bool = True,
                 rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Per group, running sums of ``cols`` in the order of ``order`` (unique within a group).

    ``inclusive`` sums up to and including the row, else strictly before it. Rows are cut
    into global range buckets of ``order``, summed inside each (group, bucket) and shifted
    by the totals of the group's earlier buckets, so a hot group spreads over many tasks.
    """
    sign = -1.0 if descending else 1.0
    staged = df.withColumn("_lead", F.col(order).cast("double") * F.lit(sign))
    bucketed, buckets = range_buckets(staged, "_lead", rows_per_bucket)
    frame = Window.partitionBy(*by, "_bucket").orderBy("_lead").rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1)
    for c in cols:
        bucketed = bucketed.withColumn(f"{prefix}{c}", F.coalesce(F.sum(c).over(frame), F.lit(0)))
    if buckets == 1:
        return bucketed.drop("_bucket", "_lead")
    totals = bucketed.groupBy(*by, "_bucket").agg(*[F.sum(c).alias(f"_t_{c}") for c in cols])
    earlier = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "_bucket", *[F.coalesce(F.sum(f"_t_{c}").over(earlier), F.lit(0)).alias(f"_o_{c}")
                                               for c in cols])
    joined = join_null_safe(bucketed, offsets, by + ["_bucket"], "left")
    for c in cols:
        joined = joined.withColumn(f"{prefix}{c}", F.col(f"{prefix}{c}") + F.col(f"_o_{c}")).drop(f"_o_{c}")
    return joined.drop("_bucket", "_lead")


def average_rank(df: DataFrame, value: str, by: list[str] | None = None, out: str = "rank") -> DataFrame:
    """1-based ascending rank; tied values share the mean of the positions they span.

    rank = (rows with a smaller value) + (rows with an equal value + 1) / 2, from running
    counts over the distinct values of each group.
    """
    by = by or []
    rows = df.where(F.col(value).isNotNull())
    counts = rows.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_ties"))
    counts = running_sums(counts, by, value, ["_ties"], prefix="_below", inclusive=False)
    counts = counts.withColumn(out, F.col("_below_ties") + (F.col("_ties") + 1) / 2.0)
    return join_null_safe(rows, counts.select(*by, value, out), by + [value])


def allocate_budget(df: DataFrame, value: str, weight: str, capacity: float, by: list[str] | None = None,
                    tiebreak: list[str] | None = None) -> DataFrame:
    """Fractional knapsack per group: items by value/weight descending fill ``capacity``.

    Each item is taken whole while the running weight stays within capacity; the first
    item that would pass it is taken by the fraction that fills it exactly. Returns the
    taken items with ``fraction`` in (0, 1] and ``taken_value`` = fraction x value.

    With every weight at least w, no more than floor(capacity / w) + 1 items per group
    can be taken, so a row-number limit (planned as a per-group limit before the
    shuffle) bounds the rows any group sends, exactly.
    """
    by = by or []
    tiebreak = tiebreak or []
    items = df.where(F.col(weight).isNotNull() & (F.col(weight) > 0) & F.col(value).isNotNull())
    density = F.col(value) / F.col(weight)
    order = [density.desc()] + [F.col(c).asc() for c in tiebreak]
    ordered = Window.partitionBy(*by).orderBy(*order)
    lightest = items.agg(F.min(weight)).first()[0]
    if lightest is not None:
        most = int(math.floor(float(capacity) / float(lightest))) + 1
        items = items.withColumn("_n", F.row_number().over(ordered)).where(F.col("_n") <= most).drop("_n")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    used = F.coalesce(F.sum(weight).over(before), F.lit(0))
    room = F.greatest(F.lit(float(capacity)) - used, F.lit(0.0))
    frac = F.least(F.lit(1.0), room / F.col(weight))
    out = items.withColumn("fraction", frac.cast("double")).where(F.col("fraction") > 0)
    return out.withColumn("taken_value", F.col("fraction") * F.col(value))


def epoch_micros(col: str, dtype: str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a time column, for ordering.

    A ``timestamp_ntz`` wall-clock time is converted from its own fields (days since the
    epoch and time of day), so the result does not depend on the session time zone and
    two different wall-clock times never tie across a daylight-saving gap. A zoned
    ``timestamp`` uses its instant.
    """
    c = F.col(col)
    if dtype != "timestamp_ntz":
        return F.unix_micros(c.cast("timestamp"))
    days = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = F.date_part(F.lit("SECOND"), c)
    return (days * 86_400_000_000 + F.hour(c).cast("long") * 3_600_000_000 + F.minute(c).cast("long") * 60_000_000
            + (seconds * 1_000_000).cast("long"))
