"""OLAP operators over a star: shares, roll-ups, cubes, dense axes and period changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def conditional_share(df: DataFrame, keys: list[str], measure: str, cond: Column, out: str) -> DataFrame:
    """Per group, sum of ``measure`` where ``cond`` holds divided by the sum of ``measure``.

    0 when the group has rows but none match; null when the total is 0. One aggregate,
    combined partially on each map task.
    """
    part = F.sum(F.when(cond, F.col(measure)).otherwise(F.lit(0)))
    return df.groupBy(*keys).agg(F.try_divide(part.cast("double"), F.sum(measure).cast("double")).alias(out))


def share_of_parent(agg: DataFrame, parent: list[str], value: str, out: str) -> DataFrame:
    """Each row's ``value`` divided by the total of its parent group (a fraction in 0-1)."""
    total = F.sum(value).over(Window.partitionBy(*parent))
    return agg.withColumn(out, F.try_divide(F.col(value).cast("double"), total.cast("double")))


def parent_total(agg: DataFrame, parent: list[str], value: str, out: str) -> DataFrame:
    """Each row's parent total beside it (whole-partition sum)."""
    return agg.withColumn(out, F.sum(value).over(Window.partitionBy(*parent)))


def hierarchy_rollup(df: DataFrame, levels: list[str], aggs: list[Column]) -> DataFrame:
    """Measures at every prefix of ``levels`` plus the grand total, with a ``level`` column.

    level 0 is the grand total and level i keeps the first i columns; a null member of a
    kept level stays distinct from the total because the level tells them apart.
    """
    out = df.rollup(*levels).agg(*aggs, F.grouping_id().alias("_gid"))
    return out.withColumn("level", (F.lit(len(levels)) - F.bit_count("_gid")).cast("int")).drop("_gid")


def cube_aggregate(df: DataFrame, dims: list[str], aggs: list[Column]) -> DataFrame:
    """Measures for every subset of ``dims`` with Spark's ``grouping_id`` bit mask."""
    return df.cube(*dims).agg(*aggs, F.grouping_id().cast("int").alias("grouping_id"))


def dense_axes(df: DataFrame, row: str, axis: str, axis_values: list, aggs: dict[str, Column],
               fill: dict[str, object]) -> DataFrame:
    """Every ``row`` member with every value of ``axis``, empty cells filled.

    Expressed as a pivot on the given axis values followed by an unpivot, so the grid is
    produced by one grouped aggregation (no product of member tables). ``aggs`` maps an
    output name to its aggregate; ``fill`` gives the value of an empty cell.
    """
    names = list(aggs)
    pivoted = df.groupBy(row).pivot(axis, axis_values).agg(*[a.alias(n) for n, a in aggs.items()])
    stacks = []
    for v in axis_values:
        cols = [F.col(f"{v}_{n}") if len(names) > 1 else F.col(str(v)) for n in names]
        stacks.append(F.struct(F.lit(v).alias(axis), *[c.alias(n) for c, n in zip(cols, names)]))
    long = pivoted.select(row, F.explode(F.array(*stacks)).alias("_cell")).select(row, "_cell.*")
    for n in names:
        long = long.withColumn(n, F.coalesce(F.col(n), F.lit(fill.get(n))))
    return long


def period_change(df: DataFrame, by: list[str], period: str, value: str, prev_out: str, out: str,
                  ratio: bool = False) -> DataFrame:
    """Previous period's value and the change (or ratio) against it.

    The previous cell is the one at ``period - 1`` of the same group; it is null when
    that period is absent. change = (v - prev) / prev, ratio = v / prev, null on a
    missing or zero base.
    """
    w = Window.partitionBy(*by).orderBy(period)
    prev_period = F.lag(period).over(w)
    prev_value = F.when(prev_period == F.col(period) - 1, F.lag(value).over(w))
    res = df.withColumn(prev_out, prev_value)
    num = F.col(value) if ratio else F.col(value) - F.col(prev_out)
    return res.withColumn(out, F.try_divide(num.cast("double"), F.col(prev_out).cast("double")))
