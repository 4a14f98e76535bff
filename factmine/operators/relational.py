"""Row routing and joins that keep the semantics of a hand-drawn dataflow.

A dataflow's conditional split sends each row to the first branch whose condition
holds; its merge join matches NULL keys with each other. Both are plain DataFrame
expressions here, so Catalyst still pushes filters and prunes columns through them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project(df: DataFrame, keep: list[str] | None = None, contains: list[str] | None = None,
            drop: list[str] | None = None, rename: dict[str, str] | None = None) -> DataFrame:
    """Columns named in ``keep`` or containing one of the ``contains`` texts, minus ``drop``, renamed."""
    cols = [c for c in df.columns if (keep and c in keep) or (contains and any(t in c for t in contains))] \
        if (keep or contains) else list(df.columns)
    cols = [c for c in cols if c not in set(drop or [])]
    return df.select(*cols).withColumnsRenamed(rename or {})


def branch_column(cases: list[tuple[str, Column]], default: str) -> Column:
    """The name of the first case whose condition holds (a null condition does not hold)."""
    expr = None
    for name, cond in cases:
        expr = F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) if expr is None else \
            expr.when(F.coalesce(cond, F.lit(False)), F.lit(name))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def conditional_split(df: DataFrame, cases: list[tuple[str, Column]], default: str = "default",
                      persist: bool = True) -> dict[str, DataFrame]:
    """One DataFrame per branch; each row goes to the first matching case, else to ``default``.

    The routed input is persisted once when several branches will be consumed, so the
    source is scanned once rather than once per output.
    """
    routed = df.withColumn("_branch", branch_column(cases, default))
    if persist:
        routed = routed.persist()
    names = [n for n, _ in cases] + [default]
    return {n: routed.where(F.col("_branch") == n).drop("_branch") for n in names}


def merge_join(left: DataFrame, right: DataFrame, on: list[str], how: str = "full") -> DataFrame:
    """Equi-join on ``on`` where NULL keys match each other; one copy of each key column.

    ``how`` is 'inner', 'left' or 'full'. Catalyst plans a sort-merge or hash join; the
    inputs need not be sorted.
    """
    r = right.select(*[F.col(c).alias(f"_mj_{c}") for c in on], *[c for c in right.columns if c not in on])
    cond = [left[c].eqNullSafe(F.col(f"_mj_{c}")) for c in on]
    joined = left.join(r, cond, how)
    keys = [F.coalesce(left[c], F.col(f"_mj_{c}")).alias(c) if how == "full" else left[c] for c in on]
    rest = [c for c in left.columns if c not in on] + [c for c in right.columns if c not in on]
    return joined.select(*keys, *rest)
