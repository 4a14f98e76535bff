"""Star-schema construction: versions, dimensions with dense keys, fact keys, key checks."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factmine.operators.joins import attach_key, checked_broadcast
from factmine.operators.ordering import dense_index
from factmine.session import ensure_checkpoint_dir


def latest_version(df: DataFrame, key: str, version: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    Identical resent copies collapse into one. ``max_by`` aggregates partially on each
    map task before the shuffle on the key.
    """
    cols = [c for c in df.columns]
    return df.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(version)).alias("_v")).select("_v.*")


# A large dimension is numbered in parts of about so many members, which later steps take as they are.
PART_MEMBERS = 250_000


def build_dimension(df: DataFrame, cols: list[str], key: str, order: str) -> DataFrame:
    """Distinct combinations of ``cols`` with dense 0-based keys in order of first appearance.

    First appearance is the smallest ``order`` value of the combination (``order`` must be
    unique per row). Null is an ordinary member, equal to null.
    """
    ensure_checkpoint_dir(df.sparkSession)
    firsts = df.groupBy(*cols).agg(F.min(order).alias("_first")).checkpoint()  # numbering reads it several times
    return dense_index(firsts, ["_first"], key, rows_per_bucket=PART_MEMBERS).select(key, *cols)


def encode_labels(df: DataFrame, col: str, out: str) -> DataFrame:
    """0-based code of ``col`` among its distinct non-null values in sorted order.

    The code table has one row per category of a categorical column, so it is numbered
    in one window and broadcast back after a size check.
    """
    values = df.select(col).where(F.col(col).isNotNull()).distinct()
    codes = values.withColumn(out, (F.row_number().over(Window.orderBy(col)) - 1).cast("int"))
    return df.join(checked_broadcast(codes), col, "left")


@dataclass
class Star:
    """A fact table and its dimensions, with the fact's foreign keys."""

    fact: DataFrame
    fact_key: str
    dims: dict[str, tuple[DataFrame, str]] = field(default_factory=dict)
    foreign_keys: dict[str, str] = field(default_factory=dict)
    held: list[DataFrame] = field(default_factory=list)  # persisted tables behind them


def check_star_keys(star: Star, fact_name: str) -> DataFrame:
    """Duplicate primary keys per table and orphan foreign keys of the fact.

    Rows (table_name, check, n); 'duplicate_key' counts rows beyond the first per key and
    'orphan_<dim>' counts fact rows whose key has no dimension row.
    """
    parts = []

    def dup(df: DataFrame, key: str, name: str) -> DataFrame:
        return (df.groupBy(key).agg(F.count(F.lit(1)).alias("_c"))
                .agg(F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).cast("long").alias("n"))
                .select(F.lit(name).alias("table_name"), F.lit("duplicate_key").alias("check"), "n"))

    parts.append(dup(star.fact, star.fact_key, fact_name))
    for name, (dim, key) in star.dims.items():
        parts.append(dup(dim, key, name))
    for name, fk in star.foreign_keys.items():
        dim, key = star.dims[name]
        orphans = star.fact.join(dim.select(F.col(key).alias(fk)), fk, "left_anti")
        parts.append(orphans.agg(F.count(F.lit(1)).cast("long").alias("n")).select(
            F.lit(fact_name).alias("table_name"), F.lit(f"orphan_{name}").alias("check"), "n"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fact_with_keys(fact: DataFrame, dims: list[tuple[DataFrame, list[str], str]]) -> DataFrame:
    """Swap each group of attribute columns for its dimension key (null-safe equality)."""
    for dim, cols, key in dims:
        fact = attach_key(fact, dim, cols, key)
    return fact
