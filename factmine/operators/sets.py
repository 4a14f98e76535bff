"""Set and multiset operations and key checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def multiset_intersection(df: DataFrame, key: str, in_a: Column, in_b: Column, out: str = "common") -> DataFrame:
    """Keys present in both multisets A and B with min(count in A, count in B).

    A and B are rows of ``df`` flagged by ``in_a`` / ``in_b``; one grouped aggregate
    replaces the two-sided intersect. Null keys are ignored.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count_if(in_a).alias("_a"), F.count_if(in_b).alias("_b"))
    return counts.where((F.col("_a") > 0) & (F.col("_b") > 0)).select(
        key, F.least("_a", "_b").cast("long").alias(out))


def missing_keys(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Rows of ``child`` whose ``fk`` matches no ``pk`` of ``parent`` (null counts as missing)."""
    return child.join(parent.select(F.col(pk).alias(fk)), fk, "left_anti")


def intersect_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.intersect(b)


def intersect_all(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.intersectAll(b)
