"""Connected components of a table of links, for graphs of any shape and size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factmine.session import ensure_checkpoint_dir


def _stars(links: DataFrame, large: bool) -> DataFrame:
    """Link each node's larger (or else its smaller) neighbours to its smallest neighbour or itself."""
    if large:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.min("a")).alias("least"))
    near = both.join(least, "a")
    moved = near.where(F.col("b") > F.col("a")) if large else near
    out = moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not large:
        out = out.union(least.select("a", F.col("least").alias("b")))
    return out.where(F.col("a") != F.col("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of the links (a, b); a component is its smallest node.

    Alternates large and small stars until nothing moves: the number of rounds grows with the logarithm of
    the longest path, and no step sends more rows than there are links. Each round is checkpointed.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, state = links.distinct().checkpoint(), None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        links, state = _stars(_stars(links, True), False).checkpoint(), now
    roots = links.select(F.col("b").alias("a"), "b").distinct()
    return links.union(roots).select(F.col("a").alias("node"), F.col("b").alias("component"))
