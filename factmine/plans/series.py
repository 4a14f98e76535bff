"""Per-user value series from the events table: segment vectors, motifs, shapelets, kernels.

A user's series is its events' values ordered by time, then event id. Events without
a user, a time or a value have no place in a series and are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factmine.operators.series import (kernel_features, motifs_discords, positions, random_kernels,
                                       segment_means, shapelet_distances)
from factmine.sources.tables import load_table

SEGMENTS = 8
MOTIF_WINDOW = 16
# The shapelets the series are compared with.
SHAPELETS = {
    "s1": [0, 1, 2, 3, 2, 1, 0, 1],
    "s2": [5, 5, 0, 0, 5, 5, 0, 0],
    "s3": [1, 1, 1, 1, 9, 1, 1, 1],
}
KERNELS = 20
KERNEL_SEED = 42


def user_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """(user_id, event_id, value, pos, n): each user's values numbered in time order."""
    ev = load_table(spark, sf_dir, "events").where(
        F.col("user_id").isNotNull() & F.col("ts").isNotNull() & F.col("value").isNotNull())
    return positions(ev.select("user_id", "event_id", "ts", "value"), "user_id", ["ts", "event_id", "value"], "ts")


def events_series_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Eight segment means per user series, for clustering and nearest-neighbour search."""
    return segment_means(user_series(spark, sf_dir), "user_id", "pos", "value", "n", SEGMENTS)


def events_series_motifs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Closest pair (motif) and most isolated subsequence (discord) of length 16 per user series."""
    return motifs_discords(user_series(spark, sf_dir), "user_id", "pos", "value", "n", MOTIF_WINDOW)


def events_shapelet_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Least length-normalised Euclidean distance from each user series to each shapelet."""
    return shapelet_distances(user_series(spark, sf_dir), "user_id", "pos", "value", "n", SHAPELETS)


def events_kernel_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maximum and share of positive outputs of 20 seeded random dilated kernels per user series."""
    kernels = random_kernels(KERNELS, KERNEL_SEED)
    return kernel_features(user_series(spark, sf_dir), "user_id", "pos", "value", "n", kernels)
