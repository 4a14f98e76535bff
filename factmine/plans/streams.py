"""Streaming jobs on the custody feed: arrival lateness, running gravity, and feed ingestion.

Each job reads the feed as a file stream with a checkpoint, so a stopped run resumes
where it left off, and writes one overwritable part per micro-batch (see
``factmine.streaming.custody``). The functions run the stream until the feed is drained
and return the final table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from factmine.operators.joins import checked_broadcast, nearest_join
from factmine.plans.warehouse import checked_custody, current_custody, date_dimension, parse_places, parse_weights
from factmine.session import scratch_path
from factmine.sources.files import path_exists
from factmine.sources.tables import load_table, table_path
from factmine.streaming.custody import (RAW_SCHEMA, arrivals_by_day, feed_stream, run_stream, total_parts,
                                        version_deltas, version_sets, write_part)

GRAVITY_SCHEMA = "state_name string, year int, month int, gravity bigint, custody_count bigint"


def custody_arrivals_stream(spark: SparkSession, sf_dir: str, work_dir: str | None = None,
                            files_per_batch: int | None = None, max_batches: int | None = None) -> DataFrame:
    """Rows per arrival day, with those arriving over 30 days after the incident and those of unknown delay."""
    work = work_dir or scratch_path(spark, "custody_arrivals_stream")
    return arrivals_by_day(spark, table_path(sf_dir, "custody_raw"), load_table(spark, sf_dir, "date_rows"), work,
                           files_per_batch, max_batches)


def gravity_deltas(deltas: DataFrame, weights: DataFrame, date_rows: DataFrame, dates: DataFrame,
                   places: DataFrame) -> DataFrame:
    """Signed gravity and row count per (state, incident year, month) for one batch of version changes.

    A retracted version subtracts exactly what it once added, so summing the parts of all
    batches leaves the totals over the current valid versions.
    """
    checked = checked_custody(deltas, weights, date_rows).where(F.col("reason").isNull())
    checked = checked.join(F.broadcast(dates), checked["date_fk"] == dates["date_id"])
    coords = checked.select("latitude", "longitude").distinct()
    near = nearest_join(coords, places, ("latitude", "longitude"), ("lat", "lng"), "place_id", ["state_name"])
    near = near.select(F.col("latitude").alias("_la"), F.col("longitude").alias("_lo"), "state_name")
    wide = checked.join(near, (checked["latitude"] == F.col("_la")) & (checked["longitude"] == F.col("_lo")), "left")
    return wide.groupBy("state_name", "year", "month").agg(
        F.sum(F.col("sign") * F.col("crime_gravity")).alias("gravity"), F.sum("sign").alias("custody_count"))


def custody_stream_state_gravity(spark: SparkSession, sf_dir: str, work_dir: str | None = None,
                                 files_per_batch: int | None = None, max_batches: int | None = None,
                                 feed: str | None = None) -> DataFrame:
    """Running crime gravity per state and incident month over the current valid custody versions."""
    work = work_dir or scratch_path(spark, "custody_stream_state_gravity")
    weights = parse_weights(load_table(spark, sf_dir, "gravity_weights")).cache()
    date_rows = load_table(spark, sf_dir, "date_rows")
    dates = date_dimension(date_rows)[0].select("date_id", "year", "month").cache()
    places = checked_broadcast(parse_places(load_table(spark, sf_dir, "city_places"))[0]).cache()
    parts = os.path.join(work, "parts")

    def handle(batch: DataFrame, batch_id: int) -> None:
        deltas = version_deltas(batch).persist()
        write_part(gravity_deltas(deltas, weights, date_rows, dates, places), batch_id, parts)
        deltas.unpersist()

    stream = version_sets(feed_stream(spark, feed or table_path(sf_dir, "custody_raw"), files_per_batch))
    run_stream(stream, handle, os.path.join(work, "checkpoint"), max_batches=max_batches, output_mode="update")
    out = total_parts(spark, parts, ["state_name", "year", "month"], ["gravity", "custody_count"], GRAVITY_SCHEMA)
    return out.where(F.col("custody_count") != 0).select(
        "state_name", F.col("year").cast("int"), F.col("month").cast("int"), "gravity", "custody_count")


def ingest_feed(spark: SparkSession, feed: str, weights_raw: DataFrame, date_rows: DataFrame, work_dir: str,
                files_per_batch: int | None = None, max_batches: int | None = None) -> DataFrame:
    """Stream the feed files into a raw landing table, then write the clean and quarantined tables.

    Landing is exactly-once per micro-batch; the clean table holds each custody's
    current version when it passes validation, the quarantine the others with the
    first failed check. Both are rewritten from the landing table, so any file order
    or any number of stops gives the same rows.
    """
    landing = os.path.join(work_dir, "landing")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_part(batch, batch_id, landing)

    run_stream(feed_stream(spark, feed, files_per_batch), handle, os.path.join(work_dir, "checkpoint"),
               max_batches=max_batches)
    if not path_exists(spark, landing):
        return spark.createDataFrame([], StructType([f for f in RAW_SCHEMA.fields if f.name != "source_file"]))
    raw = spark.read.parquet(landing).select(*RAW_SCHEMA.fieldNames())
    checked = checked_custody(current_custody(raw), parse_weights(weights_raw), date_rows)
    checked.persist()
    checked.where(F.col("reason").isNotNull()).select("custody_id", "loaded_at", "reason").write.mode(
        "overwrite").parquet(os.path.join(work_dir, "quarantine"))
    clean = os.path.join(work_dir, "clean")
    checked.where(F.col("reason").isNull()).drop("reason", "crime_gravity", "source_file").write.mode(
        "overwrite").parquet(clean)
    checked.unpersist()
    return spark.read.parquet(clean)


def ingest_custody_feed(spark: SparkSession, sf_dir: str, work_dir: str | None = None,
                        files_per_batch: int | None = None, max_batches: int | None = None) -> DataFrame:
    """The clean custody table: current, validated version of every custody id in the feed."""
    work = work_dir or scratch_path(spark, "ingest_custody_feed")
    return ingest_feed(spark, table_path(sf_dir, "custody_raw"), load_table(spark, sf_dir, "gravity_weights"),
                       load_table(spark, sf_dir, "date_rows"), work, files_per_batch, max_batches)
