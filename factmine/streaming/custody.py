"""Structured Streaming over the custody feed.

The feed is a folder of Parquet files read with a declared schema. Every query keeps
its progress in a checkpoint folder and writes through ``foreachBatch`` into one
sub-folder per micro-batch id, overwriting it: a batch that is replayed after a crash
has the same id and the same input, so it replaces its own earlier output and the
result stays exactly-once. The final answer is the sum of the per-batch parts.

Corrections (the same custody id loaded again later) are handled by a streaming
aggregation keyed by custody id that keeps the id's versions in the state store; each
batch turns the changed ids into a retraction of the old current version and an
insertion of the new one. Resent identical rows and older corrections emit nothing.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType

from factmine.sources.files import path_exists

RAW_SCHEMA = StructType([
    StructField("custody_id", LongType()),
    StructField("participant_age_group", StringType()),
    StructField("participant_gender", StringType()),
    StructField("participant_status", StringType()),
    StructField("participant_type", StringType()),
    StructField("latitude", DoubleType()),
    StructField("longitude", DoubleType()),
    StructField("gun_stolen", StringType()),
    StructField("gun_type", StringType()),
    StructField("incident_id", LongType()),
    StructField("date_fk", LongType()),
    StructField("loaded_at", TimestampNTZType()),
    StructField("source_file", StringType()),
    StructField("narrative", StringType()),
])

# Columns a version carries through the retraction operator.
VERSION_COLS = ["custody_id", "participant_age_group", "participant_status", "participant_type", "latitude",
                "longitude", "date_fk", "loaded_at"]
LATE_DAYS = 30


def feed_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The custody feed under ``path`` as a stream with the declared raw schema.

    ``path`` is a folder of feed files, or one file, which is streamed from its folder
    with a file-name filter.
    """
    reader = spark.readStream.schema(RAW_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    local = path.removeprefix("file:")
    if os.path.isfile(local):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def write_part(df: DataFrame, batch_id: int, parts_dir: str) -> None:
    """Idempotent write of one micro-batch's output: a replay overwrites the same folder."""
    df.write.mode("overwrite").parquet(os.path.join(parts_dir, f"batch_id={batch_id}"))


def run_stream(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
               available_now: bool = True, max_batches: int | None = None, output_mode: str = "append") -> None:
    """Run ``handle`` on every micro-batch until the feed is drained (or ``max_batches`` ran).

    Stopping early and calling again with the same checkpoint resumes where it stopped.
    """
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    if max_batches is None:
        query = writer.trigger(availableNow=available_now).start()
        query.awaitTermination()
        return
    query = writer.trigger(processingTime="0 seconds").start()
    try:
        while True:
            progress = query.recentProgress
            done = [p for p in progress if p.get("numInputRows", 0) > 0]
            if len(done) >= max_batches or query.exception() is not None:
                break
            query.awaitTermination(0.2)
    finally:
        query.stop()


# ---------------------------------------------------------------- arrivals

def incident_dates(dates_raw: DataFrame) -> DataFrame:
    """(date_pk, incident_date) from the dates file's 'YYYY-MM-DD HH:MM:SS' text."""
    return dates_raw.select("date_pk", F.try_to_date(F.split("date_text", " ")[0], "yyyy-MM-dd").alias("incident_date"))


def arrival_counts(batch: DataFrame, dates: DataFrame) -> DataFrame:
    """Per arrival day: rows, rows arriving more than 30 days after the incident, rows of unknown delay."""
    rows = batch.select(F.to_date("loaded_at").alias("arrival_day"), "date_fk")
    joined = rows.join(dates, rows["date_fk"] == dates["date_pk"], "left")
    delay = F.datediff("arrival_day", "incident_date")
    return joined.groupBy("arrival_day").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(delay > LATE_DAYS).alias("late_rows"),
        F.count_if(F.col("incident_date").isNull()).alias("unknown_rows"))


def arrivals_by_day(spark: SparkSession, feed: str, dates_raw: DataFrame, work_dir: str,
                    files_per_batch: int | None = None, max_batches: int | None = None) -> DataFrame:
    """Streamed arrival counts; the final table sums the per-batch parts."""
    dates = F.broadcast(incident_dates(dates_raw).cache())
    parts = os.path.join(work_dir, "parts")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_part(arrival_counts(batch, dates), batch_id, parts)

    run_stream(feed_stream(spark, feed, files_per_batch), handle, os.path.join(work_dir, "checkpoint"),
               max_batches=max_batches)
    return total_parts(spark, parts, ["arrival_day"], ["rows", "late_rows", "unknown_rows"],
                       "arrival_day date, rows bigint, late_rows bigint, unknown_rows bigint")


def total_parts(spark: SparkSession, parts: str, keys: list[str], values: list[str], schema: str) -> DataFrame:
    """Sum the per-batch parts by ``keys``; an empty result when no batch has run."""
    if not path_exists(spark, parts):
        return spark.createDataFrame([], schema)
    df = spark.read.parquet(parts)
    return df.groupBy(*keys).agg(*[F.sum(v).cast("long").alias(v) for v in values])


# ---------------------------------------------------------------- current versions with retraction

def version_sets(stream: DataFrame) -> DataFrame:
    """Streaming state per custody id: the set of its versions, each tagged with its micro-batch time.

    ``current_timestamp()`` is fixed per micro-batch and replayed from the offset log, so a
    replayed batch tags its rows the same way. The aggregation runs in update mode: each
    batch emits the version sets of the custody ids it touched.
    """
    tagged = stream.select(*VERSION_COLS).withColumn("_arrival", F.current_timestamp())
    fields = ["loaded_at", "_arrival"] + [c for c in VERSION_COLS if c not in ("custody_id", "loaded_at")]
    return tagged.groupBy("custody_id").agg(F.collect_set(F.struct(*fields)).alias("_versions"))


def version_deltas(changed: DataFrame) -> DataFrame:
    """(sign, version) rows for one batch of changed version sets.

    A custody id's current version is its latest load; the one it had before this batch
    is the latest among versions that arrived earlier. When the current version moved,
    the earlier one is retracted (−1) and the new one added (+1); resent copies and
    older corrections change nothing.
    """
    v = F.col("_versions")
    last = F.array_max(F.transform(v, lambda x: x["_arrival"]))
    now = F.array_max(v)
    before = F.array_max(F.filter(v, lambda x: x["_arrival"] < last))
    moved = before.isNull() | (now["loaded_at"] > before["loaded_at"])
    out = F.when(before.isNull(), F.array(F.struct(F.lit(1).alias("sign"), now.alias("version")))).when(
        moved, F.array(F.struct(F.lit(-1).alias("sign"), before.alias("version")),
                       F.struct(F.lit(1).alias("sign"), now.alias("version"))))
    rows = changed.select("custody_id", F.explode(out).alias("_d"))
    return rows.select("_d.sign", "custody_id", *[F.col(f"_d.version.{c}").alias(c)
                                                  for c in VERSION_COLS if c != "custody_id"])
