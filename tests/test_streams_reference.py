"""Streaming custody jobs: final tables against reference SQL, and resuming after a stop."""

import os
import tempfile

import pytest

from factmine.plans import streams as s
from factmine.plans import streams_sql as q
from factmine.streaming.custody import arrivals_by_day
from tests.compare import assert_same

CASES = [
    ("custody_arrivals_stream", s.custody_arrivals_stream, q.CUSTODY_ARRIVALS_STREAM),
    ("custody_stream_state_gravity", s.custody_stream_state_gravity, q.CUSTODY_STREAM_STATE_GRAVITY),
    ("ingest_custody_feed", s.ingest_custody_feed, q.INGEST_CUSTODY_FEED),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, sf, name, job, sql):
    assert_same(job(spark, sf), sql, sf)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_on_odd_rows(spark, odd, name, job, sql):
    assert_same(job(spark, odd), sql, odd)


@pytest.fixture(scope="module")
def feed_dir(spark, sf):
    """The custody feed cut into several files, in a folder of this test's own."""
    path = os.path.join(tempfile.mkdtemp(prefix="feed-"), "custody_raw")
    spark.read.parquet(os.path.join(sf, "custody_raw.parquet")).repartition(5).write.parquet(path)
    return path


def test_arrivals_resume_after_stop(spark, sf, feed_dir):
    work = tempfile.mkdtemp(prefix="arrivals-")
    dates = spark.read.parquet(os.path.join(sf, "date_rows.parquet"))
    first = arrivals_by_day(spark, feed_dir, dates, work, files_per_batch=1, max_batches=2)
    assert first.count() > 0
    final = arrivals_by_day(spark, feed_dir, dates, work, files_per_batch=1)
    assert_same(final, q.CUSTODY_ARRIVALS_STREAM, sf)


def test_gravity_resume_after_stop_retracts_corrections(spark, sf, feed_dir):
    work = tempfile.mkdtemp(prefix="gravity-")
    s.custody_stream_state_gravity(spark, sf, work, files_per_batch=1, max_batches=2, feed=feed_dir)
    final = s.custody_stream_state_gravity(spark, sf, work, files_per_batch=1, feed=feed_dir)
    assert_same(final, q.CUSTODY_STREAM_STATE_GRAVITY, sf)


def test_ingest_resume_after_stop(spark, sf, feed_dir):
    from factmine.plans.streams import ingest_feed
    work = tempfile.mkdtemp(prefix="ingest-")
    weights = spark.read.parquet(os.path.join(sf, "gravity_weights.parquet"))
    dates = spark.read.parquet(os.path.join(sf, "date_rows.parquet"))
    ingest_feed(spark, feed_dir, weights, dates, work, files_per_batch=2, max_batches=1)
    final = ingest_feed(spark, feed_dir, weights, dates, work, files_per_batch=2)
    assert_same(final, q.INGEST_CUSTODY_FEED, sf)
    assert final.select("custody_id").distinct().count() == final.count()
