"""Streams: results equal the batch jobs, and survive restarts and replays."""

import uuid

from pyspark.sql import functions as F

from helpers import assert_same, root_of, spark_rows
from idweave.plans import sync_jobs
from idweave.session import work_path
from idweave.sources import tables
from idweave.streaming.sync_stream import SyncStream


def _landing(spark, name):
    return work_path(spark, f"landing-{name}-{uuid.uuid4().hex[:6]}")


def test_sync_stream_restarts_and_equals_batch(spark):
    root = root_of("sf0.001")
    log = tables.read_table(spark, root, "sync_log")
    landing = _landing(spark, "sync")
    lists, reg = tables.blocklists(spark, root), tables.registry(spark, root)
    stream = SyncStream(spark, work_path(spark, "sync-stream-test"))
    # First run sees half the log; the second run, after more files land, the rest.
    log.where(F.col("seq") % 2 == 0).write.mode("append").parquet(landing)
    stream.run(landing, lists, reg)
    log.where(F.col("seq") % 2 == 1).write.mode("append").parquet(landing)
    stream.run(landing, lists, reg)
    stream.run(landing, lists, reg)  # nothing new: no change
    batch = sync_jobs.run_sync_ingest(spark, log, lists, reg, work_path(spark, "sync-batch-test"))
    assert_same(spark_rows(stream.deltas()), spark_rows(batch.deltas().drop("batch_id")))
    assert_same(spark_rows(stream.funnel()), spark_rows(sync_jobs.sync_funnel(spark, root)))


def test_crosswalk_stream_restarts_and_equals_batch(spark):
    from idweave.plans.crosswalk_jobs import DEFAULT_LOAD_TS, crosswalk_load
    from idweave.streaming.crosswalk_stream import CrosswalkStream

    root = root_of("sf0.001")
    lines = tables.read_table(spark, root, "crosswalk_lines")
    landing = _landing(spark, "crosswalk")
    reg = tables.registry(spark, root)
    stream = CrosswalkStream(spark, work_path(spark, "crosswalk-stream-test"))
    lines.where(F.col("line_id") % 2 == 0).write.mode("append").parquet(landing)
    stream.run(landing, reg, DEFAULT_LOAD_TS)
    lines.where(F.col("line_id") % 2 == 1).write.mode("append").parquet(landing)
    stream.run(landing, reg, DEFAULT_LOAD_TS)
    assert_same(spark_rows(stream.deltas()), spark_rows(crosswalk_load(spark, root)))
    report = {r.outcome: (r.lines, r.messages) for r in stream.report().collect()}
    assert sum(n for n, _ in report.values()) == lines.count()
