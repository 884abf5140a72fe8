"""The published changes and the compacted changelog lead to the same graph as their sources."""

import pytest
from pyspark.sql import functions as F

from helpers import assert_same, root_of, spark_rows
from idweave.sources import changelog, tables


def test_a_snapshot_restores_what_the_whole_log_restores(spark):
    log = tables.read_table(spark, root_of("sf0.001"), "state_log")
    middle = log.agg(F.expr("percentile_approx(seq, 0.5)")).first()[0]
    early = changelog.snapshot(log.where(F.col("seq") <= middle))
    want = changelog.restore_state(log)
    for records in (changelog.snapshot(log), early.unionByName(log.where(F.col("seq") > middle).select(*early.columns))):
        got = changelog.restore_state(records)
        assert_same(spark_rows(got.edges), spark_rows(want.edges))
        assert_same(spark_rows(got.blocked), spark_rows(want.blocked))
    assert_same(spark_rows(changelog.snapshot(early)), spark_rows(early))
