"""Identifiers with too many links in a short time: against plain counts, SQL, and other orders of arrival."""

import random

import pytest

from helpers import assert_same, duck_rows, root_of, spark_rows
from idweave.operators.robots import links_within
from idweave.sources import tables
from idweave.streaming.robot_stream import CROWDED_LINKS_SQL, detect_robots_stream


def test_links_within_equals_plain_counts(spark):
    rng = random.Random(7)
    rows = [(rng.choice("ab"), f"d{rng.randrange(12)}", rng.randrange(-60, 60)) for _ in range(400)]
    rows += [("edge", "x", 0), ("edge", "y", 10), ("edge", "z", 9), ("edge", "x", 0), ("far", "x", -(1 << 63)), ("far", "y", (1 << 63) - 1)]
    got = {(r.src, r.ts): r.links for r in links_within(spark.createDataFrame(rows, "src string, dst string, ts bigint"), 10).collect()}
    want = {(s, t): len({d for s2, d, t2 in rows if s2 == s and t - 10 < t2 <= t}) for s, _, t in rows}
    assert got == want


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_flagged_links_match_sql(spark, duck_for, data):
    assert_same(spark_rows(detect_robots_stream(spark, root_of(data))), duck_rows(duck_for(data), CROWDED_LINKS_SQL))
