"""The adjacency changelog: one record per change of a vertex, holding its whole adjacency.

A record is ``(seq, src, iter, edges, reason)``; the record with the highest
``seq`` of a vertex is current.  ``edges = null`` is a tombstone: the vertex
has no edges, and when ``reason = 'hub'`` it is blocked.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EDGE_STRUCT = T.StructType(
    [
        T.StructField("dst", T.StringType()),
        T.StructField("p8", T.IntegerType()),
        T.StructField("vendor", T.IntegerType()),
        T.StructField("ts", T.LongType()),
    ]
)
CHANGELOG_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("src", T.StringType()),
        T.StructField("iter", T.IntegerType()),
        T.StructField("edges", T.ArrayType(EDGE_STRUCT)),
        T.StructField("reason", T.StringType()),
    ]
)
HUB = "hub"
EXPIRED = "expired"
FORGOTTEN = "forgotten"


class RestoredState(NamedTuple):
    edges: DataFrame  # src, dst, p8, vendor, ts
    blocked: DataFrame  # vertex
    rejects: DataFrame  # seq, src, reason
    latest: DataFrame  # the current record of every vertex, with a validity flag


def latest_records(changelog: DataFrame) -> DataFrame:
    """The record with the highest ``seq`` of each vertex.

    The per-vertex maximum is a partial aggregation; the records themselves
    are then found by an equi-join on ``(src, seq)``, so adjacency arrays
    never pass through an aggregation buffer.
    """
    last = changelog.groupBy("src").agg(F.max("seq").alias("seq"))
    return changelog.join(last, ["src", "seq"], "left_semi")


def invalid_record(src="src", edges="edges"):
    """True when any edge has p8 outside 1-255, a null or empty dst, or dst equal to src."""
    return F.coalesce(
        F.exists(
            F.col(edges),
            lambda e: e["p8"].isNull()
            | (e["p8"] < 1)
            | (e["p8"] > 255)
            | e["dst"].isNull()
            | (e["dst"] == "")
            | (e["dst"] == F.col(src)),
        ),
        F.lit(False),
    )


def snapshot(changelog: DataFrame) -> DataFrame:
    """The records that restoring the state still needs, one per vertex.

    Invalid latest records and tombstones that block nothing are left out.
    The state restored from a snapshot and all later records equals the one
    restored from the whole log.
    """
    needed = F.col("edges").isNotNull() | F.coalesce(F.col("reason") == HUB, F.lit(False))
    return latest_records(changelog).where(~invalid_record() & needed).select(*[f.name for f in CHANGELOG_SCHEMA.fields])


def restore_state(changelog: DataFrame) -> RestoredState:
    """Current graph state from the changelog: edges, blocked vertices and invalid records.

    An invalid latest record is dropped whole and reported; older records of
    that vertex are not used.
    """
    latest = latest_records(changelog).withColumn("invalid", invalid_record())
    valid = latest.filter(~F.col("invalid"))
    edges = valid.filter(F.col("edges").isNotNull()).select(
        "src", F.inline("edges")
    )
    blocked = valid.filter(F.col("edges").isNull() & (F.col("reason") == HUB)).select(
        F.col("src").alias("vertex")
    )
    rejects = latest.filter(F.col("invalid")).select(
        "seq", "src", F.lit("invalid_edge").alias("reason")
    )
    return RestoredState(edges, blocked, rejects, latest)
