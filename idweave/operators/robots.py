"""Identifiers linked to too many others within a short time: robots, shared devices and bad data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_slice(rows: DataFrame, window_ms: int) -> DataFrame:
    """``rows`` with ``slice``, the number of whole windows from the epoch to ``ts`` (rounded down)."""
    return rows.withColumn("slice", F.expr(f"ts div {window_ms} - cast(ts % {window_ms} < 0 as int)"))


def links_within(rows: DataFrame, window_ms: int) -> DataFrame:
    """``(src, ts, links)`` for every source and time of ``rows(src, dst, ts)``: the distinct
    ``dst`` it was linked to at that time or less than ``window_ms`` before.

    Time is cut into slices as long as the window.  Seen from some offset into
    a slice, the window holds a link that came up earlier in this slice, or at
    a greater offset in the slice before.  So the first and last offset of each
    link in a slice say all, and they are a partial aggregation: a pair that
    repeats without end costs nothing.  The counts are a running sum over the
    offsets of one source and slice, never more than ``window_ms`` rows.
    """
    placed = with_slice(rows, window_ms).withColumn("offset", F.expr(f"pmod(ts, {window_ms})"))
    seen = placed.groupBy("src", "dst", "slice").agg(F.min("offset").alias("first"), F.max("offset").alias("last"))
    none = F.lit(None).cast("bigint")
    remembered = seen.select("src", "dst", F.inline(F.array(
        F.struct("slice", "first", none.alias("until")),
        F.struct((F.col("slice") + 1).alias("slice"), none.alias("first"), F.col("last").alias("until")),
    ))).groupBy("src", "dst", "slice").agg(F.min("first").alias("first"), F.max("until").alias("until"))

    # A link counts below the offset ``until`` and from ``first`` on; where these meet, it never stops counting.
    start, old, new = F.lit(0).cast("bigint"), F.col("until").isNotNull(), F.col("first").isNotNull()
    gap = F.coalesce(F.col("until") < F.col("first"), F.lit(True))
    steps = remembered.select("src", "slice", F.inline(F.array(
        F.struct(start.alias("offset"), old.cast("int").alias("step")),
        F.struct(F.coalesce("until", start).alias("offset"), (-(old & gap).cast("int")).alias("step")),
        F.struct(F.coalesce("first", start).alias("offset"), (new & gap).cast("int").alias("step")),
    )))
    moments = steps.where("step != 0").unionByName(placed.select("src", "slice", "offset", "ts"), allowMissingColumns=True)
    moments = moments.groupBy("src", "slice", "offset").agg(F.coalesce(F.sum("step"), F.lit(0)).alias("step"), F.max("ts").alias("ts"))
    so_far = Window.partitionBy("src", "slice").orderBy("offset").rowsBetween(Window.unboundedPreceding, 0)
    return moments.withColumn("links", F.sum("step").over(so_far)).where(F.col("ts").isNotNull()).select("src", "ts", "links")


def crowded_links(rows: DataFrame, window_ms: int, max_links: int) -> DataFrame:
    """The rows whose source has more than ``max_links`` links within the window, with ``links``."""
    crowded = links_within(rows.select("src", "dst", "ts"), window_ms).where(F.col("links") > max_links)
    return rows.join(crowded, ["src", "ts"])
