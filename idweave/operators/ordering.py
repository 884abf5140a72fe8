"""Global positions without a single-partition window.

``global_position`` numbers rows 1, 2, ... in a total order.  It range-
partitions by the order (Spark samples the boundaries, so a hot key range is
split across tasks), numbers rows inside each sorted partition, and adds the
row counts of the partitions before it.  Only one row per partition reaches
the offsets step.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idweave.session import cut_lineage

_LOW_BITS = (1 << 33) - 1


def global_position(df: DataFrame, order: Sequence[Column], out: str = "pos", partitions: int | None = None) -> DataFrame:
    """``df`` with ``out``: the 1-based position of each row in ``order``.

    The order must be total (break ties in ``order`` itself) for positions to
    be reproducible.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    numbered = ranged.withColumn("_mid", F.monotonically_increasing_id())
    # Numbers depend on physical order, so pin them before they are reused.
    numbered = cut_lineage(
        numbered.withColumn("_part", F.shiftright("_mid", 33)).withColumn("_idx", F.col("_mid").bitwiseAND(_LOW_BITS))
    )
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn(out, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_idx") + 1).cast("bigint"))
        .drop("_mid", "_part", "_idx", "_off")
    )
