"""Lookup tables (id space registry, vendor codes, blocklists) joined to big inputs.

Lookups are joined without a broadcast hint.  Spark broadcasts a join side
only when its measured size is under ``spark.sql.autoBroadcastJoinThreshold``:
at planning time from file statistics, and again at run time, when adaptive
execution sees the real size of a materialised shuffle stage.  A lookup that
grows past the threshold keeps a shuffle join, so the size check is Spark's
own and costs no extra job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idweave.functions import ids


def lookup_side(df: DataFrame) -> DataFrame:
    """The lookup side of a join; broadcast by Spark when its measured size allows."""
    return df


def registry_columns(registry: DataFrame) -> DataFrame:
    return registry.select("space", "format", "kind", "code")


def with_space_info(df: DataFrame, vertex_col: str, registry: DataFrame, prefix: str) -> DataFrame:
    """Adds ``<prefix>space``, ``<prefix>format``, ``<prefix>kind`` and ``<prefix>code`` by the vertex's space."""
    reg = lookup_side(
        registry_columns(registry).select(
            F.col("space").alias(f"{prefix}space"),
            F.col("format").alias(f"{prefix}format"),
            F.col("kind").alias(f"{prefix}kind"),
            F.col("code").alias(f"{prefix}code"),
        )
    )
    keyed = df.withColumn(f"{prefix}space_", ids.vertex_space(vertex_col))
    return keyed.join(reg, keyed[f"{prefix}space_"] == reg[f"{prefix}space"], "left").drop(f"{prefix}space_")


def with_key(df: DataFrame, vertex_col: str, registry: DataFrame, out: str = "key_hex") -> DataFrame:
    """Adds the binary key (lower-case hex) of each vertex; null when its space is not
    registered or its id does not fit the space's format."""
    p = f"_{out}_"
    joined = with_space_info(df, vertex_col, registry, p)
    fmt = F.col(f"{p}format")
    # Each part is its own column so that no sub-expression is compiled twice.
    staged = joined.withColumn(
        f"{p}canon", F.when(ids.has_space(vertex_col), ids.canonical_id(ids.vertex_id(vertex_col), fmt))
    ).withColumn(f"{p}body", ids.key_body_hex(F.col(f"{p}canon"), fmt))
    staged = staged.withColumn(f"{p}prefix", ids.key_prefix_hex(F.col(f"{p}canon"), fmt, F.col(f"{p}body")))
    code = F.lpad(F.lower(F.hex(F.col(f"{p}code").bitwiseAND(0xFFFF))), 4, "0")
    key = F.when(F.col(f"{p}canon").isNotNull(), F.concat(F.col(f"{p}prefix"), code, F.col(f"{p}body")))
    return staged.withColumn(out, key).drop(
        f"{p}space", f"{p}format", f"{p}kind", f"{p}code", f"{p}canon", f"{p}body", f"{p}prefix"
    )
