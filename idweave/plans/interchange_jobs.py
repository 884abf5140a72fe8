"""Jobs that pack the graph into binary keyed records, range-shard keys, and decode archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from idweave.operators import interchange
from idweave.plans.graph_jobs import edges_table, write_outputs
from idweave.sources import binary_log, tables


def export_binary_log(spark: SparkSession, root: str) -> DataFrame:
    """One key/value record per source vertex (lower-case hex); vertices that cannot be packed are written aside."""
    exp = interchange.export_binary_log(edges_table(spark, root), tables.registry(spark, root))
    out = write_outputs(spark, "export_binary_log", records=exp.records, rejects=exp.rejects)
    return out["records"]


def assign_key_ranges(spark: SparkSession, root: str, n: int = 32) -> DataFrame:
    """Each source vertex's key, range bucket and position in key order."""
    return interchange.assign_key_ranges(tables.read_table(spark, root, "graph_edges"), tables.registry(spark, root), n)


def key_range_skew(spark: SparkSession, root: str, n: int = 32) -> DataFrame:
    """Per id space: the spread of its keys over ``n`` range buckets."""
    return interchange.key_range_skew(tables.read_table(spark, root, "graph_edges"), tables.registry(spark, root), n)


def import_binary_log(spark: SparkSession, root: str) -> DataFrame:
    """Archived binary records decoded into edge deltas; malformed records are written aside."""
    res = binary_log.import_binary_log(
        tables.read_table(spark, root, "binary_records"), tables.registry(spark, root), tables.vendors(spark, root)
    )
    out = write_outputs(spark, "import_binary_log", deltas=res.deltas, rejects=res.rejects)
    return out["deltas"]
