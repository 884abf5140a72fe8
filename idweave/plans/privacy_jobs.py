"""Taking people who opted out of tracking out of the graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idweave.functions import ids
from idweave.operators.ingest import FIRST_PARTY_SPACE
from idweave.plans.graph_jobs import ADJACENCY_TYPE, cluster_labels, edges_table, write_outputs
from idweave.session import cut_lineage
from idweave.sources import tables
from idweave.sources.changelog import FORGOTTEN
from idweave.sources.syncs import syncs_from_log


def opted_out_vertices(syncs: DataFrame) -> DataFrame:
    """``(vertex)`` of every well-formed first-party id that any message marks as opted out."""
    canonical = ids.canonical_id(F.col("user_uid"), F.lit("uuid"))
    marked = syncs.where("opt_out").select(canonical.alias("id")).where("id is not null")
    return marked.select(ids.make_vertex(F.col("id"), F.lit(FIRST_PARTY_SPACE)).alias("vertex")).distinct()


def certainly_same(vertices: DataFrame, labels: DataFrame) -> DataFrame:
    """``vertices`` and all members of the clusters that hold one of them."""
    clusters = labels.join(vertices, "vertex", "left_semi").select("cluster").distinct()
    return vertices.unionByName(labels.join(clusters, "cluster", "left_semi").select("vertex")).distinct()


def forget_opted_out(spark: SparkSession, root: str) -> DataFrame:
    """The edge table without anyone who opted out, or any identifier that is certainly theirs.

    The removed identifiers are written beside the new table, as a list, as
    tombstones for the changelog and as deltas for whoever follows the graph.
    """
    edges = edges_table(spark, root)
    opted_out = cut_lineage(opted_out_vertices(syncs_from_log(tables.read_table(spark, root, "sync_log"))))
    gone = cut_lineage(certainly_same(opted_out, cluster_labels(edges, tables.registry(spark, root))))
    kept = edges
    for end in ("src", "dst"):
        kept = kept.join(gone.withColumnRenamed("vertex", end), end, "left_anti")
    pointing = edges.join(gone.withColumnRenamed("vertex", "dst"), "dst", "left_semi").join(gone.withColumnRenamed("vertex", "src"), "src", "left_anti")
    deltas = gone.select(F.lit("drop_vertex").alias("op"), F.col("vertex").alias("src"), F.lit(None).cast("string").alias("dst"))
    deltas = deltas.unionByName(pointing.select(F.lit("retract").alias("op"), "src", "dst"))
    last_seq = tables.read_table(spark, root, "state_log").agg(F.max("seq")).first()[0] or 0
    tombstones = gone.select(F.lit(last_seq + 1).cast("bigint").alias("seq"), F.col("vertex").alias("src"), F.lit(1).alias("iter"),
                             F.lit(None).cast(ADJACENCY_TYPE).alias("edges"), F.lit(FORGOTTEN).alias("reason"))
    out = write_outputs(spark, "forget_opted_out", table=kept.select(*edges.columns), removed=gone, changelog=tombstones, deltas=deltas)
    return out["table"]
