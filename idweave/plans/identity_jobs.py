"""The whole identity graph: both ingests into one delta log, propagation, and the serving table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idweave.operators import ingest, sink
from idweave.operators.sink import EDGE_COLUMNS
from idweave.plans import crosswalk_jobs, state_jobs, sync_jobs
from idweave.plans.propagate import Params
from idweave.session import work_path
from idweave.sources import delta_log, tables

SYNCS, CROSSWALKS = 0, 1


def build_graph(spark: SparkSession, syncs: DataFrame, crosswalks: DataFrame, lists: ingest.Blocklists, registry: DataFrame, out: str,
                load_ts: int = crosswalk_jobs.DEFAULT_LOAD_TS, params: Params = Params()) -> DataFrame:
    """Build the graph of ``syncs`` (a message log) and ``crosswalks`` (partner lines) from nothing.

    The syncs are the first batch of the delta log and the crosswalk links the
    second.  Propagation starts from an empty graph; what it publishes, and
    nothing else, is applied to an empty serving table, which is returned.

    Under ``out`` are left: ``syncs`` and ``crosswalks`` (each with its rejects
    and counts), ``log`` (the delta log), ``graph`` (state, changelog, blocked
    vertices and published deltas) and ``table``.
    """
    log = f"{out}/log"
    ingested = sync_jobs.run_sync_ingest(spark, syncs, lists, registry, f"{out}/syncs", SYNCS).deltas()
    load = ingest.crosswalk_to_deltas(crosswalks, registry, load_ts)
    crosswalk_jobs.run_crosswalk_load(load, f"{out}/crosswalks", CROSSWALKS)
    loaded = crosswalk_jobs.read_deltas(spark, f"{out}/crosswalks").withColumnRenamed("line_id", "seq")
    for batch in (ingested, loaded):
        delta_log.write_batches(batch.select(*delta_log.LOG_COLUMNS), log)

    nothing = spark.createDataFrame([], "src string, dst string, p8 int, vendor int, ts bigint")
    run = state_jobs.run_propagation(spark, nothing, nothing.select(F.col("src").alias("vertex")), delta_log.read_log(spark, log),
                                     f"{out}/graph", params, stats=False, net=True)
    mutations = sink.plan_mutations(sink.compact_deltas(run.deltas()))
    sink.apply_mutations(nothing, mutations).select(*EDGE_COLUMNS).write.parquet(f"{out}/table")
    return spark.read.parquet(f"{out}/table")


def build_identity_graph(spark: SparkSession, root: str, load_ts: int = crosswalk_jobs.DEFAULT_LOAD_TS) -> DataFrame:
    """The serving table after a first run over all syncs and partner crosswalks."""
    return build_graph(spark, tables.read_table(spark, root, "sync_log"), tables.read_table(spark, root, "crosswalk_lines"),
                       tables.blocklists(spark, root), tables.registry(spark, root), work_path(spark, "identity_graph"), load_ts)
