"""Continuous sync ingest over the sync log read as a file stream.

Each micro-batch goes through the same annotated plan as the batch ingest
(:func:`idweave.operators.ingest.annotate_syncs`) and writes its deltas,
rejects and funnel counts under its micro-batch id.  Blocklists and the id
space registry are static lookups, read once per run and cached.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idweave.operators import ingest
from idweave.operators.ingest import FUNNEL_COLUMNS
from idweave.plans.sync_jobs import funnel_observation, ingest_rows
from idweave.session import work_path
from idweave.sources import tables
from idweave.sources.syncs import LOG_SCHEMA
from idweave.streaming.runner import run_until_caught_up, write_epoch


class SyncStream:
    """Folders of one continuous sync ingest: output and checkpoint."""

    def __init__(self, spark: SparkSession, out: str):
        self.spark, self.out = spark, out
        self.checkpoint = f"{out}/_checkpoint"

    def run(self, source: str, lists: ingest.Blocklists, registry: DataFrame, max_files_per_trigger: int | None = None) -> None:
        """Ingest every file of ``source`` not yet committed by this stream's checkpoint."""
        lists = ingest.Blocklists(*[b.cache() for b in lists])
        registry = registry.cache()
        spark = self.spark
        reader = spark.readStream.schema(LOG_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        log = reader.parquet(source)
        rows_path, funnel_path = f"{self.out}/rows", f"{self.out}/funnel"

        def handle(batch: DataFrame, epoch: int) -> None:
            observed, obs = funnel_observation(ingest.annotate_syncs(batch, lists, registry))
            write_epoch(ingest_rows(observed, epoch), rows_path, epoch, ("kind",))
            counts = obs.get
            row = spark.createDataFrame([tuple(int(counts.get(c) or 0) for c in FUNNEL_COLUMNS)], ", ".join(f"{c} bigint" for c in FUNNEL_COLUMNS))
            write_epoch(row, funnel_path, epoch)

        try:
            run_until_caught_up(log, handle, self.checkpoint)
        finally:
            for df in (*lists, registry):
                df.unpersist()

    def deltas(self) -> DataFrame:
        rows = self.spark.read.parquet(f"{self.out}/rows")
        return rows.where(F.col("kind") == "delta").select("seq", "op", "src", "dst", "p8", "vendor", "ts", "iter")

    def rejects(self) -> DataFrame:
        rows = self.spark.read.parquet(f"{self.out}/rows")
        return rows.where(F.col("kind") == "reject").select("seq", "value", "reason")

    def funnel_by_batch(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.out}/funnel")

    def funnel(self) -> DataFrame:
        """Funnel totals over every committed micro-batch."""
        per = self.funnel_by_batch()
        return per.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in FUNNEL_COLUMNS])


def _run(spark: SparkSession, root: str) -> SyncStream:
    s = SyncStream(spark, work_path(spark, "sync_stream"))
    s.run(tables.stream_path(root, "sync_log"), tables.blocklists(spark, root), tables.registry(spark, root))
    return s


def sync_ingest_stream(spark: SparkSession, root: str) -> DataFrame:
    """Deltas of the sync log ingested as a stream until caught up."""
    return _run(spark, root).deltas()


def sync_funnel_stream(spark: SparkSession, root: str) -> DataFrame:
    """Funnel totals of the sync log ingested as a stream, summed over micro-batches."""
    return _run(spark, root).funnel()
