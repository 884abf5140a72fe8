"""Continuous crosswalk ingest: partner lines landing in a folder, loaded per micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from idweave.operators import ingest
from idweave.plans.crosswalk_jobs import DEFAULT_LOAD_TS
from idweave.session import work_path
from idweave.sources import tables
from idweave.streaming.runner import run_until_caught_up, write_epoch

LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


class CrosswalkStream:
    def __init__(self, spark: SparkSession, out: str):
        self.spark, self.out = spark, out
        self.checkpoint = f"{out}/_checkpoint"

    def run(self, source: str, registry: DataFrame, load_ts: int, min_probability: float = 0.75,
            mobile_space: str = "*", max_files_per_trigger: int | None = None) -> None:
        """Load every line file of ``source`` not yet committed; each micro-batch is one load
        stamped ``load_ts``, writing deltas, invalid lines and its outcome report."""
        registry = registry.cache()
        reader = self.spark.readStream.schema(LINE_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        lines = reader.parquet(source)
        rows_path, report_path = f"{self.out}/rows", f"{self.out}/report"

        def handle(batch: DataFrame, epoch: int) -> None:
            load = ingest.crosswalk_to_deltas(batch, registry, load_ts, min_probability, mobile_space)
            write_epoch(ingest.load_rows(load.annotated, ingest.VENDOR_CROSSWALK, load_ts), rows_path, epoch, ("kind",))
            write_epoch(load.report, report_path, epoch)

        try:
            run_until_caught_up(lines, handle, self.checkpoint)
        finally:
            registry.unpersist()

    def deltas(self) -> DataFrame:
        rows = self.spark.read.parquet(f"{self.out}/rows")
        return rows.where(F.col("kind") == "delta").select("line_id", "op", "src", "dst", "p8", "vendor", "ts", "iter")

    def report(self) -> DataFrame:
        per = self.spark.read.parquet(f"{self.out}/report")
        return per.groupBy("outcome").agg(F.sum("lines").cast("bigint").alias("lines"), F.sum("messages").cast("bigint").alias("messages"))


def crosswalk_ingest_stream(spark: SparkSession, root: str, load_ts: int = DEFAULT_LOAD_TS) -> DataFrame:
    """Deltas of the crosswalk lines ingested as a stream until caught up."""
    s = CrosswalkStream(spark, work_path(spark, "crosswalk_stream"))
    s.run(tables.stream_path(root, "crosswalk_lines"), tables.registry(spark, root), load_ts)
    return s.deltas()
