"""Robots, shared devices and bad data, caught in the live sync stream before they glue people together.

Every micro-batch adds its accepted links to a log that is partitioned by
time.  A link changes the counts of its own source only, and only within one
window after it, so a micro-batch reads the slices of time around its events,
not the whole log.  Messages that arrive late count at their own time and can
still flag messages that came before them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idweave.operators import ingest
from idweave.operators.graph import DAY_MS
from idweave.operators.robots import crowded_links, with_slice
from idweave.plans.sync_jobs import SYNC_INGEST_SQL
from idweave.session import work_path
from idweave.sources import tables
from idweave.sources.syncs import LOG_SCHEMA
from idweave.streaming.runner import run_until_caught_up, write_epoch

DELTA_COLUMNS = ["seq", "op", "src", "dst", "p8", "vendor", "ts", "iter"]
LINKS_SCHEMA = "seq bigint, op string, src string, dst string, p8 int, vendor int, ts bigint, iter int, epoch bigint, slice bigint"
FLAGS_SCHEMA = "seq bigint, src string, dst string, ts bigint, links bigint, epoch bigint"


class RobotWatch:
    """Folders of one watch: the links seen, the rows flagged, and the checkpoint."""

    def __init__(self, spark: SparkSession, out: str, window_ms: int = DAY_MS, max_links: int = 10):
        self.spark, self.window_ms, self.max_links = spark, window_ms, max_links
        self.links_path, self.flags_path, self.checkpoint = f"{out}/links", f"{out}/flags", f"{out}/_checkpoint"

    def run(self, source: str, lists: ingest.Blocklists, registry: DataFrame, max_files_per_trigger: int | None = None) -> None:
        """Watch every file of ``source`` not yet committed by the checkpoint."""
        spark = self.spark
        spark.createDataFrame([], LINKS_SCHEMA).write.mode("append").partitionBy("epoch", "slice").parquet(self.links_path)
        spark.createDataFrame([], FLAGS_SCHEMA).write.mode("append").partitionBy("epoch").parquet(self.flags_path)
        reader = spark.readStream.schema(LOG_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

        def handle(batch: DataFrame, epoch: int) -> None:
            links = ingest.syncs_to_deltas(batch, lists, registry).deltas.select(*DELTA_COLUMNS)
            write_epoch(with_slice(links, self.window_ms), self.links_path, epoch, ("slice",))
            write_epoch(self._flagged_by(epoch), self.flags_path, epoch)

        run_until_caught_up(reader.parquet(source), handle, self.checkpoint)

    def _links(self) -> DataFrame:
        return self.spark.read.schema(LINKS_SCHEMA).parquet(self.links_path)

    def _flagged_by(self, epoch: int) -> DataFrame:
        """Every row with too many links among those that micro-batch ``epoch`` can have changed."""
        known = self._links().where(F.col("epoch") <= epoch)
        sources = known.where(F.col("epoch") == epoch).select("src", "slice").distinct()

        def around(*steps: int) -> DataFrame:
            return sources.select("src", F.explode(F.array(*[F.col("slice") + s for s in steps])).alias("slice")).distinct()

        near = known.join(around(-1, 0, 1), ["src", "slice"], "left_semi")
        flagged = crowded_links(near.select("seq", "src", "dst", "ts", "slice"), self.window_ms, self.max_links)
        # The first of the three slices lacks what came before it, and its counts have not changed.
        return flagged.join(around(0, 1), ["src", "slice"], "left_semi").select("seq", "src", "dst", "ts", "links")

    def flagged(self) -> DataFrame:
        """``seq, src, dst, ts, links`` of every row whose source has too many links within the window.

        Counts only grow as messages arrive, so the greatest one is current.
        """
        flags = self.spark.read.schema(FLAGS_SCHEMA).parquet(self.flags_path)
        return flags.groupBy("seq", "src", "dst", "ts").agg(F.max("links").alias("links"))

    def quarantined(self) -> DataFrame:
        """The deltas, in both directions, of every message with a flagged row."""
        return self._links().select(*DELTA_COLUMNS).join(self.flagged().select("seq"), "seq", "left_semi")

    def deltas(self) -> DataFrame:
        """The edge deltas of all other messages.

        A late message can still flag an earlier one, so what passes is
        decided when the deltas are read.
        """
        return self._links().select(*DELTA_COLUMNS).join(self.flagged().select("seq"), "seq", "left_anti")


def detect_robots_stream(spark: SparkSession, root: str, window_ms: int = DAY_MS, max_links: int = 10) -> DataFrame:
    """Links of the sync stream whose source had over ``max_links`` distinct partners within ``window_ms``."""
    watch = RobotWatch(spark, work_path(spark, "robot_watch"), window_ms, max_links)
    watch.run(tables.stream_path(root, "sync_log"), tables.blocklists(spark, root), tables.registry(spark, root))
    return watch.flagged()


# Links of sources with more than 10 distinct partners within 24 hours.
CROWDED_LINKS_SQL = f"""
WITH d AS ({SYNC_INGEST_SQL}),
n AS (
  SELECT a.src, a.ts, count(DISTINCT b.dst) AS links
  FROM (SELECT DISTINCT src, ts FROM d) a JOIN (SELECT DISTINCT src, dst, ts FROM d) b
    ON b.src = a.src AND b.ts <= a.ts AND b.ts > a.ts - 86400000
  GROUP BY a.src, a.ts
)
SELECT d.seq, d.src, d.dst, d.ts, n.links FROM d JOIN n ON n.src = d.src AND n.ts = d.ts WHERE n.links > 10
"""
