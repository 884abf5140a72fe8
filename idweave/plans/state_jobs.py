"""Jobs over the adjacency changelog (``state_log``): restore, audit, propagate and preview.

The current graph is the latest changelog record of each vertex; see
:mod:`idweave.sources.changelog`.  Propagation applies the edge change log
(``graph_deltas``) to that state batch by batch (see :mod:`idweave.plans.propagate`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idweave.operators import graph, reports
from idweave.operators.graph import EDGE_COLUMNS
from idweave.plans import propagate
from idweave.plans.graph_jobs import deltas_table, edges_table, write_outputs
from idweave.session import work_path
from idweave.sources import changelog, delta_log, tables


def restored(spark: SparkSession, root: str) -> changelog.RestoredState:
    return changelog.restore_state(tables.read_table(spark, root, "state_log"))


def restore_state(spark: SparkSession, root: str) -> DataFrame:
    """Current edges from the changelog; blocked vertices and invalid records are written aside."""
    rs = restored(spark, root)
    out = write_outputs(spark, "restore_state", edges=rs.edges, blocked=rs.blocked, rejects=rs.rejects)
    return out["edges"]


def audit_state(spark: SparkSession, root: str) -> DataFrame:
    """Live vertices, those in unregistered spaces, and hub-blocked vertices."""
    return reports.audit_state(restored(spark, root).latest, tables.registry(spark, root))


def vendor_contribution(spark: SparkSession, root: str) -> DataFrame:
    """Edges per vendor in the current state, and how many lack a reverse of equal p8."""
    return reports.vendor_contribution(restored(spark, root).edges, tables.vendors(spark, root))


def diff_graph(spark: SparkSession, root: str) -> DataFrame:
    """Puts and deletes that turn the stored edge table into the state restored from the changelog."""
    from idweave.operators.sink import diff_graph as diff

    return diff(edges_table(spark, root), restored(spark, root).edges)


# --------------------------------------------------------------------------
# One propagation step at a time, against the restored state
# --------------------------------------------------------------------------


def drop_blocked_vertices(spark: SparkSession, root: str) -> DataFrame:
    """``seq`` of deltas with neither end blocked."""
    return graph.drop_blocked_vertices(deltas_table(spark, root), restored(spark, root).blocked).select("seq")


def novel_edges(spark: SparkSession, root: str) -> DataFrame:
    """``seq`` of add deltas that are new, or strictly more probable than the stored edge."""
    adds = deltas_table(spark, root).where((F.col("op") == "add") & (F.col("src") != F.col("dst")))
    return graph.novel_edges(adds, restored(spark, root).edges).select("seq")


def exchange_neighbors(spark: SparkSession, root: str, min_probability: float = 0.75) -> DataFrame:
    """One superstep of every add delta against the restored state, best candidate per pair."""
    adds = deltas_table(spark, root).where((F.col("op") == "add") & (F.col("src") != F.col("dst")))
    cand = graph.exchange_neighbors(adds.select(*EDGE_COLUMNS), restored(spark, root).edges, min_probability)
    return graph.best_per_pair(cand).select(*EDGE_COLUMNS)


def state_changelog(spark: SparkSession, root: str, batch_id: int | None = None) -> DataFrame:
    """The whole adjacency (or a null tombstone) of every vertex a batch of deltas changes.

    The state after the batch is the edge table with the batch's accepted adds
    merged, its retractions removed and its dropped vertices emptied.  The
    records are appended to a changelog folder and returned.
    """
    deltas = deltas_table(spark, root)
    if batch_id is None:
        batch_id = deltas.agg(F.min("batch_id")).first()[0]
    batch = deltas.where(F.col("batch_id") == F.lit(batch_id))
    state = edges_table(spark, root)
    adds = batch.where((F.col("op") == "add") & (F.col("src") != F.col("dst")) & F.col("p8").isNotNull()).select(*EDGE_COLUMNS)
    state = graph.merge_state(state, graph.novel_edges(graph.best_per_pair(adds), state))
    state = graph.retract_edges(state, batch.where(F.col("op") == "retract").select("src", "dst"))
    drops = batch.where(F.col("op") == "drop_vertex").select(F.col("src").alias("vertex"))
    state = graph.drop_vertices(state, drops)
    changed = batch.select("src").distinct()
    adj = graph.to_adjacency(state.join(changed, "src", "left_semi")).select("src", "edges")
    records = changed.join(adj, "src", "left").select("src", "edges", F.lit(None).cast("string").alias("reason"))
    out = work_path(spark, "state_changelog")
    records.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").partitionBy("batch_id").parquet(out)
    return spark.read.parquet(out).select("src", "edges", "reason")


# --------------------------------------------------------------------------
# Incremental propagation
# --------------------------------------------------------------------------


class PropagationRun:
    """Where a propagation run wrote its outputs."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def state(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/state")

    def deltas(self) -> DataFrame:
        return delta_log.read_log(self.spark, f"{self.path}/deltas")

    def changelog(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/changelog")

    def blocked(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/blocked")

    def stats(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/stats")


def run_propagation(spark: SparkSession, state: DataFrame, blocked: DataFrame, deltas: DataFrame, out: str,
                    params: propagate.Params = propagate.Params(), seq_base: int = 0, stats: bool = True,
                    net: bool = False) -> PropagationRun:
    """Apply every batch of ``deltas`` to ``state`` and write the final state, the published
    deltas (partitioned by batch), the changelog records, blocked vertices and round counters.

    With ``net``, the published deltas are each batch's net changes.
    """
    prop = propagate.propagate_batches(state, blocked, deltas, params)
    prop.state.write.parquet(f"{out}/state")
    published = prop.net_changes() if net else prop.published_deltas()
    delta_log.write_batches(published.select(*delta_log.LOG_COLUMNS), f"{out}/deltas")
    prop.changelog(seq_base).write.parquet(f"{out}/changelog")
    prop.blocked.write.parquet(f"{out}/blocked")
    if stats:
        prop.round_stats().write.parquet(f"{out}/stats")
    return PropagationRun(spark, out)


def _propagate(spark: SparkSession, root: str, stats: bool) -> PropagationRun:
    rs = restored(spark, root)
    seq_base = tables.read_table(spark, root, "state_log").agg(F.max("seq")).first()[0] or 0
    return run_propagation(spark, rs.edges, rs.blocked, deltas_table(spark, root), work_path(spark, "propagate_batch"),
                           seq_base=seq_base, stats=stats)


def propagate_batch(spark: SparkSession, root: str) -> DataFrame:
    """The graph after applying every delta batch to the restored state, with inference."""
    return _propagate(spark, root, stats=False).state()


def propagation_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per (batch, round) counters of the propagation."""
    return _propagate(spark, root, stats=True).stats()


def publish_changes(spark: SparkSession, root: str) -> DataFrame:
    """What each delta batch changed in the graph, written as a log that the serving sink can follow."""
    rs = restored(spark, root)
    changes = propagate.propagate_batches(rs.edges, rs.blocked, deltas_table(spark, root)).net_changes()
    log = work_path(spark, "publish_changes")
    delta_log.write_batches(changes.select(*delta_log.LOG_COLUMNS), log)
    return delta_log.read_log(spark, log).select("seq", "batch_id", "op", "src", "dst", "p8", "vendor", "ts")


def state_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The changelog compacted to what restoring needs; the ``seq`` it reaches and invalid records are written aside."""
    log = tables.read_table(spark, root, "state_log")
    out = write_outputs(spark, "state_snapshot", snapshot=changelog.snapshot(log), rejects=changelog.restore_state(log).rejects,
                        reached=log.agg(F.max("seq").alias("seq")))
    return out["snapshot"]


def preview_update(spark: SparkSession, root: str) -> DataFrame:
    """Dry run of one round for all deltas as one batch against the restored state."""
    rs = restored(spark, root)
    return propagate.preview_round(rs.edges, rs.blocked, deltas_table(spark, root)).report()


# --------------------------------------------------------------------------
# Reference SQL (DuckDB), stated independently of the plans above
# --------------------------------------------------------------------------

# Latest changelog record per vertex, with its validity.
_LATEST_SQL = """
last AS (SELECT src, max(seq) AS s FROM state_log GROUP BY src),
latest AS (
  SELECT l.*, coalesce(list_bool_or(list_transform(l.edges, lambda e:
      e.p8 IS NULL OR e.p8 < 1 OR e.p8 > 255 OR e.dst IS NULL OR e.dst = '' OR e.dst = l.src)), false) AS invalid
  FROM state_log l JOIN last ON l.src = last.src AND l.seq = last.s
),
restored AS (
  SELECT src, e.dst AS dst, e.p8 AS p8, e.vendor AS vendor, e.ts AS ts
  FROM (SELECT src, unnest(edges) AS e FROM latest WHERE NOT invalid AND edges IS NOT NULL)
),
blocked AS (SELECT src FROM latest WHERE NOT invalid AND edges IS NULL AND reason = 'hub')"""

RESTORE_STATE_SQL = f"WITH {_LATEST_SQL} SELECT * FROM restored"

AUDIT_STATE_SQL = f"""
WITH {_LATEST_SQL},
live AS (SELECT DISTINCT src FROM latest WHERE NOT invalid AND edges IS NOT NULL)
SELECT (SELECT count(*) FROM live) AS vertices,
  (SELECT count(*) FROM live WHERE NOT contains(src, ':')
      OR regexp_extract(src, ':([^:]*)$', 1) NOT IN (SELECT space FROM id_spaces)) AS unknown_space,
  (SELECT count(DISTINCT src) FROM blocked) AS blocked
"""

VENDOR_CONTRIBUTION_SQL = f"""
WITH {_LATEST_SQL}
SELECT r.vendor, v.vendor_name, count(*) AS edges,
  count(*) FILTER (WHERE rv.src IS NULL OR rv.p8 <> r.p8) AS asymmetric
FROM restored r
LEFT JOIN restored rv ON rv.src = r.dst AND rv.dst = r.src
LEFT JOIN vendor_codes v ON v.vendor = r.vendor
GROUP BY r.vendor, v.vendor_name
"""

DIFF_GRAPH_SQL = f"""
WITH {_LATEST_SQL},
b AS (SELECT DISTINCT src, dst, p8, vendor, ts FROM graph_edges)
SELECT coalesce(a.src, b.src) AS src, coalesce(a.dst, b.dst) AS dst,
  CASE WHEN a.src IS NULL THEN 'delete_edge' ELSE 'put' END AS op, a.p8, a.vendor, a.ts
FROM b FULL OUTER JOIN restored a ON a.src = b.src AND a.dst = b.dst
WHERE a.src IS NULL OR b.src IS NULL
   OR a.p8 IS DISTINCT FROM b.p8 OR a.vendor IS DISTINCT FROM b.vendor OR a.ts IS DISTINCT FROM b.ts
"""

DROP_BLOCKED_VERTICES_SQL = f"""
WITH {_LATEST_SQL}
SELECT seq FROM graph_deltas d
WHERE d.src NOT IN (SELECT src FROM blocked) AND (d.dst IS NULL OR d.dst NOT IN (SELECT src FROM blocked))
"""

NOVEL_EDGES_SQL = f"""
WITH {_LATEST_SQL}
SELECT seq FROM graph_deltas d
WHERE d.op = 'add' AND d.src <> d.dst
  AND NOT EXISTS (SELECT 1 FROM restored r WHERE r.src = d.src AND r.dst = d.dst AND coalesce(r.p8 >= d.p8, true))
"""

EXCHANGE_NEIGHBORS_SQL = f"""
WITH {_LATEST_SQL},
n AS (SELECT * FROM graph_deltas WHERE op = 'add' AND src <> dst),
c AS (
  SELECT n.dst AS x, r.dst AS y,
         CAST(floor((n.p8::DOUBLE / 255.0::DOUBLE) * (r.p8::DOUBLE / 255.0::DOUBLE) * 255.0::DOUBLE) AS INTEGER) AS p8,
         greatest(n.ts, r.ts) AS ts, n.vendor AS vendor
  FROM n JOIN restored r ON n.src = r.src AND n.dst <> r.dst
),
cc AS (SELECT y AS src, x AS dst, p8, ts, vendor FROM c UNION ALL SELECT x, y, p8, ts, vendor FROM c)
SELECT src, dst, p8, vendor, ts FROM cc WHERE p8::DOUBLE >= 255.0 * 0.75
QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY p8 DESC, ts ASC, vendor ASC NULLS FIRST) = 1
"""
