"""Jobs that carry edge changes to the serving table: the delta log, compaction,
mutation planning and application."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idweave.operators import sink
from idweave.plans.graph_jobs import deltas_table, edges_table
from idweave.session import work_path
from idweave.sources import delta_log


def delta_log_append(spark: SparkSession, root: str) -> DataFrame:
    """Write the edge change log partitioned by batch (a rewrite replaces its batch) and read it back."""
    path = work_path(spark, "delta_log")
    delta_log.write_batches(deltas_table(spark, root).select(*delta_log.LOG_COLUMNS), path)
    return delta_log.read_log(spark, path)


def compact_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Last write per edge within each batch; a vertex drop discards that vertex's earlier changes."""
    return sink.compact_deltas(deltas_table(spark, root))


def plan_mutations(spark: SparkSession, root: str) -> DataFrame:
    """Compacted changes as vertex deletes, edge deletes and puts."""
    return sink.plan_mutations(sink.compact_deltas(deltas_table(spark, root)))


def apply_mutations(spark: SparkSession, root: str, newest_ts_wins: bool = False) -> DataFrame:
    """The serving table after every batch of mutations, written as a new table version."""
    table = sink.apply_mutations(edges_table(spark, root), plan_mutations(spark, root), newest_ts_wins)
    path = work_path(spark, "serving_table")
    table.write.parquet(path)
    return spark.read.parquet(path)


def mutation_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per batch: deltas in, and puts, edge deletes and vertex deletes out."""
    deltas = deltas_table(spark, root)
    return sink.mutation_stats(deltas, sink.plan_mutations(sink.compact_deltas(deltas)))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB), stated independently of the plans above
# --------------------------------------------------------------------------

COMPACT_DELTAS_SQL = """
WITH dr AS (SELECT batch_id, src, max(seq) AS s FROM graph_deltas WHERE op = 'drop_vertex' GROUP BY batch_id, src),
live AS (
  SELECT d.*, dr.s FROM graph_deltas d LEFT JOIN dr ON d.batch_id = dr.batch_id AND d.src = dr.src
  WHERE dr.s IS NULL OR d.seq >= dr.s
)
SELECT batch_id, src, dst, op, p8, vendor, ts, seq FROM live WHERE op IN ('add', 'retract')
QUALIFY row_number() OVER (PARTITION BY batch_id, src, dst ORDER BY seq DESC) = 1
UNION ALL
SELECT batch_id, src, CAST(NULL AS VARCHAR), op, p8, vendor, ts, seq FROM live WHERE op = 'drop_vertex' AND seq = s
"""

PLAN_MUTATIONS_SQL = f"""
WITH c AS ({COMPACT_DELTAS_SQL}),
k AS (SELECT *, CASE WHEN op = 'drop_vertex' THEN 'delete_vertex'
                     WHEN op = 'retract' OR (op = 'add' AND p8 = 0) THEN 'delete_edge'
                     ELSE 'put' END AS m FROM c)
SELECT batch_id, seq, m AS op, src, CASE WHEN m <> 'delete_vertex' THEN dst END AS dst,
  CASE WHEN m = 'put' THEN p8 END AS p8, CASE WHEN m = 'put' THEN vendor END AS vendor,
  CASE WHEN m = 'put' THEN ts END AS ts
FROM k
"""

MUTATION_STATS_SQL = f"""
WITH m AS ({PLAN_MUTATIONS_SQL}),
i AS (SELECT batch_id, count(*) AS deltas FROM graph_deltas GROUP BY batch_id),
o AS (SELECT batch_id, count(*) FILTER (WHERE op = 'put') AS puts,
             count(*) FILTER (WHERE op = 'delete_edge') AS edge_deletes,
             count(*) FILTER (WHERE op = 'delete_vertex') AS vertex_deletes FROM m GROUP BY batch_id)
SELECT i.batch_id, i.deltas, coalesce(o.puts, 0) AS puts, coalesce(o.edge_deletes, 0) AS edge_deletes,
       coalesce(o.vertex_deletes, 0) AS vertex_deletes
FROM i LEFT JOIN o ON i.batch_id = o.batch_id
"""

# The table after every batch: a pair keeps its last put at or after the last delete that
# reached it (a put applies after a delete of the same batch), else its original row when
# nothing deleted it.
APPLY_MUTATIONS_SQL = f"""
WITH m AS ({PLAN_MUTATIONS_SQL}),
base AS (SELECT DISTINCT src, dst, p8, vendor, ts, -1 AS b FROM graph_edges),
puts AS (SELECT src, dst, p8, vendor, ts, batch_id AS b FROM m WHERE op = 'put'),
vdel AS (SELECT src, max(batch_id) AS vb FROM m WHERE op = 'delete_vertex' GROUP BY src),
edel AS (SELECT src, dst, max(batch_id) AS eb FROM m WHERE op = 'delete_edge' GROUP BY src, dst),
c AS (
  SELECT x.*, greatest(coalesce(vdel.vb, -1), coalesce(edel.eb, -1)) AS last_del
  FROM (SELECT * FROM base UNION ALL SELECT * FROM puts) x
  LEFT JOIN vdel ON vdel.src = x.src LEFT JOIN edel ON edel.src = x.src AND edel.dst = x.dst
)
SELECT src, dst, p8, vendor, ts FROM c
WHERE (b = -1 AND last_del = -1) OR (b >= 0 AND b >= last_del)
QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY b DESC) = 1
"""
