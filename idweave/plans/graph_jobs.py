"""Jobs over the stored edge table (``graph_edges``) and the edge change log (``graph_deltas``).

Each function takes ``(spark, root)`` for a folder of Parquet tables and
returns a DataFrame.  The edge table may hold identical copies of a row; jobs
whose result is one row per pair collapse them first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idweave.operators import graph, ingest, reports
from idweave.operators.graph import DAY_MS, EDGE_COLUMNS
from idweave.operators.lookup import with_key
from idweave.session import work_path
from idweave.sources import tables

# Reference time of the retention job (2026-04-01T00:00:00Z, epoch ms); the
# edge times of the tables span March 2026.
DEFAULT_AS_OF = 1775001600000

ADJACENCY_TYPE = "array<struct<dst:string,p8:int,vendor:int,ts:bigint>>"

# Probability floor of clusters used to collate facts: p8 192 is p >= 0.75.
COLLATE_MIN_P8 = 192


def edges_table(spark: SparkSession, root: str) -> DataFrame:
    """The stored edge table with identical copies collapsed to one row per pair."""
    return tables.read_table(spark, root, "graph_edges").select(*EDGE_COLUMNS).distinct()


def deltas_table(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, "graph_deltas")


def _adds(deltas: DataFrame) -> DataFrame:
    """Add deltas between two different vertices."""
    return deltas.where((F.col("op") == "add") & (F.col("src") != F.col("dst")))


def write_outputs(spark: SparkSession, job: str, **frames: DataFrame) -> dict[str, DataFrame]:
    """Write each frame under a new work folder of ``job`` and return them read back."""
    out = work_path(spark, job)
    result = {}
    for name, df in frames.items():
        df.write.parquet(f"{out}/{name}")
        result[name] = spark.read.parquet(f"{out}/{name}")
    return result


# --------------------------------------------------------------------------
# Identifiers
# --------------------------------------------------------------------------


def normalize_ids(spark: SparkSession, root: str) -> DataFrame:
    """Each visit fact's vertex validated and canonicalised by its space, or the reason it fails."""
    facts = tables.read_table(spark, root, "visit_facts")
    norm = ingest.normalize_ids(facts, "vertex", tables.registry(spark, root))
    return norm.select("fact_id", F.col("norm_vertex").alias("vertex"), F.col("norm_reason").alias("reason"))


# --------------------------------------------------------------------------
# Edge building, merging and retraction
# --------------------------------------------------------------------------


def symmetrize(spark: SparkSession, root: str) -> DataFrame:
    """Every stored row and its reverse at iteration 1, copies kept."""
    return ingest.symmetrize(tables.read_table(spark, root, "graph_edges"))


def combine_edges(spark: SparkSession, root: str) -> DataFrame:
    """Repeated add observations of a pair merged: greatest (p8, vendor), latest ts, row count."""
    return graph.combine_edges(deltas_table(spark, root).where(F.col("op") == "add"))


def merge_state(spark: SparkSession, root: str) -> DataFrame:
    """The edge table with the accepted add deltas upserted (new or strictly more probable)."""
    state = edges_table(spark, root)
    adds = _adds(deltas_table(spark, root)).where(F.col("p8").isNotNull())
    accepted = graph.novel_edges(graph.best_per_pair(adds.select(*EDGE_COLUMNS)), state)
    return graph.merge_state(state, accepted)


def _retractions(spark: SparkSession, root: str) -> DataFrame:
    return deltas_table(spark, root).where(F.col("op") == "retract").select("src", "dst")


def retract_edges(spark: SparkSession, root: str) -> DataFrame:
    """The edge table without the retracted pairs, each direction only as given."""
    return graph.retract_edges(edges_table(spark, root), _retractions(spark, root))


def retract_edges_cascade(spark: SparkSession, root: str, max_iter: int = 3) -> DataFrame:
    """The edge table without retracted pairs and the inferred pairs they fan out to."""
    return graph.retract_edges_cascade(edges_table(spark, root), _retractions(spark, root), max_iter)


def evict_hubs(spark: SparkSession, root: str, max_edges: int = 99) -> DataFrame:
    """Vertices blocked for gaining over ``max_edges`` ingested edges in one batch, and the
    stored edges removed with them.  Both are written; the listing is returned."""
    adds = _adds(deltas_table(spark, root)).where(F.col("iter") == 1)
    per_batch = adds.groupBy("batch_id", "src").agg(F.count_distinct("dst").alias("n"))
    blocked = per_batch.where(F.col("n") > max_edges).groupBy("src").agg(F.min("batch_id").alias("batch_id"))
    edges = edges_table(spark, root).select("src", "dst")
    bs = blocked.select(F.col("src").alias("_bs"), F.col("batch_id").alias("_b1"))
    bd = blocked.select(F.col("src").alias("_bd"), F.col("batch_id").alias("_b2"))
    touched = (
        edges.join(bs, edges["src"] == bs["_bs"], "left")
        .join(bd, edges["dst"] == bd["_bd"], "left")
        .where(F.col("_bs").isNotNull() | F.col("_bd").isNotNull())
    )
    retracts = touched.select(
        F.lit("retract").alias("kind"), "src", "dst", F.least("_b1", "_b2").cast("bigint").alias("batch_id")
    )
    blocked_rows = blocked.select(F.lit("blocked").alias("kind"), "src", F.lit(None).cast("string").alias("dst"), F.col("batch_id").cast("bigint"))
    out = write_outputs(spark, "evict_hubs", blocked=blocked_rows, retractions=retracts)
    return out["blocked"].unionByName(out["retractions"])


# --------------------------------------------------------------------------
# Closure
# --------------------------------------------------------------------------


def closure(spark: SparkSession, root: str, min_probability: float = 0.75) -> DataFrame:
    """Every pair whose best inferred probability meets the threshold, to a fixpoint."""
    return graph.closure(tables.read_table(spark, root, "graph_edges"), min_probability)


def closure_capped(spark: SparkSession, root: str, min_probability: float = 0.75, max_iter: int = 3) -> DataFrame:
    """Bulk load under the incremental cap: ``max_iter - 1`` join rounds; ``iter`` is the setting round."""
    return graph.closure_capped(tables.read_table(spark, root, "graph_edges"), min_probability, max_iter)


def rebuild_after_retraction(spark: SparkSession, root: str, min_probability: float = 0.75) -> DataFrame:
    """Exact state after retractions: the closure of the direct edges that were not retracted."""
    direct = graph.retract_edges(tables.read_table(spark, root, "graph_edges").select(*EDGE_COLUMNS), _retractions(spark, root))
    return graph.closure(direct, min_probability)


# --------------------------------------------------------------------------
# Components and cluster reports
# --------------------------------------------------------------------------


def cluster_labels(edges: DataFrame, registry: DataFrame, min_p8: int = 255, groups: DataFrame | None = None) -> DataFrame:
    """``vertex, cluster, size`` for every vertex of an edge with ``p8 >= min_p8``;
    the cluster is the component's vertex with the greatest binary key.  ``groups``: see
    :func:`idweave.operators.graph.label_components`."""
    links = edges.where(F.col("p8") >= min_p8)
    return graph.label_components(links, lambda vertices: with_key(vertices, "vertex", registry), min_p8, groups)


def label_components(spark: SparkSession, root: str, min_p8: int = 255) -> DataFrame:
    """Cluster id (greatest key in the component) and size for every vertex of a certain edge."""
    return cluster_labels(tables.read_table(spark, root, "graph_edges"), tables.registry(spark, root), min_p8)


def cluster_size_histogram(spark: SparkSession, root: str, min_p8: int = 255) -> DataFrame:
    """Clusters and vertices per cluster size."""
    return reports.cluster_size_histogram(label_components(spark, root, min_p8))


def cross_device_reach(spark: SparkSession, root: str) -> DataFrame:
    """Per cluster (p >= 0.75 links) and id kind: distinct identifiers."""
    reg = tables.registry(spark, root)
    labels = cluster_labels(tables.read_table(spark, root, "graph_edges"), reg, COLLATE_MIN_P8)
    return reports.cross_device_reach(labels, reg)


def person_spend(spark: SparkSession, root: str) -> DataFrame:
    """Visits, spend, sites and first/last time per cluster, over facts under any of its ids."""
    reg = tables.registry(spark, root)
    labels = cluster_labels(tables.read_table(spark, root, "graph_edges"), reg, COLLATE_MIN_P8)
    facts = ingest.normalize_ids(tables.read_table(spark, root, "visit_facts"), "vertex", reg)
    return reports.person_spend(facts.where(F.col("norm_vertex").isNotNull()), labels)


def apply_graph(spark: SparkSession, root: str, target_space: str | None = None, min_probability: float = 0.75) -> DataFrame:
    """Each visit fact matched to every probable neighbour of its identifier."""
    facts = tables.read_table(spark, root, "visit_facts")
    return reports.apply_graph(facts, edges_table(spark, root), "vertex", target_space, min_probability)


# --------------------------------------------------------------------------
# Views, degrees and retention
# --------------------------------------------------------------------------


def to_adjacency(spark: SparkSession, root: str) -> DataFrame:
    """One row per source vertex with its edges sorted by dst, and its degree."""
    return graph.to_adjacency(tables.read_table(spark, root, "graph_edges"))


def high_degree_vertices(spark: SparkSession, root: str, min_degree: int = 30, limit: int | None = None) -> DataFrame:
    """Vertices with at least ``min_degree`` edges, most connected first."""
    return graph.high_degree_vertices(tables.read_table(spark, root, "graph_edges"), min_degree, limit)


def approx_degree_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of out-degree, to size hub thresholds."""
    return reports.approx_degree_quantiles(tables.read_table(spark, root, "graph_edges"))


def space_pair_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Edges, mean p8 and certain edges per pair of id spaces."""
    return reports.space_pair_matrix(tables.read_table(spark, root, "graph_edges"))


def expire_vertices(spark: SparkSession, root: str, as_of: int = DEFAULT_AS_OF, ttl: int | None = 30 * DAY_MS, keep: int | None = None) -> DataFrame:
    """Vertices whose newest outgoing edge is older than ``ttl`` at ``as_of`` (or all but the
    ``keep`` freshest).  Their tombstones and the state without their outgoing edges are written."""
    edges = edges_table(spark, root)
    out = write_outputs(spark, "expire_vertices", expired=graph.expire_vertices(edges, as_of, ttl, keep))
    expired = out["expired"]
    # After every record of the changelog, so that a restore takes the tombstone.
    last_seq = tables.read_table(spark, root, "state_log").agg(F.max("seq")).first()[0] or 0
    tombstones = expired.select(
        F.lit(last_seq + 1).cast("bigint").alias("seq"), "src", F.lit(1).alias("iter"), F.lit(None).cast(ADJACENCY_TYPE).alias("edges"), "reason"
    )
    kept = edges.join(expired.select("src"), "src", "left_anti")
    write_outputs(spark, "expire_vertices_state", changelog=tombstones, edges=kept)
    return expired


# --------------------------------------------------------------------------
# Reference SQL (DuckDB), stated independently of the plans above
# --------------------------------------------------------------------------

SYMMETRIZE_SQL = """
SELECT src AS in_src, dst AS in_dst, false AS reversed, src, dst, p8, vendor, ts, 1 AS iter FROM graph_edges
UNION ALL
SELECT src, dst, true, dst, src, p8, vendor, ts, 1 FROM graph_edges
"""

COMBINE_EDGES_SQL = """
WITH a AS (SELECT * FROM graph_deltas WHERE op = 'add'),
m AS (SELECT src, dst, max(p8) AS p8, max(ts) AS ts, count(*) AS observations FROM a GROUP BY src, dst)
SELECT m.src, m.dst, m.p8,
  (SELECT max(vendor) FROM a WHERE a.src = m.src AND a.dst IS NOT DISTINCT FROM m.dst AND a.p8 IS NOT DISTINCT FROM m.p8) AS vendor,
  m.ts, m.observations
FROM m
"""

# The accepted adds of a batch of deltas: one per pair, new or strictly better than graph_edges.
_ACCEPTED_ADDS_SQL = """
e AS (SELECT DISTINCT src, dst, p8, vendor, ts FROM graph_edges),
best AS (
  SELECT src, dst, p8, vendor, ts FROM graph_deltas
  WHERE op = 'add' AND src <> dst AND p8 IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY p8 DESC, ts ASC, vendor ASC NULLS FIRST) = 1
),
acc AS (
  SELECT b.* FROM best b LEFT JOIN e ON e.src = b.src AND e.dst = b.dst
  WHERE e.src IS NULL OR e.p8 < b.p8
)"""

MERGE_STATE_SQL = f"""
WITH {_ACCEPTED_ADDS_SQL}
SELECT * FROM e WHERE NOT EXISTS (SELECT 1 FROM acc WHERE acc.src = e.src AND acc.dst = e.dst)
UNION ALL
SELECT src, dst, p8, vendor, ts FROM acc
"""

RETRACT_EDGES_SQL = """
SELECT DISTINCT e.src, e.dst, e.p8, e.vendor, e.ts FROM graph_edges e
WHERE NOT EXISTS (SELECT 1 FROM graph_deltas d WHERE d.op = 'retract' AND d.src = e.src AND d.dst = e.dst)
"""

EVICT_HUBS_SQL = """
WITH a AS (
  SELECT batch_id, src, count(DISTINCT dst) AS n FROM graph_deltas
  WHERE op = 'add' AND iter = 1 AND src <> dst GROUP BY batch_id, src
),
b AS (SELECT src, min(batch_id) AS batch_id FROM a WHERE n > 99 GROUP BY src),
e AS (SELECT DISTINCT src, dst FROM graph_edges)
SELECT 'blocked' AS kind, src, CAST(NULL AS VARCHAR) AS dst, batch_id FROM b
UNION ALL
SELECT 'retract', e.src, e.dst, least(b1.batch_id, b2.batch_id)
FROM e LEFT JOIN b b1 ON e.src = b1.src LEFT JOIN b b2 ON e.dst = b2.src
WHERE b1.src IS NOT NULL OR b2.src IS NOT NULL
"""

HIGH_DEGREE_VERTICES_SQL = """
SELECT src, count(*) AS degree FROM graph_edges GROUP BY src HAVING count(*) >= 30 ORDER BY degree DESC, src
"""

SPACE_PAIR_MATRIX_SQL = """
SELECT regexp_extract(src, ':([^:]*)$', 1) AS src_space, regexp_extract(dst, ':([^:]*)$', 1) AS dst_space,
       count(*) AS edges, avg(p8::DOUBLE) AS mean_p8, count(*) FILTER (WHERE p8 = 255) AS certain
FROM graph_edges GROUP BY 1, 2
"""

APPLY_GRAPH_SQL = """
WITH e AS (SELECT DISTINCT src, dst, p8 FROM graph_edges WHERE p8::DOUBLE >= 255.0 * 0.75)
SELECT f.fact_id, e.dst, e.p8, f.site, f.event_ts, f.amount FROM visit_facts f JOIN e ON f.vertex = e.src
"""

NORMALIZE_IDS_SQL = r"""
WITH f AS (
  SELECT fact_id, vertex,
         CASE WHEN contains(vertex, ':') THEN regexp_extract(vertex, ':([^:]*)$', 1) END AS space,
         regexp_extract(vertex, '^(.*):[^:]*$', 1) AS id
  FROM visit_facts
), j AS (
  SELECT f.*, s.format FROM f LEFT JOIN id_spaces s ON f.space = s.space
), c AS (
  SELECT *, CASE
    WHEN format = 'uuid' AND regexp_full_match(id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN lower(id)
    WHEN format = 'bare_uuid' AND regexp_full_match(id, '[0-9a-fA-F]{32}') THEN lower(id)
    WHEN format = 'hex' AND regexp_full_match(id, '([0-9a-fA-F]{2})+') THEN lower(id)
    WHEN format IN ('long', 'hashed_long', 'positive_long') AND regexp_full_match(id, '[0-9]+')
         AND try_cast(id AS HUGEINT) <= 9223372036854775807 THEN coalesce(nullif(ltrim(id, '0'), ''), '0')
    WHEN format = 'string' THEN id END AS canon
  FROM j
)
SELECT fact_id,
  CASE WHEN vertex IS NOT NULL AND format IS NOT NULL AND canon IS NOT NULL THEN canon || ':' || space END AS vertex,
  CASE WHEN vertex IS NULL THEN 'null_input' WHEN format IS NULL THEN 'unknown_space' WHEN canon IS NULL THEN 'bad_format' END AS reason
FROM c
"""

EXPIRE_VERTICES_SQL = """
SELECT src, max(ts) AS last_ts, 'expired' AS reason FROM graph_edges GROUP BY src
HAVING 1775001600000 - max(ts) > 2592000000
"""

TO_ADJACENCY_SQL = """
SELECT src, list(struct_pack(dst := dst, p8 := p8, vendor := vendor, ts := ts) ORDER BY dst, p8, vendor, ts) AS edges,
       CAST(count(*) AS INTEGER) AS degree
FROM graph_edges GROUP BY src
"""
