"""Jobs over the sync log: parsing, the filter funnel, the batch ingest and its reports.

Every function here takes ``(spark, root)``, where ``root`` is a folder of
Parquet tables (``sync_log``, ``blocklist_entries``, ``id_spaces``), and
returns a DataFrame.  Jobs that write outputs (the ingest, the clusters)
write them under the session's shared checkpoint folder and return what
they wrote, read back.

The filter stages share one annotated plan (:func:`annotate_syncs`): each
log row is parsed once, joined to the four blocklists (broadcast by Spark
while they stay small) and given its funnel stage, so no stage rescans or
reshuffles the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from idweave.operators import ingest, reports
from idweave.operators.graph import certain_groups, closure, find_hubs
from idweave.operators.ingest import FUNNEL_COLUMNS, VENDOR_SYNC
from idweave.session import work_path
from idweave.sources import delta_log, tables
from idweave.sources.syncs import syncs_from_log

INGEST_ROWS_TYPE = (
    "array<struct<kind:string,seq:bigint,op:string,src:string,dst:string,p8:int,"
    "vendor:int,ts:bigint,iter:int,value:string,reason:string>>"
)

# Hub threshold of the bulk cluster job: more distinct neighbours than this blocks a vertex.
CLUSTER_MAX_EDGES = 99


def _log(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, "sync_log")


def _annotated(spark: SparkSession, root: str) -> DataFrame:
    return ingest.annotate_syncs(_log(spark, root), tables.blocklists(spark, root), tables.registry(spark, root))


# --------------------------------------------------------------------------
# Filter stages, each returning the keys of the rows it keeps
# --------------------------------------------------------------------------


def read_syncs(spark: SparkSession, root: str) -> DataFrame:
    """User-import messages of the sync log, typed; unparsable rows are left out."""
    return syncs_from_log(_log(spark, root))


def filter_consent(spark: SparkSession, root: str) -> DataFrame:
    """``seq`` of user imports that are cookied, not opted out and carry both ids."""
    return ingest.filter_consent(read_syncs(spark, root)).select("seq")


def filter_id_spaces(spark: SparkSession, root: str) -> DataFrame:
    """``seq, id_space`` of consented user imports in the allowed partner spaces."""
    consented = ingest.filter_consent(read_syncs(spark, root))
    return ingest.filter_id_spaces(consented).select("seq", "id_space")


def _allowed(spark: SparkSession, root: str) -> DataFrame:
    return ingest.filter_id_spaces(ingest.filter_consent(read_syncs(spark, root)))


def exclude_blocked_ids(spark: SparkSession, root: str) -> DataFrame:
    """``seq`` of allowed syncs whose first-party and partner ids are not blocklisted."""
    return ingest.exclude_blocked_ids(_allowed(spark, root), tables.blocklists(spark, root)).select("seq")


def exclude_blocked_traffic(spark: SparkSession, root: str) -> DataFrame:
    """``seq`` of syncs left after the id blocklists whose agent and IP are not blocklisted."""
    lists = tables.blocklists(spark, root)
    kept = ingest.exclude_blocked_ids(_allowed(spark, root), lists)
    return ingest.exclude_blocked_traffic(kept, lists).select("seq")


def sync_funnel(spark: SparkSession, root: str) -> DataFrame:
    """One row of counts at each funnel stage over the whole log."""
    return ingest.funnel_counts(_annotated(spark, root))


def sync_funnel_by_space(spark: SparkSession, root: str) -> DataFrame:
    """The funnel counts per partner id space (as found in the message), to see which
    partner integrations lose links at which stage.  Rows without a space have a null space."""
    return ingest.funnel_counts(_annotated(spark, root), by=("id_space",))


def sync_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Unparsable rows, and rows that pass every filter but cannot become an edge, with the reason."""
    return ingest.syncs_to_deltas(_log(spark, root), tables.blocklists(spark, root), tables.registry(spark, root)).rejects


# --------------------------------------------------------------------------
# The batch ingest
# --------------------------------------------------------------------------


def funnel_observation(annotated: DataFrame) -> tuple[DataFrame, Observation]:
    """``annotated`` with the funnel counts observed as rows pass through it.

    The counts arrive with the first action on the returned plan, so the
    ingest's one write also yields its funnel, without a second scan.
    """
    s = F.col("stage")
    obs = Observation("sync_funnel")
    observed = annotated.observe(
        obs,
        F.count(F.lit(1)).alias("raw"),
        F.count_if(~s.isin("bad_json", "other_type")).alias("user_imports"),
        F.count_if(s.isin("other_space", "blocked", "rejected", "accepted")).alias("consented"),
        F.count_if(s.isin("blocked", "rejected", "accepted")).alias("allowed_space"),
        F.count_if(s.isin("rejected", "accepted")).alias("not_blocked"),
        F.count_if(s == "rejected").alias("errors"),
        (F.count_if(s == "accepted") * 2).alias("produced"),
    )
    return observed, obs


def ingest_rows(annotated: DataFrame, batch_id: int, vendor: int = VENDOR_SYNC) -> DataFrame:
    """Deltas (two per accepted message) and rejects (one per rejected row), told apart by ``kind``."""

    def row(kind: str, src, dst, op, p8, vend, ts, iter_, value, reason):
        return F.struct(
            F.lit(kind).alias("kind"),
            F.col("seq").alias("seq"),
            op.cast("string").alias("op"),
            src.cast("string").alias("src"),
            dst.cast("string").alias("dst"),
            p8.cast("int").alias("p8"),
            vend.cast("int").alias("vendor"),
            ts.cast("bigint").alias("ts"),
            iter_.cast("int").alias("iter"),
            value.cast("string").alias("value"),
            reason.cast("string").alias("reason"),
        )

    none = F.lit(None)
    u, p = F.col("user_vertex"), F.col("partner_vertex")
    add = F.lit("add")
    forward = row("delta", u, p, add, F.lit(255), F.lit(vendor), F.col("ts"), F.lit(1), none, none)
    backward = row("delta", p, u, add, F.lit(255), F.lit(vendor), F.col("ts"), F.lit(1), none, none)
    reject = row("reject", none, none, none, none, none, none, none, F.col("value"), F.col("reason"))
    out = (
        F.when(F.col("stage") == "accepted", F.array(forward, backward))
        .when(F.col("reason").isNotNull(), F.array(reject))
        .otherwise(F.array().cast(INGEST_ROWS_TYPE))
    )
    return annotated.select(F.inline(out)).withColumn("batch_id", F.lit(batch_id).cast("bigint"))


class IngestRun:
    """Where one ingest run wrote its outputs, and its funnel counts."""

    def __init__(self, spark: SparkSession, path: str, funnel: dict):
        self.spark = spark
        self.path = path
        self.funnel = funnel

    @property
    def delta_log_path(self) -> str:
        return f"{self.path}/kind=delta"

    def deltas(self) -> DataFrame:
        return self.spark.read.parquet(self.delta_log_path).select(
            "seq", "op", "src", "dst", "p8", "vendor", "ts", "iter", "batch_id"
        )

    def rejects(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/kind=reject").select("seq", "value", "reason")

    def funnel_table(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/funnel")


def run_sync_ingest(spark: SparkSession, log: DataFrame, lists, registry: DataFrame, out: str, batch_id: int = 0) -> IngestRun:
    """Ingest ``log`` in one pass: deltas to ``out/kind=delta/batch_id=N`` (the delta log),
    rejects to ``out/kind=reject``, and the funnel counts to ``out/funnel``.

    Rewriting the same ``batch_id`` replaces that batch only.
    """
    annotated = ingest.annotate_syncs(log, lists, registry)
    observed, obs = funnel_observation(annotated)
    delta_log.write_batches(ingest_rows(observed, batch_id), out, ("kind", "batch_id"))
    counts = obs.get
    funnel = spark.createDataFrame([tuple(int(counts.get(c) or 0) for c in FUNNEL_COLUMNS)], ", ".join(f"{c} bigint" for c in FUNNEL_COLUMNS))
    funnel.write.mode("overwrite").parquet(f"{out}/funnel")
    return IngestRun(spark, out, counts)


def sync_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Whole batch sync ingest: accepted links as two directed deltas each, appended to a delta log."""
    run = run_sync_ingest(
        spark, _log(spark, root), tables.blocklists(spark, root), tables.registry(spark, root), work_path(spark, "sync_ingest")
    )
    return run.deltas().drop("batch_id")


def _ingest_plan(spark: SparkSession, root: str) -> DataFrame:
    """The ingest's deltas as a plan, without writing them."""
    return ingest.syncs_to_deltas(_log(spark, root), tables.blocklists(spark, root), tables.registry(spark, root)).deltas


def block_hub_candidates(spark: SparkSession, root: str, min_degree: int = 30) -> DataFrame:
    """Vertices of the ingest linked to at least ``min_degree`` counterparts, not yet blocklisted."""
    lists = tables.blocklists(spark, root)
    return reports.block_hub_candidates(_ingest_plan(spark, root), lists.user_ids, lists.partner_ids, min_degree)


# --------------------------------------------------------------------------
# Identity clusters from the sync stream
# --------------------------------------------------------------------------


def identity_clusters(spark: SparkSession, root: str, max_edges: int = CLUSTER_MAX_EDGES) -> DataFrame:
    """Which identifiers belong to the same user.

    Ingest the whole sync log, reduce it to distinct certain edges, block hubs
    (more than ``max_edges`` distinct neighbours), close the rest and label
    each connected component by its greatest binary key.  Blocked hubs,
    closed edges and labels are written; the labels are returned.
    """
    from idweave.plans.graph_jobs import cluster_labels
    from idweave.session import cut_lineage

    out = work_path(spark, "identity_clusters")
    edges = (
        _ingest_plan(spark, root)
        .where(F.col("src") != F.col("dst"))
        .select("src", "dst")
        .distinct()
        .select("src", "dst", F.lit(255).alias("p8"), F.lit(1).alias("iter"))
    )
    edges = cut_lineage(edges)
    hubs = find_hubs(edges, max_edges)
    hubs.write.parquet(f"{out}/blocked")
    hubs = spark.read.parquet(f"{out}/blocked")
    h = hubs.select(F.col("vertex").alias("_h"))
    kept = edges.join(h, edges["src"] == h["_h"], "left_anti")
    kept = cut_lineage(kept.join(h, kept["dst"] == h["_h"], "left_anti"))
    # Every link is certain and holds both ways, so closure and labels share the same groups.
    groups = cut_lineage(certain_groups(kept))
    closure(kept, 0.75, groups=groups).write.parquet(f"{out}/closed_edges")
    # Closing certain edges adds pairs inside components only, so the direct
    # edges give the same components with far fewer rows.
    labels = cluster_labels(kept, tables.registry(spark, root), min_p8=255, groups=groups)
    labels.write.parquet(f"{out}/labels")
    return spark.read.parquet(f"{out}/labels")


# --------------------------------------------------------------------------
# Reports over the log
# --------------------------------------------------------------------------


def redelivered_syncs(spark: SparkSession, root: str) -> DataFrame:
    """Message values delivered more than once: first seq, copies and last arrival."""
    return reports.redelivered_syncs(_log(spark, root))


def late_sync_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC arrival day: messages, late ones (over an hour), the largest lag and negative lags."""
    return reports.late_sync_lag(read_syncs(spark, root))


def approx_distinct_ids_per_space(spark: SparkSession, root: str) -> DataFrame:
    """Per id space: an estimate of distinct partner ids and the exact row count."""
    return reports.approx_distinct_ids_per_space(read_syncs(spark, root))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) for the funnel, stated independently of the plans above
# --------------------------------------------------------------------------

# Every sync_log row with its parsed fields and funnel stage.
SYNC_STAGES_SQL = r"""
WITH checked AS (
  SELECT seq, arrival_ts, value, try(json(value)) AS j0 FROM sync_log
), parsed AS (
  SELECT seq, arrival_ts, value, coalesce(json_type(j0) = 'OBJECT', false) AS ok,
         CASE WHEN json_type(j0) = 'OBJECT' THEN j0 END AS j
  FROM checked
), fields AS (
  SELECT seq, arrival_ts, value, ok,
    j ->> '$.msg_type' AS msg_type,
    CASE WHEN json_type(j, '$.cookied') = 'BOOLEAN' THEN (j -> '$.cookied')::BOOLEAN END AS cookied,
    CASE WHEN json_type(j, '$.opt_out') = 'BOOLEAN' THEN (j -> '$.opt_out')::BOOLEAN END AS opt_out,
    j ->> '$.user_uid' AS user_uid,
    j ->> '$.partner_user_id' AS partner_user_id,
    j ->> '$.id_space' AS id_space,
    j ->> '$.user_agent' AS user_agent,
    j ->> '$.client_ip' AS client_ip,
    CASE WHEN json_type(j, '$.ts') IN ('UBIGINT', 'BIGINT') THEN try_cast(j ->> '$.ts' AS BIGINT) END AS ts
  FROM parsed
), lists AS (
  SELECT list_name, value,
         regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS trimmed,
         lower(regexp_extract(value, '([^:]*)$', 1)) AS tail
  FROM blocklist_entries
), flagged AS (
  SELECT f.*,
    regexp_full_match(coalesce(user_uid, ''), '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') AS uid_ok,
    (regexp_full_match(coalesce(user_uid, ''), '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
       AND lower(user_uid) IN (SELECT tail FROM lists WHERE list_name = 'user_id'))
    OR partner_user_id IN (SELECT value FROM lists WHERE list_name = 'partner_id') AS blocked_id,
    regexp_replace(user_agent, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') IN (SELECT trimmed FROM lists WHERE list_name = 'user_agent')
    OR regexp_replace(client_ip, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') IN (SELECT trimmed FROM lists WHERE list_name = 'ip') AS blocked_traffic,
    CASE WHEN id_space = 'a' THEN regexp_full_match(coalesce(partner_user_id, ''), '[0-9]+')
              AND try_cast(partner_user_id AS HUGEINT) <= 9223372036854775807
         ELSE true END AS partner_ok,
    CASE WHEN id_space = 'a' THEN coalesce(nullif(ltrim(partner_user_id, '0'), ''), '0') ELSE partner_user_id END AS partner_canon
  FROM fields f
)
SELECT *,
  CASE WHEN NOT ok THEN 'bad_json'
       WHEN msg_type IS DISTINCT FROM 'user_import' THEN 'other_type'
       WHEN NOT (coalesce(cookied, false) AND coalesce(NOT opt_out, false) AND user_uid IS NOT NULL AND partner_user_id IS NOT NULL) THEN 'no_consent'
       WHEN id_space IS NULL OR id_space NOT IN ('a', 'r', 'd') THEN 'other_space'
       WHEN coalesce(blocked_id, false) OR coalesce(blocked_traffic, false) THEN 'blocked'
       WHEN NOT uid_ok OR NOT coalesce(partner_ok, false) OR ts IS NULL THEN 'rejected'
       ELSE 'accepted' END AS stage,
  CASE WHEN NOT ok THEN 'bad_json' WHEN NOT uid_ok THEN 'bad_user_id'
       WHEN NOT coalesce(partner_ok, false) THEN 'bad_partner_id' WHEN ts IS NULL THEN 'missing_ts' END AS why
FROM flagged
"""

SYNC_FUNNEL_SQL = f"""
WITH s AS ({SYNC_STAGES_SQL})
SELECT count(*) AS raw,
  count(*) FILTER (WHERE stage NOT IN ('bad_json', 'other_type')) AS user_imports,
  count(*) FILTER (WHERE stage IN ('other_space', 'blocked', 'rejected', 'accepted')) AS consented,
  count(*) FILTER (WHERE stage IN ('blocked', 'rejected', 'accepted')) AS allowed_space,
  count(*) FILTER (WHERE stage IN ('rejected', 'accepted')) AS not_blocked,
  count(*) FILTER (WHERE stage = 'rejected') AS errors,
  2 * count(*) FILTER (WHERE stage = 'accepted') AS produced
FROM s
"""

SYNC_REJECTS_SQL = f"""
WITH s AS ({SYNC_STAGES_SQL})
SELECT seq, value, why AS reason FROM s WHERE stage IN ('bad_json', 'rejected')
"""

SYNC_INGEST_SQL = f"""
WITH s AS ({SYNC_STAGES_SQL}),
a AS (SELECT seq, lower(user_uid) || ':fpc' AS u, partner_canon || ':' || id_space AS p, ts FROM s WHERE stage = 'accepted')
SELECT seq, 'add' AS op, u AS src, p AS dst, 255 AS p8, 250 AS vendor, ts, 1 AS iter FROM a
UNION ALL
SELECT seq, 'add', p, u, 255, 250, ts, 1 FROM a
"""

FILTER_CONSENT_SQL = f"""
WITH s AS ({SYNC_STAGES_SQL})
SELECT seq FROM s WHERE stage IN ('other_space', 'blocked', 'rejected', 'accepted')
"""

FILTER_ID_SPACES_SQL = f"""
WITH s AS ({SYNC_STAGES_SQL})
SELECT seq, id_space FROM s WHERE stage IN ('blocked', 'rejected', 'accepted')
"""

EXCLUDE_BLOCKED_IDS_SQL = f"""
WITH s AS ({SYNC_STAGES_SQL})
SELECT seq FROM s WHERE stage IN ('blocked', 'rejected', 'accepted') AND NOT coalesce(blocked_id, false)
"""

EXCLUDE_BLOCKED_TRAFFIC_SQL = f"""
WITH s AS ({SYNC_STAGES_SQL})
SELECT seq FROM s WHERE stage IN ('rejected', 'accepted')
"""

READ_SYNCS_SQL = f"""
WITH s AS ({SYNC_STAGES_SQL})
SELECT seq, arrival_ts, cookied, opt_out, user_uid, partner_user_id, id_space, user_agent, client_ip, ts
FROM s WHERE stage NOT IN ('bad_json', 'other_type')
"""

REDELIVERED_SYNCS_SQL = """
SELECT min(seq) AS first_seq, count(*) AS copies, max(arrival_ts) AS last_arrival
FROM sync_log GROUP BY value HAVING count(*) > 1
"""

LATE_SYNC_LAG_SQL = f"""
WITH s AS ({SYNC_STAGES_SQL}),
r AS (SELECT CAST(arrival_ts AS DATE) AS arrival_date, epoch_ms(arrival_ts) - ts AS lag
      FROM s WHERE stage NOT IN ('bad_json', 'other_type') AND ts IS NOT NULL)
SELECT arrival_date, count(*) AS messages, count(*) FILTER (WHERE lag > 3600000) AS late,
       max(lag) AS max_lag_ms, count(*) FILTER (WHERE lag < 0) AS negative
FROM r GROUP BY arrival_date
"""

BLOCK_HUB_CANDIDATES_SQL = f"""
WITH d AS ({SYNC_INGEST_SQL}),
g AS (SELECT src AS vertex, count(DISTINCT dst) AS degree, count(*) AS messages FROM d GROUP BY src)
SELECT vertex, degree, messages FROM g
WHERE degree >= 30
  AND lower(regexp_extract(vertex, '^(.*):[^:]*$', 1)) NOT IN
      (SELECT lower(regexp_extract(value, '([^:]*)$', 1)) FROM blocklist_entries WHERE list_name = 'user_id')
  AND regexp_extract(vertex, '^(.*):[^:]*$', 1) NOT IN (SELECT value FROM blocklist_entries WHERE list_name = 'partner_id')
ORDER BY degree DESC, vertex
"""

SYNC_FUNNEL_BY_SPACE_SQL = f"""
WITH s AS ({SYNC_STAGES_SQL})
SELECT id_space, count(*) AS raw,
  count(*) FILTER (WHERE stage NOT IN ('bad_json', 'other_type')) AS user_imports,
  count(*) FILTER (WHERE stage IN ('other_space', 'blocked', 'rejected', 'accepted')) AS consented,
  count(*) FILTER (WHERE stage IN ('blocked', 'rejected', 'accepted')) AS allowed_space,
  count(*) FILTER (WHERE stage IN ('rejected', 'accepted')) AS not_blocked,
  count(*) FILTER (WHERE stage = 'rejected') AS errors,
  2 * count(*) FILTER (WHERE stage = 'accepted') AS produced
FROM s GROUP BY id_space
"""
