"""Jobs over partner crosswalk files: scan, score, type, build edges, load and resume.

Every stage reads one annotated plan (:func:`idweave.operators.ingest.annotate_crosswalk`):
each line is split once, its rank scored and both ends typed and validated
against the id space registry, so a load is one narrow pass over the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from idweave.operators import ingest
from idweave.operators.ordering import global_position
from idweave.session import work_path
from idweave.sources import delta_log, tables
from idweave.sources.crosswalk import read_crosswalk as scan_lines
from idweave.sources.text_files import read_text_folder

# Load time stamped on every edge of a file load (2026-04-01T00:00:00Z, epoch ms).
# A load must carry one explicit time; it is a parameter of every load job.
DEFAULT_LOAD_TS = 1775001600000

OUTCOMES = ("accepted", "ignored", "invalid")

# Messages already produced before the restart in the resume job.
DEFAULT_SKIP_MESSAGES = 1000


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, "crosswalk_lines")


def _annotated(spark: SparkSession, root: str, min_probability: float = 0.75, mobile_space: str = "*") -> DataFrame:
    return ingest.annotate_crosswalk(_lines(spark, root), tables.registry(spark, root), min_probability, mobile_space)


def read_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    """Lines with at least eight fields, split into ids, types and rank as found."""
    return scan_lines(_lines(spark, root))


def score_crosswalk(spark: SparkSession, root: str, min_probability: float = 0.75) -> DataFrame:
    """``line_id, p, p8`` of lines whose rank scores within [min_probability, 1]."""
    return ingest.score_crosswalk(_annotated(spark, root, min_probability))


def type_crosswalk_ids(spark: SparkSession, root: str, mobile_space: str = "*") -> DataFrame:
    """``line_id, src, dst``: lines whose both ends map to allowed spaces and valid, distinct vertices."""
    return ingest.type_crosswalk_ids(_annotated(spark, root, mobile_space=mobile_space))


def make_edges(spark: SparkSession, root: str, vendor_name: str = "CW", ts: int = DEFAULT_LOAD_TS) -> DataFrame:
    """Edges from typed and scored pairs; unknown vendors and bad probabilities are rejected."""
    ann = _annotated(spark, root)
    pairs = ann.where("typed and scored").select("line_id", F.col("left_vertex").alias("src"), F.col("right_vertex").alias("dst"), "p")
    return ingest.make_edges(pairs, tables.vendors(spark, root), vendor_name, ts).edges


def crosswalk_deltas(spark: SparkSession, root: str, load_ts: int = DEFAULT_LOAD_TS, min_probability: float = 0.75, mobile_space: str = "*") -> ingest.CrosswalkLoad:
    return ingest.crosswalk_to_deltas(_lines(spark, root), tables.registry(spark, root), load_ts, min_probability, mobile_space)


def run_crosswalk_load(load: ingest.CrosswalkLoad, out: str, batch_id: int = 0) -> None:
    """Write a load in one pass over its lines: deltas to ``out/rows/kind=delta/batch_id=N``
    (the delta log), invalid lines to ``out/rows/kind=reject`` and the outcome report to ``out/report``."""
    counts = Observation("crosswalk_load")
    seen = load.annotated.observe(counts, *[F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES])
    rows = ingest.load_rows(seen, ingest.VENDOR_CROSSWALK, load.load_ts)
    delta_log.write_batches(rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")), f"{out}/rows", ("kind", "batch_id"))
    report = [(o, n, 2 * n if o == "accepted" else 0) for o in OUTCOMES if (n := counts.get.get(o))]
    spark = load.annotated.sparkSession
    spark.createDataFrame(report, "outcome string, lines bigint, messages bigint").write.mode("overwrite").parquet(f"{out}/report")


def load_files(spark: SparkSession, folder: str, registry: DataFrame, out: str, load_ts: int = DEFAULT_LOAD_TS,
               min_probability: float = 0.75, mobile_space: str = "*") -> DataFrame:
    """Load every partner file below ``folder``, plain or compressed; returns the deltas with their file's name.

    ``out`` receives what :func:`run_crosswalk_load` writes, and damaged files with the reason under ``out/damaged``.
    """
    found = read_text_folder(spark, folder)
    run_crosswalk_load(ingest.crosswalk_to_deltas(found.lines, registry, load_ts, min_probability, mobile_space), out)
    found.damaged.write.mode("overwrite").parquet(f"{out}/damaged")
    return read_deltas(spark, out)


def read_deltas(spark: SparkSession, out: str) -> DataFrame:
    """The deltas that a load wrote under ``out``."""
    schema = "line_id bigint, file_name string, op string, src string, dst string, p8 int, vendor int, ts bigint, iter int, kind string, batch_id bigint"
    return spark.read.schema(schema).parquet(f"{out}/rows").where("kind = 'delta'").drop("kind")


def crosswalk_load(spark: SparkSession, root: str, load_ts: int = DEFAULT_LOAD_TS, min_probability: float = 0.75, mobile_space: str = "*") -> DataFrame:
    """Whole file load: accepted lines as two directed deltas each, written to a delta log
    with the invalid lines and the outcome report; returns the deltas."""
    load = crosswalk_deltas(spark, root, load_ts, min_probability, mobile_space)
    out = work_path(spark, "crosswalk_load")
    run_crosswalk_load(load, out)
    return read_deltas(spark, out).select("line_id", "op", "src", "dst", "p8", "vendor", "ts", "iter")


def crosswalk_load_report(spark: SparkSession, root: str, min_probability: float = 0.75, mobile_space: str = "*") -> DataFrame:
    """Lines and messages per outcome (accepted, ignored, invalid) of a load."""
    return ingest.load_report(_annotated(spark, root, min_probability, mobile_space))


def resume_load(load: ingest.CrosswalkLoad, skip_messages: int) -> DataFrame:
    """Deltas of a load restarted after ``skip_messages`` messages.

    Accepted lines are numbered in (file_name, line_no, line_id) order with a
    range-partitioned global numbering (no single-partition window); line
    ``i`` is emitted only when ``2 * i > skip_messages``.
    """
    if skip_messages < 0:
        raise ValueError("skip_messages must be at least 0")
    accepted = load.annotated.filter(F.col("outcome") == "accepted").select("line_id", "file_name", "line_no")
    numbered = global_position(accepted, [F.col("file_name"), F.col("line_no"), F.col("line_id")], out="accepted_no")
    keep = numbered.where(F.col("accepted_no") * 2 > F.lit(skip_messages)).select("line_id", "accepted_no")
    return load.deltas.join(keep, "line_id").select("line_id", "accepted_no", "op", "src", "dst", "p8", "vendor", "ts", "iter")


def crosswalk_load_resume(spark: SparkSession, root: str, skip_messages: int = DEFAULT_SKIP_MESSAGES, load_ts: int = DEFAULT_LOAD_TS) -> DataFrame:
    """Restart of a load part-way: only lines past the first ``skip_messages`` messages."""
    return resume_load(crosswalk_deltas(spark, root, load_ts), skip_messages)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB), stated independently of the plans above
# --------------------------------------------------------------------------

READ_CROSSWALK_SQL = r"""
WITH s AS (
  SELECT line_id, file_name, line_no, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f FROM crosswalk_lines
)
SELECT line_id, file_name, line_no, f[2] AS left_id, f[3] AS left_type, f[5] AS right_id, f[6] AS right_type, f[8] AS rank
FROM s WHERE len(f) >= 8
"""

SCORE_CROSSWALK_SQL = rf"""
WITH r AS ({READ_CROSSWALK_SQL}),
t AS (SELECT line_id, regexp_replace(rank, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS rk FROM r),
p AS (
  SELECT line_id, (6.0::DOUBLE - try_cast(rk AS DOUBLE)) / 5.0::DOUBLE AS p FROM t
  WHERE regexp_full_match(rk, '[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?')
)
SELECT line_id, p, CAST(floor(p * 255.0::DOUBLE) AS INTEGER) AS p8 FROM p WHERE p <= 1.0 AND p >= 0.75
"""

_UUID_RE = "[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"


def _canon_sql(id_col: str, fmt_col: str) -> str:
    return f"""CASE
    WHEN {fmt_col} = 'uuid' AND regexp_full_match({id_col}, '{_UUID_RE}') THEN lower({id_col})
    WHEN {fmt_col} = 'bare_uuid' AND regexp_full_match({id_col}, '[0-9a-fA-F]{{32}}') THEN lower({id_col})
    WHEN {fmt_col} = 'hex' AND regexp_full_match({id_col}, '([0-9a-fA-F]{{2}})+') THEN lower({id_col})
    WHEN {fmt_col} IN ('long', 'hashed_long', 'positive_long') AND regexp_full_match({id_col}, '[0-9]+')
         AND try_cast({id_col} AS HUGEINT) <= 9223372036854775807 THEN coalesce(nullif(ltrim({id_col}, '0'), ''), '0')
    WHEN {fmt_col} = 'string' THEN {id_col} END"""


# Every crosswalk line with its score, typed vertices and outcome, at threshold 0.75 and any mobile space.
CROSSWALK_OUTCOMES_SQL = rf"""
WITH s AS (
  SELECT line_id, file_name, line_no, line, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f FROM crosswalk_lines
), fields AS (
  SELECT line_id, file_name, line_no, len(f) < 8 AS short,
         CASE WHEN len(f) >= 8 THEN f[2] END AS left_id, CASE WHEN len(f) >= 8 THEN f[3] END AS left_type,
         CASE WHEN len(f) >= 8 THEN f[5] END AS right_id, CASE WHEN len(f) >= 8 THEN f[6] END AS right_type,
         CASE WHEN len(f) >= 8 THEN regexp_replace(f[8], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS rk
  FROM s
), scored AS (
  SELECT *,
    CASE WHEN regexp_full_match(rk, '[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?')
         THEN (6.0::DOUBLE - try_cast(rk AS DOUBLE)) / 5.0::DOUBLE END AS p,
    CASE left_type WHEN '0' THEN 'a' WHEN '1' THEN 'idfa' WHEN '9' THEN 'aaid' WHEN '14' THEN 'waid' END AS ls,
    CASE right_type WHEN '0' THEN 'a' WHEN '1' THEN 'idfa' WHEN '9' THEN 'aaid' WHEN '14' THEN 'waid' END AS rs
  FROM fields
), typed AS (
  SELECT sc.*, {_canon_sql('left_id', 'lf.format')} || ':' || ls AS lv, {_canon_sql('right_id', 'rf.format')} || ':' || rs AS rv
  FROM scored sc LEFT JOIN id_spaces lf ON lf.space = sc.ls LEFT JOIN id_spaces rf ON rf.space = sc.rs
)
SELECT *,
  CASE WHEN short THEN 'short_line' WHEN p IS NULL THEN 'bad_rank' WHEN p > 1.0 THEN 'rank_above_one'
       WHEN ls IS NOT NULL AND lv IS NULL THEN 'bad_left_id' WHEN rs IS NOT NULL AND rv IS NULL THEN 'bad_right_id'
       WHEN p < 0.75 THEN 'below_threshold' WHEN ls IS NULL OR rs IS NULL THEN 'unmapped_type'
       WHEN lv = rv THEN 'same_vertex' END AS reason
FROM typed
"""

CROSSWALK_LOAD_REPORT_SQL = f"""
WITH o AS ({CROSSWALK_OUTCOMES_SQL}),
k AS (SELECT CASE WHEN reason IS NULL THEN 'accepted'
                  WHEN reason IN ('short_line', 'bad_rank', 'rank_above_one', 'bad_left_id', 'bad_right_id') THEN 'invalid'
                  ELSE 'ignored' END AS outcome FROM o)
SELECT outcome, count(*) AS lines, CASE WHEN outcome = 'accepted' THEN 2 * count(*) ELSE 0 END AS messages
FROM k GROUP BY outcome
"""

TYPE_CROSSWALK_IDS_SQL = f"""
WITH o AS ({CROSSWALK_OUTCOMES_SQL})
SELECT line_id, lv AS src, rv AS dst FROM o WHERE NOT short AND lv IS NOT NULL AND rv IS NOT NULL AND lv <> rv
"""

MAKE_EDGES_SQL = f"""
WITH o AS ({CROSSWALK_OUTCOMES_SQL})
SELECT line_id, lv AS src, rv AS dst, CAST(floor(p * 255.0::DOUBLE) AS INTEGER) AS p8,
       (SELECT min(vendor) FROM vendor_codes WHERE vendor_name = 'CW') AS vendor, {DEFAULT_LOAD_TS}::BIGINT AS ts
FROM o WHERE NOT short AND lv IS NOT NULL AND rv IS NOT NULL AND lv <> rv AND p <= 1.0 AND p >= 0.75
"""

CROSSWALK_LOAD_SQL = f"""
WITH o AS ({CROSSWALK_OUTCOMES_SQL}),
a AS (SELECT line_id, lv, rv, CAST(floor(p * 255.0::DOUBLE) AS INTEGER) AS p8 FROM o WHERE reason IS NULL)
SELECT line_id, 'add' AS op, lv AS src, rv AS dst, p8, 129 AS vendor, {DEFAULT_LOAD_TS}::BIGINT AS ts, 1 AS iter FROM a
UNION ALL
SELECT line_id, 'add', rv, lv, p8, 129, {DEFAULT_LOAD_TS}::BIGINT, 1 FROM a
"""

CROSSWALK_LOAD_RESUME_SQL = f"""
WITH o AS ({CROSSWALK_OUTCOMES_SQL}),
a AS (SELECT line_id, lv, rv, CAST(floor(p * 255.0::DOUBLE) AS INTEGER) AS p8,
             row_number() OVER (ORDER BY file_name, line_no, line_id) AS accepted_no
      FROM o WHERE reason IS NULL),
k AS (SELECT * FROM a WHERE 2 * accepted_no > {DEFAULT_SKIP_MESSAGES})
SELECT line_id, accepted_no, 'add' AS op, lv AS src, rv AS dst, p8, 129 AS vendor, {DEFAULT_LOAD_TS}::BIGINT AS ts, 1 AS iter FROM k
UNION ALL
SELECT line_id, accepted_no, 'add', rv, lv, p8, 129, {DEFAULT_LOAD_TS}::BIGINT, 1 FROM k
"""
