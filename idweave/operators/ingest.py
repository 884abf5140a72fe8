"""Ingest: turn sync messages and crosswalk lines into directed edge deltas.

Both ingests are narrow plans: parsing, filters and lookups against small,
size-checked broadcast tables, then one ``inline`` that emits every accepted
link in both directions.  No stage shuffles the input.
"""

from __future__ import annotations

from typing import NamedTuple, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idweave.functions import ids
from idweave.functions.probability import quantise
from idweave.operators.lookup import lookup_side, registry_columns
from idweave.sources.crosswalk import FIELDS, split_lines
from idweave.sources.syncs import USER_IMPORT, parse_messages

# Vendor codes used by the ingests: syncs are deterministic links ('AAT'),
# crosswalk files are probabilistic partner links ('CW').
VENDOR_SYNC = 250
VENDOR_CROSSWALK = 129

DEFAULT_SYNC_SPACES = ("a", "r", "d")
FIRST_PARTY_SPACE = "fpc"

# Crosswalk type codes and the id spaces they map to.
CROSSWALK_TYPES = {"0": "a", "1": "idfa", "9": "aaid", "14": "waid"}
MOBILE_SPACES = ("idfa", "aaid")

DELTA_COLUMNS = ["op", "src", "dst", "p8", "vendor", "ts", "iter"]


class Blocklists(NamedTuple):
    """The four blocklists, each a DataFrame with one string column ``value``."""

    user_ids: DataFrame
    partner_ids: DataFrame
    user_agents: DataFrame
    ips: DataFrame

    @staticmethod
    def from_entries(entries: DataFrame) -> "Blocklists":
        """Split a ``(list_name, value)`` table into the four lists."""

        def pick(name: str) -> DataFrame:
            return entries.filter(F.col("list_name") == name).select("value")

        return Blocklists(pick("user_id"), pick("partner_id"), pick("user_agent"), pick("ip"))


# --------------------------------------------------------------------------
# Sync messages
# --------------------------------------------------------------------------


def consent(df: DataFrame) -> Column:
    return (
        F.coalesce(F.col("cookied") == F.lit(True), F.lit(False))
        & F.coalesce(F.col("opt_out") == F.lit(False), F.lit(False))
        & F.col("user_uid").isNotNull()
        & F.col("partner_user_id").isNotNull()
    )


def filter_consent(syncs: DataFrame) -> DataFrame:
    """Keep syncs that are cookied, not opted out and carry both ids; a null flag drops the row."""
    return syncs.filter(consent(syncs))


def filter_id_spaces(syncs: DataFrame, spaces: Sequence[str] = DEFAULT_SYNC_SPACES) -> DataFrame:
    """Allow-list of partner id spaces, compared exactly (case matters)."""
    return syncs.filter(F.col("id_space").isin(list(spaces)))


def _flag_join(df: DataFrame, key: Column, lookup: DataFrame, lookup_key: Column, flag: str) -> DataFrame:
    """Adds boolean ``flag``: whether ``key`` is in the lookup (null keys never match)."""
    keys = lookup.select(lookup_key.alias(f"_{flag}_k")).where(F.col(f"_{flag}_k").isNotNull()).distinct()
    keys = lookup_side(keys.withColumn(flag, F.lit(True)))
    joined = df.withColumn(f"_{flag}_l", key).join(keys, F.col(f"_{flag}_l") == F.col(f"_{flag}_k"), "left")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False))).drop(f"_{flag}_l", f"_{flag}_k")


def with_blocklist_flags(syncs: DataFrame, lists: Blocklists) -> DataFrame:
    """Adds ``blocked_id`` and ``blocked_traffic`` flags.

    First-party ids match a ``user_id`` entry when both are UUIDs and equal
    ignoring case (the entry's UUID is the text after its last colon).
    Partner ids match exactly, in any space, with no trimming.  Agents and
    IPs match after trimming every character up to U+0020; nulls pass.
    """
    df = _flag_join(syncs, ids.canonical_uuid("user_uid"), lists.user_ids, ids.canonical_uuid(F.substring_index("value", ":", -1)), "_bu")
    df = _flag_join(df, F.col("partner_user_id"), lists.partner_ids, F.col("value"), "_bp")
    df = _flag_join(df, ids.java_trim("user_agent"), lists.user_agents, ids.java_trim("value"), "_ba")
    df = _flag_join(df, ids.java_trim("client_ip"), lists.ips, ids.java_trim("value"), "_bi")
    return (
        df.withColumn("blocked_id", F.col("_bu") | F.col("_bp"))
        .withColumn("blocked_traffic", F.col("_ba") | F.col("_bi"))
        .drop("_bu", "_bp", "_ba", "_bi")
    )


def exclude_blocked_ids(syncs: DataFrame, lists: Blocklists) -> DataFrame:
    """Drop syncs whose first-party id or partner id is blocklisted."""
    return with_blocklist_flags(syncs, lists).filter(~F.col("blocked_id")).drop("blocked_id", "blocked_traffic")


def exclude_blocked_traffic(syncs: DataFrame, lists: Blocklists) -> DataFrame:
    """Drop syncs from blocklisted user agents or IP addresses (trimmed, exact)."""
    return with_blocklist_flags(syncs, lists).filter(~F.col("blocked_traffic")).drop("blocked_id", "blocked_traffic")


def annotate_syncs(
    log: DataFrame,
    lists: Blocklists,
    registry: DataFrame,
    spaces: Sequence[str] = DEFAULT_SYNC_SPACES,
    user_space: str = FIRST_PARTY_SPACE,
) -> DataFrame:
    """Every sync log row with its funnel stage, reject reason and edge ends.

    Columns added: ``stage`` (one of bad_json, other_type, no_consent,
    other_space, blocked, rejected, accepted), ``reason`` (for bad_json and
    rejected rows), ``user_vertex`` and ``partner_vertex``.  The batch ingest,
    its rejects and the funnel counts all read this one annotated plan.
    """
    parsed = parse_messages(log)
    flagged = with_blocklist_flags(parsed, lists)
    reg = lookup_side(
        registry_columns(registry).select(F.col("space").alias("_ps"), F.col("format").alias("_pf"))
    )
    flagged = flagged.join(reg, flagged["id_space"] == reg["_ps"], "left")
    partner = ids.canonical_id(F.col("partner_user_id"), F.col("_pf"))
    user = ids.canonical_uuid("user_uid")
    is_import = F.col("parsed") & (F.col("msg_type") == USER_IMPORT)
    stage = (
        F.when(~F.col("parsed"), "bad_json")
        .when(~F.coalesce(is_import, F.lit(False)), "other_type")
        .when(~consent(flagged), "no_consent")
        .when(~F.coalesce(F.col("id_space").isin(list(spaces)), F.lit(False)), "other_space")
        .when(F.col("blocked_id") | F.col("blocked_traffic"), "blocked")
        .when(user.isNull() | partner.isNull() | F.col("ts").isNull(), "rejected")
        .otherwise("accepted")
    )
    reason = (
        F.when(~F.col("parsed"), "bad_json")
        .when(user.isNull(), "bad_user_id")
        .when(partner.isNull(), "bad_partner_id")
        .when(F.col("ts").isNull(), "missing_ts")
    )
    return flagged.select(
        "*",
        stage.alias("stage"),
        ids.make_vertex(user, user_space).alias("user_vertex"),
        ids.make_vertex(partner, F.col("id_space")).alias("partner_vertex"),
    ).withColumn("reason", F.when(F.col("stage").isin("bad_json", "rejected"), reason)).drop("_ps", "_pf")


def link_deltas(df: DataFrame, left: str, right: str, p8, vendor, ts, keep: Sequence[str] = ()) -> DataFrame:
    """Each row's link as two directed ``add`` deltas at iteration 1, in one scan."""
    def side(a: str, b: str) -> Column:
        return F.struct(F.col(a).alias("src"), F.col(b).alias("dst"))

    out = df.select(*keep, F.inline(F.array(side(left, right), side(right, left))), p8.alias("p8"), vendor.alias("vendor"), ts.alias("ts"))
    return out.select(*keep, F.lit("add").alias("op"), "src", "dst", F.col("p8").cast("int"), F.col("vendor").cast("int"), F.col("ts").cast("bigint"), F.lit(1).alias("iter"))


class SyncIngest(NamedTuple):
    deltas: DataFrame  # seq, op, src, dst, p8, vendor, ts, iter
    rejects: DataFrame  # seq, value, reason
    annotated: DataFrame


def syncs_to_deltas(
    log: DataFrame,
    lists: Blocklists,
    registry: DataFrame,
    spaces: Sequence[str] = DEFAULT_SYNC_SPACES,
    user_space: str = FIRST_PARTY_SPACE,
    vendor: int = VENDOR_SYNC,
) -> SyncIngest:
    """Whole sync ingest: parse, keep consented user imports in allowed spaces,
    drop blocklisted ids and traffic, validate both ids and emit the link
    ``user <-> partner`` with p8 255, the sync vendor and the message time."""
    ann = annotate_syncs(log, lists, registry, spaces, user_space)
    accepted = ann.filter(F.col("stage") == "accepted")
    deltas = link_deltas(accepted, "user_vertex", "partner_vertex", F.lit(255), F.lit(vendor), F.col("ts"), keep=["seq"])
    rejects = ann.filter(F.col("reason").isNotNull()).select("seq", "value", "reason")
    return SyncIngest(deltas, rejects, ann)


FUNNEL_COLUMNS = ["raw", "user_imports", "consented", "allowed_space", "not_blocked", "errors", "produced"]


def funnel_counts(annotated: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Funnel counts (one row, or one per ``by`` group); each stage is a subset of the one before."""
    s = F.col("stage")
    past = {
        "user_imports": ~s.isin("bad_json", "other_type"),
        "consented": s.isin("other_space", "blocked", "rejected", "accepted"),
        "allowed_space": s.isin("blocked", "rejected", "accepted"),
        "not_blocked": s.isin("rejected", "accepted"),
        "errors": s == "rejected",
    }
    out = annotated.groupBy(*by).agg(
        F.count(F.lit(1)).alias("raw"),
        *[F.count_if(c).alias(n) for n, c in past.items()],
        (F.count_if(s == "accepted") * 2).alias("produced"),
    )
    return out.select(*by, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in FUNNEL_COLUMNS])


def sync_funnel(log: DataFrame, lists: Blocklists, registry: DataFrame, **kw) -> DataFrame:
    return funnel_counts(annotate_syncs(log, lists, registry, **kw))


# --------------------------------------------------------------------------
# Identifier normalisation
# --------------------------------------------------------------------------


def normalize_ids(df: DataFrame, vertex_col: str, registry: DataFrame) -> DataFrame:
    """Validate and canonicalise a vertex column by its space's format.

    Adds ``norm_vertex`` (canonical ``<id>:<space>`` or null) and
    ``norm_reason``: null when valid, else ``null_input``, ``unknown_space``
    (space not registered, compared exactly) or ``bad_format``.
    """
    reg = lookup_side(
        registry_columns(registry).select(F.col("space").alias("_ns"), F.col("format").alias("_nf"))
    )
    v = F.col(vertex_col)
    keyed = df.withColumn("_nspace", F.when(ids.has_space(v), ids.vertex_space(v)))
    joined = keyed.join(reg, keyed["_nspace"] == reg["_ns"], "left")
    canon = ids.canonical_id(ids.vertex_id(v), F.col("_nf"))
    reason = (
        F.when(v.isNull(), "null_input")
        .when(F.col("_ns").isNull(), "unknown_space")
        .when(canon.isNull(), "bad_format")
    )
    return (
        joined.withColumn("norm_reason", reason)
        .withColumn("norm_vertex", F.when(F.col("norm_reason").isNull(), ids.make_vertex(canon, F.col("_ns"))))
        .drop("_nspace", "_ns", "_nf")
    )


# --------------------------------------------------------------------------
# Crosswalk files
# --------------------------------------------------------------------------

NUMBER_PATTERN = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def _type_space(type_col: Column) -> Column:
    expr = F.lit(None).cast("string")
    for code, space in reversed(list(CROSSWALK_TYPES.items())):
        expr = F.when(type_col == code, F.lit(space)).otherwise(expr)
    return expr


def annotate_crosswalk(
    lines: DataFrame,
    registry: DataFrame,
    min_probability: float = 0.75,
    mobile_space: str = "*",
) -> DataFrame:
    """Every crosswalk line with its parsed fields, score, vertices and outcome.

    ``outcome`` is ``invalid`` (blank or short line, non-numeric rank,
    ``p > 1``, or an id that fails its space's format), ``ignored`` (score
    below the threshold, unmapped or excluded type, or both ends the same
    vertex) or ``accepted``; invalid beats ignored.  ``reason`` names the
    first failing check.
    """
    f = F.col("fields")
    split = split_lines(lines)
    rank_text = ids.java_trim(f.getItem(7))
    numeric = F.coalesce(rank_text.rlike(NUMBER_PATTERN), F.lit(False))
    rank = F.when(numeric, rank_text.try_cast("double"))
    p = (F.lit(6.0) - rank) / F.lit(5.0)
    short = F.col("n_fields") < FIELDS
    df = split.select(
        "line_id",
        "file_name",
        "line_no",
        "line",
        short.alias("short"),
        F.when(~short, f.getItem(1)).alias("left_id"),
        F.when(~short, f.getItem(2)).alias("left_type"),
        F.when(~short, f.getItem(4)).alias("right_id"),
        F.when(~short, f.getItem(5)).alias("right_type"),
        F.when(~short, f.getItem(7)).alias("rank"),
        F.when(~short, p).alias("p"),
    )
    df = df.withColumn("left_space", _type_space(F.col("left_type"))).withColumn(
        "right_space", _type_space(F.col("right_type"))
    )
    reg = lookup_side(registry_columns(registry).select("space", "format"))
    for side in ("left", "right"):
        r = reg.select(F.col("space").alias(f"_{side}_s"), F.col("format").alias(f"{side}_format"))
        df = df.join(r, df[f"{side}_space"] == r[f"_{side}_s"], "left").drop(f"_{side}_s")
        canon = ids.canonical_id(F.col(f"{side}_id"), F.col(f"{side}_format"))
        df = df.withColumn(f"{side}_vertex", F.when(canon.isNotNull(), ids.make_vertex(canon, F.col(f"{side}_space"))))

    def excluded(side: str) -> Column:
        sp = F.col(f"{side}_space")
        if mobile_space == "*":
            return F.lit(False)
        return sp.isin(*MOBILE_SPACES) & (sp != F.lit(mobile_space))

    def bad_id(side: str) -> Column:
        return F.col(f"{side}_space").isNotNull() & F.col(f"{side}_vertex").isNull()

    p_col = F.col("p")
    reason = (
        F.when(F.col("short"), "short_line")
        .when(p_col.isNull(), "bad_rank")
        .when(p_col > 1.0, "rank_above_one")
        .when(bad_id("left"), "bad_left_id")
        .when(bad_id("right"), "bad_right_id")
        .when(p_col < F.lit(min_probability), "below_threshold")
        .when(F.col("left_space").isNull() | F.col("right_space").isNull(), "unmapped_type")
        .when(excluded("left") | excluded("right"), "excluded_space")
        .when(F.col("left_vertex") == F.col("right_vertex"), "same_vertex")
    )
    invalid = ["short_line", "bad_rank", "rank_above_one", "bad_left_id", "bad_right_id"]
    df = df.withColumn("reason", reason)
    outcome = F.when(F.col("reason").isNull(), "accepted").when(F.col("reason").isin(invalid), "invalid").otherwise("ignored")
    # Typing alone (without the score) keeps a line when both ends map, pass and differ.
    typed = (
        ~F.col("short")
        & F.col("left_vertex").isNotNull()
        & F.col("right_vertex").isNotNull()
        & ~excluded("left")
        & ~excluded("right")
        & (F.col("left_vertex") != F.col("right_vertex"))
    )
    scored = ~F.col("short") & p_col.isNotNull() & (p_col <= 1.0) & (p_col >= F.lit(min_probability))
    return df.withColumn("outcome", outcome).withColumn("typed", F.coalesce(typed, F.lit(False))).withColumn(
        "scored", F.coalesce(scored, F.lit(False))
    )


def score_crosswalk(annotated: DataFrame) -> DataFrame:
    """Lines whose rank is numeric and scores ``p = (6 - rank) / 5`` within [threshold, 1]."""
    return annotated.filter("scored").select("line_id", "p", quantise(F.col("p")).alias("p8"))


def type_crosswalk_ids(annotated: DataFrame) -> DataFrame:
    """Lines whose type codes map to allowed spaces and whose ids are valid and distinct."""
    return annotated.filter("typed").select("line_id", F.col("left_vertex").alias("src"), F.col("right_vertex").alias("dst"))


class EdgeBuild(NamedTuple):
    edges: DataFrame
    rejects: DataFrame


def make_edges(pairs: DataFrame, vendors: DataFrame, vendor_name: str, ts: int, keep: Sequence[str] = ("line_id",)) -> EdgeBuild:
    """Edges from scored pairs ``(src, dst, p)``: the vendor must be registered and
    ``0 <= p <= 1``; ``p8 = floor(p * 255)``.  Other pairs are rejected with a reason."""
    # The vendor is one value: resolve it with a left join on a constant key.
    code = lookup_side(
        vendors.filter(F.col("vendor_name") == vendor_name)
        .groupBy()
        .agg(F.min("vendor").alias("_vc"))
        .withColumn("_vk", F.lit(1))
    )
    joined = pairs.withColumn("_vk", F.lit(1)).join(code, "_vk", "left").drop("_vk")
    p = F.col("p")
    reason = F.when(F.col("_vc").isNull(), "unknown_vendor").when(p.isNull() | (p < 0) | (p > 1), "bad_probability")
    joined = joined.withColumn("_reason", reason)
    edges = joined.filter(F.col("_reason").isNull()).select(
        *keep, "src", "dst", quantise(p).alias("p8"), F.col("_vc").cast("int").alias("vendor"), F.lit(ts).cast("bigint").alias("ts")
    )
    rejects = joined.filter(F.col("_reason").isNotNull()).select(*keep, "src", "dst", "p", F.col("_reason").alias("reason"))
    return EdgeBuild(edges, rejects)


def symmetrize(edges: DataFrame) -> DataFrame:
    """Each edge and its reverse, with the same properties, at iteration 1.

    Duplicates are kept; ``reversed`` marks the swapped copy.
    """
    def side(a: str, b: str, rev: bool) -> Column:
        return F.struct(F.col(a).alias("src"), F.col(b).alias("dst"), F.lit(rev).alias("reversed"))

    return edges.select(
        F.col("src").alias("in_src"),
        F.col("dst").alias("in_dst"),
        "p8",
        "vendor",
        "ts",
        F.inline(F.array(side("src", "dst", False), side("dst", "src", True))),
    ).select("in_src", "in_dst", "reversed", "src", "dst", "p8", "vendor", "ts", F.lit(1).alias("iter"))


class CrosswalkLoad(NamedTuple):
    deltas: DataFrame  # line_id, op, src, dst, p8, vendor, ts, iter
    rejects: DataFrame  # line_id, file_name, line_no, line, reason
    report: DataFrame  # outcome, lines, messages
    annotated: DataFrame
    load_ts: int


def crosswalk_to_deltas(
    lines: DataFrame,
    registry: DataFrame,
    load_ts: int,
    min_probability: float = 0.75,
    mobile_space: str = "*",
    vendor: int = VENDOR_CROSSWALK,
) -> CrosswalkLoad:
    """Whole crosswalk load: parse, score, type and emit each accepted line as two
    directed deltas with one load time.  No blocklists apply to partner files."""
    if load_ts is None:
        raise ValueError("load_ts is required")
    ann = annotate_crosswalk(lines, registry, min_probability, mobile_space)
    accepted = ann.filter(F.col("outcome") == "accepted").withColumn("p8", quantise(F.col("p")))
    deltas = link_deltas(accepted, "left_vertex", "right_vertex", F.col("p8"), F.lit(vendor), F.lit(load_ts), keep=["line_id"])
    rejects = ann.filter(F.col("outcome") == "invalid").select("line_id", "file_name", "line_no", "line", "reason")
    return CrosswalkLoad(deltas, rejects, load_report(ann), ann, load_ts)


def load_rows(annotated: DataFrame, vendor: int, load_ts: int) -> DataFrame:
    """Two ``delta`` rows for each accepted line and a ``reject`` row for each invalid one."""
    def row(kind: str, src, dst, reason) -> Column:
        delta = kind == "delta"
        return F.struct(
            F.lit(kind).alias("kind"), F.lit("add" if delta else None).cast("string").alias("op"),
            src.cast("string").alias("src"), dst.cast("string").alias("dst"),
            (quantise(F.col("p")) if delta else F.lit(None)).cast("int").alias("p8"),
            F.lit(vendor if delta else None).cast("int").alias("vendor"), F.lit(load_ts if delta else None).cast("bigint").alias("ts"),
            F.lit(1 if delta else None).cast("int").alias("iter"), reason.cast("string").alias("reason"))

    none, left, right = F.lit(None), F.col("left_vertex"), F.col("right_vertex")
    both = F.array(row("delta", left, right, none), row("delta", right, left, none))
    made = F.when(F.col("outcome") == "accepted", both).when(F.col("outcome") == "invalid", F.array(row("reject", none, none, F.col("reason"))))
    return annotated.select("line_id", "file_name", "line_no", "line", F.inline(made))


def load_report(annotated: DataFrame) -> DataFrame:
    """Lines and produced messages per outcome (two messages per accepted line)."""
    return annotated.groupBy("outcome").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(F.col("outcome") == "accepted", 2).otherwise(0)).cast("bigint").alias("messages"),
    )
