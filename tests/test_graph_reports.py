"""Cluster labels, capped closure, rebuilds, key ranges and estimates against plain Python."""

import random
from collections import Counter, defaultdict

import pytest

from helpers import root_of
from test_brute_force import closure_py, q
from idweave.plans import graph_jobs, interchange_jobs, sync_jobs
from idweave.sources import tables

ROOT = root_of("sf0.01")


def _edges(spark):
    return [(r.src, r.dst, r.p8) for r in tables.read_table(spark, ROOT, "graph_edges").collect()]


def components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[ra] = rb
    groups = defaultdict(list)
    for v in list(parent):
        groups[find(v)].append(v)
    return list(groups.values())


def capped_py(direct: dict, thr: float, max_iter: int) -> dict:
    state = {k: (p, 1) for k, p in direct.items()}
    frontier = dict(direct)
    for r in range(2, max_iter + 1):
        out = defaultdict(list)
        for (s, d), (p, _) in state.items():
            out[s].append((d, p))
        cand = {}
        for (k, x), a in frontier.items():
            if a < 255.0 * thr:
                continue
            for y, b in out[k]:
                if y == x or b < 255.0 * thr:
                    continue
                p = q(a, b)
                if p < 255.0 * thr:
                    continue
                for pair in ((y, x), (x, y)):
                    cand[pair] = max(cand.get(pair, -1), p)
        improved = {k: p for k, p in cand.items() if k not in state or state[k][0] < p}
        for k, p in improved.items():
            state[k] = (p, r)
        frontier = improved
        if not improved:
            break
    return {k: v for k, v in state.items() if k[0] != k[1]}


def test_closure_capped(spark):
    direct = {}
    for s, d, p in _edges(spark):
        direct[(s, d)] = max(direct.get((s, d), -1), p)
    got = {(r.src, r.dst): (r.p8, r.iter) for r in graph_jobs.closure_capped(spark, ROOT).collect()}
    assert got == capped_py(direct, 0.75, 3)


def test_closure_and_rebuild_after_retraction(spark):
    direct = {}
    for s, d, p in _edges(spark):
        direct[(s, d)] = max(direct.get((s, d), -1), p)
    got = {(r.src, r.dst): r.p8 for r in graph_jobs.closure(spark, ROOT).collect()}
    assert got == closure_py(direct, 0.75)
    retracted = {(r.src, r.dst) for r in tables.read_table(spark, ROOT, "graph_deltas").where("op = 'retract'").collect()}
    kept = {k: v for k, v in direct.items() if k not in retracted}
    got = {(r.src, r.dst): r.p8 for r in graph_jobs.rebuild_after_retraction(spark, ROOT).collect()}
    assert got == closure_py(kept, 0.75)


def test_retract_cascade(spark):
    edges = {(s, d) for s, d, _ in _edges(spark)}
    nbrs = defaultdict(set)
    for s, d in edges:
        nbrs[s].add(d)
    level = {(r.src, r.dst) for r in tables.read_table(spark, ROOT, "graph_deltas").where("op = 'retract'").collect()}
    gone = set(level)
    for _ in range(2):
        nxt = set()
        for k, x in level:
            for y in nbrs[k]:
                if y != x:
                    nxt |= {(y, x), (x, y)}
        gone |= nxt
        level = nxt
    got = {(r.src, r.dst) for r in graph_jobs.retract_edges_cascade(spark, ROOT).collect()}
    assert got == edges - gone


def test_cluster_labels_read_the_edges_once(spark, tmp_path):
    rows = [("1:a", "2:a", 255, 1, 1), ("2:a", "x:r", 255, 1, 1), ("3:a", "4:a", 200, 1, 1)]
    spark.createDataFrame(rows, "src string, dst string, p8 int, vendor int, ts bigint").write.parquet(f"{tmp_path}/stored")
    labels = graph_jobs.cluster_labels(spark.read.parquet(f"{tmp_path}/stored"), tables.registry(spark, ROOT))
    assert {(r.vertex, r.size) for r in labels.collect()} == {("1:a", 3), ("2:a", 3), ("x:r", 3)}
    assert not [f for f in labels.inputFiles() if f"{tmp_path}/stored" in f]


def _cascade_py(edges, retracted, max_iter):
    level, gone = set(retracted), set(retracted)
    for _ in range(max_iter - 1):
        met = {(x, y) for k, x in level for j, y in edges if j == k and y != x}
        level = met | {(y, x) for x, y in met}
        gone |= level
    return edges - gone


def test_key_ranges_and_skew(spark):
    rows = interchange_jobs.assign_key_ranges(spark, ROOT).collect()
    ordered = sorted(rows, key=lambda r: (r.key_hex, r.src))
    assert [r.pos for r in ordered] == list(range(1, len(rows) + 1))
    for r in rows:
        assert r.bucket == min(int(r.key_hex[:8], 16) // (4294967295 // 32), 31)
    per = defaultdict(Counter)
    for r in rows:
        per[r.src.rsplit(":", 1)[1]][r.bucket] += 1
    got = {r.space: r for r in interchange_jobs.key_range_skew(spark, ROOT).collect()}
    for space, c in per.items():
        counts = [c.get(b, 0) for b in range(32)]
        mean = sum(counts) / 32
        std = (sum((x - mean) ** 2 for x in counts) / 32) ** 0.5
        g = got[space]
        assert (g.vertices, g.min, g.max) == (sum(counts), min(counts), max(counts))
        assert abs(g.mean - mean) < 1e-9 and abs(g.stddev - std) < 1e-6


def test_approximate_reports(spark, duck_for):
    con = duck_for("sf0.01")
    exact = dict(con.sql(
        f"WITH s AS ({sync_jobs.SYNC_STAGES_SQL}) SELECT id_space, count(DISTINCT partner_user_id) FROM s "
        "WHERE stage NOT IN ('bad_json', 'other_type') AND id_space IS NOT NULL AND partner_user_id IS NOT NULL GROUP BY 1"
    ).fetchall())
    for r in sync_jobs.approx_distinct_ids_per_space(spark, ROOT).collect():
        assert abs(r.ids - exact[r.id_space]) <= 0.05 * exact[r.id_space] + 1
    degrees = sorted(Counter(s for s, _, _ in _edges(spark)).values())
    n = len(degrees)
    for r in graph_jobs.approx_degree_quantiles(spark, ROOT).collect():
        lo = sum(1 for d in degrees if d < r.degree)
        hi = sum(1 for d in degrees if d <= r.degree)
        assert lo - 0.01 * n <= r.q * n <= hi + 0.01 * n


def test_person_spend_and_reach(spark):
    reg = tables.registry(spark, ROOT)
    labels = {r.vertex: r.cluster for r in graph_jobs.cluster_labels(
        tables.read_table(spark, ROOT, "graph_edges"), reg, graph_jobs.COLLATE_MIN_P8).collect()}
    norm = {r.fact_id: r.vertex for r in graph_jobs.normalize_ids(spark, ROOT).collect()}
    per = defaultdict(list)
    for f in tables.read_table(spark, ROOT, "visit_facts").collect():
        v = norm.get(f.fact_id)
        if v in labels:
            per[labels[v]].append(f)
    got = {r.cluster: r for r in graph_jobs.person_spend(spark, ROOT).collect()}
    assert set(got) == set(per)
    for c, facts in per.items():
        g = got[c]
        assert g.visits == len(facts) and g.sites == len({f.site for f in facts})
        assert abs(g.spend - sum(f.amount for f in facts if f.amount is not None)) < 1e-6
        assert (g.first_ts, g.last_ts) == (min(f.event_ts for f in facts), max(f.event_ts for f in facts))
    kinds = {r.space: r.kind for r in reg.collect()}
    want = Counter((c, kinds.get(v.rsplit(":", 1)[1] if ":" in v else "", "unknown")) for v, c in labels.items())
    got = {(r.cluster, r.kind): r.vertices for r in graph_jobs.cross_device_reach(spark, ROOT).collect()}
    assert got == dict(want)
