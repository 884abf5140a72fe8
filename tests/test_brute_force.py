"""Closure, propagation and the binary round trip against plain-Python versions on small inputs."""

import random
from itertools import product

import pytest
from idweave.sources import tables
from idweave.sources.changelog import restore_state


def q(a: int, b: int) -> int:
    return int((a / 255.0) * (b / 255.0) * 255.0 // 1)


def closure_py(edges: dict, thr: float) -> dict:
    best = dict(edges)
    changed = True
    while changed:
        changed = False
        by_src = {}
        for (s, d), p in best.items():
            by_src.setdefault(s, []).append((d, p))
        for k, nb in by_src.items():
            for (x, a), (y, b) in product(nb, nb):
                if x == y:
                    continue
                p = q(a, b)
                if p < 255.0 * thr:
                    continue
                for pair in ((y, x), (x, y)):
                    if best.get(pair, -1) < p:
                        best[pair] = p
                        changed = True
    return {k: v for k, v in best.items() if k[0] != k[1]}


def random_graph(seed: int, n: int = 14, m: int = 18):
    rnd = random.Random(seed)
    edges = {}
    for _ in range(m):
        a, b = rnd.sample(range(n), 2)
        p = rnd.choice([255, 250, 240, 230, 220, 204, 200, 150])
        edges[(f"{a}:r", f"{b}:r")] = p
        edges[(f"{b}:r", f"{a}:r")] = p
    return edges


def propagate_py(batches, thr=0.75, max_iter=3, max_edges=99, state=(), blocked=(), counters=None):
    """Batch-at-a-time rule, one round per iteration, on plain dicts.

    ``counters`` collects, per batch and round: deltas in, blocked hits, wasted,
    accepted, evictions, deltas out and stored edges."""
    state, blocked = dict(state), set(blocked)
    for number, batch in enumerate(batches):
        rows = [r for r in batch if r[1] not in blocked and r[2] not in blocked]
        n_in, hits = len(batch), len(batch) - len(rows)
        rows = [r for r in rows if r[1] != r[2]]
        for op, s, d, p8, v, ts, it in rows:
            if op == "retract":
                state.pop((s, d), None)
            if op == "drop_vertex":
                state = {k: c for k, c in state.items() if k[0] != s}
        cand, usable = {}, 0
        for op, s, d, p8, v, ts, it in rows:
            if op == "add" and p8:
                usable += 1
                c = (p8, v, ts, it)
                cur = cand.get((s, d))
                if cur is None or (-p8, ts, v, it) < (-cur[0], cur[2], cur[1], cur[3]):
                    cand[s, d] = c
        for it_no in range(1, max_iter + 1):
            acc = {k: c for k, c in cand.items() if k not in state or state[k][0] < c[0]}
            hubs = set()
            if it_no == 1 and max_edges is not None:
                counts = {}
                for (s, d), c in acc.items():
                    if c[3] == 1:
                        counts.setdefault(s, set()).add(d)
                hubs = {s for s, ds in counts.items() if len(ds) > max_edges}
                if hubs:
                    blocked |= hubs
                    acc = {k: c for k, c in acc.items() if k[0] not in hubs and k[1] not in hubs}
                    state = {k: c for k, c in state.items() if k[0] not in hubs and k[1] not in hubs}
            state.update(acc)
            stored = {}
            for (k, y), c in state.items():
                stored.setdefault(k, []).append((y, c))
            derived, n_out, n_blocked = {}, 0, 0
            for (k, x), (a, v, t1, it) in acc.items():
                if it >= max_iter or a < 255.0 * thr:
                    continue
                for y, (b, _, t2, _) in stored[k]:
                    p = q(a, b)
                    if y == x or b < 255.0 * thr or p < 255.0 * thr:
                        continue
                    for pair in ((y, x), (x, y)):
                        n_out += 1
                        if pair[0] in blocked or pair[1] in blocked:
                            n_blocked += 1
                            continue
                        c = (p, v, max(t1, t2), it + 1)
                        cur = derived.get(pair)
                        if cur is None or (-c[0], c[2], c[1], c[3]) < (-cur[0], cur[2], cur[1], cur[3]):
                            derived[pair] = c
            if counters is not None:
                counters[number, it_no] = (n_in, hits, usable - len(acc), len(acc), len(hubs), n_out, len(state))
            if not n_out:
                break
            cand, n_in, hits, usable = derived, n_out, n_blocked, n_out - n_blocked
    return {k: (c[0], c[1], c[2]) for k, c in state.items()}


def test_evict_hubs_job(spark, tmp_path):
    from idweave.plans import graph_jobs

    root = str(tmp_path)
    spark.createDataFrame(
        [("h:r", "1:r", 255, 250, 1), ("1:r", "h:r", 255, 250, 1), ("2:r", "3:r", 255, 250, 1)],
        "src string, dst string, p8 int, vendor int, ts bigint",
    ).write.parquet(f"{root}/graph_edges.parquet")
    rows = [(i, 4, "add", "h:r", f"{i}:r", 255, 250, 5, 1) for i in range(10, 14)]
    rows += [(20 + i, 7, "add", "h:r", f"{i}:r", 255, 250, 5, 1) for i in range(30, 34)]
    rows += [(40, 7, "add", "2:r", "9:r", 255, 250, 5, 2)]
    spark.createDataFrame(
        rows, "seq bigint, batch_id bigint, op string, src string, dst string, p8 int, vendor int, ts bigint, iter int"
    ).write.parquet(f"{root}/graph_deltas.parquet")
    got = sorted(tuple(r) for r in graph_jobs.evict_hubs(spark, root, max_edges=3).collect())
    assert got == [("blocked", "h:r", None, 4), ("retract", "1:r", "h:r", 4), ("retract", "h:r", "1:r", 4)]


def test_sync_messages_must_be_whole_and_times_integral(spark):
    from idweave.sources.syncs import parse_messages

    values = ['{"msg_type":"user_import","ts":1772}', '{"msg_type":"user_import","ts":"1772"}', '{"msg_type":"user_import"} junk',
              '{"a":1},{"a":2}', '{"msg_type":"user_import","ts":17.5}', "[1]", None]
    rows = parse_messages(spark.createDataFrame([(i, v) for i, v in enumerate(values)], "seq long, value string")).orderBy("seq").collect()
    assert [r.parsed for r in rows] == [True, True, False, False, True, False, False]
    assert [r.ts for r in rows][:5:4] == [1772, None] and rows[1].ts is None and rows[4].msg_type == "user_import"
