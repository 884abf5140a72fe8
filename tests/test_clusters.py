"""Cluster reports against plain-Python versions, on made-up graphs."""

import datetime as dt
import random

from helpers import clusters
from idweave.operators.clusters import growth, source_dependence, split_groups

NAMES = [f"v{i:02d}|:a" for i in range(40)]


def split_py(edges, max_size):
    out = {}
    for v in {x for s, d, _ in edges for x in (s, d)}:
        for t in range(1, 256):
            group = clusters((s, d) for s, d, p8 in edges if p8 >= t).get(v, {v})
            if len(group) <= max_size or t == 255:
                out[v] = (min(group), len(group), t)
                break
    return out


def test_merged_people_are_split_at_the_lowest_limit_that_fits(spark):
    rnd = random.Random(3)
    edges = [(*rnd.choices(NAMES, k=2), rnd.choice([0, 1, 120, 192, 200, 201, 254, 255])) for _ in range(70)]
    edges += [(a, b, 255) for a, b in zip("ABCDEFG", "BCDEFGA")] + [("A", NAMES[0], 210), ("lone", "lone", 255)]
    df = spark.createDataFrame(edges, "src string, dst string, p8 int")
    names = sorted({x for s, d, _ in edges for x in (s, d)}, reverse=True)
    keys = spark.createDataFrame([(v, f"{i:04x}") for i, v in enumerate(names)], "vertex string, key_hex string")  # the least name has the greatest key
    for max_size in (5, 12):
        got = {r.vertex: (r.person, r["size"], r.min_p8) for r in split_groups(df, keys, max_size).collect()}
        assert got == split_py(edges, max_size)
    assert split_groups(df.limit(0), keys).count() == 0


def pairs(groups):
    return sum(len(c) * (len(c) - 1) // 2 for c in set(groups.values()))


def test_what_each_source_holds_together(spark):
    rnd = random.Random(8)
    adds = [(*rnd.choices(NAMES, k=2), rnd.choice([1, 1, 2, 7, None])) for _ in range(55)]
    adds += [(d, s, rnd.choice([1, 2])) for s, d, _ in adds[::4]] + adds[:5]
    stated = {}
    for s, d, vendor in adds:
        if s != d:
            stated.setdefault((min(s, d), max(s, d)), set()).add(vendor or 0)
    expected = set()
    for vendor in set().union(*stated.values()):
        rest = clusters(pair for pair, vendors in stated.items() if vendors != {vendor})
        expected.add((vendor, sum(vendor in x for x in stated.values()), sum(x == {vendor} for x in stated.values()), pairs(clusters(stated)) - pairs(rest)))
    df = spark.createDataFrame(adds, "src string, dst string, vendor int")
    assert {tuple(r) for r in source_dependence(df).collect()} == expected
    assert source_dependence(df.limit(0)).count() == 0


def test_growth_by_day_with_hubs(spark):
    rnd = random.Random(4)
    days = [dt.date(2026, 3, d) for d in (1, 2, 4, 5, 9)]
    seen = [(rnd.choice(days), rnd.choice(NAMES[:20]), rnd.choice(NAMES[20:]), rnd.randint(1, 3)) for _ in range(45)]
    seen += [(day, NAMES[0], f"{day}{i}", 1) for day in days[1:4] for i in range(2)] + [(dt.date(2026, 3, 7), None, None, 9)]
    expected = []
    for day in sorted({d for d, *_ in seen}):
        links = {(u, v) for d, u, v, _ in seen if d <= day and u}
        hubs = {x for x in {x for pair in links for x in pair} if len({pair for pair in links if x in pair}) > 4}
        groups = clusters((u, v) for u, v in links if not {u, v} & hubs)
        expected.append((day, sum(n for d, u, _, n in seen if d <= day and u), len(hubs), len(set(groups.values())), len(groups), 2 * pairs(groups)))
    df = spark.createDataFrame(seen, "day date, u string, v string, messages long")
    assert [tuple(r) for r in growth(df, max_edges=4).orderBy("day").collect()] == expected and expected[-1][2] > 0
    assert growth(df.limit(0)).count() == 0
