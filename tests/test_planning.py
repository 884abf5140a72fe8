"""Planning and privacy jobs against plain-Python versions, on made-up graphs."""

import random
from collections import Counter

from helpers import clusters
from idweave.operators.ingest import Blocklists
from idweave.plans import privacy_jobs
from idweave.sources import tables


def churn_py(links, batches):
    found = Counter()
    for b in batches:
        before = clusters((u, v) for u, v, since, until in links if (since is None or since < b) and (until is None or until >= b))
        after = clusters((u, v) for u, v, since, until in links if (since is None or since <= b) and (until is None or until > b))
        for kind, own, other in (("merge", after, before), ("split", before, after)):
            for c in set(own.values()):
                parts = {other[v] for v in c if v in other}
                if len(parts) > 1:
                    found[b, kind, max(c), len(c), len(parts)] += 1
    return found


def test_opting_out_covers_what_is_certainly_the_same_person(spark):
    uid = "0a1b2c3d-0000-4000-8000-00000000000A"
    syncs = spark.createDataFrame([(uid, True), (uid.lower(), False), (f" {uid}", True), (None, True), ("x", True)], "user_uid string, opt_out boolean")
    out = privacy_jobs.opted_out_vertices(syncs)
    assert [r.vertex for r in out.collect()] == [f"{uid.lower()}:fpc"]
    labels = spark.createDataFrame([(f"{uid.lower()}:fpc", "1:a"), ("1:a", "1:a"), ("2:a", "3:a"), ("3:a", "3:a")], "vertex string, cluster string")
    assert {r.vertex for r in privacy_jobs.certainly_same(out, labels).collect()} == {f"{uid.lower()}:fpc", "1:a"}
