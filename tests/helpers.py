"""Comparison of Spark results with rows from DuckDB or from plain Python."""

import datetime as dt
import math
import os
from collections import Counter


def root_of(name: str) -> str:
    """The folder of one set of test tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v).hex()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def spark_rows(df):
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def duck_rows(con, sql):
    return Counter(tuple(_norm(x) for x in r) for r in con.sql(sql).fetchall())


def assert_same(left: Counter, right: Counter, limit: int = 5):
    if left != right:
        only_left = list((left - right).items())[:limit]
        only_right = list((right - left).items())[:limit]
        raise AssertionError(
            f"results differ: {sum((left - right).values())} rows only in Spark {only_left}; "
            f"{sum((right - left).values())} rows only in the reference {only_right}"
        )


def clusters(links):
    """Each vertex of ``links`` with the frozen set of its component."""
    group = {}
    for u, v in links:
        joined = group.get(u, frozenset([u])) | group.get(v, frozenset([v]))
        for x in joined:
            group[x] = joined
    return group
