"""Binary keys, payload layout, range buckets, and a small propagation."""

from pyspark.sql import functions as F

from idweave.functions import ids
from idweave.operators.lookup import with_key


def java_hash16(text: str) -> int:
    h = 0
    for ch in text:
        h = (h * 31 + ord(ch)) & 0xFFFFFFFF
    return h & 0xFFFF


def registry(spark):
    rows = [("d", "string", "cookie"), ("a", "positive_long", "cookie"), ("r", "string", "cookie"),
            ("fpc", "uuid", "cookie"), ("idfa", "uuid", "mobile")]
    return spark.createDataFrame([(s, f, k, java_hash16(s)) for s, f, k in rows], "space string, format string, kind string, code int")


def test_binary_keys(spark):
    df = spark.createDataFrame(
        [("CESE1111:d",), ("CESE9999:d",), ("f81d4fae-7dec-11d0-a765-00a0c91e6bf6:fpc",), ("1:a",), ("x:unknown",)], "vertex string"
    )
    got = dict(with_key(df, "vertex", registry(spark)).select("vertex", "key_hex").collect())
    assert got["CESE1111:d"] == "03824c7400644345534531313131"
    assert got["CESE9999:d"] == "03860e7400644345534539393939"
    assert got["f81d4fae-7dec-11d0-a765-00a0c91e6bf6:fpc"] == "f81d4fae8cd9f81d4fae7dec11d0a76500a0c91e6bf6"
    assert got["1:a"] == "7fffffff00610000000000000002"
    assert got["x:unknown"] is None
    # Key order: 1:r sorts before 2:d.
    k = dict(with_key(spark.createDataFrame([("1:r",), ("2:d",)], "vertex string"), "vertex", registry(spark)).collect())
    assert k["1:r"] < k["2:d"]


def test_bucket_boundaries(spark):
    cases = {"00000000": 0, "33333332": 0, "33333333": 1, "66666665": 1, "66666666": 2,
             "99999998": 2, "99999999": 3, "cccccccb": 3, "cccccccc": 4, "ffffffff": 4}
    df = spark.createDataFrame([(k + "0064",) for k in cases], "k string")
    got = {r[0][:8]: r[1] for r in df.select("k", ids.key_bucket(F.col("k"), 5)).collect()}
    assert got == cases
