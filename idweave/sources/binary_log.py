"""Archived binary key/value records of vertices and their adjacency.

key:   prefix (4 bytes) + space code (2 bytes) + body
value: iter (1) + edge count (2, signed), then per edge
       ts (8) + key length (1, signed) + key + version (1) + p8 (1) + vendor (2)
All integers are big-endian.  A null value is a tombstone for the vertex.

Decoding runs on the hex text of each payload with a fold over the edge
count, so it stays inside Spark's expression engine.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idweave.functions import ids
from idweave.operators.lookup import lookup_side

# Smallest encoded edge, in hex digits: ts 8 + length 1 + version 1 + p8 1 + vendor 2 bytes.
MIN_EDGE_HEX = 2 * 13
EDGE_VERSION = 1


class ImportResult(NamedTuple):
    deltas: DataFrame
    rejects: DataFrame


def _signed(hex_col, bits: int):
    v = F.conv(hex_col, 16, 10).cast("decimal(20,0)")
    return F.when(v >= F.lit(str(2 ** (bits - 1))).cast("decimal(20,0)"), v - F.lit(str(2**bits)).cast("decimal(21,0)")).otherwise(v)


def _unsigned(hex_col):
    return F.conv(hex_col, 16, 10).cast("int")


def _parse_edges(v, count):
    """Fold over ``count`` edges of payload hex ``v`` starting after the 3-byte header."""
    init = F.struct(
        F.lit(6).alias("pos"),
        F.array().cast("array<struct<ts_hex:string,klen:int,key:string,ver:int,p8:int,vendor:int>>").alias("edges"),
    )

    def step(acc, _i):
        pos = acc["pos"]
        klen_raw = _unsigned(F.substring(v, pos + 17, 2))
        klen = F.when(klen_raw >= 128, klen_raw - 256).otherwise(klen_raw)
        safe = F.greatest(klen, F.lit(0))
        after_key = pos + 18 + 2 * safe
        edge = F.struct(
            F.substring(v, pos + 1, 16).alias("ts_hex"),
            klen.alias("klen"),
            F.substring(v, pos + 19, 2 * safe).alias("key"),
            _unsigned(F.substring(v, after_key + 1, 2)).alias("ver"),
            _unsigned(F.substring(v, after_key + 3, 2)).alias("p8"),
            _unsigned(F.substring(v, after_key + 5, 4)).alias("vendor"),
        )
        new_pos = F.when(klen < 0, F.lit(1 << 30)).otherwise(after_key + 8)
        return F.struct(new_pos.alias("pos"), F.array_append(acc["edges"], edge).alias("edges"))

    seq = F.when(count > 0, F.sequence(F.lit(1), count)).otherwise(F.array().cast("array<int>"))
    return F.aggregate(seq, init, step)


def _decode_key(df: DataFrame, key_col: str, registry: DataFrame, out: str) -> DataFrame:
    """Adds ``out``, the vertex text of a hex key, or null when its space code is unknown."""
    reg = lookup_side(
        registry.select(
            F.col("code").alias(f"{out}_code"),
            F.col("space").alias(f"{out}_space"),
            F.col("format").alias(f"{out}_format"),
        )
    )
    code = F.conv(F.substring(key_col, 9, 4), 16, 10).cast("int")
    keyed = df.withColumn(f"{out}_kcode", code)
    joined = keyed.join(reg, keyed[f"{out}_kcode"] == reg[f"{out}_code"], "left")
    body = F.substring(F.col(key_col), 13, 1 << 30)
    ident = ids.decode_key_body(body, F.col(f"{out}_format"))
    vertex = F.when(
        (F.length(key_col) >= 12) & F.col(f"{out}_space").isNotNull() & ident.isNotNull(),
        ids.make_vertex(ident, F.col(f"{out}_space")),
    )
    return joined.withColumn(out, vertex).drop(f"{out}_kcode", f"{out}_code", f"{out}_space", f"{out}_format")


def import_binary_log(records: DataFrame, registry: DataFrame, vendors: DataFrame) -> ImportResult:
    """Decode binary records into edge deltas; malformed records go to rejects with a reason.

    A record is rejected when its payload length does not match its edge count
    ("length_mismatch"), an edge has a version other than 1 ("bad_version"), or
    a key names an unregistered space ("unknown_space").  An unregistered vendor
    becomes 0 with p8 kept.  A null value gives one ``drop_vertex`` row.
    """
    v = F.lower(F.hex("value"))
    base = records.select("record_id", F.lower(F.hex("key")).alias("key_hex"), v.alias("v"))
    n = F.length("v")
    count = _signed(F.substring("v", 3, 4), 16).cast("int")
    parsed = base.select(
        "record_id",
        "key_hex",
        "v",
        _unsigned(F.substring("v", 1, 2)).alias("iter"),
        F.when(n >= 6, count).alias("count"),
    )
    fits = (F.col("count") >= 0) & (F.col("count") * MIN_EDGE_HEX <= n - 6)
    parsed = parsed.withColumn(
        "parse", F.when(F.col("v").isNotNull() & fits, _parse_edges(F.col("v"), F.col("count")))
    )
    reason = (
        F.when(F.col("v").isNull(), F.lit(None))
        .when(F.col("count").isNull() | ~fits, F.lit("length_mismatch"))
        .when(F.col("parse.pos") != n, F.lit("length_mismatch"))
        .when(F.exists("parse.edges", lambda e: e["ver"] != EDGE_VERSION), F.lit("bad_version"))
    )
    checked = _decode_key(parsed.withColumn("reason", reason), "key_hex", registry, "src")
    checked = checked.withColumn(
        "reason", F.when(F.col("reason").isNull() & F.col("src").isNull(), F.lit("unknown_space")).otherwise(F.col("reason"))
    )

    drops = checked.filter(F.col("v").isNull() & F.col("reason").isNull()).select(
        "record_id",
        F.lit("drop_vertex").alias("op"),
        "src",
        F.lit(None).cast("string").alias("dst"),
        F.lit(None).cast("int").alias("p8"),
        F.lit(None).cast("int").alias("vendor"),
        F.lit(None).cast("bigint").alias("ts"),
        F.lit(None).cast("int").alias("iter"),
    )

    edges = checked.filter(F.col("v").isNotNull() & F.col("reason").isNull()).select(
        "record_id", "src", "iter", F.explode("parse.edges").alias("e")
    )
    edges = _decode_key(edges.withColumn("dst_key", F.col("e.key")), "dst_key", registry, "dst")
    vend = lookup_side(vendors.select(F.col("vendor").alias("known_vendor")))
    edges = edges.join(vend, F.col("e.vendor") == F.col("known_vendor"), "left")
    bad_dst = F.max(F.col("dst").isNull().cast("int")).over(Window.partitionBy("record_id"))
    edges = edges.withColumn("bad_dst", bad_dst)
    adds = edges.filter(F.col("bad_dst") == 0).select(
        "record_id",
        F.lit("add").alias("op"),
        "src",
        "dst",
        F.col("e.p8").alias("p8"),
        F.coalesce(F.col("known_vendor"), F.lit(0)).alias("vendor"),
        _signed(F.col("e.ts_hex"), 64).cast("bigint").alias("ts"),
        F.col("iter").cast("int").alias("iter"),
    )
    rejects = checked.filter(F.col("reason").isNotNull()).select("record_id", "reason").unionByName(
        edges.filter(F.col("bad_dst") == 1).select("record_id", F.lit("unknown_space").alias("reason")).distinct()
    )
    return ImportResult(adds.unionByName(drops), rejects)
