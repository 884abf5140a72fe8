"""Sync messages: one JSON object per row, as delivered by the sync topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

USER_IMPORT = "user_import"

# Fields of a sync message.  Strings keep their text as found; booleans that
# are not JSON booleans and times that are not JSON integers become null.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_type", T.StringType()),
        T.StructField("cookied", T.BooleanType()),
        T.StructField("opt_out", T.BooleanType()),
        T.StructField("user_uid", T.StringType()),
        T.StructField("partner_user_id", T.StringType()),
        T.StructField("id_space", T.StringType()),
        T.StructField("user_agent", T.StringType()),
        T.StructField("client_ip", T.StringType()),
        T.StructField("ts", T.LongType()),
    ]
)

LOG_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

SYNC_COLUMNS = [
    "seq",
    "arrival_ts",
    "cookied",
    "opt_out",
    "user_uid",
    "partner_user_id",
    "id_space",
    "user_agent",
    "client_ip",
    "ts",
]


def parse_messages(log: DataFrame) -> DataFrame:
    """All rows of a sync log with the message fields and a ``parsed`` flag.

    ``parsed`` is true when ``value`` is one JSON object and nothing else.
    ``ts`` is kept only when the JSON token is an integer that fits a bigint.
    """
    j = F.from_json("value", MESSAGE_SCHEMA)
    # As an element of an array, a value with anything after the object is no valid JSON.
    alone = F.coalesce(F.json_array_length(F.concat(F.lit("["), "value", F.lit("]"))) == 1, F.lit(False))
    return log.select(
        "*",
        (alone & F.json_object_keys("value").isNotNull()).alias("parsed"),
        j.getField("msg_type").alias("msg_type"),
        j.getField("cookied").alias("cookied"),
        j.getField("opt_out").alias("opt_out"),
        j.getField("user_uid").alias("user_uid"),
        j.getField("partner_user_id").alias("partner_user_id"),
        j.getField("id_space").alias("id_space"),
        j.getField("user_agent").alias("user_agent"),
        j.getField("client_ip").alias("client_ip"),
        j.getField("ts").alias("ts"),
    )


def user_imports(parsed: DataFrame) -> DataFrame:
    """Rows of :func:`parse_messages` that are user-import messages."""
    return parsed.filter(F.col("parsed") & (F.col("msg_type") == USER_IMPORT))


def read_syncs(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Parse the sync log at ``path`` and keep the user-import messages.

    One row per log row whose value is a JSON object with ``msg_type`` exactly
    ``user_import``; redelivered messages stay under their own ``seq``.  With
    ``streaming=True`` the log is read as a file stream with the same projection.
    """
    log = (
        spark.readStream.schema(LOG_SCHEMA).parquet(path)
        if streaming
        else spark.read.parquet(path)
    )
    return syncs_from_log(log)


def syncs_from_log(log: DataFrame) -> DataFrame:
    return user_imports(parse_messages(log)).select(*SYNC_COLUMNS)
