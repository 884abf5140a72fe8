"""Table access by name under a root folder of Parquet tables, and the lookups jobs share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_path(root: str, name: str) -> str:
    """A file-stream source path for a table that may be one file or a folder of files.

    File stream sources need a folder or a glob; the trailing ``*`` matches
    the table itself in both layouts.
    """
    return table_path(root, name) + "*"


def registry(spark: SparkSession, root: str) -> DataFrame:
    """The id space registry ``(space, format, kind, code)``."""
    return read_table(spark, root, "id_spaces").select("space", "format", "kind", "code")


def vendors(spark: SparkSession, root: str) -> DataFrame:
    """Registered vendor codes ``(vendor_name, vendor)``."""
    return read_table(spark, root, "vendor_codes").select("vendor_name", "vendor")


def blocklists(spark: SparkSession, root: str):
    """The four sync blocklists from ``blocklist_entries``."""
    from idweave.operators.ingest import Blocklists

    return Blocklists.from_entries(read_table(spark, root, "blocklist_entries"))
