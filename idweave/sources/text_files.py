"""Folders of text files, plain or gzip-compressed, as one row per line.

A line ends at LF, CR or CRLF.  A compressed file that cannot be read to its end
is damaged: it is left out whole and reported, so a load takes either all of
a file or nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from idweave.session import cut_lineage

SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?(?=/)"
READ_BYTES = 1 << 20


class TextFolder(NamedTuple):
    lines: DataFrame  # line_id, file_name, line_no (null: unknown), line
    damaged: DataFrame  # file_name, reason


def _name_in(folder: str, path: Column) -> Column:
    """The part of ``path`` below ``folder``."""
    base = re.sub(r"/+", "/", re.sub(SCHEME, "", folder)).rstrip("/")
    return F.substring(F.regexp_replace(path, SCHEME, ""), len(base) + 2, 1 << 30)


def damaged_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(file_name, reason)`` of every compressed file that does not decompress to its end."""
    def tested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = FileSystem.from_uri(folder)
        for batch in batches:
            bad = []
            for name in batch.column(0).to_pylist():
                try:
                    with fs.open_input_stream(f"{base}/{name}", compression="gzip") as stream:
                        while stream.read(READ_BYTES):
                            pass
                except OSError as error:
                    bad.append({"file_name": name, "reason": str(error)})
            yield pa.RecordBatch.from_pylist(bad, pa.schema([("file_name", pa.string()), ("reason", pa.string())]))

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    names = files.select(_name_in(folder, F.col("path")).alias("file_name")).where(F.lower("file_name").endswith(".gz"))
    return names.repartition("file_name").mapInArrow(tested, "file_name string, reason string")


def read_text_folder(spark: SparkSession, folder: str) -> TextFolder:
    """The lines of all whole files below ``folder``, with each file's exact name, and the damaged files.

    ``line_id`` is unique and rises within a file.
    """
    damaged = cut_lineage(damaged_files(spark, folder))
    text = spark.read.option("recursiveFileLookup", "true").option("ignoreCorruptFiles", "true").text(folder)
    # This path comes as a URL, in which a plus is a plus and not a space.
    decoded = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    lines = text.select(F.monotonically_increasing_id().alias("line_id"), _name_in(folder, decoded).alias("file_name"),
                        F.lit(None).cast("bigint").alias("line_no"), F.col("value").alias("line"))
    return TextFolder(lines.join(damaged, "file_name", "left_anti").select("line_id", "file_name", "line_no", "line"), damaged)
