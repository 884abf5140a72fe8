"""Partner crosswalk files: tab-separated lines of eight fields, no header.

Fields 1, 2, 4, 5 and 7 (0-based) are the left id and type, the right id and
type, and the rank.  Each input row is one line with its file and line number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIELDS = 8


def split_lines(lines: DataFrame) -> DataFrame:
    """Adds ``fields`` (the split line, one trailing CR removed) and ``n_fields``."""
    clean = F.regexp_replace("line", r"\r\z", "")
    fields = F.split(clean, "\t", -1)
    return lines.select("*", fields.alias("fields")).withColumn(
        "n_fields", F.when(F.col("line").isNull(), 0).otherwise(F.size("fields"))
    )


def read_crosswalk(lines: DataFrame) -> DataFrame:
    """One row per line with at least eight fields; text is kept as found."""
    f = F.col("fields")
    return (
        split_lines(lines)
        .filter(F.col("n_fields") >= FIELDS)
        .select(
            "line_id",
            "file_name",
            "line_no",
            f.getItem(1).alias("left_id"),
            f.getItem(2).alias("left_type"),
            f.getItem(4).alias("right_id"),
            f.getItem(5).alias("right_type"),
            f.getItem(7).alias("rank"),
        )
    )

