"""Column expressions over text that several operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idweave.session import cut_lineage

WHITE_SPACE = r"[\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    only_ascii = F.length(text) == F.octet_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def words(text: Column, separators: str = WHITE_SPACE) -> Column:
    """The words of ``text`` between ``separators``, in order; none for a null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document, 0 to ``folds - 1``, from the crc32 of its id as text.  A null id is in fold 1."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds)), F.lit(1)).cast("int")


def labelled_sample(labels: DataFrame, label: str, max_rows: int, held_out_folds: int | None = None) -> DataFrame:
    """``(doc_id, label)`` of about ``max_rows`` labelled documents at most, the same ones on every run.

    Rows are chosen by a hash of their id, so the sample has a bounded size
    and may be broadcast.  With ``held_out_folds``, fold 0 is left out.  Rows
    with a null are dropped, and a repeated id counts once.
    """
    rows = labels.select("doc_id", F.col(label).cast("int").alias("label")).dropna()
    if held_out_folds:
        rows = rows.where(fold(F.col("doc_id"), held_out_folds) != 0)
    rows = rows.groupBy("doc_id").agg(F.max("label").alias("label"))
    share = max_rows / max(1, rows.count())
    if share < 1:
        rows = rows.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < int(share * 1_000_000))
    return cut_lineage(rows)
