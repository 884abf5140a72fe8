"""From raw documents to token ids: filter, deduplicate, decontaminate and encode.

Each stage reads what the one before it kept.  The outputs are Parquet tables
in the shared folder named by ``spark.checkpoint.dir``.  All stages but the last
return the columns they were given, whatever their names.  A null text is
empty, so the first stage rejects it, and no documents give none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idweave.llm import decontamination, near_duplicates, quality_rules, sentence_pieces, toxicity
from idweave.llm.jobs import tokenizer_file
from idweave.session import cut_lineage, work_path
from idweave.sources.tables import read_table


def free_name(docs: DataFrame) -> str:
    """A name that no column of ``docs`` has."""
    return max(docs.columns, key=len).replace(".", "_") + "_own"


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number of its own for each row, and that column's name: ids may be null or repeated."""
    row = free_name(docs)
    return cut_lineage(docs.withColumn(row, F.monotonically_increasing_id())), row


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, each row judged by its own text."""
    model, verdict = quality_rules.fit_on_labels(docs, read_table(spark, sf_dir, "labels")), free_name(docs)
    return model.apply(docs, verdict).where(f"`{verdict}`.kept").drop(verdict)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose passages do not make them toxic, each row judged by its own text."""
    model = toxicity.fit_on_labels(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(model.column(F.col("text"))["score"] < 0.5)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id.

    Rows are compared by their texts alone: two texts under one id both stay,
    and a repeated row goes.  A document without an id stays only where its
    whole group has none.  Texts without words are copies of nothing.
    """
    docs, row = numbered(docs)
    groups = near_duplicates.near_duplicates(docs.select(F.col(row).alias("doc_id"), "text"))
    members = docs.select("doc_id", row).join(groups.select(F.col("doc_id").alias(row), "component_id"), row)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(row).alias("row")))
    kept = cut_lineage(members.groupBy("component_id").agg(first.alias("first")).select(F.col("first.row").alias(row)))
    return docs.join(kept, row, "left_semi").drop(row)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any benchmark passage, as it is or edited, each row judged by its own text."""
    docs, row = numbered(docs)
    found = decontamination.contamination(docs.select(F.col(row).alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark"))
    hit = cut_lineage(found.where("contaminated or size(close_item_ids) > 0").select(F.col("doc_id").alias(row)))
    return docs.join(hit, row, "left_anti").drop(row)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' SentencePiece ids."""
    return sentence_pieces.encode_documents(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality rules", keep_good),
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_copy),
    ("benchmark decontamination", drop_contaminated),
    ("SentencePiece ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    folder = work_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
