"""Jobs over the tables of a folder: each applies one operator to a whole table.

Every function takes ``(spark, root)``, where ``root`` holds the Parquet
tables.  Tokenizer files are found in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idweave.llm import (
    chat_format, decontamination, language_model, near_duplicates, packing, quality_rules, quality_votes, resampling,
    sentence_pieces, token_records, toxicity, url_filter, whitening,
)
from idweave.llm.text import fold
from idweave.llm.url_filter import Rule
from idweave.session import cut_lineage, work_path
from idweave.sources.tables import read_table

FOLDS = 5
URL_RULES = (
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations into training windows and report what the windows hold."""
    return chat_format.digests(chat_format.format_conversations(conversations, tokenizer_file("byte_bpe_50k.json")))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document with the smallest id that links between near copies reach."""
    return near_duplicates.near_duplicates(read_table(spark, root, "documents"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic, by a model that never saw the held-out fold's labels."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = toxicity.fit_on_labels(docs, read_table(spark, root, "labels"), FOLDS)
    scored = docs.select("doc_id", (fold(F.col("doc_id"), FOLDS) == 0).alias("held_out"), model.column(F.col("text")).alias("found"))
    return scored.select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
                         F.size("found.segments").alias("n_passages"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document is text of benchmark items, and of which."""
    found = decontamination.contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated",
                        F.size("close_item_ids").cast("long").alias("n_close_items"),
                        F.sha2(F.array_join("close_item_ids", ","), 256).alias("close_items_sha256"))


def token_record_digests(spark: SparkSession, root: str) -> DataFrame:
    """Write every document as a binary token record, and report what the files hold."""
    folder = work_path(spark, "token-records")
    files = token_records.write_records(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), folder)
    rows = token_records.read_records(spark, files, folder)
    return rows.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How good each document is, by the votes of labelled neighbours outside the held-out fold."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = quality_votes.fit_on_labels(docs, read_table(spark, root, "labels"), FOLDS)
    scored = docs.select("doc_id", (fold(F.col("doc_id"), FOLDS) == 0).alias("held_out"), model.column(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def sentence_piece_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SentencePiece ids, and whether they decode to its text."""
    return sentence_pieces.encode_documents(read_table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """The log probability of each document under word counts and under the attention model."""
    return language_model.score_documents(read_table(spark, root, "documents"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    return url_filter.filter_urls(read_table(spark, root, "pages"), URL_RULES)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Each document's counts and likelihood ratio, and whether the quality rules keep it."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = quality_rules.fit_on_labels(docs, read_table(spark, root, "labels"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return model.apply(docs).select("doc_id", *[f"quality.{c}" for c in (*counts, "base_failed", "kept", "ratio")])


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The leading whitened components of every embedding, quantised to 1/1024."""
    rows = read_table(spark, root, "embeddings").where(whitening.is_finite(F.col("embedding")))
    quantised = F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024) + F.lit(100_000).cast("long"))
    return whitening.whiten(rows.select("vec_id", quantised.alias("x")))


def target_resample(spark: SparkSession, root: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and which documents are drawn by it."""
    scored = resampling.resample(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return scored.select("doc_id", "n_features", "weight", "score", "rank")


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Which ids of each document lie where in the packed training sequences."""
    packed = packing.pack_documents(read_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))
    sequences = cut_lineage(packed.withColumn("sequence_id", F.monotonically_increasing_id()))
    pieces = sequences.select("sequence_id", "ids", F.explode("pieces").alias("p"))
    held = F.expr("substring(ids, cast(4 * p.offset + 1 as int), cast(4 * p.length as int))")
    return pieces.select("p.doc_id", "p.start", "p.length", F.crc32(held).alias("ids_crc32"), "p.doc_tokens", "sequence_id", "p.offset")
