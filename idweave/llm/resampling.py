"""Importance resampling: draw the documents whose n-grams look most like a target's.

Every run of one to three words is a feature, hashed into a bucket.  A
bucket's gain says how much more often the target holds it than the corpus
does; a document's weight is the sum of its features' gains, and noise from a
hash of its id turns taking the highest scores into drawing without
replacement.

Features are found by overlapped scanning: separators are collapsed to single
spaces, and one regular expression then matches at every word, its groups being
the next words of the run.  The buckets of all features are written once, so
texts are read and scanned a single time.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idweave.operators.ordering import global_position
from idweave.session import cut_lineage

BUCKETS = 10_000
MIN_WORDS = 20
PERCENT = 5
SEED = 42
# Lower case for A-Z, and a space for every ASCII character that is no letter or digit.
FOLDED = bytes(c if c > 0x7F or chr(c).isalnum() else 0x20 for c in range(256)).lower()
# From the start of a word: the word, and the next two with the space before each.
RUNS = regex.compile(rb"(?<![^ ])([^ ]++)( [^ ]++)?( [^ ]++)?(?![^ ])")


def feature_hashes(text: str) -> np.ndarray:
    """The crc32 of every run of one to three words of ``text``, repeats included."""
    words = b" ".join(text.encode().translate(FOLDED).split())
    found = []
    for match in RUNS.finditer(words, overlapped=True):
        one, two, three = match.groups(b"")
        found.append(one := crc32(one))
        found.append(two := crc32(two, one))
        found.append(crc32(three, two))
    runs = np.array(found, dtype=np.uint32).reshape(-1, 3)
    # The last two words begin no longer run.
    return np.concatenate([runs[:, 0], runs[:-1, 1], runs[:-2, 2]])


def feature_buckets(texts: DataFrame, keep: list[str], buckets: int = BUCKETS) -> DataFrame:
    """``keep``, ``n_words`` and ``buckets``: the bucket of each feature, in two bytes.  A null text has none."""
    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, found = [], []
            for text in batch.column("text"):
                hashes = feature_hashes(text.as_py() or "")
                counts.append((len(hashes) + 3) // 3 if len(hashes) > 1 else len(hashes))
                found.append((hashes % buckets).astype("<u2").tobytes())
            columns = [batch.column(c) for c in keep] + [pa.array(counts, pa.int64()), pa.array(found, pa.binary())]
            yield pa.record_batch(columns, names=[*keep, "n_words", "buckets"])

    rows = texts.select(*keep, "text")
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name in keep)
    return rows.mapInArrow(scanned, f"{types}{', ' if keep else ''}n_words long, buckets binary")


def bucket_counts(features: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features fall into each bucket.  One row for each bucket reaches the driver."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for row in batch.column(0):
                total += np.bincount(np.frombuffer(row.as_py(), dtype="<u2"), minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.record_batch([pa.array(held), pa.array(total[held])], names=["bucket", "n"])

    rows = features.select("buckets").mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(buckets, dtype=np.int64)
    counts[[r.bucket for r in rows]] = [r.n for r in rows]
    return counts


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, a thousand times the log ratio of its smoothed shares in the target and in the source, rounded down."""
    size = len(source)
    ratio = ((target + 1) * (source.sum() + size)).astype(float) / ((source + 1) * (target.sum() + size)).astype(float)
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(features: DataFrame, gain: np.ndarray) -> DataFrame:
    """``doc_id, n_words, n_features`` and ``weight``, the sum of the features' gains."""
    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [np.frombuffer(b.as_py(), dtype="<u2") for b in batch.column("buckets")]
            yield pa.record_batch([batch.column("doc_id"), batch.column("n_words"), pa.array([len(b) for b in held], pa.int64()),
                                   pa.array([int(gain[b].sum()) for b in held], pa.int64())],
                                  names=["doc_id", "n_words", "n_features", "weight"])

    return features.mapInArrow(weighed, "doc_id long, n_words long, n_features long, weight long")


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, from a hash of the id: the same on every run."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000.0 * F.log(-F.log(share)))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score, rank`` of every document; those drawn have a rank.

    Of the documents with ``min_words`` words or more, ``percent`` per cent
    (rounded down) are drawn, by falling score, ties by rising doc_id.  A null
    or empty text has no features and weight 0.  A null doc_id hashes as empty
    text and comes last among ties; rows that repeat an id are documents of
    their own, with equal noise.  Without a target text, all gains come from the
    corpus alone.  Other columns are not read.
    """
    features = cut_lineage(feature_buckets(docs.withColumn("doc_id", F.col("doc_id").cast("long")), ["doc_id"]))
    gain = gains(bucket_counts(features), bucket_counts(feature_buckets(target, [])))
    scored = cut_lineage(weigh(features, gain).withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)))
    long_enough = F.col("n_words") >= min_words
    drawn = percent * scored.where(long_enough).count() // 100
    order = [long_enough.desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    ranked = global_position(scored, order, out="rank")
    return ranked.withColumn("rank", F.when(long_enough & (F.col("rank") <= drawn), F.col("rank")))
