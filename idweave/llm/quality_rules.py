"""Quality rules: counts of words, symbols and repetition, and a likelihood ratio against trusted text.

Two multinomials over hashed word 1-grams and 2-grams are counted, one over
every document and one over the trusted documents.  A document's score is the
mean over its n-grams of log(trusted / raw).  Text made of what trusted
documents avoid scores well below zero; ordinary text scores about zero or
above.  A document is kept when it passes the counts and its score reaches a
fixed threshold, so the same text always gets the same verdict.

Everything is a column expression over ``text``: scoring needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idweave.llm.text import words
from idweave.session import cut_lineage

BUCKETS = 16_384
SMOOTHING = 1.0
MIN_RATIO = -0.1
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = r"#*$%&|<>"


def _hashes(text_words: Column) -> Column:
    return F.transform(text_words, lambda w: F.xxhash64(w))


def _with_next(values: Column, following: Column) -> Column:
    """A hash of each value with the one at the next place of ``following``, while there is one."""
    n = F.greatest(F.size(following) - 1, F.lit(0))
    return F.zip_with(F.slice(values, 1, n), F.slice(following, 2, n), lambda a, b: F.xxhash64(a, b))


def _buckets(hashes: Column, buckets: int) -> Column:
    """Bucket of every word and of every pair of neighbours, from the words' hashes."""
    return F.transform(F.concat(hashes, _with_next(hashes, hashes)), lambda h: F.pmod(h, F.lit(buckets)).cast("int"))


def _windows(hashes: Column) -> Column:
    """A 64-bit hash of every 3-word window."""
    return _with_next(_with_next(hashes, hashes), F.slice(hashes, 2, F.greatest(F.size(hashes) - 1, F.lit(0))))


def _sorted_if_repeated(windows: Column) -> Column:
    """The windows with their places, sorted; empty when no window occurs twice, as in most texts."""
    placed = F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i")))
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), F.sort_array(placed)).otherwise(F.slice(placed, 1, 0))


def _words_covered(ordered: Column) -> Column:
    """Words inside a window that equals its neighbour in ``ordered``."""
    n = F.greatest(F.size(ordered) - 1, F.lit(0))
    places = F.zip_with(F.slice(ordered, 1, n), F.slice(ordered, 2, n), lambda x, y: F.when(
        x["w"] == y["w"], F.array(*(z["i"] + k for z in (x, y) for k in range(3)))).otherwise(F.array().cast("array<int>")))
    return F.size(F.array_distinct(F.flatten(places))).cast("long")


@dataclass(frozen=True)
class QualityRules:
    """Fitted rules.  ``weights[b]`` is the log ratio of bucket ``b``."""

    weights: tuple[float, ...]
    min_ratio: float = MIN_RATIO

    def apply(self, docs: DataFrame, name: str = "quality") -> DataFrame:
        """``docs`` with a struct column ``name`` (replaced if present).

        Fields: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
        ``n_repeat_words``, ``base_failed``, ``ratio`` (0.0 without words) and
        ``kept``.  A null or empty text has no words and fails.
        """
        text = F.coalesce(F.col("text"), F.lit(""))
        lines = F.filter(F.split(text, "\n"), lambda x: F.trim(x, F.lit(" \t\x0b\x0c\r")) != "")
        weights = F.lit(np.array(self.weights))
        keep = [c for c in docs.columns if c.lower() != name.lower()]
        # Arrays that are read more than once are columns of their own, so they are made once.
        own = {name: max(docs.columns, key=len) + f"_{name}" for name in ("words", "hashes", "windows", "ordered")}
        text_words, hashes, windows, ordered = (F.col(f"`{c}`") for c in own.values())
        rows = docs.withColumn(own["words"], words(F.col("text"))).withColumn(own["hashes"], _hashes(text_words))
        rows = rows.withColumn(own["windows"], _windows(hashes)).withColumn(own["ordered"], _sorted_if_repeated(windows))
        total = F.aggregate(_buckets(hashes, len(self.weights)), F.lit(0.0), lambda a, b: a + F.get(weights, b))
        rows = rows.select(*[F.col(f"`{c}`") for c in keep], F.explode(F.array(F.struct(
            F.size(text_words).cast("long").alias("n_words"),
            F.length(F.array_join(text_words, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            _words_covered(ordered).alias("n_repeat_words"),
            F.when(F.size(hashes) == 0, F.lit(0.0)).otherwise(total / (2 * F.size(hashes) - 1)).alias("ratio"),
        ))).alias(name))  # a filter on the result stays above the one-row explode, and costs nothing again
        n, repeated, ratio = (F.col(f"`{name}`.{field}") for field in ("n_words", "n_repeat_words", "ratio"))
        failed = (n < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n)
        return rows.withColumn(name, F.struct(
            f"`{name}`.*", failed.alias("base_failed"), (~failed & (ratio >= self.min_ratio)).alias("kept")))


def fit(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS, min_ratio: float = MIN_RATIO) -> QualityRules:
    """Count both multinomials over all ``docs``, one of them over those in ``trusted(doc_id)``.

    Each bucket gets ``SMOOTHING`` extra raw n-grams and their share of trusted
    ones, so what a small corpus hardly holds weighs nothing.  Without trusted
    text every weight is 0 and only the counts decide.
    """
    # Merged at every size: trusted ids grow with the corpus, so a broadcast would fit small ones only.
    marks = trusted.select("doc_id").distinct().withColumn("trusted", F.lit(1)).hint("merge")
    marked = docs.select("doc_id", "text").join(marks, "doc_id", "left")
    hashed = marked.select(F.col("trusted").isNotNull().alias("trusted"), _hashes(words(F.col("text"))).alias("hashes"))
    grams = hashed.select("trusted", F.explode(_buckets(F.col("hashes"), buckets)).alias("bucket"))
    counts = cut_lineage(grams.groupBy("bucket").agg(F.count("*").alias("raw"), F.count_if("trusted").alias("good")))
    raw, good = counts.agg(F.sum("raw"), F.sum("good")).first()
    if not good:
        return QualityRules((0.0,) * buckets, min_ratio)
    share = good / raw
    ratio = F.log((F.col("good") + SMOOTHING * share) / (F.col("raw") + SMOOTHING) / share)
    weights = [0.0] * buckets
    for bucket, weight in counts.select("bucket", ratio).collect():  # one row a bucket
        weights[bucket] = weight
    return QualityRules(tuple(weights), min_ratio)


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> QualityRules:
    """Rules whose trusted text is all documents labelled as good."""
    return fit(docs, cut_lineage(labels.where((F.col("quality") == 1) & F.col("doc_id").isNotNull()).select("doc_id").distinct()))
