"""Toxic passages as maximum-scoring segments over token log-odds.

Terms are lower-case words and the stems of their first four letters.  Each
gets the log-odds of toxic against clean labelled documents under a Dirichlet
prior proportional to its overall frequency.  Terms whose log-odds are clearly
positive form the lexicon; every other word costs ``DRIFT``.  One linear scan
finds all maximal segments of a text.  A segment's score S has the expected
number of chance occurrences E = n * exp(-lambda * S) in a clean text of n
words, where lambda solves sum(p * exp(lambda * s)) = 1 over the clean
frequencies.  The evidence of all significant segments is turned into a
probability by a logistic curve fitted to the labels.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idweave.llm.text import labelled_sample
from idweave.session import cut_lineage

WORD = re.compile(r"[^\W\d_]+")
STEM = 4
DRIFT = 0.05
PRIOR = 10.0
MIN_Z = 5.0
MIN_LOG_ODDS = 1.5
MAX_TERMS = 50_000
NO_SEGMENT = -6.0
TRAINING_ROWS = 40_000
RESULT = "score double, segments array<struct<first_word:int,last_word:int,score:double>>"


class Segment(NamedTuple):
    first: int
    last: int
    score: float


def maximal_segments(hits: list[tuple[int, float]], drift: float = DRIFT) -> list[Segment]:
    """All maximal scoring segments, in order.

    ``hits`` are (place, score) of the scored words in ascending place; every
    word between costs ``drift``.  Each segment knows the last one before it
    with a lower total at its start, so no search passes a segment twice and
    the scan is linear.
    """
    found: list[tuple[int, int, float, float, int]] = []  # first, last, total before it, total after it, last lower one
    total, place = 0.0, -1
    for at, score in hits:
        total -= drift * (at - place - 1)
        place, first, before = at, at, total
        total += score
        lower = len(found) - 1
        while True:
            while lower >= 0 and found[lower][2] >= before:
                lower = found[lower][4]
            if lower < 0 or found[lower][3] >= total:
                break
            first, _, before, _, below = found[lower]
            del found[lower:]
            lower = below
        found.append((first, at, before, total, lower))
    return [Segment(a, b, after - before) for a, b, before, after, _ in found]


@dataclass(frozen=True)
class ToxicityModel:
    """``words`` and ``stems`` hold the log-odds of the lexicon; the last three calibrate."""

    words: dict[str, float]
    stems: dict[str, float]
    decay: float = 1.0
    slope: float = 1.0
    intercept: float = -1.0

    def segments(self, text: str | None) -> tuple[list[Segment], int]:
        """The maximal segments of a text and its number of words."""
        tokens = WORD.findall((text or "").lower())
        known, stems = self.words, self.stems
        hits = [(i, known.get(w) or stems[w[:STEM]]) for i, w in enumerate(tokens) if w in known or w[:STEM] in stems]
        return maximal_segments(hits), len(tokens)

    def evidence(self, segments: list[Segment], n_words: int) -> float:
        """Minus the log10 of the expected chance occurrences: of the best segment, plus
        those of the other significant ones.  ``NO_SEGMENT`` without any."""
        size = math.log(n_words + 1)
        each = sorted((self.decay * s.score - size for s in segments), reverse=True)
        return (each[0] + sum(x for x in each[1:] if x > 0)) / math.log(10) if each else NO_SEGMENT

    def probability(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, self.slope * evidence + self.intercept))))

    def column(self, text: Column) -> Column:
        """A struct per text: ``score`` (0 to 1) and the significant ``segments`` by word places.

        A null or empty text has no segment and gets the lowest score.
        """
        model = self

        @F.pandas_udf(RESULT)
        def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for texts in batches:
                scores, passages = [], []
                for text in texts:
                    segments, n = model.segments(text)
                    scores.append(model.probability(model.evidence(segments, n)))
                    limit = math.log(n + 1)
                    passages.append([{"first_word": s.first, "last_word": s.last, "score": s.score}
                                     for s in segments if model.decay * s.score > limit])
                yield pd.DataFrame({"score": scores, "segments": passages})

        return scored(text)


def _decay(rates: np.ndarray, scores: np.ndarray, drift: float = DRIFT) -> float:
    """The positive root of sum(p * exp(x * s)) = 1 for clean text."""
    rest = max(0.0, 1 - rates.sum())
    low, high = 1e-6, 20.0
    for _ in range(60):
        mid = (low + high) / 2
        if rest * math.exp(-mid * drift) + float((rates * np.exp(np.minimum(mid * scores, 700))).sum()) > 1:
            high = mid
        else:
            low = mid
    return low


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-2) -> tuple[float, float]:
    """Slope and intercept of a one-variable logistic fit, by Newton steps with a small ridge."""
    design, beta = np.column_stack([x, np.ones_like(x)]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        gradient = design.T @ (y - p) - penalty * beta
        curvature = (design * (p * (1 - p))[:, None]).T @ design + penalty * np.eye(2)
        beta = beta + np.clip(np.linalg.solve(curvature, gradient), -2, 2)
    return max(0.0, float(beta[0])), float(beta[1])


def fit(labelled: DataFrame) -> ToxicityModel:
    """A model from ``labelled(text, label)``, a sample of bounded size.

    At most ``MAX_TERMS`` terms are kept, those with the clearest log-odds.
    Without both labels nothing is toxic.
    """
    tokens = F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce("text", F.lit(""))), F.lit(r"\p{L}+"), 0))
    terms = F.concat(
        F.transform(tokens, lambda w: F.struct(F.lit(False).alias("stem"), w.alias("term"))),
        F.transform(F.array_distinct(F.transform(tokens, lambda w: F.substring(w, 1, STEM))),
                    lambda w: F.struct(F.lit(True).alias("stem"), w.alias("term"))))
    counts = cut_lineage(labelled.select("label", F.inline(terms)).groupBy("stem", "term").agg(
        F.count_if(F.col("label") == 1).alias("bad"), F.count_if(F.col("label") == 0).alias("good")))
    sums = {r["stem"]: r for r in counts.groupBy("stem").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).collect()}
    if any(not r["bad"] or not r["good"] for r in sums.values()) or not sums:
        return ToxicityModel({}, {}, intercept=-5.0)
    lexicon = []
    for stem, r in sums.items():
        prior = F.lit(PRIOR) * (F.col("bad") + F.col("good")) / (r["bad"] + r["good"])
        bad, good = F.col("bad") + prior, F.col("good") + prior
        odds = F.log(bad / (r["bad"] + PRIOR - bad)) - F.log(good / (r["good"] + PRIOR - good))
        z = odds / F.sqrt(1 / bad + 1 / (good + 0.5))
        lexicon.append(counts.where(F.col("stem") == stem).select(
            "stem", "term", "bad", "good", F.least(odds, F.lit(8.0)).alias("odds"), z.alias("z")))
    chosen = lexicon[0].unionByName(lexicon[-1]).distinct().where(
        (F.col("bad") >= 3) & (F.col("odds") >= MIN_LOG_ODDS)
        & ((F.col("z") >= MIN_Z) | ((F.col("good") == 0) & (F.col("bad") >= 6)))
    ).orderBy(F.desc("z"), "term").limit(MAX_TERMS).toPandas()
    words = dict(zip(*chosen.loc[~chosen.stem, ["term", "odds"]].to_numpy().T)) if (~chosen.stem).any() else {}
    stems = dict(zip(*chosen.loc[chosen.stem, ["term", "odds"]].to_numpy().T)) if chosen.stem.any() else {}
    rates = (chosen.good.to_numpy() + 0.5) / sums[False]["good"]
    model = ToxicityModel(words, stems, _decay(rates, chosen.odds.to_numpy(dtype=float)))

    @F.pandas_udf("double")
    def evidence(texts: pd.Series) -> pd.Series:
        return pd.Series([model.evidence(*model.segments(t)) for t in texts], dtype=float)

    seen = labelled.select("label", evidence("text").alias("x")).toPandas()
    slope, intercept = _logistic(seen.x.to_numpy(), seen.label.to_numpy(dtype=float))
    return ToxicityModel(words, stems, model.decay, slope, intercept)


def fit_on_labels(docs: DataFrame, labels: DataFrame, held_out_folds: int | None = None) -> ToxicityModel:
    """Fit on about ``TRAINING_ROWS`` labelled documents at most, never on fold 0 of ``held_out_folds``."""
    sample = F.broadcast(labelled_sample(labels, "toxic", TRAINING_ROWS, held_out_folds))
    return fit(cut_lineage(docs.select("doc_id", "text").join(sample, "doc_id").select("text", "label")))
