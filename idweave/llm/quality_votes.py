"""Document quality by the votes of similar labelled documents.

A text becomes counts of hashed byte pairs and of words equal to the one
before.  Log counts, weighted by rarity, are projected onto the main
directions of the labelled sample (latent semantic analysis) and scaled to
length one.  The labelled vectors are few and of fixed size, so they are
broadcast; each block of documents is multiplied with all of them, and the
nearest vote with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idweave.llm.shingles import byte_slices, hash_words, mix, word_bounds
from idweave.llm.text import labelled_sample

TERMS = 1024
DIRECTIONS = 48
NEIGHBOURS = 15
LABELLED_ROWS = 4_000
_PAIRS = (mix(np.arange(1 << 16, dtype=np.uint64)) % np.uint64(TERMS - 1)).astype(np.int64)


def term_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """Blocks of counts, a row for each text: ``TERMS - 1`` for byte pairs, then repeated words."""
    for _, part, edges in byte_slices(texts):
        n = len(edges) - 1
        owner = np.repeat(np.arange(n), np.diff(edges))
        same = owner[1:] == owner[:-1]
        pairs = _PAIRS[part[:-1].astype(np.int64) << 8 | part[1:]]
        counts = np.bincount((owner[:-1] * TERMS + pairs)[same], minlength=n * TERMS).reshape(n, TERMS)
        starts, stops = word_bounds(part, edges)
        words = hash_words(part, starts, stops)
        again = starts[1:][words[1:] == words[:-1]]
        counts[:, -1] = np.bincount(owner[again], minlength=n)
        yield counts


@dataclass(frozen=True)
class Neighbours:
    """Labelled vectors with the projection that made them."""

    rarity: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def project(self, counts: np.ndarray) -> np.ndarray:
        latent = (np.log1p(counts) * self.rarity).astype(np.float32) @ self.directions
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def vote(self, counts: np.ndarray) -> np.ndarray:
        """The weighted share of label 1 among the nearest; for an empty text, among all."""
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        cosine = self.project(counts) @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        nearest = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(cosine, nearest, axis=1), 0) ** 4
        total = weight.sum(axis=1)
        share = (weight * self.labels[nearest]).sum(axis=1) / np.maximum(total, 1e-9)
        return np.clip(np.where(total > 0, share, self.labels.mean()), 0, 1)

    def column(self, text: Column) -> Column:
        """The score of each text, 0 to 1.  A null text counts as empty."""
        model = self

        @F.pandas_udf("double")
        def voted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                scores = [model.vote(c) for c in term_counts(pa.array(texts, pa.string(), from_pandas=True))]
                yield pd.Series(np.concatenate(scores) if scores else [], dtype=float)

        return voted(text)


def fit(labelled: DataFrame) -> Neighbours:
    """Vectors of ``labelled(text, label)``, a sample of bounded size."""
    rows = labelled.toPandas()
    blocks = list(term_counts(pa.array(rows.text, pa.string(), from_pandas=True)))
    if not blocks:
        return Neighbours(np.ones(TERMS), np.zeros((TERMS, 1), np.float32), np.zeros((0, 1), np.float32), np.zeros(0))
    counts = np.concatenate(blocks)
    rarity = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1
    weighted = np.log1p(counts) * rarity
    _, spread = np.linalg.eigh(weighted.T @ weighted)
    model = Neighbours(rarity, spread[:, ::-1][:, :DIRECTIONS].astype(np.float32), np.zeros(0), rows.label.to_numpy(dtype=float))
    return Neighbours(rarity, model.directions, model.project(counts), model.labels)


def fit_on_labels(docs: DataFrame, labels: DataFrame, held_out_folds: int | None = None) -> Neighbours:
    """Fit on about ``LABELLED_ROWS`` labelled documents at most, never on fold 0 of ``held_out_folds``."""
    sample = F.broadcast(labelled_sample(labels, "quality", LABELLED_ROWS, held_out_folds))
    return fit(docs.select("doc_id", "text").join(sample, "doc_id").select("text", "label"))
