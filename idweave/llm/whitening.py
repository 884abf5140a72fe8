"""Whitening of integer vectors: uncorrelated leading components of unit variance.

Sums are exact integers, and every vector is centred before it is multiplied,
so a large common offset costs no precision.  Tasks add up their own rows, and
one small matrix of sums reaches the driver, which finds the leading
components (see :mod:`idweave.llm.spectrum`).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idweave.llm.spectrum import leading_eigenpairs
from idweave.session import cut_lineage

COMPONENTS = 8


class Whitening(NamedTuple):
    n: int
    sums: np.ndarray
    values: np.ndarray  # variance of each component, falling
    vectors: np.ndarray  # unit vectors, one row each
    total: float  # variance of all dimensions together


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and holds neither nulls nor infinite or undefined numbers."""
    return F.coalesce(F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of equal length as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64, copy=False).reshape(len(column), -1)


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    return (n * x - sums) / n


def _added(rows: DataFrame, add, shape: tuple[int, ...], kind: str) -> np.ndarray:
    """The sum over all ``rows`` of the matrix that ``add`` makes of a batch of vectors."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, dtype=kind)
        for batch in batches:
            total += add(_matrix(batch.column(0)))
        yield pa.record_batch([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["place", "part"])

    spark_type = "long" if kind == "int64" else "double"
    parts = rows.mapInArrow(partial, f"place long, part {spark_type}").groupBy("place").agg(F.sum("part").alias("part"))
    total = np.zeros(int(np.prod(shape)), dtype=kind)
    for place, part in parts.collect():
        total[place] = part
    return total.reshape(shape)


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """The whitening of the column ``x``, an array of longs, over all rows.  All arrays must have one length.

    Components without variance are left out, so equal vectors have none.
    """
    n, size = vectors.agg(F.count("x"), F.max(F.size("x"))).first()
    if not n or not size:
        return Whitening(n, np.zeros(0, dtype=np.int64), np.zeros(0), np.zeros((0, 0)), 0.0)
    rows = vectors.select("x")
    sums = _added(rows, lambda x: x.sum(axis=0), (size,), "int64")

    def products(x: np.ndarray) -> np.ndarray:
        centred = _centred(x, n, sums)
        return centred.T @ centred

    covariance = _added(rows, products, (size, size), "float64") / n
    covariance = (covariance + covariance.T) / 2
    values, found = leading_eigenpairs(covariance, components)
    total = float(np.trace(covariance))
    real = values > size * np.finfo(float).eps * total
    return Whitening(n, sums, values[real], found[real], total)


def apply(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vec_id``, ``deviation`` and ``whitened``, an array with each component.

    ``deviation`` is the squared distance between ``n * x`` and the sums, an
    exact integer; it is null where it does not fit 64 bits.
    """
    scaled = model.vectors / np.sqrt(model.values)[:, None]

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = model.n * _matrix(batch.column(1)) - model.sums
            fits = np.square(far.astype(float)).sum(axis=1) < 2.0 ** 62
            exact = pa.array(np.square(far).sum(axis=1), mask=~fits)
            out = (far / model.n) @ scaled.T
            offsets = np.arange(len(out) + 1, dtype=np.int32) * len(scaled)
            yield pa.record_batch([batch.column(0), exact, pa.ListArray.from_arrays(offsets, out.ravel())],
                                  names=["vec_id", "deviation", "whitened"])

    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "x").mapInArrow(
        whitened, "vec_id long, deviation long, whitened array<double>")


def identity_error(whitened: DataFrame, components: int) -> float:
    """How far the covariance of the whitened rows is from the identity, at its worst entry."""
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    columns = whitened.select(*[F.col("whitened")[i].alias(f"w{i}") for i in range(components)])
    found = columns.agg(*[F.covar_pop(f"w{i}", f"w{j}") for i, j in pairs]).first()
    return max(abs(c - (i == j)) for c, (i, j) in zip(found, pairs))


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """A row for each vector and component, with the measured quality of the whitening.

    ``vectors`` has ``vec_id`` and ``x``, an array of longs; other columns are
    not read.  Rows that repeat a vector or an id count and return as they are,
    and a null id stays null.  An empty table, or one of equal vectors, gives no rows.
    """
    model = fit(vectors, components)
    kept = len(model.values)
    rows = apply(vectors, model) if kept else vectors.limit(0).selectExpr(
        "cast(vec_id as long) vec_id", "0L deviation", "array(0D) whitened")
    rows = cut_lineage(rows)
    shares = F.array(*[F.lit(float(v / model.total)) for v in model.values]) if kept else F.array(F.lit(0.0))
    error = identity_error(rows, kept) if kept else 0.0
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).cast("int").alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.element_at(shares, F.col("at") + 1).alias("explained"), F.lit(error).alias("identity_error"))
