"""Probability arithmetic on 8-bit quantised edge weights.

An edge stores ``p8 = floor(p * 255)``.  Combining two edges multiplies their
probabilities in double arithmetic and quantises again, at every step: the
product is not associative once rounded, so results depend on quantising
each hop, never on multiplying along a path and rounding once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quantise(p) -> Column:
    """``floor(p * 255)`` as an int."""
    return F.floor(p * F.lit(255.0)).cast("int")


def combine_p8(a, b) -> Column:
    """Quantised product of two quantised probabilities."""
    return F.floor((a.cast("double") / F.lit(255.0)) * (b.cast("double") / F.lit(255.0)) * F.lit(255.0)).cast("int")


def meets(p8, min_probability: float) -> Column:
    """``p8 >= 255 * min_probability`` (0.75 gives 192)."""
    return p8.cast("double") >= F.lit(255.0 * min_probability)


def min_p8(min_probability: float) -> int:
    """Smallest p8 that meets the threshold."""
    import math

    return int(math.ceil(255.0 * min_probability - 1e-12))
