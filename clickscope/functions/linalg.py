"""Small vector algebra written as Column expressions.

Model parameters arrive as Python floats (k x d numbers at most), so each
formula below becomes a flat arithmetic expression that whole-stage code
generation compiles; no UDF or vector type is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lit(v: float) -> Column:
    return F.lit(float(v))


def standardize(x: Column, mean: float, std: float) -> Column:
    """(x - mean) / std, with a zero deviation counted as 1."""
    scale = std if std not in (0.0, None) and std == std else 1.0
    return (x - lit(mean)) / lit(scale)


def dot(z: list, weights: list) -> Column:
    out = z[0] * lit(weights[0])
    for zc, w in zip(z[1:], weights[1:]):
        out = out + zc * lit(w)
    return out
