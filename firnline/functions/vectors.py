"""Dense-vector expressions over ``array<double>`` columns of a fixed length.

Feature vectors are short (six numbers), so distances are unrolled into plain
arithmetic instead of higher-order array functions: unrolled expressions stay
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def l2_distance(a: Column | str, b: Column | str, dim: int) -> Column:
    """Euclidean distance between two vectors of length ``dim``."""
    a, b = _c(a), _c(b)
    total = None
    for i in range(dim):
        d = a[i] - b[i]
        total = d * d if total is None else total + d * d
    return F.sqrt(total)


def squared_l2(a: Column | str, b: Column | str, dim: int) -> Column:
    a, b = _c(a), _c(b)
    total = None
    for i in range(dim):
        d = a[i] - b[i]
        total = d * d if total is None else total + d * d
    return total


def dot(a: Column | str, b: Column | str, dim: int) -> Column:
    a, b = _c(a), _c(b)
    total = None
    for i in range(dim):
        t = a[i] * b[i]
        total = t if total is None else total + t
    return total


def mean_vector(col: Column | str, dim: int) -> Column:
    """Aggregate: element-wise mean of a vector column (one ``avg`` per element)."""
    col = _c(col)
    return F.array(*[F.avg(col[i]) for i in range(dim)])
