"""Bounded, repeatable samples of labelled rows for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def spread(*keys: Column | str) -> Column:
    """A number from 0 up to 1 hashed from ``keys``."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(11), *keys), 11) / F.lit(float(1 << 53))


def sample_per_class(rows: DataFrame, label: str, key: str, most: int) -> DataFrame:
    """Return about ``most`` rows of each value of ``label``, or all where there are fewer.

    Which rows are taken depends only on a hash of ``key``. Only the number of
    rows of each class comes to the driver. Null labels are left out.
    """
    counts = {r[0]: r[1] for r in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    if not counts:
        return rows.limit(0)
    chosen = F.lit(False)
    for value, count in sorted(counts.items()):
        chosen = F.when(F.col(label) == F.lit(value), spread(key) < most / count).otherwise(chosen)
    return rows.where(chosen)
