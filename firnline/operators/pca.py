"""Principal components of short dense vectors from one distributed aggregate.

The mean and the second moments (dim x dim numbers) are summed by Spark; only
those reach the driver, where the small covariance matrix is decomposed.
Components are unit length, ordered by eigenvalue, and signed so that the entry
of largest absolute value is positive. Coordinates are dot products of the
centred vector with each component, computed back in Spark.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firnline.functions.vectors import dot


def fit(vectors: DataFrame, vec: str, dim: int, n_components: int = 2):
    """Return mean, components and eigenvalues; all zeros where there are no vectors."""
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(F.col(vec)[i]).alias(f"s{i}") for i in range(dim)]
    aggs += [F.sum(F.col(vec)[i] * F.col(vec)[j]).alias(f"p{i}_{j}")
             for i in range(dim) for j in range(i, dim)]
    row = vectors.agg(*aggs).first()
    n = row["n"]
    if not n:
        return np.zeros(dim), np.zeros((n_components, dim)), np.zeros(n_components)
    mean = np.array([row[f"s{i}"] / n for i in range(dim)])
    second = np.zeros((dim, dim))
    for i in range(dim):
        for j in range(i, dim):
            second[i, j] = second[j, i] = row[f"p{i}_{j}"] / n
    cov = second - np.outer(mean, mean)
    values, vecs = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1][:n_components]
    comps = []
    for idx in order:
        c = vecs[:, idx]
        if c[np.argmax(np.abs(c))] < 0:
            c = -c
        comps.append(c)
    return mean, np.array(comps), values[order]


def project(vectors: DataFrame, key: str, vec: str, mean, comps, dim: int,
            names=("x", "y")) -> DataFrame:
    centred = F.array(*[F.col(vec)[i] - F.lit(float(mean[i])) for i in range(dim)])
    cols = [dot(centred, F.array(*[F.lit(float(x)) for x in comps[c]]), dim).alias(names[c])
            for c in range(len(names))]
    return vectors.select(key, *cols)
