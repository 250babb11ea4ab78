"""Seeded (repeatable) k-means over short dense vectors.

Initial centres are the vectors of the k items with the smallest keys; every
round assigns each item to its nearest centre (ties to the lower cluster id)
and moves each centre to the mean of its items rounded to 9 decimals; a centre
without items stays put. In each round, tasks add up their items' vectors per
centre and one small aggregation adds up the tasks; only the
centres (k x dim numbers per k) travel to the driver, and several k values are
fitted together in the same pass over the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firnline import storage
from firnline.functions.vectors import squared_l2

ROUNDS = 20
DECIMALS = 9


def assign(vec: Column, centres: list[list[float]], dim: int) -> Column:
    """Cluster id of the nearest centre; equal distances go to the lower id; null without centres."""
    if len(centres) < 2:
        return F.lit(0) if centres else F.lit(None).cast("int")
    cands = [
        F.struct(squared_l2(vec, F.array(*[F.lit(float(x)) for x in c]), dim).alias("d"),
                 F.lit(i).alias("c"))
        for i, c in enumerate(centres)
    ]
    return F.least(*cands)["c"]


def _partial_sums(centres: dict[int, list[list[float]]], dim: int):
    """Sum the vectors nearest to each centre, once per task and k; distances add up in column order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {k: np.zeros((len(cs), dim + 1)) for k, cs in centres.items()}
        for batch in batches:
            vectors = batch.column(0).flatten().to_numpy().reshape(-1, dim)
            weights = batch.column(1).to_numpy()
            weighted = np.column_stack([vectors * weights[:, None], weights])
            for k, cs in centres.items():
                distance = np.zeros((len(vectors), len(cs)))
                for j, place in enumerate(np.array(cs).T):
                    distance += (vectors[:, j, None] - place) ** 2
                np.add.at(sums[k], distance.argmin(axis=1), weighted)
        rows = [(k, c, *row) for k, total in sums.items() for c, row in enumerate(total.tolist()) if row[-1]]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], names=["k", "c", *(f"m{i}" for i in range(dim)), "w"])

    return run


def fit_seeded(
    vectors: DataFrame,
    ks: list[int],
    dim: int,
    *,
    key: str = "pid",
    vec: str = "metric_data",
    rounds: int = ROUNDS,
    weight: str | None = None,
) -> dict[int, list[list[float]]]:
    """Fit seeded k-means for every k in ``ks``; returns the final centres per k.

    With ``weight``, each row counts with that weight in the centre means (used
    to merge weighted summaries instead of raw points).
    """
    w = F.col(weight) if weight else F.lit(1.0)
    pts = vectors.select(key, vec, w.alias("_w")).persist()
    try:
        n = pts.count()
        if n == 0:
            return {k: [] for k in ks}
        kmax = min(max(ks), n)
        seeds = [list(r[vec]) for r in pts.orderBy(key).limit(kmax).collect()]
        centres = {k: [list(c) for c in seeds[: min(k, n)]] for k in ks}
        for _ in range(rounds):
            schema = "k bigint, c bigint, " + ", ".join(f"m{i} double" for i in range(dim)) + ", w double"
            sums = pts.select(vec, "_w").mapInArrow(_partial_sums(centres, dim), schema)
            means = sums.groupBy("k", "c").agg(
                *[F.round(F.sum(f"m{i}") / F.sum("w"), DECIMALS).alias(f"m{i}") for i in range(dim)])
            for row in means.collect():
                centres[row["k"]][row["c"]] = [row[f"m{i}"] for i in range(dim)]
        return centres
    finally:
        pts.unpersist()


def label(vectors: DataFrame, centres: list[list[float]], dim: int, *, key: str = "pid",
          vec: str = "metric_data") -> DataFrame:
    """``(key, cluster_id)`` by the nearest final centre."""
    return vectors.select(key, assign(F.col(vec), centres, dim).cast("int").alias("cluster_id"))


def centres_frame(spark, centres: dict[int, list[list[float]]]) -> DataFrame:
    rows = [(k, i, [float(x) for x in c]) for k, cs in centres.items() for i, c in enumerate(cs)]
    return spark.createDataFrame(rows, "k int, cluster_id int, centre array<double>")


def store_centres(spark, centres: dict[int, list[list[float]]], name: str) -> DataFrame:
    return storage.publish(centres_frame(spark, centres).coalesce(1), name)
