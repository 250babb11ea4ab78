"""Clusters around exemplars, found by message passing (affinity propagation; Frey and Dueck, 2007).

Message passing compares all pairs, so rows are dealt to groups of bounded size
by a hash of their key; each group finds its exemplars, which stand for all of
their rows in the next level, until one group holds all exemplars. Every row
then joins its most similar exemplar. With no more rows than one group holds,
this is the algorithm itself.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firnline import storage

GROUP = 1000                    # rows whose pairs one task compares
STEADY = 30                     # rounds without a change that end the message passing
MOST_ROUNDS = 1000


def pass_messages(points: np.ndarray, weights: np.ndarray, damping: float = 0.7) -> np.ndarray:
    """Return the row number of each row's exemplar, passing messages until exemplars stay the same.

    Similarity is the negative squared distance, times the number of rows that a
    row stands for; the preference is the median similarity of all pairs.
    """
    n = len(points)
    if n == 1:
        return np.zeros(1, int)
    near = -((points[:, None] - points[None]) ** 2).sum(axis=2)
    preference = float(np.median(near[~np.eye(n, dtype=bool)]))
    alike = near * weights[:, None]
    np.fill_diagonal(alike, preference)
    # Equal similarities would swing for ever; shifts far below any real difference settle them.
    alike = alike + 1e-9 * (abs(preference) + 1e-9) * np.random.default_rng(0).random((n, n))
    rows, responsible, available = np.arange(n), np.zeros((n, n)), np.zeros((n, n))
    before, steady = None, 0
    for _ in range(MOST_ROUNDS):
        total = available + alike
        best = total.argmax(axis=1)
        first = total[rows, best]
        total[rows, best] = -np.inf
        news = alike - first[:, None]
        news[rows, best] = alike[rows, best] - total.max(axis=1)
        responsible = damping * responsible + (1 - damping) * news
        support = np.maximum(responsible, 0)
        support[rows, rows] = responsible[rows, rows]
        news = support.sum(axis=0)[None, :] - support
        own = news[rows, rows].copy()
        news = np.minimum(news, 0)
        news[rows, rows] = own
        available = damping * available + (1 - damping) * news
        chosen = np.flatnonzero((responsible + available)[rows, rows] > 0)
        steady = steady + 1 if before is not None and len(chosen) and np.array_equal(chosen, before) else 0
        if steady >= STEADY:
            break
        before = chosen
    if not len(chosen):
        chosen = np.array([int(near.sum(axis=1).argmax())])
    exemplar = chosen[near[:, chosen].argmax(axis=1)]
    exemplar[chosen] = chosen
    return exemplar


def find_exemplars(rows: DataFrame, key: str, vector: str, dim: int, group: int = GROUP) -> DataFrame:
    """Return the exemplars of all rows, at most ``group``: ``key``, ``vector`` and the number of rows of each."""
    storage.checkpoint_dir(rows.sparkSession)
    level = rows.select(F.col(key).alias("key"), F.col(vector).alias("vector"), F.lit(1.0).alias("n")).checkpoint()
    schema = T.StructType(level.schema.fields)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).combine_chunks()
        points = table.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, dim)
        weights = table.column("n").to_numpy()
        exemplar = pass_messages(points, weights)
        chosen, at = np.unique(exemplar, return_inverse=True)
        kept = table.select(["key", "vector"]).take(pa.array(chosen)).append_column("n", pa.array(np.bincount(at, weights)))
        yield from kept.to_batches()

    while True:
        count = level.count()
        groups = math.ceil(count / group)
        dealt = level.withColumn("_group", F.pmod(F.xxhash64("key", F.lit(groups)), F.lit(groups)))
        # A group is few bytes but long work, so groups are not put together in one task.
        level = dealt.repartition(max(groups, 1), "_group").groupBy("_group").applyInArrow(
            lambda table: pa.Table.from_batches(reduce(table.sort_by("key").to_batches())), schema).checkpoint()
        if groups <= 1:
            return level


def join_exemplars(rows: DataFrame, key: str, vector: str, dim: int, exemplars: DataFrame) -> DataFrame:
    """Return ``key`` and ``cluster_id``, the key of the nearest exemplar; exemplars are at most one group."""
    held = exemplars.orderBy("key").collect()
    keys, centres = [r["key"] for r in held], np.array([r["vector"] for r in held], float).reshape(-1, dim)
    kind = rows.schema[key].dataType

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(keys)
        for batch in batches:
            points = batch.column(1).flatten().to_numpy().reshape(-1, dim)
            away = np.zeros((len(points), len(centres)))
            for axis in range(dim):
                away += (points[:, axis, None] - centres[None, :, axis]) ** 2
            yield pa.RecordBatch.from_arrays([batch.column(0), known.take(pa.array(away.argmin(axis=1)))],
                                             names=[key, "cluster_id"])

    schema = T.StructType([T.StructField(key, kind), T.StructField("cluster_id", kind)])
    return rows.select(key, vector).mapInArrow(label, schema)
