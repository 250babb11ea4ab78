"""Exact silhouette of several clusterings of the same points in one pass.

The silhouette needs every pairwise distance, so the points are packed into
blocks of bounded size. A task takes one block and reads all others past it: it
adds up, per point, the distances to each cluster of each clustering, and ends
with the silhouettes of its points. No pair is ever a row, no task holds
more distances than a strip of them, and blocks are read from where they are stored,
so that nothing is copied for each pair of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firnline import storage

BLOCK_ROWS = 2048
STRIP = 64                      # points whose distances to a block are held at a time


def _pack(block_rows: int):
    """Pack vectors and their labels, ``block_rows`` to a row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, block_rows):
                vectors, labels = batch.slice(at, block_rows).columns
                yield pa.RecordBatch.from_arrays([
                    pa.array([len(vectors)]), pa.array([vectors.flatten().to_numpy().astype(float).tobytes()]),
                    pa.array([labels.flatten().to_numpy().astype(np.int32).tobytes()])], names=["n", "points", "labels"])

    return run


def _mean_widths(sums: np.ndarray, sizes: np.ndarray, own: np.ndarray) -> float:
    """Add up the silhouettes of points from their summed distances to clusters of these sizes."""
    rows = np.arange(len(sums))
    peers = sizes[own] - 1
    inside = sums[rows, own] / np.maximum(peers, 1)
    means = np.where(sizes > 0, sums / np.maximum(sizes, 1), np.inf)
    means[rows, own] = np.inf
    outside = means.min(axis=1)
    widest = np.maximum(inside, outside)
    counts = (peers > 0) & np.isfinite(outside) & (widest > 0)
    return float(((outside[counts] - inside[counts]) / widest[counts]).sum())


def silhouettes(points: DataFrame, vec: str, labels: str, n_sets: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(set_index, silhouette)`` for arrays of ``n_sets`` labels per point; labels count from 0."""
    spark = points.sparkSession
    storage.checkpoint_dir(spark)
    blocks = points.select(vec, labels).mapInArrow(_pack(block_rows), "n bigint, points binary, labels binary").checkpoint()
    count = blocks.count()
    if count == 0:
        return spark.createDataFrame([], "set_index int, silhouette double")
    most = points.agg(*[F.max(F.col(labels)[i]) for i in range(n_sets)]).first()
    first = np.concatenate([[0], np.cumsum([m + 1 for m in most])])

    def widths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_blocks = {}
        for batch in batches:
            for row in zip(*batch.columns):
                block, n, mine, own, m, others, theirs = (value.as_py() for value in row)
                if block not in open_blocks:
                    open_blocks[block] = [0, np.zeros((n, first[-1])), np.zeros(first[-1])]
                held = open_blocks[block]
                mine, others = np.frombuffer(mine).reshape(n, -1), np.frombuffer(others).reshape(m, -1).T.copy()
                member = np.zeros((m, first[-1]))
                member[np.arange(m)[:, None], np.frombuffer(theirs, np.int32).reshape(m, -1) + first[:-1]] = 1
                for at in range(0, n, STRIP):
                    squares = 0
                    for axis, place in enumerate(others):
                        apart = mine[at:at + STRIP, axis, None] - place
                        apart *= apart
                        squares += apart
                    held[1][at:at + STRIP] += np.sqrt(squares) @ member
                held[2] += member.sum(axis=0)
                held[0] += 1
                if held[0] == count:
                    _, sums, sizes = open_blocks.pop(block)
                    own = np.frombuffer(own, np.int32).reshape(n, -1)
                    totals = [_mean_widths(sums[:, a:b], sizes[a:b], own[:, i]) for i, (a, b) in enumerate(zip(first, first[1:]))]
                    yield pa.RecordBatch.from_arrays([pa.array(np.arange(n_sets, dtype=np.int32)), pa.array(totals), pa.array([n] * n_sets)],
                                                     names=["set_index", "total", "n"])
        if open_blocks:
            raise RuntimeError("a block of points did not meet all others in one task")

    tasks = min(count, 4 * spark.sparkContext.defaultParallelism)
    mine = blocks.repartition(tasks).select(F.monotonically_increasing_id().alias("block"), "n", "points", "labels")
    others = blocks.select(F.col("n").alias("m"), F.col("points").alias("others"), F.col("labels").alias("theirs")).coalesce(1)
    sums = mine.crossJoin(others.hint("shuffle_replicate_nl")).mapInArrow(widths, "set_index int, total double, n bigint")
    return sums.groupBy("set_index").agg((F.sum("total") / F.sum("n")).alias("silhouette")).checkpoint()
