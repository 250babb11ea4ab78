"""Stored inverted-file index for nearest vectors by cosine.

Coarse centres are fitted on a bounded sample; every vector is stored in the
list of its nearest centre, packed in blocks. A search reads the lists whose
centres are nearest to a query and compares whole blocks in numpy, so returned
similarities are exact. How many lists that takes is measured when the index is
built: enough to find ``RECALL`` of the true matches of a sample of queries.
Searching all lists gives the exact result.

Vectors of different lengths live side by side and never match. Vectors that
are null, empty, all zeros or hold a null, NaN or infinite number are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firnline import storage
from firnline.functions.draws import seeded_uniform

SAMPLE = 20_000                 # vectors of each length that the centres are fitted on
TRIALS = 200                    # stored vectors of each length whose true matches set the number of lists
RECALL = 0.97
BLOCK = 4096                    # vectors in a packed row; lists hold about as many
MOST_LISTS = 4096
STRIP = 128                     # vectors worked on at a time, so that a task needs little memory beside its input


def usable(vector: str) -> Column:
    """Whether a vector has a direction."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce((F.size(vector) > 0) & fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def directions(vectors: np.ndarray) -> np.ndarray:
    out = np.empty(vectors.shape)
    for at in range(0, len(vectors), STRIP):
        strip = vectors[at:at + STRIP]
        scaled = strip / np.abs(strip).max(axis=1, keepdims=True)
        np.divide(scaled, np.linalg.norm(scaled, axis=1, keepdims=True), out=out[at:at + STRIP])
    return out


def fit_centres(points: np.ndarray, lists: int, rounds: int = 8) -> np.ndarray:
    """Spherical k-means from evenly spaced first centres."""
    centres = points[np.linspace(0, len(points) - 1, lists).astype(int)]
    for _ in range(rounds):
        nearest = np.concatenate([(strip @ centres.T).argmax(axis=1) for strip in np.array_split(points, len(points) // 4096 + 1)])
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.where(norms > 0, norms, 1), centres)
    return centres


@dataclass(frozen=True)
class VectorIndex:
    """A stored index: packed ``blocks``, the ``centres`` of each vector length, and how many lists to read."""

    blocks: DataFrame
    centres: dict[int, np.ndarray]
    probes: dict[int, int]

    def pack(self, vectors: DataFrame, key: str, vector: str) -> DataFrame:
        """Pack usable vectors as ``dim``, ``list`` (the nearest centre), ``keys`` and ``vectors`` (64-bit floats)."""
        centres, kind = self.centres, vectors.schema[key].dataType
        rows = vectors.where(usable(vector)).select(
            F.size(vector).alias("dim"), F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector"))
        placed = T.StructType([T.StructField("dim", T.IntegerType()), T.StructField("list", T.IntegerType()),
                               T.StructField("key", kind), T.StructField("vector", T.BinaryType())])
        packed = T.StructType([*placed.fields[:2], T.StructField("keys", T.ArrayType(kind)),
                               T.StructField("vectors", T.BinaryType())])

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for strip in (batch.slice(at, STRIP) for batch in batches for at in range(0, batch.num_rows, STRIP)):
                dims = strip.column(0).to_numpy()
                for dim in np.unique(dims).tolist():
                    if dim not in centres:
                        continue
                    part = strip.filter(pa.array(dims == dim))
                    points = part.column(2).flatten().to_numpy().reshape(-1, dim)
                    nearest = (directions(points) @ centres[dim].T).argmax(axis=1)
                    raw = pa.Array.from_buffers(pa.binary(), len(points), [None, pa.py_buffer(
                        (np.arange(len(points) + 1) * 8 * dim).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(points))])
                    yield pa.RecordBatch.from_arrays([part.column(0), pa.array(nearest, pa.int32()), part.column(1), raw],
                                                     names=placed.names)

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                where = batch.column(0).to_numpy().astype(np.int64) << 32 | batch.column(1).to_numpy()
                starts = np.flatnonzero(np.concatenate([[True], where[1:] != where[:-1]]))
                for start, stop in zip(starts.tolist(), [*starts[1:].tolist(), len(where)]):
                    for at in range(start, stop, BLOCK):
                        held = batch.slice(at, min(BLOCK, stop - at))
                        ends = pa.array([0, held.num_rows], pa.int32())
                        yield pa.RecordBatch.from_arrays([
                            held.column(0)[:1], held.column(1)[:1], pa.ListArray.from_arrays(ends, held.column(2)),
                            pc.binary_join(pa.ListArray.from_arrays(ends, held.column(3)), b"")], names=packed.names)

        order = ["dim", "list", "key"]
        return (rows.mapInArrow(place, placed).repartitionByRange(*order).sortWithinPartitions(*order)
                .mapInArrow(pack, packed))

    def search(self, packed: DataFrame, k: int, *, exact: bool = False, skip_same_key: bool = False) -> DataFrame:
        """Return ``query``, ``rank``, ``match``, ``similarity`` and the match's ``list`` for packed queries.

        ``packed`` comes from ``pack``; to match an index with itself, pass its
        own ``blocks``. With ``exact`` all lists are read. Equal similarities
        are ordered by the match's key.
        """
        centres, probes = self.centres, {} if exact else self.probes
        kind, held = packed.schema["keys"].dataType, self.blocks.schema["keys"].dataType
        sent = T.StructType([*packed.schema.fields[:2], T.StructField("asking", kind), T.StructField("points", T.BinaryType())])

        def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    dim, keys = batch.column(0)[i].as_py(), batch.column(2)[i].values
                    points = np.frombuffer(batch.column(3)[i].as_buffer()).reshape(-1, dim)
                    lists = len(centres[dim])
                    read = min(probes.get(dim, lists), lists)
                    near = np.empty((len(points), lists), bool)
                    for at in range(0, len(points), STRIP):
                        like = directions(points[at:at + STRIP]) @ centres[dim].T
                        near[at:at + STRIP] = like >= np.partition(like, -read, axis=1)[:, -read, None]
                    for number in np.flatnonzero(near.any(axis=0)).tolist():
                        at = np.flatnonzero(near[:, number])
                        yield pa.RecordBatch.from_arrays([
                            pa.array([dim], pa.int32()), pa.array([number], pa.int32()),
                            pa.ListArray.from_arrays(pa.array([0, len(at)], pa.int32()), keys.take(pa.array(at))),
                            pa.array([points[at].tobytes()])], names=sent.names)

        found = T.StructType([T.StructField("query", kind.elementType), T.StructField("match", held.elementType),
                              T.StructField("similarity", T.DoubleType()), T.StructField("list", T.IntegerType())])
        most = k + skip_same_key

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    dim, number, asking, points, keys, vectors = (column[i] for column in batch.columns)
                    points = np.frombuffer(points.as_buffer()).reshape(-1, dim.as_py())
                    vectors = directions(np.frombuffer(vectors.as_buffer()).reshape(-1, dim.as_py()))
                    for at in range(0, len(points), STRIP):
                        like = directions(points[at:at + STRIP]) @ vectors.T
                        best = np.argpartition(-like, min(most, like.shape[1]) - 1, axis=1)[:, :most]
                        rows = np.repeat(np.arange(len(like)), best.shape[1])
                        yield pa.RecordBatch.from_arrays([
                            asking.values.take(pa.array(rows + at)), keys.values.take(pa.array(best.ravel())),
                            pa.array(np.clip(like[rows, best.ravel()], -1, 1)),
                            pa.array(np.full(len(rows), number.as_py()), pa.int32())], names=found.names)

        pairs = packed.select("dim", "list", "keys", "vectors").mapInArrow(choose, sent).join(self.blocks, ["dim", "list"])
        near = pairs.select("dim", "list", "asking", "points", "keys", "vectors").mapInArrow(compare, found)
        if skip_same_key:
            near = near.where(F.col("query") != F.col("match"))
        rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("similarity"), "match"))
        return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query", "rank", "match", "similarity", "list")


def build_index(vectors: DataFrame, name: str, *, key: str, vector: str, k: int = 10) -> VectorIndex:
    """Fit, fill and store the index ``name``; ``k`` matches a query are what its number of lists is measured for."""
    spark = vectors.sparkSession
    fine = vectors.where(usable(vector)).select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector"))
    counts = {r["dim"]: r["count"] for r in fine.groupBy(F.size("vector").alias("dim")).count().collect()}
    centres = {}
    for dim, n in sorted(counts.items()):
        share = F.lit(min(1.0, SAMPLE / n))
        some = fine.where((F.size("vector") == dim) & (seeded_uniform(0, "key") <= share)).select("key", "vector")
        rows = some.orderBy("key").limit(2 * SAMPLE).collect()
        if not rows:
            rows = fine.where(F.size("vector") == dim).orderBy("key").limit(1).collect()
        points = directions(np.array([r["vector"] for r in rows], float))
        centres[dim] = fit_centres(points, int(np.clip(n // BLOCK, 1, min(MOST_LISTS, len(points)))))
    index = VectorIndex(fine, centres, {})
    blocks = storage.publish(index.pack(fine, "key", "vector"), name)
    index = VectorIndex(blocks, centres, {})
    index = VectorIndex(blocks, centres, _measure(index, fine, counts, k))
    lists = [(dim, i, c.tolist(), index.probes.get(dim, len(held))) for dim, held in centres.items() for i, c in enumerate(held)]
    storage.publish(spark.createDataFrame(lists, "dim int, list int, centre array<double>, probes int").coalesce(1), f"{name}_centres")
    return index


def _measure(index: VectorIndex, fine: DataFrame, counts: dict[int, int], k: int) -> dict[int, int]:
    """How many lists have to be read, by vector length, to find ``RECALL`` of the true matches of some stored vectors."""
    probes = {}
    for dim, centres in index.centres.items():
        if len(centres) == 1:
            continue
        drawn = fine.where((F.size("vector") == dim) & (seeded_uniform(1, "key") <= F.lit(min(1.0, TRIALS / counts[dim]))))
        trials = {r["key"]: r["vector"] for r in drawn.limit(4 * TRIALS).collect()}
        asked = fine.sparkSession.createDataFrame(list(trials.items()), fine.schema)
        true = index.search(index.pack(asked, "key", "vector"), k, exact=True, skip_same_key=True).collect()
        order = {key: np.argsort(-(centres @ np.array(v))).argsort() for key, v in trials.items()}
        needed = sorted(int(order[r["query"]][r["list"]]) + 1 for r in true)
        probes[dim] = needed[int(np.ceil(RECALL * len(needed))) - 1] if needed else len(centres)
    return probes


def open_index(spark: SparkSession, name: str) -> VectorIndex | None:
    """Return the stored index ``name``, if there is one."""
    blocks, lists = storage.read_current(spark, name), storage.read_current(spark, f"{name}_centres")
    if blocks is None or lists is None:
        return None
    rows = lists.orderBy("dim", "list").collect()
    centres = {dim: np.array([r["centre"] for r in rows if r["dim"] == dim]) for dim in {r["dim"] for r in rows}}
    return VectorIndex(blocks, centres, {r["dim"]: r["probes"] for r in rows})
