"""Clustering by compact summaries (BIRCH; Zhang, Ramakrishnan and Livny, 1996).

A clustering feature (number, sum and square sum of some vectors) tells their
centre and radius, and two of them add up to that of all their vectors. Each
task reads its vectors once into a height-balanced tree of such features whose
leaves stay within a radius limit. A tree that grows too large is built again
from its own leaves with a wider limit, so memory is bounded whatever the data.
The tasks' leaves are merged the same way, in ever fewer tasks, and the last
tree's leaves are joined to clusters by Ward's criterion.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firnline import storage

FANOUT = 16                     # entries of a tree node
MOST_LEAVES = 1000              # leaf features of a tree before its radius limit is widened
MERGED_AT_ONCE = 16             # trees whose leaves one task merges


class _Node:
    """Up to ``FANOUT`` features in rows (n, square sum, sum); inner nodes have a child for each."""

    def __init__(self, width: int, leaf: bool):
        self.rows, self.used, self.children = np.zeros((FANOUT + 1, width)), 0, None if leaf else []

    def add(self, row: np.ndarray, child: _Node | None = None) -> None:
        self.rows[self.used] = row
        self.used += 1
        if self.children is not None:
            self.children.append(child)

    def nearest(self, row: np.ndarray) -> int:
        held = self.rows[:self.used]
        return int((((held[:, 2:] / held[:, :1]) - row[2:] / row[0]) ** 2).sum(axis=1).argmin())

    def split(self) -> _Node:
        """Keep the entries nearer to one of the two farthest ones and return a node with the others."""
        rows, children = self.rows[:self.used].copy(), self.children
        centres = rows[:, 2:] / rows[:, :1]
        apart = ((centres[:, None] - centres[None]) ** 2).sum(axis=2)
        a, b = np.unravel_index(apart.argmax(), apart.shape)
        moves = apart[b] < apart[a]
        if not moves.any() or moves.all():
            moves = np.arange(len(rows)) % 2 == 1
        other = _Node(rows.shape[1], children is None)
        self.used, self.children = 0, None if children is None else []
        for i, row in enumerate(rows):
            (other if moves[i] else self).add(row, children and children[i])
        return other


class FeatureTree:
    """A tree of clustering features; ``radius`` limits the leaves and widens as needed."""

    def __init__(self, dim: int, radius: float):
        self.dim, self.radius = dim, radius
        self._clear()

    def _clear(self) -> None:
        self.root, self.leaves = _Node(self.dim + 2, True), 0

    def add(self, row: np.ndarray) -> None:
        """Add a feature: to the nearest leaf feature if that stays within the radius limit."""
        path, node = [], self.root
        while node.children is not None:
            at = node.nearest(row)
            node.rows[at] += row
            path.append((node, at))
            node = node.children[at]
        if node.used:
            at = node.nearest(row)
            joint = node.rows[at] + row
            if joint[1] / joint[0] - ((joint[2:] / joint[0]) ** 2).sum() <= self.radius ** 2 + 1e-12:
                node.rows[at] = joint
                return
        node.add(row)
        self.leaves += 1
        while node.used > FANOUT:
            other = node.split()
            sums = [n.rows[:n.used].sum(axis=0) for n in (node, other)]
            if path:
                parent, at = path.pop()
                parent.rows[at] = sums[0]
            else:
                parent = self.root = _Node(self.dim + 2, False)
                parent.add(sums[0], node)
            parent.add(sums[1], other)
            node = parent
        if self.leaves > MOST_LEAVES:
            rows = self.features()
            self.radius = 1.5 * self.radius or 1e-6
            self._clear()
            for row in rows:
                self.add(row)

    def features(self) -> np.ndarray:
        """All leaf features."""
        out, todo = [np.zeros((0, self.dim + 2))], [self.root]
        while todo:
            node = todo.pop()
            if node.children is None:
                out.append(node.rows[:node.used])
            else:
                todo += node.children
        return np.concatenate(out)


def summarise(vectors: DataFrame, vector: str, dim: int, radius: float) -> DataFrame:
    """Summarise vectors in at most ``MOST_LEAVES`` features: ``n``, ``squares``, ``sums``."""
    storage.checkpoint_dir(vectors.sparkSession)

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = FeatureTree(dim, radius)
        for batch in batches:
            sums = batch.column(2).flatten().to_numpy().reshape(-1, dim)
            for row in np.column_stack([batch.column(0).to_numpy(), batch.column(1).to_numpy(), sums]):
                tree.add(row)
        rows = tree.features()
        yield pa.RecordBatch.from_arrays([pa.array(rows[:, 0]), pa.array(rows[:, 1]), pa.array(list(rows[:, 2:]), pa.list_(pa.float64()))],
                                         names=["n", "squares", "sums"])

    schema = "n double, squares double, sums array<double>"
    squares = F.aggregate(vector, F.lit(0.0), lambda total, x: total + x * x)
    trees = vectors.select(F.lit(1.0).alias("n"), squares.alias("squares"), F.col(vector).alias("sums")).mapInArrow(grow, schema).checkpoint()
    while (tasks := trees.rdd.getNumPartitions()) > 1:
        trees = trees.coalesce(-(-tasks // MERGED_AT_ONCE)).mapInArrow(grow, schema).checkpoint()
    return trees


def join_features(rows: np.ndarray, clusters: int) -> np.ndarray:
    """Join features, two at a time, where that adds least to the squared distances from the centres."""
    sizes, centres = rows[:, 0].copy(), rows[:, 2:] / rows[:, :1]

    def cost(i: int) -> np.ndarray:
        away = ((centres - centres[i]) ** 2).sum(axis=1) * sizes * sizes[i] / (sizes + sizes[i])
        away[(sizes == 0) | (np.arange(len(sizes)) == i)] = np.inf
        return away

    costs = np.array([cost(i) for i in range(len(rows))])
    for _ in range(len(rows) - clusters):
        i, j = sorted(np.unravel_index(costs.argmin(), costs.shape))
        centres[i] = (centres[i] * sizes[i] + centres[j] * sizes[j]) / (sizes[i] + sizes[j])
        sizes[i], sizes[j] = sizes[i] + sizes[j], 0
        costs[j], costs[:, j] = np.inf, np.inf
        with np.errstate(invalid="ignore"):
            costs[i] = costs[:, i] = cost(i)
    return centres[sizes > 0]
