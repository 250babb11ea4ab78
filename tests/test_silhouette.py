"""Silhouettes over many blocks against all distances in one matrix."""

import numpy as np
import pytest

from firnline.operators import silhouette


def _plain(points, labels):
    apart = np.sqrt(((points[:, None] - points[None]) ** 2).sum(axis=2))
    total = 0.0
    for i, own in enumerate(labels):
        peers = (labels == own).sum() - 1
        others = [apart[i, labels == c].mean() for c in set(labels.tolist()) - {own}]
        if peers and others:
            a, b = apart[i, labels == own].sum() / peers, min(others)
            total += (b - a) / max(a, b) if max(a, b) else 0.0
    return total / len(labels)


@pytest.mark.parametrize("tasks", [1, 5])
def test_blocks_add_up_to_the_whole_matrix(spark, tasks):
    draw = np.random.default_rng(4)
    points = draw.random((330, 3)).round(1)
    # One cluster for all, a cluster with a single point, and a number that no point has.
    labels = np.stack([np.zeros(330, int), np.where(np.arange(330) == 7, 1, 0), draw.choice([0, 1, 3], 330)], axis=1)
    rows = [(p.tolist(), own.tolist()) for p, own in zip(points, labels)]
    frame = spark.createDataFrame(rows, "v array<double>, l array<int>").repartition(tasks)
    got = dict(silhouette.silhouettes(frame, "v", "l", 3, block_rows=40).collect())
    assert got == {i: pytest.approx(_plain(points, labels[:, i]), abs=1e-9) for i in range(3)}


def test_a_block_stays_small_on_its_way_to_the_others(spark):
    frame = spark.range(3000).selectExpr("array(double(id), 0D) v", "array(int(id % 2)) l").coalesce(1)
    blocks = frame.mapInArrow(silhouette._pack(1000), "n bigint, points binary, labels binary").collect()
    assert [(r["n"], len(r["points"]), len(r["labels"])) for r in blocks] == [(1000, 16000, 4000)] * 3
