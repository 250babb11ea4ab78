"""The clusterers find planted groups, however the rows are dealt to tasks."""

from collections import defaultdict

import numpy as np
import pytest

from firnline.operators import exemplars, kmeans, minibatch, summaries
from firnline.plans import clusters, models
from tests.conftest import data_dir

DIM = 3


def _planted(spark, each=(400, 60, 150, 30, 90, 200), tasks=1, seed=2):
    """Made-up groups of different sizes around far centres, with some equal rows."""
    draw = np.random.default_rng(seed)
    centres = np.array([[0, 0, 0], [1, 0, 0], [0, 1, 0], [0, 0, 1], [1, 1, 0], [1, 1, 1]], float)
    rows, truth = [], {}
    for group, n in enumerate(each):
        for point in centres[group] + 0.05 * draw.normal(size=(n, DIM)):
            truth[len(rows)] = group
            rows.append((len(rows), point.tolist() if len(rows) % 10 else centres[group].tolist()))
    draw.shuffle(rows)
    frame = spark.createDataFrame([(int(k), v) for k, v in rows], "pid long, metric_data array<double>")
    return frame.repartition(tasks), truth


def _same_groups(labels, truth):
    groups = defaultdict(set)
    for key, label in labels.items():
        groups[label].add(truth[key])
    return len(groups) == len(set(truth.values())) and all(len(g) == 1 for g in groups.values())


@pytest.mark.parametrize("tasks", [1, 40])
@pytest.mark.parametrize("radius", [0.0, 0.05])
def test_summaries_find_planted_groups(spark, tasks, radius):
    frame, truth = _planted(spark, tasks=tasks)
    rows = np.array([(r["n"], r["squares"], *r["sums"]) for r in summaries.summarise(frame, "metric_data", DIM, radius).collect()])
    assert rows[:, 0].sum() == len(truth) and len(rows) <= summaries.MOST_LEAVES
    points = np.array([r["metric_data"] for r in frame.collect()])
    assert np.allclose(rows[:, 1:].sum(axis=0), [(points ** 2).sum(), *points.sum(axis=0)])
    centres = summaries.join_features(rows, 6).tolist()
    assert _same_groups(dict(kmeans.label(frame, centres, DIM).collect()), truth)


def test_exemplars_find_planted_groups_in_one_or_more_levels(spark):
    frame, truth = _planted(spark, (90, 60, 70, 50, 60, 80))
    for size in (1000, 150):
        found = exemplars.find_exemplars(frame, "pid", "metric_data", DIM, group=size)
        assert sum(r["n"] for r in found.collect()) == len(truth)
        labels = dict(exemplars.join_exemplars(frame, "pid", "metric_data", DIM, found).collect())
        assert all(labels[e] == e for e in labels.values())
        groups = defaultdict(set)
        for key, exemplar in labels.items():
            groups[exemplar].add(truth[key])
        assert all(len(g) == 1 for g in groups.values()) and len(groups) <= 12


def test_small_batches_find_planted_groups(spark):
    frame, truth = _planted(spark, tasks=5)
    batches = minibatch.draw_batches(frame, "pid", "metric_data", 40, 10, 3)
    assert len(batches) == 10 and 250 < sum(map(len, batches)) < 550
    assert _same_groups(dict(kmeans.label(frame, minibatch.fit(batches, 6), DIM).collect()), truth)


def test_jobs_label_every_slope_once(spark):
    base = data_dir("sf0.01")
    slopes = {r["pid"] for r in clusters.kmeans_items(spark, base).collect()}
    for job, k in ((models.birch_clustering, 6), (models.affinity_propagation, None)):
        found = dict(job(spark, base).collect())
        assert set(found) == slopes and len(set(found.values())) <= (k or len(slopes) // 4)
    small = models.minibatch_kmeans(spark, base).collect()
    assert {(r["k"], r["pid"]) for r in small} == {(k, p) for k in range(2, 11) for p in slopes} and len(small) == 9 * len(slopes)


def test_no_slopes_give_no_rows(spark, tmp_path):
    for table in ("catalog_docs", "track_batches"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{table}.parquet").limit(0).write.parquet(str(tmp_path / f"{table}.parquet"))
    for job in (models.birch_clustering, models.affinity_propagation, models.minibatch_kmeans, models.kmeans_grid_search,
                clusters.cluster_map, clusters.pca_items, clusters.pca_extremes, clusters.recommendation_report):
        assert job(spark, str(tmp_path)).count() == 0


def test_groups_are_spread_over_tasks(spark, monkeypatch):
    tasks, checkpoint = [], type(spark.range(1)).checkpoint

    def counted(frame, *args):
        out = checkpoint(frame, *args)
        tasks.append(out.rdd.getNumPartitions())
        return out

    monkeypatch.setattr(type(spark.range(1)), "checkpoint", counted)
    rows = spark.range(240, numPartitions=2).selectExpr("id", "array(double(id % 7), double(id % 11)) AS v")
    assert 1 <= exemplars.find_exemplars(rows, "id", "v", 2, group=20).count() <= 20
    assert tasks[1] == 12
