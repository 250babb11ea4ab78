"""Stored clustering models: which can be used, which is live, and how they rank."""

from datetime import datetime

import numpy as np

from firnline.plans import models
from tests.conftest import data_dir, spark

FAR, NEAR = [9.0] * 6, [0.0] * 6
STORED = [(1, "a", [NEAR, FAR]), (2, "a", [FAR]), (3, "a", None), (4, "a", []), (5, "a", [[0.0] * 5]),
          (6, "a", [NEAR, [None] * 6]), (7, "b", [NEAR]), (8, "a", [NEAR, None])]


def stored(spark):
    return spark.createDataFrame(STORED, "model_id bigint, project string, centres array<array<double>>")


def test_live_model_is_the_last_usable_one(spark):
    day = [datetime(2024, 1, d) for d in range(1, 9)]
    live = lambda rows, project="a": models.deployed_model(
        stored(spark), spark.createDataFrame(rows, "deployment_id bigint, model_id bigint, deployed_at timestamp"), project)
    rows = [(1, 2, day[0]), (3, 1, day[1]), (2, 2, day[1]), (4, 3, day[2]), (5, 99, day[3]), (6, 7, day[4]), (7, 2, None)]
    assert live(rows) == (1, [NEAR, FAR])
    assert live([*rows, (8, 2, day[5])]) == (2, [FAR])
    assert live(rows, "b")[0] == 7 and live(rows, "c") is None and live([]) is None


def test_models_rank_by_error(spark):
    usable = {r.model_id: r.centres for r in models.usable_models(stored(spark), "a").collect()}
    assert set(usable) == {1, 2}
    points = np.random.default_rng(1).random((50, 6))
    vectors = spark.createDataFrame([(p.tolist(),) for p in points], "metric_data array<double>").repartition(3)
    ranked = models.rank_models(vectors, list(usable.items())).orderBy("rank").collect()
    assert [(r.model_id, r.k, r["rank"]) for r in ranked] == [(1, 2, 1), (2, 1, 2)]
    assert np.allclose([r.error for r in ranked], [(points ** 2).sum(axis=1).mean(), ((points - 9) ** 2).sum(axis=1).mean()])
    assert models.rank_models(vectors, []).count() == models.rank_models(vectors.limit(0), list(usable.items())).count() == 0


def test_jobs_use_the_stored_tables(spark):
    scored = models.score_deployed_model(spark, data_dir()).groupBy("model_id").count().collect()
    ranked = {r.model_id for r in models.compare_models(spark, data_dir()).collect()}
    assert len(scored) == 1 and scored[0].model_id in ranked and len(ranked) > 1
