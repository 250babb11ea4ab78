"""The habit model: a least-squares regression of "visited" on item features.

Training rows are the ``cap`` visited and ``cap`` unvisited valid flat items
with the smallest resource ids, described by the first five feature elements.
The normal equations are summed by Spark (a 6 x 6 matrix and a 6-vector); the
driver solves that small system. When the solution is not unique the minimum-
norm coefficient vector is taken (intercept excluded), via the pseudo-inverse
of the centred scatter matrix.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firnline import storage
from firnline.plans.inputs import FlatInputs

FEATURES = [f"data{i}" for i in range(1, 6)]
DEFAULT_CAP = 200
SCORE_RANGE = (0.7, 1.3)


def training_rows(inp: FlatInputs, cap: int = DEFAULT_CAP) -> DataFrame:
    visited_rids = inp.visits.where(F.col("pid").isNotNull()).select(
        F.col("pid").alias("rid")).distinct()
    rows = inp.vectors.join(visited_rids.withColumn("skied", F.lit(1)), "rid", "left").select(
        "rid", *[F.col("vector")[i].alias(f) for i, f in enumerate(FEATURES)],
        F.coalesce("skied", F.lit(0)).alias("skied"))
    seen = rows.where(F.col("skied") == 1).orderBy("rid").limit(cap)
    unseen = rows.where(F.col("skied") == 0).orderBy("rid").limit(cap)
    return seen.unionByName(unseen).select(*FEATURES, "skied").distinct()


def fit(train: DataFrame) -> dict[str, float]:
    p = len(FEATURES)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum("skied").alias("sy")]
    aggs += [F.sum(f).alias(f"s{i}") for i, f in enumerate(FEATURES)]
    aggs += [F.sum(F.col(f) * F.col("skied")).alias(f"xy{i}") for i, f in enumerate(FEATURES)]
    aggs += [F.sum(F.col(a) * F.col(b)).alias(f"xx{i}_{j}")
             for i, a in enumerate(FEATURES) for j, b in enumerate(FEATURES) if j >= i]
    r = train.agg(*aggs).first()
    n = r["n"] or 0
    if n == 0:
        return {"intercept": None, **{f: None for f in FEATURES}}
    mx = np.array([r[f"s{i}"] / n for i in range(p)])
    my = r["sy"] / n
    sxx = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            sxx[i, j] = sxx[j, i] = r[f"xx{i}_{j}"] - n * mx[i] * mx[j]
    sxy = np.array([r[f"xy{i}"] - n * mx[i] * my for i in range(p)])
    values, vecs = np.linalg.eigh(sxx)
    tol = max(values.max(), 0.0) * 1e-10
    inv = sum(np.outer(vecs[:, k], vecs[:, k]) / values[k] for k in range(p) if values[k] > tol) \
        if (values > tol).any() else np.zeros((p, p))
    coef = inv @ sxy
    intercept = my - float(mx @ coef)
    return {"intercept": float(intercept), **{f: float(c) for f, c in zip(FEATURES, coef)}}


def model_frame(spark, model: dict[str, float]) -> DataFrame:
    terms = ["intercept"] + FEATURES
    return spark.createDataFrame([(t, model[t]) for t in terms], "term string, coefficient double")


def habit_training_set(spark: SparkSession, base_dir: str, cap: int = DEFAULT_CAP) -> DataFrame:
    """Labelled training rows: features of visited (1) and unvisited (0) items."""
    return training_rows(FlatInputs(spark, base_dir), cap)


def habit_regression(spark: SparkSession, base_dir: str, cap: int = DEFAULT_CAP) -> DataFrame:
    """Fitted coefficients of the habit model, stored as a model table."""
    model = fit(training_rows(FlatInputs(spark, base_dir), cap))
    return storage.publish(model_frame(spark, model).coalesce(1), "habit_model")


def recommend_habit(spark: SparkSession, base_dir: str, n: int = 3, not_skied_only: bool = True,
                    cap: int = DEFAULT_CAP) -> DataFrame:
    """Items whose habit score lies in [0.7, 1.3], best first."""
    inp = FlatInputs(spark, base_dir)
    model = fit(training_rows(inp, cap))
    if model["intercept"] is None:
        return spark.createDataFrame([], "rank int, rid bigint, score double")
    score = F.lit(model["intercept"])
    for i, f in enumerate(FEATURES):
        score = score + F.lit(model[f]) * F.col("vector")[i]
    scored = inp.vectors.select("rid", score.alias("score")).where(
        F.col("score").between(*SCORE_RANGE))
    if not_skied_only:
        visited = inp.visits.where(F.col("pid").isNotNull()).select(F.col("pid").alias("rid"))
        scored = scored.join(visited.distinct(), "rid", "left_anti")
    top = scored.orderBy(F.desc("score"), "rid").limit(n)
    return top.select(F.row_number().over(Window.orderBy(F.desc("score"), "rid")).alias("rank"),
                      "rid", "score")
