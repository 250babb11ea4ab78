"""Model selection and alternative clusterers of the valid slopes.

* ``kmeans_grid_search`` fits seeded k-means for k = 2..10 in shared passes
  and scores each with the exact silhouette.
* ``minibatch_kmeans`` updates centres from small batches drawn in one scan.
* ``birch_clustering`` merges the slopes' clustering features into six clusters.
* ``affinity_propagation`` finds exemplars by message passing.
* ``compare_models`` scores the slopes under every stored model of a project in
  one pass and ranks the models by error; ``score_deployed_model`` labels the
  slopes with the stored model that the deployment table currently names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firnline import storage
from firnline.operators import exemplars, kmeans, minibatch, silhouette, summaries
from firnline.plans.inputs import DIM, SlopeInputs
from firnline.sources.tables import read_table

GRID = list(range(2, 11))


def _vectors(spark, base_dir) -> DataFrame:
    return SlopeInputs(spark, base_dir).vectors.select("pid", "metric_data")


def _grid_fit(spark, base_dir, ks=GRID):
    vec = _vectors(spark, base_dir)
    return vec, kmeans.fit_seeded(vec, ks, DIM)


def kmeans_grid_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silhouette of the seeded k-means clustering for each k in 2..10; best chosen."""
    vec, centres = _grid_fit(spark, base_dir)
    ks = sorted(centres)
    labels = vec.select("pid", "metric_data", F.array(
        *[kmeans.assign(F.col("metric_data"), centres[k], DIM) for k in ks]).alias("labels"))
    sil = silhouette.silhouettes(labels, "metric_data", "labels", len(ks))
    kmap = spark.createDataFrame([(i, k) for i, k in enumerate(ks)], "set_index int, k int")
    res = sil.join(F.broadcast(kmap), "set_index").select("k", "silhouette")
    best = res.orderBy(F.desc("silhouette"), "k").first()
    chosen_k = best["k"] if best else None
    if chosen_k is not None:
        kmeans.store_centres(spark, {chosen_k: centres[chosen_k]}, "kmeans_chosen")
    return res.select("k", "silhouette", (F.col("k") == F.lit(chosen_k)).alias("chosen"))


def minibatch_kmeans(spark: SparkSession, base_dir: str, batch_size: int = 100, steps: int = 20,
                     seed: int = 3) -> DataFrame:
    """Labels ``(k, pid, cluster_id)`` for k in 2..10, fitted from ``steps`` batches of about ``batch_size`` slopes."""
    vec = _vectors(spark, base_dir)
    batches = minibatch.draw_batches(vec, "pid", "metric_data", batch_size, steps, seed)
    if not batches:
        return spark.createDataFrame([], "k int, pid bigint, cluster_id int")
    centres = {k: minibatch.fit(batches, k) for k in GRID}
    centres = {k: held for k, held in centres.items() if len(held) == k} or {len(centres[GRID[0]]): centres[GRID[0]]}
    kmeans.store_centres(spark, centres, "minibatch_centres")
    labels = F.array(*[F.struct(F.lit(k).alias("k"), kmeans.assign(F.col("metric_data"), held, DIM).cast("int").alias("cluster_id"))
                       for k, held in centres.items()])
    return vec.select("pid", F.explode(labels).alias("_l")).select("_l.k", "pid", "_l.cluster_id")


def birch_clustering(spark: SparkSession, base_dir: str, clusters: int = 6, radius: float = 0.05) -> DataFrame:
    """``(pid, cluster_id)``: summaries within ``radius``, joined to ``clusters`` groups, and each slope's nearest one."""
    vec = _vectors(spark, base_dir)
    stored = storage.publish(summaries.summarise(vec, "metric_data", DIM, radius), "birch_features")
    rows = np.array([(r["n"], r["squares"], *r["sums"]) for r in stored.collect()], float).reshape(-1, DIM + 2)
    centres = sorted(summaries.join_features(rows, clusters).tolist())
    kmeans.store_centres(spark, {clusters: centres}, "birch_centres")
    return kmeans.label(vec, centres, DIM)


def affinity_propagation(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(pid, cluster_id)`` where cluster_id is the pid of the slope's exemplar."""
    vec = _vectors(spark, base_dir)
    found = exemplars.find_exemplars(vec, "pid", "metric_data", DIM)
    return exemplars.join_exemplars(vec, "pid", "metric_data", DIM, found)


def usable_models(models: DataFrame, project: str) -> DataFrame:
    """``(model_id, centres)`` of a project's stored models that fit today's slope vectors.

    Left out are models without centres (failed training) and models with a
    centre of another length or with a null in it.
    """
    fits = F.forall("centres", lambda c: F.coalesce((F.size(c) == DIM) & F.forall(c, lambda x: x.isNotNull()), F.lit(False)))
    return models.where((F.col("project") == project) & (F.size("centres") > 0) & fits).select("model_id", "centres")


def rank_models(vectors: DataFrame, candidates: list[tuple[int, list[list[float]]]]) -> DataFrame:
    """Mean squared distance to the nearest centre under each candidate, from one pass over the vectors."""
    def errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(len(candidates)), 0
        for batch in batches:
            points = batch.column(0).flatten().to_numpy().reshape(-1, DIM)
            n += len(points)
            for i, (_, centres) in enumerate(candidates):
                nearest = np.full(len(points), np.inf)
                for centre in centres:
                    nearest = np.minimum(nearest, ((points - np.array(centre)) ** 2).sum(axis=1))
                total[i] += nearest.sum()
        if n and candidates:
            ids, sizes = [m for m, _ in candidates], [len(c) for _, c in candidates]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids, sizes, total, [n] * len(ids))], names=["model_id", "k", "total", "n"])

    sums = vectors.select("metric_data").mapInArrow(errors, "model_id bigint, k bigint, total double, n bigint")
    means = sums.groupBy("model_id", "k").agg((F.sum("total") / F.sum("n")).alias("error"))
    return means.select("model_id", "k", "error", F.rank().over(Window.orderBy("error", "k", "model_id")).alias("rank"))


def deployed_model(models: DataFrame, deployments: DataFrame, project: str) -> tuple[int, list[list[float]]] | None:
    """The project's model that went live last, of those still stored and usable.

    Of two deployments at the same time, the one with the larger id counts.
    """
    live = usable_models(models, project).join(deployments, "model_id")
    row = live.orderBy(F.desc_nulls_last("deployed_at"), F.desc("deployment_id")).select("model_id", "centres").first()
    return (row["model_id"], row["centres"]) if row else None


def compare_models(spark: SparkSession, base_dir: str, project: str = "slope_cluster") -> DataFrame:
    """A project's stored clusterings ranked by their mean squared error on the valid slopes."""
    stored = usable_models(read_table(spark, base_dir, "cluster_models"), project)
    return rank_models(_vectors(spark, base_dir), [(r["model_id"], r["centres"]) for r in stored.collect()])


def score_deployed_model(spark: SparkSession, base_dir: str, project: str = "slope_cluster") -> DataFrame:
    """Cluster of every valid slope under the project's deployed model; no rows if none is deployed."""
    model = deployed_model(read_table(spark, base_dir, "cluster_models"), read_table(spark, base_dir, "model_deployments"), project)
    if model is None:
        return spark.createDataFrame([], "pid bigint, cluster_id int, model_id bigint")
    return kmeans.label(_vectors(spark, base_dir), model[1], DIM).withColumn("model_id", F.lit(model[0]).cast("bigint"))
