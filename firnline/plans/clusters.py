"""Cluster-based jobs: k-means labels of valid slopes, profiles, affinities and
the cluster recommenders.

A user's visits are counted per cluster (repeats count); the weighted
recommender draws one visited cluster per user with a repeatable hash draw and
recommends random slopes from it. All draws use ``seeded_uniform`` so results
do not depend on partitioning.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firnline import storage
from firnline.functions.draws import seeded_uniform
from firnline.operators import kmeans, pca
from firnline.plans.inputs import DIM, SlopeInputs
from firnline.plans.slopes import EXCLUDE_MODES, centroid_recommendations

DEFAULT_K = 10


class ClusterInputs(SlopeInputs):
    """Slope inputs plus seeded k-means labels (k = 10 by default)."""

    def __init__(self, spark: SparkSession, base_dir: str, k: int = DEFAULT_K):
        super().__init__(spark, base_dir)
        self.k = k

    @cached_property
    def centres(self) -> list[list[float]]:
        return kmeans.fit_seeded(self.vectors, [self.k], DIM)[self.k]

    @cached_property
    def labels(self) -> DataFrame:
        """``(pid, cluster_id)`` for every valid slope."""
        return kmeans.label(self.vectors, self.centres, DIM)

    @cached_property
    def cluster_visits(self) -> DataFrame:
        """Visits per (user, cluster)."""
        return (self.seen.join(self.labels, "pid").groupBy("persona_guid", "cluster_id")
                .agg(F.sum("visits").alias("visits")))

    @cached_property
    def affinity(self) -> DataFrame:
        """``(persona_guid, cluster_id, visits, prob)``; prob divides by the number of clusters."""
        w = Window.partitionBy("persona_guid")
        return self.cluster_visits.select(
            "persona_guid", "cluster_id", "visits",
            (F.col("visits") / F.count(F.lit(1)).over(w)).alias("prob"))

    def dominant(self) -> DataFrame:
        """Per user the cluster with most visits (ties to the lower id), plus a pooled row."""
        best = F.min(F.struct((-F.col("visits")).alias("neg"), "cluster_id", "visits"))
        per_user = self.cluster_visits.groupBy("persona_guid").agg(best.alias("_b"))
        pooled = (self.cluster_visits.groupBy("cluster_id").agg(F.sum("visits").alias("visits"))
                  .agg(best.alias("_b")).where(F.col("_b").isNotNull())
                  .select(F.lit(None).cast("string").alias("persona_guid"), "_b"))
        return per_user.unionByName(pooled).select(
            "persona_guid", F.col("_b.cluster_id").alias("cluster_id"),
            F.col("_b.visits").alias("visits"))

    def weighted_choice(self, seed: int = 1, proportional: bool = False) -> DataFrame:
        u = seeded_uniform(seed, "persona_guid", "cluster_id")
        a = self.affinity
        if proportional:
            total = F.sum("visits").over(Window.partitionBy("persona_guid"))
            a = a.withColumn("_w", F.col("visits") / total)
            score = F.pow(u, F.lit(1.0) / F.col("_w"))
        else:
            score = F.col("prob") * u
        best = a.withColumn("score", score).groupBy("persona_guid").agg(
            F.min(F.struct((-F.col("score")).alias("neg"), "cluster_id", "score")).alias("_b"))
        return best.select("persona_guid", F.col("_b.cluster_id").alias("cluster_id"),
                           F.col("_b.score").alias("score"))


BLOCK_SLOPES = 500              # slopes in a row that users draw from


def cluster_random_picks(inp: ClusterInputs, user_clusters: DataFrame, *, n: int, seed: int,
                         exclude: str, usual_region: bool) -> DataFrame:
    """Per user, n slopes of the user's cluster ordered by a seeded draw per (user, pid).

    Users meet whole blocks of slopes, and only the best n of each block leave
    the row, so pairs of users and slopes are neither rows nor shuffled.
    """
    if exclude not in EXCLUDE_MODES:
        raise ValueError(f"exclude must be one of {EXCLUDE_MODES}")
    items = inp.labels.join(inp.slopes.select("pid", "region_id"), "pid")
    if exclude == "any_user":
        items = items.join(inp.seen_by_anyone(), "pid", "left_anti")
    users = user_clusters.select("persona_guid", "cluster_id")
    keys = ["cluster_id"]
    if usual_region:
        users = users.join(inp.usual_region.select("persona_guid", "region_id"), "persona_guid")
        keys.append("region_id")
    spread = F.pmod(F.xxhash64("pid"), F.floor(F.count("*").over(Window.partitionBy(*keys)) / BLOCK_SLOPES) + 1)
    blocks = items.withColumn("_block", spread).groupBy(*keys, "_block").agg(F.collect_list("pid").alias("_pids"))
    left = F.col("_pids")
    if exclude == "own":
        own = inp.seen.groupBy("persona_guid").agg(F.collect_list("pid").alias("_own"))
        users = users.join(own, "persona_guid", "left")
        left = F.array_except("_pids", F.coalesce("_own", F.array().cast("array<bigint>")))
    # Few bytes, but many draws: spread over all tasks.
    users = users.repartition(int(inp.spark.conf.get("spark.sql.shuffle.partitions")))
    drawn = F.transform(left, lambda pid: F.struct(seeded_uniform(seed, "persona_guid", pid).alias("_u"), pid.alias("pid")))
    best = users.join(blocks, keys).select("persona_guid", "cluster_id", F.inline(F.slice(F.sort_array(drawn), 1, n)))
    w = Window.partitionBy("persona_guid").orderBy("_u", "pid")
    return (best.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("persona_guid", "rank", "pid", "cluster_id"))


def weighted_cluster_recommendations(inp: ClusterInputs, *, n: int = 3, cluster_seed: int = 1,
                                     item_seed: int = 0, exclude: str = "any_user",
                                     usual_region: bool = False) -> DataFrame:
    chosen = inp.weighted_choice(seed=cluster_seed)
    return cluster_random_picks(inp, chosen, n=n, seed=item_seed, exclude=exclude,
                                usual_region=usual_region)


def kmeans_items(spark: SparkSession, base_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Seeded k-means labels of the valid slopes; the centres are stored as a model table."""
    inp = ClusterInputs(spark, base_dir, k)
    kmeans.store_centres(spark, {k: inp.centres}, "kmeans_centres")
    return inp.labels


def cluster_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cluster: avg/min/max height difference and length."""
    inp = ClusterInputs(spark, base_dir)
    return inp.labels.join(inp.slopes, "pid").groupBy("cluster_id").agg(
        F.avg("height_difference").alias("avg_drop"), F.min("height_difference").alias("min_drop"),
        F.max("height_difference").alias("max_drop"), F.avg("length").alias("avg_length"),
        F.min("length").alias("min_length"), F.max("length").alias("max_length"))


def cluster_composition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Slopes per cluster, colour and difficulty."""
    inp = ClusterInputs(spark, base_dir)
    return (inp.labels.join(inp.slopes, "pid")
            .groupBy("cluster_id", "slope_type", "difficulty")
            .agg(F.count(F.lit(1)).alias("slopes")))


def dominant_cluster(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's most visited cluster, plus the pooled one (persona_guid NULL)."""
    return ClusterInputs(spark, base_dir).dominant()


def cluster_affinity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits per user and cluster, weighted by the user's number of clusters."""
    return ClusterInputs(spark, base_dir).affinity


def weighted_choice(spark: SparkSession, base_dir: str, seed: int = 1,
                    proportional: bool = False) -> DataFrame:
    """One visited cluster per user, drawn with weight given by cluster affinity."""
    return ClusterInputs(spark, base_dir).weighted_choice(seed, proportional)


def cumulative_cluster_weights(spark: SparkSession, base_dir: str, pos_seed: int = 2,
                               seed: int = 1) -> DataFrame:
    """Running sums of prob x draw over each user's clusters in a seeded random order."""
    a = ClusterInputs(spark, base_dir).affinity
    a = a.withColumn("_pos", seeded_uniform(pos_seed, "persona_guid", "cluster_id"))
    w = Window.partitionBy("persona_guid").orderBy("_pos", "cluster_id")
    weight = F.col("prob") * seeded_uniform(seed, "persona_guid", "cluster_id")
    return a.select(
        "persona_guid", F.row_number().over(w).alias("position"), "cluster_id",
        F.sum(weight).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cumulative"))


def recommend_cluster(spark: SparkSession, base_dir: str, n: int = 3, seed: int = 0,
                      exclude: str = "any_user", usual_region: bool = False) -> DataFrame:
    """Random slopes of each user's dominant cluster."""
    inp = ClusterInputs(spark, base_dir)
    inp.store_visits()
    users = inp.dominant().where(F.col("persona_guid").isNotNull())
    return cluster_random_picks(inp, users, n=n, seed=seed, exclude=exclude,
                                usual_region=usual_region)


def recommend_cluster_pooled(spark: SparkSession, base_dir: str, n: int = 3, seed: int = 0,
                             not_skied_only: bool = True) -> DataFrame:
    """Random slopes from the cluster most visited over all users."""
    inp = ClusterInputs(spark, base_dir)
    pooled = inp.dominant().where(F.col("persona_guid").isNull()).select("cluster_id")
    items = inp.labels.join(pooled, "cluster_id")
    if not_skied_only:
        items = items.join(inp.seen_by_anyone(), "pid", "left_anti")
    items = items.withColumn("_u", seeded_uniform(seed, "pid"))
    top = items.orderBy("_u", "pid").limit(n)
    return top.select(F.row_number().over(Window.orderBy("_u", "pid")).alias("rank"), "pid")


def recommend_weighted_cluster(spark: SparkSession, base_dir: str, n: int = 3,
                               cluster_seed: int = 1, item_seed: int = 0,
                               exclude: str = "any_user", usual_region: bool = False) -> DataFrame:
    """Per user, draw a visited cluster by affinity and recommend random slopes from it."""
    inp = ClusterInputs(spark, base_dir)
    inp.store_visits()
    return weighted_cluster_recommendations(inp, n=n, cluster_seed=cluster_seed, item_seed=item_seed,
                                            exclude=exclude, usual_region=usual_region)


def suggested_vs_seen(spark: SparkSession, base_dir: str,
                      users: list[str] | None = None) -> DataFrame:
    """Suggested (weighted cluster, any region filter on) and visited slopes side by side."""
    inp = ClusterInputs(spark, base_dir)
    inp.store_visits()
    sug = weighted_cluster_recommendations(inp, exclude="none", usual_region=True).select(
        "persona_guid", F.lit("suggested").alias("tag"), "pid")
    skied = inp.seen.select("persona_guid", F.lit("skied").alias("tag"), "pid")
    rows = sug.unionByName(skied)
    if users is not None:
        rows = rows.where(F.col("persona_guid").isin(list(users)))
    attrs = inp.slopes.select("pid", "slope_type", "difficulty", "name", "length",
                              "height_difference", "duration")
    return rows.join(inp.labels, "pid").join(attrs, "pid").select(
        "persona_guid", "tag", "pid", "cluster_id", "slope_type", "difficulty", "name", "length",
        "height_difference", "duration")


def recommendation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nightly table of centroid and weighted-cluster recommendations for every user."""
    inp = ClusterInputs(spark, base_dir)
    inp.store_visits()
    cen = centroid_recommendations(inp).select(
        "persona_guid", F.lit("centroid").alias("method"), "rank", "pid")
    clu = weighted_cluster_recommendations(inp).select(
        "persona_guid", F.lit("cluster").alias("method"), "rank", "pid")
    return storage.publish(cen.unionByName(clu), "recommendation_report",
                           sort_by=["persona_guid"])


def pca_model(inp: SlopeInputs):
    return pca.fit(inp.vectors, "metric_data", DIM)


def pca_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Map coordinates: each valid slope projected on the first two principal components."""
    inp = SlopeInputs(spark, base_dir)
    mean, comps, values = pca_model(inp)
    model = spark.createDataFrame(
        [("mean", [float(x) for x in mean], None)]
        + [(f"component{i + 1}", [float(x) for x in comps[i]], float(values[i]))
           for i in range(len(comps))],
        "part string, vector array<double>, eigenvalue double")
    storage.publish(model.coalesce(1), "pca_model")
    return pca.project(inp.vectors, "pid", "metric_data", mean, comps, DIM)


def pca_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Slopes ranked five or better on each component, highest coordinates first."""
    coords = pca_items(spark, base_dir)
    parts = []
    for comp, col in ((1, "x"), (2, "y")):
        r = coords.select("pid", F.col(col).alias("coord"), F.round(F.col(col), 6).alias("_r"))
        # The fifth best value is found by a distributed top-5; only rows at or
        # above it (ties included) reach the final ranking window.
        cut = r.select("_r").orderBy(F.desc("_r")).limit(5).agg(F.min("_r").alias("_cut"))
        top = r.crossJoin(F.broadcast(cut)).where(F.col("_r") >= F.col("_cut"))
        top = top.withColumn("rank", F.rank().over(Window.orderBy(F.desc("_r"))))
        parts.append(top.where(F.col("rank") <= 5).select(
            F.lit(comp).alias("component"), "pid", "coord", "rank"))
    return parts[0].unionByName(parts[1])


def _busiest_user(inp: SlopeInputs) -> str | None:
    row = (inp.activity.groupBy("persona_guid").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), "persona_guid").select("persona_guid").first())
    return row[0] if row else None


def cluster_map(spark: SparkSession, base_dir: str, persona_guid: str | None = None) -> DataFrame:
    """For one user (default: the most active), every valid slope's map position,
    cluster, and whether the user visited it or is recommended it."""
    inp = ClusterInputs(spark, base_dir)
    if persona_guid is None:
        persona_guid = _busiest_user(inp)
    inp.store_visits()
    mean, comps, _ = pca_model(inp)
    coords = pca.project(inp.vectors, "pid", "metric_data", mean, comps, DIM)
    seen = inp.seen.where(F.col("persona_guid") == F.lit(persona_guid)).select(
        "pid", F.lit(True).alias("seen"))
    recs = weighted_cluster_recommendations(inp, exclude="none", usual_region=True).where(
        F.col("persona_guid") == F.lit(persona_guid)).select("pid", F.lit(True).alias("recommended"))
    return (inp.labels.join(coords, "pid").join(seen, "pid", "left").join(recs, "pid", "left")
            .select("pid", "x", "y", "cluster_id", F.coalesce("seen", F.lit(False)).alias("seen"),
                    F.coalesce("recommended", F.lit(False)).alias("recommended")))
