"""Per-user summaries of activity against the valid slope catalogue.

Activity ids are matched to slope pids whatever the track type, so a lift whose
id equals a slope pid counts as a visit of that slope.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def visits(activity: DataFrame, slopes: DataFrame, slope_cols: list[str]) -> DataFrame:
    """Activity rows that hit a valid slope: ``(persona_guid, pid, *slope_cols)``."""
    s = slopes.select("pid", *slope_cols)
    return activity.select("persona_guid", F.col("id").alias("pid")).join(s, "pid")


def seen_items(activity: DataFrame, slopes: DataFrame) -> DataFrame:
    """Distinct (user, slope) pairs visited, with the number of visits."""
    return (visits(activity, slopes, []).groupBy("persona_guid", "pid")
            .agg(F.count(F.lit(1)).alias("visits")))


def user_centroids(seen: DataFrame, vectors: DataFrame, dim: int) -> DataFrame:
    """Element-wise mean of the visited slope vectors per user; every visit counts."""
    weighted = seen.join(vectors.select("pid", "metric_data"), "pid")
    total = F.sum("visits")
    return weighted.groupBy("persona_guid").agg(
        F.array(*[F.sum(F.col("metric_data")[i] * F.col("visits")) / total for i in range(dim)]).alias("centroid"),
        total.alias("visits"))


def usual_region(seen: DataFrame, slopes: DataFrame) -> DataFrame:
    """Region holding most distinct visited slopes per user; ties to the smallest id (text)."""
    per_region = (seen.join(slopes.select("pid", "region_id"), "pid")
                  .where(F.col("region_id").isNotNull())
                  .groupBy("persona_guid", "region_id").agg(F.count(F.lit(1)).alias("items")))
    best = per_region.groupBy("persona_guid").agg(
        F.min(F.struct((-F.col("items")).alias("neg"), "region_id", "items")).alias("_b")
    )
    return best.select("persona_guid", "_b.region_id", "_b.items")


def count_distinct_users(activity: DataFrame) -> DataFrame:
    """Number of distinct users with at least one activity row (exact)."""
    return activity.select("persona_guid").distinct().agg(F.count(F.lit(1)).alias("users"))
