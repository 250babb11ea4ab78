"""Jobs over the JSON slope catalogue and the track uploads.

A *valid slope* carries every field its feature vector needs and has exactly
one distinct row per pid. A *visit* is an activity row whose id equals the pid
of a valid slope, whatever the track type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firnline import storage
from firnline.operators import features, neighbors, profiles
from firnline.plans.inputs import DIM, SlopeInputs
from firnline.sources import activity as activity_source
from firnline.sources import erasures, json_catalog
from firnline.sources.tables import read_table

EXCLUDE_MODES = ("any_user", "own", "none")


def flatten_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """One typed row per uploaded track; duplicate uploads once; bad uploads quarantined."""
    return activity_source.flatten_activity(SlopeInputs(spark, base_dir).uploads)


def flatten_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """One typed row per slope listed on a catalogue page."""
    return json_catalog.flatten_catalog(SlopeInputs(spark, base_dir).docs)


def flatten_regions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Region ids and Italian names from the region list."""
    return json_catalog.flatten_regions(SlopeInputs(spark, base_dir).docs)


def validate_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snapshot of the valid slopes keyed by pid; conflicting pids reported."""
    return json_catalog.validate_catalog(SlopeInputs(spark, base_dir).docs)


def item_features_v2(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature vector of every valid slope, stored with the slope rows."""
    inp = SlopeInputs(spark, base_dir)
    stored = storage.publish(
        features.slope_vectors(inp.slopes, keep=json_catalog.SLOPE_COLUMNS[:2]
                               + json_catalog.SLOPE_COLUMNS[3:]),
        "slope_features", sort_by=["pid"])
    return stored.select("pid", "metric_data")


def seen_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct valid slopes each user visited, with visit counts."""
    return SlopeInputs(spark, base_dir).seen


def user_centroids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean visited-slope vector per user, repeat visits weighing again."""
    return SlopeInputs(spark, base_dir).centroids


def usual_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """The region holding most distinct slopes each user visited."""
    return SlopeInputs(spark, base_dir).usual_region


def count_distinct_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact number of distinct users with activity rows."""
    return profiles.count_distinct_users(SlopeInputs(spark, base_dir).activity)


def slopes_per_colour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid slopes per colour value as stored."""
    return (SlopeInputs(spark, base_dir).slopes.groupBy("slope_type")
            .agg(F.count(F.lit(1)).alias("slopes")))


def category_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per difficulty: slope count and avg/min/max of height difference and length."""
    s = SlopeInputs(spark, base_dir).slopes
    return s.groupBy("difficulty").agg(
        F.count(F.lit(1)).alias("slopes"),
        F.avg("height_difference").alias("avg_drop"),
        F.min("height_difference").alias("min_drop"),
        F.max("height_difference").alias("max_drop"),
        F.avg("length").alias("avg_length"),
        F.min("length").alias("min_length"),
        F.max("length").alias("max_length"),
    )


def centroid_recommendations(
    inp: SlopeInputs,
    *,
    exclude: str = "any_user",
    n: int = 3,
    regional: bool = False,
    users: list[str] | None = None,
) -> DataFrame:
    """Per user, the n valid slopes nearest the user's centroid (exact)."""
    if exclude not in EXCLUDE_MODES:
        raise ValueError(f"exclude must be one of {EXCLUDE_MODES}")
    inp.store_visits()
    queries = inp.centroids.select("persona_guid", "centroid")
    if users is not None:
        queries = queries.where(F.col("persona_guid").isin(list(users)))
    candidates = inp.vectors
    if exclude == "any_user":
        candidates = candidates.join(inp.seen_by_anyone(), "pid", "left_anti")
    match_on = None
    if regional:
        queries = queries.join(inp.usual_region.select("persona_guid", "region_id"), "persona_guid")
        match_on = ("region_id", "region_id")
    pairs = inp.seen.select("persona_guid", "pid") if exclude == "own" else None
    return neighbors.nearest(
        queries, candidates, query_key="persona_guid", query_vec="centroid",
        item_key="pid", item_vec="metric_data", k=n, dim=DIM, match_on=match_on,
        exclude_pairs=pairs, ties="row",
    ).select("persona_guid", "rank", "pid", "distance")


def recommend_centroid(spark: SparkSession, base_dir: str, exclude: str = "any_user", n: int = 3,
                       users: list[str] | None = None) -> DataFrame:
    """For every user, the valid slopes nearest the mean of the slopes they visited."""
    recs = centroid_recommendations(SlopeInputs(spark, base_dir), exclude=exclude, n=n, users=users)
    return storage.publish(recs, "centroid_recommendations")


def recommend_centroid_regional(spark: SparkSession, base_dir: str, exclude: str = "any_user",
                                n: int = 3, users: list[str] | None = None) -> DataFrame:
    """As ``recommend_centroid``, restricted to slopes in the user's usual region."""
    return centroid_recommendations(SlopeInputs(spark, base_dir), exclude=exclude, n=n,
                                    regional=True, users=users)


def recommendation_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Centroid recommendations with the recommended slopes' attributes, order kept."""
    inp = SlopeInputs(spark, base_dir)
    recs = centroid_recommendations(inp)
    attrs = inp.slopes.select("pid", "name", "difficulty", "slope_type", "region_id", "length",
                              "height_difference", "duration")
    return recs.join(attrs, "pid").select(
        "persona_guid", "rank", "pid", "name", "difficulty", "slope_type", "region_id", "length",
        "height_difference", "duration", "distance")


PER_USER_TABLES = ("centroid_recommendations", "recommendation_report", "seen_items")


def _delete_users(inp: SlopeInputs, gone: DataFrame) -> DataFrame:
    """Write new versions of the activity table and of all stored per-user results, without the users ``gone``."""
    kept = inp.activity.join(gone, "persona_guid", "left_anti").select(*activity_source.ACTIVITY_COLUMNS)
    for table in PER_USER_TABLES:
        current = storage.read_current(inp.spark, table)
        if current is not None:
            storage.publish(current.join(gone, "persona_guid", "left_anti"), table)
    return storage.publish(kept, "activity")


def delete_user_history(spark: SparkSession, base_dir: str,
                        users: list[str] | None = None) -> DataFrame:
    """Remove users from the activity data and from every stored per-user result.

    Writes a new version of the activity table without the listed users (exact
    match) and new versions of the stored seen-slope, recommendation and report
    tables when they exist. The input tables are never rewritten. Where the
    session names an erasure ledger, the users are entered there, so that no
    later job returns them.
    """
    gone = spark.createDataFrame([(u,) for u in users or []], "persona_guid string")
    if erasures.ledger(spark) is not None:
        erasures.record(gone)
    return _delete_users(SlopeInputs(spark, base_dir), gone)


def honour_erasure_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delete the history of every user in ``erasure_requests`` and return the activity that stays.

    Works as ``delete_user_history``; requests without a user are ignored.
    """
    gone = read_table(spark, base_dir, "erasure_requests").where("persona_guid IS NOT NULL").select("persona_guid").distinct()
    if erasures.ledger(spark) is not None:
        erasures.record(gone)
    return _delete_users(SlopeInputs(spark, base_dir), gone)
