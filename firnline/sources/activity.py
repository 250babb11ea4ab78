"""Second-generation track uploads: one JSON array of tracks per upload.

An upload (``batch_id``) may be delivered more than once as an exact copy; it is
used once. Uploads whose payload is NULL, not JSON or not an array are
quarantined by ``batch_id``. Every array element that is an object becomes one
typed activity row; repeated tracks within an upload are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firnline import storage

ACTIVITY_COLUMNS = [
    "batch_id", "persona_guid", "id", "ski_area_id", "type", "start", "end", "distance",
    "speed", "completion_percentage",
]
ACTIVITY_SCHEMA = ("batch_id bigint, persona_guid string, id bigint, ski_area_id string, type string, "
                   "start timestamp_ntz, end timestamp_ntz, distance double, speed double, completion_percentage int")


def _wall_clock(text: Column) -> Column:
    """ISO-8601 text as a wall-clock timestamp; a trailing Z is ignored, bad text is NULL."""
    return F.regexp_replace(text, "Z$", "").try_cast("timestamp_ntz")


def _parse_uploads(uploads: DataFrame) -> DataFrame:
    return uploads.select(
        "batch_id", "persona_guid",
        F.try_variant_get(F.try_parse_json("slopes_and_lifts"), "$", "array<variant>").alias("_arr"),
    )


def split_uploads(uploads: DataFrame, dedupe: bool = True) -> tuple[DataFrame, DataFrame]:
    """Return (activity rows, quarantined uploads) for a batch of uploads."""
    once = uploads.dropDuplicates(["batch_id"]) if dedupe else uploads
    parsed = _parse_uploads(once)
    bad = parsed.where(F.col("_arr").isNull()).select(
        "batch_id", "persona_guid", F.lit("not_a_json_array").alias("reason")
    )
    elems = parsed.where(F.col("_arr").isNotNull()).select(
        "batch_id", "persona_guid", F.explode("_arr").alias("_e")
    )
    elems = elems.where(F.schema_of_variant("_e").startswith("OBJECT"))
    id_text = F.variant_get("_e", "$.id", "string")
    start_text = F.try_variant_get("_e", "$.start", "string")
    end_text = F.try_variant_get("_e", "$.end", "string")
    rows = elems.select(
        F.col("batch_id").cast("bigint").alias("batch_id"),
        "persona_guid",
        F.when(id_text.rlike(r"^-?[0-9]+$"), id_text.try_cast("bigint")).alias("id"),
        F.try_variant_get("_e", "$.skiAreaId", "string").alias("ski_area_id"),
        F.try_variant_get("_e", "$.type", "string").alias("type"),
        _wall_clock(start_text).alias("start"),
        _wall_clock(end_text).alias("end"),
        F.try_variant_get("_e", "$.distance", "double").alias("distance"),
        F.try_variant_get("_e", "$.speed", "double").alias("speed"),
        F.try_variant_get("_e", "$.completionPercentage", "int").alias("completion_percentage"),
    )
    return rows, bad


def flatten_activity_frame(uploads: DataFrame) -> DataFrame:
    """Activity rows of the uploads, as a lazy plan (nothing written)."""
    return split_uploads(uploads)[0]


def flatten_activity(uploads: DataFrame) -> DataFrame:
    """Write the activity table and the quarantine of unreadable uploads."""
    rows, bad = split_uploads(uploads)
    storage.publish(bad, "activity_quarantine")
    return storage.publish(rows, "activity")
