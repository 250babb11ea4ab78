"""Second-generation JSON document store: slope catalogue pages and the region list.

Documents are parsed once into Spark's binary VARIANT form; every field is read
by a case-sensitive path (``slopeType`` is the colour, ``slopetype`` the
difficulty). Numeric leaves may be JSON numbers or numeric strings. A present
leaf that cannot be read as its type, or content that is not JSON, fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firnline import storage
from firnline.sources.flat_catalog import dedupe_by_key

CATALOG_DOC = "piste_catalog"
REGION_DOC = "valley_list"

SLOPE_COLUMNS = [
    "state", "rid", "pid", "slope_type", "ski_resort_pid", "difficulty", "region_id", "name",
    "description", "length", "start", "end", "height_difference", "duration", "latitude",
    "longitude",
]

# Fields a slope needs before it can become a feature vector.
SLOPE_REQUIRED = ["start", "end", "duration", "height_difference", "length", "difficulty",
                  "slope_type", "pid"]


def _get(v: str, path: str, typ: str) -> Column:
    """Read a field as ``typ``; one that is not of that type, or a fraction for a whole number, fails."""
    if typ not in ("int", "bigint"):
        return F.variant_get(F.col(v), path, typ)
    number = F.variant_get(F.col(v), path, "decimal(38,9)")
    fault = F.raise_error(F.concat(F.lit(f"{path} is not a whole number: "), number.cast("string")))
    return F.when(number != F.floor(number), fault.cast(typ)).otherwise(number.cast(typ))


def _items(docs: DataFrame, name: str) -> DataFrame:
    parsed = docs.where(F.col("name") == name).select(
        "doc_id", F.parse_json("content").alias("_doc")
    )
    return parsed.select(
        "doc_id", F.explode(F.variant_get("_doc", "$.items", "array<variant>")).alias("_it")
    )


def flatten_catalog(docs: DataFrame) -> DataFrame:
    """One typed row per slope listed on a catalogue page; repeats across pages kept."""
    items = _items(docs, CATALOG_DOC)
    duration_text = _get("_it", "$.duration", "string")
    return items.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        _get("_it", "$.state", "int").alias("state"),
        _get("_it", "$.rid", "bigint").alias("rid"),
        _get("_it", "$.pid", "bigint").alias("pid"),
        _get("_it", "$.slopeType", "string").alias("slope_type"),
        _get("_it", "$.skiresort.pid", "bigint").alias("ski_resort_pid"),
        _get("_it", "$.slopetype", "string").alias("difficulty"),
        _get("_it", "$.regionId", "string").alias("region_id"),
        _get("_it", "$.name.it", "string").alias("name"),
        _get("_it", "$.description.it", "string").alias("description"),
        _get("_it", "$.data.length", "int").alias("length"),
        _get("_it", "$.data.altitude.start", "int").alias("start"),
        _get("_it", "$.data.altitude.end", "int").alias("end"),
        _get("_it", "$.data['height-difference']", "int").alias("height_difference"),
        F.when(duration_text == "", F.lit(None).cast("int"))
        .otherwise(_get("_it", "$.duration", "int")).alias("duration"),
        _get("_it", "$.location.lat", "double").alias("latitude"),
        _get("_it", "$.location.lon", "double").alias("longitude"),
    )


def flatten_regions(docs: DataFrame) -> DataFrame:
    """Region ids (as text) and Italian names from the region list document."""
    items = _items(docs, REGION_DOC)
    return items.select(
        _get("_it", "$.rid", "string").alias("region_id"),
        _get("_it", "$.name.it", "string").alias("name"),
    )


def valid_slopes(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Complete slopes, one row per pid, and the pids listed with conflicting rows."""
    flat = flatten_catalog(docs)
    complete = flat.where(F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in SLOPE_REQUIRED)))
    return dedupe_by_key(complete, "pid", SLOPE_COLUMNS)


def validate_catalog(docs: DataFrame) -> DataFrame:
    """Snapshot of valid slopes, bucketed by pid for lookups and joins; conflicts reported."""
    valid, conflicts = valid_slopes(docs)
    storage.publish(conflicts, "slope_conflicts")
    return storage.publish(valid.select(*SLOPE_COLUMNS), "slopes", bucket_by="pid")
