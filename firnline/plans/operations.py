"""Jobs for running the ski area: crowding of regions, and the change from one catalogue to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firnline.plans.inputs import FlatInputs, SlopeInputs


def region_crowding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per region and day: visitors, the most of them there at once, and since when.

    A visit belongs to the day it starts on. A user's overlapping visits are
    joined first; then arrivals and departures are added up by the second, so a
    busy day is no more rows than it has seconds.
    """
    inp = SlopeInputs(spark, base_dir)
    slopes = inp.slopes.where("region_id IS NOT NULL").select(F.col("pid").alias("id"), "region_id")
    visits = inp.activity.where("end > start").join(slopes, "id").select(
        "region_id", F.to_date("start").alias("day"), "persona_guid", "start", "end")
    keys = ["region_id", "day"]
    own = Window.partitionBy(*keys, "persona_guid").orderBy("start", "end")
    until = F.max("end").over(own.rowsBetween(Window.unboundedPreceding, -1))
    stays = visits.withColumn("_new", F.coalesce(F.col("start") > until, F.lit(True)).cast("int"))
    stays = stays.withColumn("_stay", F.sum("_new").over(own)).groupBy(*keys, "persona_guid", "_stay").agg(
        F.min("start").alias("start"), F.max("end").alias("end"))
    changes = stays.select(*keys, F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))).alias("_c")).groupBy(*keys, "_c.at").agg(
        F.sum("_c.change").alias("change"))
    present = changes.withColumn("present", F.sum("change").over(Window.partitionBy(*keys).orderBy("at")))
    peaks = present.groupBy(*keys).agg(F.max("present").alias("peak"), F.min_by("at", F.struct(-F.col("present"), "at")).alias("peak_from"))
    visitors = visits.groupBy(*keys).agg(F.countDistinct("persona_guid").alias("visitors"))
    return visitors.join(peaks, keys).select(*keys, "visitors", "peak", "peak_from")


def reconcile_catalogs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid slopes of the flat catalogue against those of the JSON catalogue: lost, gained, the same or changed in what."""
    def text(column: str) -> F.Column:
        return F.when(F.col(column) != "", F.col(column))

    old = FlatInputs(spark, base_dir).items.where("pid IS NOT NULL").select(
        "pid", "rid", F.struct(
            text("name").alias("name"), (F.col("altitude_from") - F.col("altitude_to")).alias("drop"), "length", "duration",
            text("slope_cat").alias("difficulty"), text("slopeType").alias("colour"),
            F.col("regionId").cast("string").alias("region")).alias("old"))
    new = SlopeInputs(spark, base_dir).slopes.select(
        "pid", F.struct(
            text("name").alias("name"), F.col("height_difference").alias("drop"), "length", "duration",
            text("difficulty").alias("difficulty"), text("slope_type").alias("colour"), text("region_id").alias("region")).alias("new"))
    differing = F.filter(F.array(*[
        F.when(~F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}")), F.lit(name))
        for name in ("name", "drop", "length", "duration", "difficulty", "colour", "region")]), lambda c: c.isNotNull())
    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    changed = F.when(both, differing).otherwise(F.array().cast("array<string>"))
    status = (F.when(F.col("new").isNull(), "flat_only").when(F.col("old").isNull(), "json_only")
              .when(F.size(changed) == 0, "same").otherwise("changed"))
    return old.join(new, "pid", "full").select("pid", "rid", status.alias("status"), changed.alias("changed"))
