"""Lazy, shared intermediate plans of the slope jobs over one data folder.

Each property is a DataFrame plan built from the raw tables; nothing is
computed or written until a job acts on it. Jobs that must write their
intermediate tables call the writing variants in ``firnline.sources``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firnline import storage
from firnline.operators import features, profiles
from firnline.sources import activity, erasures, flat_catalog, json_catalog, visit_log
from firnline.sources.tables import read_table

DIM = features.DIM


class SlopeInputs:
    """Second-generation inputs: JSON catalogue pages and track uploads."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    @cached_property
    def docs(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "catalog_docs")

    @cached_property
    def uploads(self) -> DataFrame:
        """All uploads but those of erased users."""
        return erasures.without_erased(read_table(self.spark, self.base_dir, "track_batches"))

    @cached_property
    def activity(self) -> DataFrame:
        return activity.flatten_activity_frame(self.uploads)

    @cached_property
    def slopes(self) -> DataFrame:
        """Valid slopes, one row per pid."""
        return json_catalog.valid_slopes(self.docs)[0]

    @cached_property
    def vectors(self) -> DataFrame:
        """``(pid, metric_data, region_id)`` of valid slopes."""
        return features.slope_vectors(self.slopes, keep=["region_id"])

    @cached_property
    def seen(self) -> DataFrame:
        return profiles.seen_items(self.activity, self.slopes)

    def store_visits(self) -> None:
        """Store each user's visits per slope, for jobs that read them several times: uploads are then parsed once."""
        if "_stored" not in self.__dict__:
            storage.checkpoint_dir(self.spark)
            self._stored = self.seen = self.seen.checkpoint()

    @cached_property
    def centroids(self) -> DataFrame:
        return profiles.user_centroids(self.seen, self.vectors, DIM)

    @cached_property
    def usual_region(self) -> DataFrame:
        return profiles.usual_region(self.seen, self.slopes)

    def seen_by_anyone(self) -> DataFrame:
        return self.seen.select("pid").distinct()


class FlatInputs:
    """First-generation inputs: flat catalogue and flat visit log."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    @cached_property
    def raw_catalog(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "piste_flat")

    @cached_property
    def typed_catalog(self) -> DataFrame:
        return flat_catalog.typed_flat_catalog(self.raw_catalog)

    @cached_property
    def items(self) -> DataFrame:
        """Valid flat items, one row per rid."""
        return flat_catalog.valid_flat_items(self.raw_catalog)[0]

    @cached_property
    def vectors(self) -> DataFrame:
        """``(rid, vector)`` of valid items."""
        return features.flat_item_vectors(self.items, self.typed_catalog)

    @cached_property
    def visits(self) -> DataFrame:
        """Readable visits ``(guid, pid, visited_at)``."""
        return visit_log.split_visit_log(read_table(self.spark, self.base_dir, "visit_log"))[0]

    @cached_property
    def matched_visits(self) -> DataFrame:
        """Visits whose pid is the rid of a valid item, one row per visit."""
        return self.visits.select("guid", F.col("pid").alias("rid")).join(
            self.items.select("rid"), "rid")
