"""Document upsert feed: each row is one version of a document.

The current collection holds, per id, the version with the latest
``upserted_at``. Rows equal in id and time are copies of one version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firnline import storage

DOC_COLUMNS = ["id", "text", "lang", "upserted_at"]


def latest_versions(feed: DataFrame) -> DataFrame:
    """One row per id: the latest version. A single partial aggregation on id."""
    best = feed.groupBy("id").agg(
        F.max_by(F.struct("text", "lang", "upserted_at"), "upserted_at").alias("_v")
    )
    return best.select("id", "_v.text", "_v.lang", "_v.upserted_at")


def all_versions(feed: DataFrame) -> DataFrame:
    """``(id, text, since, until)``: every version and when it was current; ``until`` is null for the latest."""
    # Dealt by id first: both steps below then find their rows together, and texts are shuffled once.
    once = feed.repartition("id").groupBy("id", F.col("upserted_at").alias("since")).agg(F.first("text").alias("text"))
    following = F.lead("since").over(Window.partitionBy("id").orderBy("since"))
    return once.select("id", "text", "since", following.alias("until"))


def upsert_documents(feed: DataFrame) -> DataFrame:
    """Write the merged collection as a new version of the ``documents`` table."""
    return storage.publish(latest_versions(feed), "collection", sort_by=["id"])
