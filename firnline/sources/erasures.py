"""Ledger of users whose history was erased.

Raw uploads are never rewritten, so a deletion lasts only if every later job
knows about it. The ledger is a folder of portions that only grows, named by the
session setting ``firnline.erasure.ledger``. Everything that reads uploads or
ingested activity leaves out the users in it; without the setting nobody is.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firnline import storage

LEDGER_CONF = "firnline.erasure.ledger"
_SCHEMA = "persona_guid string, erased_at timestamp"


def ledger(spark: SparkSession) -> DataFrame | None:
    """All entries of the session's ledger, or None where no ledger is set."""
    folder = spark.conf.get(LEDGER_CONF, None)
    if not folder:
        return None
    paths = list(storage.committed_versions(spark, folder))
    return spark.read.schema(_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], _SCHEMA)


def record(users: DataFrame) -> None:
    """Add the users (``persona_guid``) that the ledger does not hold yet; nulls are left out."""
    spark = users.sparkSession
    known = ledger(spark)
    if known is None:
        raise ValueError(f"set {LEDGER_CONF} to the folder of the ledger")
    new = users.select("persona_guid").where("persona_guid IS NOT NULL").distinct().join(known, "persona_guid", "left_anti")
    folder = spark.conf.get(LEDGER_CONF)
    new.withColumn("erased_at", F.current_timestamp()).write.parquet(f"{folder}/{uuid.uuid4().hex}")


def without_erased(rows: DataFrame) -> DataFrame:
    """Leave out rows of users in the ledger; ids are compared exactly."""
    erased = ledger(rows.sparkSession)
    return rows if erased is None else rows.join(erased, "persona_guid", "left_anti").select(rows.columns)
