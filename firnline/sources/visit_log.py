"""First-generation visit log: (guid, pid, data) with the visit time as text.

Times are day-first ``dd/MM/yyyy HH:mm`` wall-clock text. Rows that cannot be
read are set aside with a reason rather than silently dropped; the all-NULL
trailing row of the export is not a visit and is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firnline import storage

_TIME_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}$"


def _parsed_time(col: str) -> F.Column:
    c = F.col(col)
    return F.when(
        c.rlike(_TIME_PATTERN),
        F.try_make_timestamp_ntz(
            F.substring(c, 7, 4).cast("int"), F.substring(c, 4, 2).cast("int"),
            F.substring(c, 1, 2).cast("int"), F.substring(c, 12, 2).cast("int"),
            F.substring(c, 15, 2).cast("int"), F.lit(0),
        ),
    )


def split_visit_log(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return (typed visits, quarantined rows with a reason)."""
    rows = raw.where(~(F.col("guid").isNull() & F.col("pid").isNull() & F.col("data").isNull()))
    rows = rows.withColumn("visited_at", _parsed_time("data"))
    reason = (F.when(F.col("guid").isNull(), F.lit("null_guid"))
              .when(F.col("visited_at").isNull(), F.lit("unreadable_time")))
    rows = rows.withColumn("reason", reason)
    good = rows.where(F.col("reason").isNull()).select(
        F.col("guid").cast("bigint").alias("guid"), F.col("pid").cast("bigint").alias("pid"),
        "visited_at",
    )
    bad = rows.where(F.col("reason").isNotNull()).select("guid", "pid", "data", "reason")
    return good, bad


def clean_visit_log(raw: DataFrame) -> DataFrame:
    """Typed visits written as a table; unreadable rows written to a quarantine table."""
    good, bad = split_visit_log(raw)
    storage.publish(bad, "visit_log_quarantine")
    return storage.publish(good, "visits")
