"""First-generation flat slope catalogue (one row per slope or lift, 18 columns).

The export's empty fields mean NULL; the typed table keeps every other value as
given, including unknown codes, padding and duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firnline import storage

FLAT_COLUMNS = [
    "nr", "name", "altitude_from", "altitude_to", "length", "lift_cat", "lift_nr",
    "lift_name", "slope_cat", "geoid", "geom", "rid", "pid", "number", "duration",
    "slopeType", "regionId", "skiline",
]

# Columns a row needs before it can become a feature vector.
FLAT_REQUIRED = ["altitude_from", "altitude_to", "length", "duration", "slope_cat",
                 "slopeType", "regionId", "rid"]


def typed_flat_catalog(raw: DataFrame) -> DataFrame:
    """Empty strings in text columns become NULL; ids widen to bigint."""
    cols = []
    types = dict(raw.dtypes)
    for c in FLAT_COLUMNS:
        if types[c] == "string":
            cols.append(F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c))
        elif c in ("rid", "pid"):
            cols.append(F.col(c).cast("bigint").alias(c))
        else:
            cols.append(F.col(c).cast("int").alias(c))
    return raw.select(*cols)


def with_surrogate_ids(df: DataFrame, id_col: str = "id") -> DataFrame:
    """Number the rows 1..n, each id used once, without moving rows between tasks.

    Each task numbers its own rows; a small table of per-task row counts (one
    row per input partition) gives every task its starting offset.
    """
    tagged = df.withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_part", F.shiftright("_mid", 33)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna(0, subset=["_offset"])
    out = tagged.join(F.broadcast(offsets), "_part")
    return out.select(
        (F.col("_offset") + F.col("_pos") + F.lit(1)).cast("bigint").alias(id_col),
        *[c for c in df.columns],
    )


def with_lasting_ids(df: DataFrame, registry: str, id_col: str = "id") -> DataFrame:
    """Number the rows as before: known rows keep the id of the stored ``registry``, new ones follow on.

    Rows are known by a digest of all their values; equal rows are told apart by
    a count. While no rows vanish, the ids are exactly 1..n. Writes a new version
    of the registry.
    """
    digest = F.sha2(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}), 256)
    copy = F.row_number().over(Window.partitionBy("_digest").orderBy("_digest"))
    rows = df.withColumn("_digest", digest).withColumn("_copy", copy)
    known = storage.read_current(df.sparkSession, registry)
    last = known.agg(F.max("_id")).first()[0] or 0 if known is not None else 0
    new = rows.select("_digest", "_copy")
    if known is not None:
        new = new.join(known, ["_digest", "_copy"], "left_anti")
    storage.checkpoint_dir(df.sparkSession)
    new = with_surrogate_ids(new.checkpoint(), "_id").withColumn("_id", F.col("_id") + F.lit(last))
    stored = storage.publish(new if known is None else known.unionByName(new), registry)
    return rows.join(stored, ["_digest", "_copy"]).select(F.col("_id").alias(id_col), *df.columns)


def load_flat_catalog(raw: DataFrame, registry: str | None = None) -> DataFrame:
    """Typed catalogue with a dense surrogate id, written as a new table version.

    With a ``registry``, rows keep their ids from one load to the next.
    """
    typed = typed_flat_catalog(raw)
    numbered = with_lasting_ids(typed, registry) if registry else with_surrogate_ids(typed)
    return storage.publish(numbered, "flat_catalog", sort_by=["id"])


def dedupe_by_key(df: DataFrame, key: str, value_cols: list[str]) -> tuple[DataFrame, DataFrame]:
    """Collapse rows that are equal in ``value_cols`` and split off conflicting keys.

    Rows sharing ``key`` are kept (once) only when they are all equal. This is
    one aggregation on ``key``: the smallest and largest row per key are equal
    exactly when all rows of the key are equal (NULLs compare equal here), so no
    group is ever collected. Returns (one row per clean key, conflicting keys).
    """
    row = F.struct(*[F.col(c) for c in value_cols])
    grouped = df.groupBy(key).agg(
        F.min(row).alias("_lo"), F.max(row).alias("_hi"), F.count(F.lit(1)).alias("rows")
    )
    clean = grouped.where(F.col("_lo").eqNullSafe(F.col("_hi"))).select("_lo.*")
    conflicts = grouped.where(~F.col("_lo").eqNullSafe(F.col("_hi"))).select(
        key, F.col("rows").alias("rows")
    )
    return clean, conflicts


def valid_flat_items(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows complete enough for a feature vector, one per rid, plus conflicting rids."""
    typed = typed_flat_catalog(raw)
    complete = typed.where(F.expr(" AND ".join(f"{c} IS NOT NULL" for c in FLAT_REQUIRED)))
    return dedupe_by_key(complete, "rid", FLAT_COLUMNS)


def validate_flat_catalog(raw: DataFrame) -> DataFrame:
    """Valid flat items; the rids with conflicting rows are written to a report."""
    valid, conflicts = valid_flat_items(raw)
    storage.publish(conflicts, "flat_catalog_conflicts")
    return valid.select(*FLAT_COLUMNS)
