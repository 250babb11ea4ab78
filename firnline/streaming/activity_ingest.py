"""Continuous ingestion of track uploads into the activity table.

Uploads land as Parquet files in a folder; a file stream picks them up in
micro-batches. Each micro-batch is handled by ``foreachBatch``:

1. copies of an upload within the micro-batch collapse to one (by batch_id);
2. uploads already ingested by an earlier micro-batch (before or after a
   restart) are dropped by an anti-join against the sink's own table of
   ingested upload ids, so no watermark or lateness bound is needed and late
   uploads are never dropped;
3. the rest is flattened; activity rows, quarantined uploads and the ingested
   ids are written under ``epoch=<micro-batch id>``.

Writes of a micro-batch overwrite only its own epoch folder, so a micro-batch
replayed after a crash rewrites the same rows instead of adding them twice;
the anti-join of step 2 only looks at earlier epochs for the same reason.
Folders whose write did not end are not read: their micro-batch is replayed.
Progress (which files were read) lives in the stream's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firnline import storage
from firnline.sources import erasures
from firnline.sources.activity import ACTIVITY_SCHEMA, split_uploads

UPLOAD_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("persona_guid", T.StringType()),
    T.StructField("slopes_and_lifts", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])


def _epoch_path(root: str, table: str, epoch: int) -> str:
    return f"{root}/{table}/epoch={epoch}"


def _epochs(spark: SparkSession, root: str, table: str) -> set[int]:
    """The epochs of a table whose write ended."""
    return {int(path.rpartition("=")[2]) for path in storage.committed_versions(spark, f"{root}/{table}")}


def _read(spark: SparkSession, root: str, table: str, epochs: set[int], schema: str) -> DataFrame:
    paths = [_epoch_path(root, table, epoch) for epoch in sorted(epochs)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _write(rows: DataFrame, path: str) -> None:
    rows.write.mode("overwrite").parquet(path)


def process_micro_batch(batch: DataFrame, epoch: int, root: str) -> None:
    """Add the uploads of a micro-batch that no earlier one has brought; the list of their ids is written last."""
    spark = batch.sparkSession
    storage.checkpoint_dir(spark)
    before = {e for e in _epochs(spark, root, "uploads") if e < epoch}
    earlier = _read(spark, root, "uploads", before, "batch_id bigint")
    once = batch.dropDuplicates(["batch_id"]).join(earlier, "batch_id", "left_anti").checkpoint()
    rows, bad = split_uploads(once, dedupe=False)
    _write(rows, _epoch_path(root, "activity", epoch))
    _write(bad, _epoch_path(root, "quarantine", epoch))
    _write(once.select("batch_id"), _epoch_path(root, "uploads", epoch))


def start(spark: SparkSession, landing_dir: str, root: str, checkpoint: str,
          max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the ingestion stream; returns the ``StreamingQuery``."""
    reader = spark.readStream.schema(UPLOAD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing_dir)
    writer = (stream.writeStream.foreachBatch(lambda df, e: process_micro_batch(df, e, root))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start()


def read_activity(spark: SparkSession, root: str) -> DataFrame:
    """The ingested activity rows of all micro-batches that were written whole, without erased users."""
    whole = _epochs(spark, root, "uploads") & _epochs(spark, root, "activity")
    return erasures.without_erased(_read(spark, root, "activity", whole, ACTIVITY_SCHEMA))
