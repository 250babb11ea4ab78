"""Continuous application of document upserts to the collection and chunk index.

Rows of the document feed land as files and are read as a stream in any
order. Per id the version with the latest ``upserted_at`` wins, so an older
version arriving after a newer one changes nothing, nor does a repeated row.

The collection and the chunk index, with a vector for each chunk, are each a folder of portions. A micro-batch
only adds portions, with the versions that are news and the chunks of texts
that have none yet; it never overwrites what is stored. Readers take the latest
version per id, and only portions whose write ended. A crash at any point
therefore loses nothing, and the repeated micro-batch adds what is missing.
From time to time all portions are merged into one. One stream writes to a
folder at a time.
"""

from __future__ import annotations

import os.path
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firnline import storage
from firnline.operators import chunking, text_models
from firnline.sources.documents import DOC_COLUMNS, latest_versions

#: Portions of the collection at which they are merged into one.
MERGE_AT = 50
FEED_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("upserted_at", T.TimestampType()),
])
CHUNK_SCHEMA = "id string, chunk_index int, chunk string, digest string, embedding array<double>"
_MERGED = "-merged"


def _portions(spark: SparkSession, folder: str) -> list[str]:
    """List the portions that make up a table, newest first: back to the last merged one."""
    found = []
    for path in storage.committed_versions(spark, folder):
        found.append(path)
        if path.endswith(_MERGED):
            break
    return found


def _read(spark: SparkSession, folder: str, schema: T.StructType | str) -> DataFrame:
    paths = _portions(spark, folder)
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _add(rows: DataFrame, folder: str, ending: str = "") -> None:
    newest = next(storage.committed_versions(rows.sparkSession, folder), None)
    number = int(os.path.basename(newest).split("-")[0]) + 1 if newest else 0
    rows.write.parquet(f"{folder}/{number:012d}-{uuid.uuid4().hex[:8]}{ending}")


def process_micro_batch(batch: DataFrame, root: str, size: int = chunking.DEFAULT_SIZE, load_model=None) -> None:
    """Add a micro-batch's news to the collection, after the chunks and vectors of its new texts."""
    spark = batch.sparkSession
    storage.checkpoint_dir(spark)
    stored = _read(spark, f"{root}/collection", FEED_SCHEMA).select("id", "upserted_at")
    incoming = latest_versions(batch)
    as_new = stored["id"].eqNullSafe(incoming["id"]) & (stored["upserted_at"] >= incoming["upserted_at"])
    news = incoming.join(stored, as_new, "left_anti").checkpoint()
    texts = news.withColumn("digest", F.sha2("text", 256))
    indexed = _read(spark, f"{root}/chunks", CHUNK_SCHEMA).select("id", "digest")
    changed = texts.join(indexed, ["id", "digest"], "left_anti")
    # Dealt out anew, so that the model has an even share in each task, and no cutting of texts beside it in memory.
    chunks = chunking.chunk_documents(changed, size, keep=["digest"]).repartition("id", "chunk_index")
    _add(chunks.withColumn("embedding", text_models.embed_column(load_model)("chunk")), f"{root}/chunks")
    _add(news, f"{root}/collection")
    if len(_portions(spark, f"{root}/collection")) >= MERGE_AT:
        _add(_current_chunks(spark, root), f"{root}/chunks", _MERGED)
        _add(read_collection(spark, root), f"{root}/collection", _MERGED)


def start(spark: SparkSession, landing_dir: str, root: str, checkpoint: str,
          max_files_per_trigger: int | None = None, available_now: bool = True):
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(landing_dir).writeStream
              .foreachBatch(lambda df, _: process_micro_batch(df, root))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start()


def read_collection(spark: SparkSession, root: str) -> DataFrame:
    return latest_versions(_read(spark, f"{root}/collection", FEED_SCHEMA)).select(*DOC_COLUMNS)


def _current_chunks(spark: SparkSession, root: str) -> DataFrame:
    current = read_collection(spark, root).select("id", F.sha2("text", 256).alias("digest"))
    chunks = _read(spark, f"{root}/chunks", CHUNK_SCHEMA)
    return chunks.join(current, ["id", "digest"], "left_semi").select("id", "chunk_index", "chunk", "digest", "embedding")


def read_chunks(spark: SparkSession, root: str) -> DataFrame:
    """Chunks of the current texts."""
    return _current_chunks(spark, root).select("id", "chunk_index", "chunk")


def read_chunk_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Vectors of the current texts' chunks."""
    return _current_chunks(spark, root).select("id", "chunk_index", "embedding")
