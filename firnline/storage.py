"""Where jobs keep what they write, and how a new table version is published.

Jobs never overwrite their input. Each write goes to a fresh version folder
under ``<root>/<table>/``. The newest version with Spark's ``_SUCCESS`` mark,
which is created last, is the current one. A reader therefore sees either the
old or the new version, whole, and a write that stops half-way changes nothing.

The root is read from the session: ``firnline.storage.dir`` if set, else a
``firnline`` folder under ``spark.checkpoint.dir`` (the shared folder a
cluster names for checkpoints). Only a local-mode session without either
setting gets a fresh private folder of its own.
"""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

STORAGE_CONF = "firnline.storage.dir"
_COMMITTED = "_SUCCESS"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating one only in local mode."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; a cluster needs a shared folder for checkpoints"
            )
        conf = tempfile.mkdtemp(prefix="firnline-ckpt-")
    spark.sparkContext.setCheckpointDir(conf)
    return spark.sparkContext.getCheckpointDir() or conf


def compress(rows: pa.RecordBatch) -> bytes:
    """Rows as one compressed value, which ``expand`` turns back into rows."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(rows)
    return sink.getvalue().to_pybytes()


def expand(value: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(value.as_buffer()).read_next_batch()


def keep(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` in compressed blocks, as Spark's own checkpoints hold every text in full length."""
    checkpoint_dir(df.sparkSession)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([compress(batch)], pa.binary())], names=["block"])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(expand, batch.column(0))

    return df.mapInArrow(pack, "block binary").checkpoint().mapInArrow(unpack, df.schema)


def storage_root(spark: SparkSession) -> str:
    """Return the folder under which jobs write their tables."""
    root = spark.conf.get(STORAGE_CONF, None)
    if root:
        return root.rstrip("/")
    ckpt = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if ckpt:
        root = ckpt.rstrip("/") + "/firnline"
    elif _is_local(spark):
        root = tempfile.mkdtemp(prefix="firnline-store-")
    else:
        raise RuntimeError(
            f"set {STORAGE_CONF} or spark.checkpoint.dir to a shared folder for job outputs"
        )
    spark.conf.set(STORAGE_CONF, root)
    return root


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return jvm, fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists; storage errors are raised, not taken for a no."""
    _, fs, target = _hadoop_fs(spark, path)
    return bool(fs.exists(target))


def table_dir(spark: SparkSession, name: str) -> str:
    return f"{storage_root(spark)}/{name}"


def publish(
    df: DataFrame,
    name: str,
    *,
    sort_by: list[str] | None = None,
    partitions: int | None = None,
    bucket_by: str | None = None,
) -> DataFrame:
    """Write ``df`` as a new version of table ``name`` and make it current.

    ``sort_by`` range-partitions and sorts the files by those columns so that
    Parquet min/max statistics make key lookups skip most files. ``bucket_by``
    hashes rows to sorted buckets by that column instead, one for each shuffle
    partition, so that joins and groupings by it need no shuffle of the table.
    Returns the written table read back, which also cuts the lineage of ``df``.
    """
    spark = df.sparkSession
    version = f"v{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
    path = f"{table_dir(spark, name)}/{version}"
    out = df
    if bucket_by:
        buckets, table = int(spark.conf.get("spark.sql.shuffle.partitions")), f"{name}_{version.replace('-', '_')}"
        # One task writes a bucket, so that it is one file and its order is known.
        (out.repartition(buckets, bucket_by).write.bucketBy(buckets, bucket_by).sortBy(bucket_by)
         .option("path", path).format("parquet").saveAsTable(table))
        return spark.table(table)
    if sort_by:
        n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
        out = out.repartitionByRange(n, *sort_by).sortWithinPartitions(*sort_by)
    elif partitions:
        out = out.repartition(partitions)
    out.write.parquet(path)
    return spark.read.parquet(path)


def committed_versions(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the folders under ``folder`` whose write ended, the last by name first."""
    _, fs, target = _hadoop_fs(spark, folder)
    names = [status.getPath().getName() for status in fs.listStatus(target)] if fs.exists(target) else []
    for name in sorted(names, reverse=True):
        if exists(spark, f"{folder}/{name}/{_COMMITTED}"):
            yield f"{folder}/{name}"


def current_path(spark: SparkSession, name: str) -> str | None:
    """Return the folder of the current version of ``name``, if any."""
    return next(committed_versions(spark, table_dir(spark, name)), None)


def read_current(spark: SparkSession, name: str) -> DataFrame | None:
    path = current_path(spark, name)
    return spark.read.parquet(path) if path else None
