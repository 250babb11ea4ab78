"""Activity ingestion in micro-batches whose writes stop half-way and are repeated."""

from datetime import datetime

from firnline.sources.activity import flatten_activity_frame
from firnline.streaming import activity_ingest

DAY = datetime(2024, 1, 5)
# Made-up uploads: copies within and across micro-batches, unreadable ones, and one that brings nothing new.
BATCHES = [
    [(1, "A", '[{"id":"7","start":"2024-01-05T10:00:00Z"}]', DAY), (2, "B", "[", DAY), (2, "B", "[", DAY)],
    [(1, "A", '[{"id":"7","start":"2024-01-05T10:00:00Z"}]', DAY), (3, "A", '[{"id":8},{"id":8}]', DAY)],
    [(3, "A", '[{"id":8},{"id":8}]', DAY)],
    [(4, "C", "[]", DAY), (5, "C", '[{"id":"9","type":"lift"}]', DAY)],
]


def _rows(df):
    return sorted(map(str, df.collect()))


def _check(spark, root, batches):
    uploads = spark.createDataFrame([r for b in batches for r in b], activity_ingest.UPLOAD_SCHEMA)
    assert _rows(activity_ingest.read_activity(spark, root)) == _rows(flatten_activity_frame(uploads))


def test_a_stop_at_any_write_changes_nothing(spark, tmp_path, monkeypatch):
    root, write = str(tmp_path / "tables"), activity_ingest._write
    for epoch, rows in enumerate(BATCHES):
        batch = spark.createDataFrame(rows, activity_ingest.UPLOAD_SCHEMA)
        for most in range(4):
            left = iter(range(most))

            def stopping(df, path):
                if next(left, None) is None:
                    spark.createDataFrame([], df.schema).write.mode("overwrite").option(
                        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path)
                    raise InterruptedError
                write(df, path)

            monkeypatch.setattr(activity_ingest, "_write", stopping)
            try:
                activity_ingest.process_micro_batch(batch, epoch, root)
            except InterruptedError:
                _check(spark, root, BATCHES[:epoch])
            else:
                _check(spark, root, BATCHES[:epoch + 1])
        monkeypatch.setattr(activity_ingest, "_write", write)
        activity_ingest.process_micro_batch(batch, epoch, root)
        _check(spark, root, BATCHES[:epoch + 1])
