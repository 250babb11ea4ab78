"""Document upserts in micro-batches, with writes that stop half-way and are repeated."""

from datetime import datetime

from firnline.operators.chunking import split_text
from firnline.streaming import document_upserts as upserts
from tests.conftest import spark

DAY = [datetime(2024, 1, d) for d in range(1, 10)]
# Made-up versions: late ones, repeated ones, a text that returns, an empty text and a null one.
BATCHES = [
    [("a", "one two three", "en", DAY[3]), ("b", "uno", "it", DAY[1]), ("c", "  ", None, DAY[1])],
    [("a", "too late", "en", DAY[2]), ("b", "due tre", "it", DAY[2]), ("b", "due tre", "it", DAY[2])],
    [("a", "one two three", "de", DAY[4]), ("d", None, "en", DAY[1]), ("b", "uno", "it", DAY[5])],
    [("a", "one two three", "en", DAY[3]), ("e", "new one", "en", DAY[0])],
]


def expected(batches):
    latest = {}
    for row in sorted((r for batch in batches for r in batch), key=lambda r: r[3]):
        latest[row[0]] = row
    return latest


def check(spark, root, batches):
    latest = expected(batches)
    assert sorted(map(tuple, upserts.read_collection(spark, root).collect()), key=lambda r: r[0]) == [latest[i] for i in sorted(latest)]
    chunks = sorted(map(tuple, upserts.read_chunks(spark, root).collect()))
    assert chunks == sorted((i, n, c) for i, r in latest.items() for n, c in enumerate(split_text(r[1] or "", 8)))


def test_a_stopped_micro_batch_loses_nothing(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(upserts, "MERGE_AT", 2)
    root, add = str(tmp_path / "tables"), upserts._add
    for done, rows in enumerate(BATCHES):
        batch = spark.createDataFrame(rows, upserts.FEED_SCHEMA)
        for most in range(4):
            left = iter(range(most))

            def stopping(*args):
                if next(left, None) is None:
                    raise InterruptedError
                add(*args)

            monkeypatch.setattr(upserts, "_add", stopping)
            try:
                upserts.process_micro_batch(batch, root, size=8)
            except InterruptedError:
                pass
            check(spark, root, BATCHES[:done + (most >= 2)])
        monkeypatch.setattr(upserts, "_add", add)
        upserts.process_micro_batch(batch, root, size=8)
        check(spark, root, BATCHES[:done + 1])


def test_texts_are_cut_and_embedded_in_separate_tasks(spark, tmp_path, monkeypatch):
    plans, add = [], upserts._add

    def noting(rows, *args):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        add(rows, *args)

    monkeypatch.setattr(upserts, "_add", noting)
    upserts.process_micro_batch(spark.createDataFrame(BATCHES[0], upserts.FEED_SCHEMA), str(tmp_path / "tables"), 8)
    embedding, between, cutting = plans[0].partition("ArrowEvalPython")[2].rpartition("ArrowEvalPython")
    assert between and cutting and "Exchange" in embedding
    check(spark, str(tmp_path / "tables"), BATCHES[:1])
