"""Questions that share words with every chunk: shared words never become rows."""

from datetime import datetime, timezone

import pytest

from firnline.operators import retrieval as search
from firnline.plans import retrieval


@pytest.fixture
def base(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(search, "BLOCK", 7)
    monkeypatch.setattr(search, "STRIP", 5)
    at = lambda day: datetime(2024, 1, day, tzinfo=timezone.utc)
    # Made up: all texts hold "the lift", and document 03 gets its own number only later.
    feed = [(f"{i:02}", f"the lift {i if i != 3 else 'x'}", "en", at(1)) for i in range(30)] + [("03", "the lift 3", "en", at(9))]
    asked = [(i, f"the lift {i}", 1, at(5)) for i in range(30)]
    spark.createDataFrame(feed, "id string, text string, lang string, upserted_at timestamp").write.parquet(str(tmp_path / "kb_documents.parquet"))
    spark.createDataFrame(asked, "question_id bigint, question string, top_k int, asked_at timestamp").write.parquet(str(tmp_path / "kb_questions.parquet"))
    return str(tmp_path)


def _rows(frame):
    assert " token#" not in frame._jdf.queryExecution().toString()
    return {r[0]: r[1] for r in frame.collect()}


def test_stale_answers(spark, base):
    assert _rows(retrieval.stale_answers(spark, base)) == {3: "the lift 0"}


def test_prompts(spark, base):
    found = _rows(retrieval.build_rag_prompts(spark, base))
    assert {i: m[1]["content"] for i, m in found.items()} == {
        i: f"Given the context\n:the lift {i}\nAnswer the question: the lift {i}" for i in range(30)}


def test_contexts(spark, base):
    assert _rows(retrieval.aggregate_context(spark, base)) == {i: f"the lift {i}" for i in range(30)}


def test_answers(spark, base):
    assert _rows(retrieval.rag_generate(spark, base)) == {i: f"the lift {i}" for i in range(30)}


@pytest.fixture
def passed_on(monkeypatch):
    """Numbers of rows that the tasks of each search pass on, with all chunks in one stripe."""
    monkeypatch.setattr(search, "STRIPES", 1)
    rows, candidates = [], search._candidates

    def counted(*args):
        out = candidates(*args)
        rows.append(out.count())
        return out

    monkeypatch.setattr(search, "_candidates", counted)
    return rows


def test_contexts_pass_on_the_best_of_all_blocks_only(spark, base, passed_on):
    assert len(_rows(retrieval.aggregate_context(spark, base))) == 30
    assert passed_on == [30]


def test_stale_answers_pass_on_the_best_of_all_blocks_only(spark, base, passed_on):
    assert len(_rows(retrieval.stale_answers(spark, base))) == 1
    assert passed_on == [30, 30]


def test_prompts_pass_on_the_best_of_all_blocks_only(spark, base, passed_on):
    assert len(_rows(retrieval.build_rag_prompts(spark, base))) == 30
    assert passed_on == [30]


def test_answers_pass_on_the_best_of_all_blocks_only(spark, base, passed_on):
    assert len(_rows(retrieval.rag_generate(spark, base))) == 30
    assert passed_on == [30]
