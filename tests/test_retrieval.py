"""Vector search against a brute-force scoring of every (question, chunk) pair."""

import math
from collections import Counter
from datetime import datetime, timezone

import pytest
import regex

from firnline.operators.chunking import DEFAULT_SIZE, split_text
from firnline.plans import retrieval
from firnline.sources.tables import read_table
from tests.conftest import data_dir

TOKEN = regex.compile(r"[\p{L}\p{N}]+")


def _vec(text):
    return Counter(TOKEN.findall((text or "").lower()))


def _cos(a, b):
    if not a or not b:
        return 0.0
    dot = sum(v * b.get(t, 0) for t, v in a.items())
    return dot / (math.sqrt(sum(v * v for v in a.values())) * math.sqrt(sum(v * v for v in b.values())))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_vector_search_matches_brute_force(spark, sf):
    base = data_dir(sf)
    chunks = [(r["id"], r["chunk_index"], _vec(r["chunk"]), r["chunk"])
              for r in retrieval.chunk_documents(spark, base).collect()]
    questions = read_table(spark, base, "kb_questions").collect()
    got = {}
    for r in retrieval.vector_search(spark, base).collect():
        got.setdefault(r["question_id"], []).append((r["rank"], r["id"], r["chunk_index"], r["similarity"]))
    for q in questions:
        qv = _vec(q["question"])
        scored = sorted(((round(_cos(qv, cv), 9), cid, ci, _cos(qv, cv)) for cid, ci, cv, _ in chunks),
                        key=lambda x: (-x[0], x[1], x[2]))
        k = q["top_k"] if q["top_k"] is not None else 1
        want = [(i + 1, cid, ci) for i, (_, cid, ci, _) in enumerate(scored[:k])]
        have = sorted(got.get(q["question_id"], []))
        assert [(r, i, c) for r, i, c, _ in have] == want
        for (_, _, _, s), (_, _, _, exact) in zip(have, scored[:k]):
            assert abs(s - exact) < 1e-9


def test_prompts_wrap_context_and_question(spark):
    base = data_dir("sf0.01")
    ctx = {r["question_id"]: r["context"] for r in retrieval.aggregate_context(spark, base).collect()}
    qs = {r["question_id"]: r["question"] for r in read_table(spark, base, "kb_questions").collect()}
    for r in retrieval.build_rag_prompts(spark, base).collect():
        system, user = r["messages"]
        assert system["role"] == "system" and user["role"] == "user"
        assert user["content"] == ("Given the context\n:" + ctx[r["question_id"]]
                                   + "\nAnswer the question: " + qs[r["question_id"]])


def test_text_index_equals_chunks_of_the_collection(spark):
    base = data_dir("sf0.01")
    index = sorted(tuple(r) for r in retrieval.build_text_index(spark, base).collect())
    chunks = sorted(tuple(r) for r in retrieval.chunk_documents(spark, base).collect())
    assert index == chunks


def test_answers_are_at_most_100_tokens(spark):
    for r in retrieval.rag_generate(spark, data_dir("sf0.01")).collect():
        assert len(r["answer"].split()) <= 100


def _context(question, feed):
    """The context of a question when only the rows of ``feed`` exist."""
    latest = {}
    for r in sorted(feed, key=lambda r: r["upserted_at"]):
        latest[r["id"]] = r["text"]
    asked = _vec(question["question"])
    scored = [(-round(_cos(asked, _vec(c)), 9), i, n, c) for i, text in latest.items() for n, c in enumerate(split_text(text, DEFAULT_SIZE))]
    k = question["top_k"] if question["top_k"] is not None else 1
    return "\n".join(c for *_, c in sorted(scored)[:k]) if scored and k else None


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_stale_answers_match_two_searches(spark, sf):
    base = data_dir(sf)
    feed, questions = (read_table(spark, base, t).collect() for t in ("kb_documents", "kb_questions"))
    want = {}
    for q in questions:
        then, now = _context(q, [r for r in feed if r["upserted_at"] <= q["asked_at"]]), _context(q, feed)
        if then != now:
            want[q["question_id"]] = (then, now)
    got = {r["question_id"]: (r["context_then"], r["context_now"]) for r in retrieval.stale_answers(spark, base).collect()}
    assert want and got == want


def test_contexts_as_of_early_and_unmatched_questions(spark, tmp_path):
    at = lambda day: datetime(2024, 1, day, tzinfo=timezone.utc)
    # Made up: "b" comes before any match, "a" is added later and then emptied.
    feed = [("b", "lift times", at(2)), ("b", "lift times", at(2)), ("c", "snow", at(3)), ("a", "ski pass", at(5)), ("a", "", at(7)), ("c", "ice", at(8)), ("c", "snow", at(9))]
    asked = [(1, "?", 2, at(1)), (2, "?", 2, at(2)), (3, "!", None, at(4)), (4, "zzz", 2, at(6)), (5, "snow", 1, at(3)), (6, "", 3, at(9)), (7, None, 1, at(5))]
    spark.createDataFrame([(i, t, "en", u) for i, t, u in feed], "id string, text string, lang string, upserted_at timestamp").write.parquet(str(tmp_path / "kb_documents.parquet"))
    spark.createDataFrame(asked, "question_id bigint, question string, top_k int, asked_at timestamp").write.parquet(str(tmp_path / "kb_questions.parquet"))
    got = {r["question_id"]: (r["context_then"], r["context_now"]) for r in retrieval.stale_answers(spark, str(tmp_path)).collect()}
    assert got == {1: (None, "lift times\nsnow"), 2: ("lift times", "lift times\nsnow"), 4: ("ski pass\nlift times", "lift times\nsnow"),
                   7: ("ski pass", "lift times")}
