"""Chunker: hand-made texts and properties over the sample collection."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from firnline.operators.chunking import split_text
from firnline.plans import retrieval
from tests.conftest import data_dir


def test_short_text_is_one_chunk():
    assert split_text("  hello world  ", 20) == ["hello world"]


def test_blank_text_gives_no_chunks():
    assert split_text(" \n\n \t ", 5) == []


def test_paragraphs_then_lines_then_words():
    text = "aaaa bbbb\n\ncccc dddd\neeee"
    assert split_text(text, 10) == ["aaaa bbbb", "cccc dddd", "eeee"]


def test_long_word_is_split_by_characters():
    assert split_text("abcdefghij", 4) == ["abcd", "efgh", "ij"]


def test_neighbours_join_while_within_size():
    assert split_text("a b c d e f", 5) == ["a b c", "d e f"]


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet="ab \n", max_size=300), st.integers(min_value=1, max_value=40))
def test_chunks_are_bounded_and_cover_the_text(text, size):
    chunks = split_text(text, size)
    assert all(0 < len(c) <= size for c in chunks)
    assert "".join(chunks).replace(" ", "").replace("\n", "") == \
        text.replace(" ", "").replace("\n", "")


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_chunk_job_matches_the_splitter(spark, sf):
    base = data_dir(sf)
    docs = {r["id"]: r["text"] for r in retrieval.upsert_documents(spark, base).collect()}
    rows = retrieval.chunk_documents(spark, base).collect()
    got = {}
    for r in rows:
        got.setdefault(r["id"], {})[r["chunk_index"]] = r["chunk"]
    for doc_id, text in docs.items():
        want = split_text(text)
        have = got.get(doc_id, {})
        assert [have[i] for i in sorted(have)] == want
        assert sorted(have) == list(range(len(want)))
