import re

import pytest

from firnline.llm import decontamination
from firnline.llm.decontamination import contamination, find_passages
from tests.conftest import spark
from tests.llm.rows import PASSAGE, SCHEMA, documents, frame

ITEMS = [(0, PASSAGE), (1, PASSAGE[60:300].upper()), (2, "a B!"), (3, "..."), (4, None), (5, "of of of"), (6, "not there at all")]


def words(text):
    return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())


def expected(rows, items, width=13):
    out = {}
    for doc, text, *_ in rows:
        have, hit, found = words(text), set(), set()
        for item, phrase in items:
            seek = words(phrase)
            size = min(width, len(seek))
            for i in range(len(seek) - size + 1 if size else 0):
                for j in range(len(have) - size + 1):
                    if have[j:j + size] == seek[i:i + size]:
                        hit |= set(range(j, j + size))
                        found.add(str(item))
        out[doc] = (len(have), len(hit), sorted(found), len(hit) > 0 and 20 * len(hit) >= len(have))
    return out


@pytest.mark.parametrize("block", [16_000_000, 100])
def test_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", block)
    rows = documents()
    items = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    found = contamination(find_passages(frame(spark), items, width=13)).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in found} == expected(rows, ITEMS)
    assert any(r.contaminated for r in found) and not all(r.contaminated for r in found)


def test_passages_name_their_words(spark):
    items = spark.createDataFrame(ITEMS[:1], "item_id bigint, text string")
    row = next(r for r in find_passages(frame(spark), items).collect() if r.passages)
    (passage,) = row.passages
    assert words(row.text)[passage.start:passage.start + passage.length] == words(PASSAGE)


def test_neighbouring_copies_each_count(spark):
    docs = frame(spark, [(i, PASSAGE, "en", "a", len(PASSAGE)) for i in range(3)]).coalesce(1)
    items = spark.createDataFrame(ITEMS[:1], "item_id bigint, text string")
    found = contamination(find_passages(docs, items)).collect()
    assert [(r.n_words, r.n_hit, r["items"], r.contaminated) for r in found] == [(60, 60, ["0"], True)] * 3


def test_near_phrases(spark):
    docs = frame(spark, [(1, "the quick very brown fox", "en", "a", 1), (2, "fox and so on, quick it was not brown", "en", "a", 1)])
    items = spark.createDataFrame([("q", "quick brown fox")], "item_id string, text string")
    assert all(not r.passages for r in find_passages(docs, items).collect())
    assert {r.doc_id: len(r.passages) for r in find_passages(docs, items, slack=1).collect()} == {1: 1, 2: 0}


def test_no_rows(spark):
    none = spark.createDataFrame([], "item_id bigint, text string")
    found = contamination(find_passages(frame(spark), none))
    assert {(r.n_hit, r.contaminated) for r in found.collect()} == {(0, False)}
    items = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    clash = spark.createDataFrame([], SCHEMA).selectExpr("*", "1 AS N_WORDS")
    assert contamination(find_passages(clash, items)).columns[-2:] == ["items", "contaminated"]


def test_share_and_items_without_an_id(spark):
    docs = frame(spark, [(1, "one two three four five six seven eight nine ten", "en", "a", 1)])
    items = spark.createDataFrame([(None, "two three four")], "item_id string, text string")
    found = find_passages(docs, items)
    assert [[tuple(p) for p in r.passages] for r in found.collect()] == [[(None, 1, 3)]]
    assert [contamination(found, share=s).first().contaminated for s in (0.3, 0.31)] == [True, False]
