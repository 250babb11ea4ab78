import re
from collections import Counter

import numpy as np
import pytest

from firnline.llm.substring_dedup import drop_repeated_passages, parse
from tests.conftest import spark
from tests.llm.rows import SCHEMA, documents, frame


def expected(rows, length):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", text or "") for i, text, *_ in rows}
    runs = Counter(tuple(w[i:i + length]) for w in words.values() for i in range(len(w) - length + 1))
    out = {}
    for doc, w in words.items():
        gone = {i + j for i in range(len(w) - length + 1) if runs[tuple(w[i:i + length])] > 1 for j in range(length)}
        out[doc] = (" ".join(x for i, x in enumerate(w) if i not in gone), len(w), len(gone))
    return out


@pytest.mark.parametrize("length", [35, 12, 5])
def test_equals_brute_force(spark, length):
    rows = documents()
    found = drop_repeated_passages(frame(spark), length=length).collect()
    assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in found} == expected(rows, length)
    assert len({r.n_removed for r in found}) > 5


def test_repeated_rows_clashing_columns_and_no_rows(spark):
    text = " ".join(f"w{i}" for i in range(40))
    docs = frame(spark, [(1, text, "en", "a", 1), (1, text, "en", "a", 1), (2, text[:60], "en", "a", 1)]).selectExpr("*", "1 AS seed", "2 AS N_Words")
    found = drop_repeated_passages(docs)
    assert found.columns == [*SCHEMA.replace(" bigint", "").replace(" string", "").replace(" int", "").split(", "), "seed", "n_words", "n_removed"]
    assert sorted((r.doc_id, r.n_removed) for r in found.collect()) == [(1, 40), (1, 40), (2, 0)]
    assert drop_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0


def test_factors_cover_every_passage_once():
    hashed = np.random.default_rng(1).integers(0, 50, 500).astype(np.uint64)
    start, count, _, _ = parse(hashed, np.array([0, 200, 200, 230, 500]), 35)
    covered = sorted(s + i for s, n in zip(start, count) for i in range(n))
    assert covered == [*range(0, 166), *range(230, 466)]
