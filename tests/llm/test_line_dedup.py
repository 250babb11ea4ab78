import string
from collections import defaultdict

from firnline.llm.line_dedup import drop_shared_lines
from tests.conftest import spark
from tests.llm.rows import LINE, SCHEMA, documents, frame

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def expected(rows, min_chars=20, min_docs=3):
    key = lambda line: line.strip(" \t\n\v\f\r").translate(LOWER)
    docs = defaultdict(set)
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            docs[key(line)].add(i)
    out = []
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        stay = [x for x in lines if len(key(x)) < min_chars or len(docs[key(x)]) < min_docs or max(docs[key(x)]) == i]
        out.append((i, "\n".join(stay), len(lines), len(lines) - len(stay)))
    return sorted(out)


def test_equals_brute_force(spark):
    rows = documents()
    found = drop_shared_lines(frame(spark)).select("doc_id", "text", "n_lines", "n_dropped")
    assert sorted(map(tuple, found.collect())) == expected(rows)
    assert sum(r[3] for r in expected(rows)) > 5


def test_other_limits(spark):
    rows = documents()
    found = drop_shared_lines(frame(spark), min_chars=3, min_docs=2).select("doc_id", "text", "n_lines", "n_dropped")
    assert sorted(map(tuple, found.collect())) == expected(rows, 3, 2)


def test_repeated_ids_clashing_columns_and_no_rows(spark):
    rows = [(1, LINE, "en", "a", 1), (1, LINE, "en", "a", 1), (2, f"{LINE}\nx", "en", "a", 1), (3, LINE, "en", "a", 1)]
    found = drop_shared_lines(frame(spark, rows).selectExpr("*", "'old' AS N_dropped", "'kept' AS note"))
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars", "note", "n_lines", "n_dropped"]
    assert sorted((r.doc_id, r.text) for r in found.collect()) == [(1, ""), (1, ""), (2, "x"), (3, LINE)]
    assert drop_shared_lines(spark.createDataFrame([], SCHEMA)).count() == 0
