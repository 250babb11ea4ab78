"""Collocations against a count of every phrase in plain Python. The texts are made up."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from firnline.llm import collocations
from firnline.llm.collocations import collocations as mine
from tests.llm.rows import SCHEMA, frame


def brute_force(rows, least, longest, top, share):
    counts, totals = {}, Counter()
    for _, text, lang, *_ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for part in re.split("[.,;:!?\n-\r]", lower):
            found = re.findall("[^ \t]+", part)
            totals[lang or "und"] += len(found)
            for n in range(1, longest + 1):
                for i in range(len(found) - n + 1):
                    counts.setdefault(lang or "und", Counter())[tuple(found[i:i + n])] += 1
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        covered = {p[i:j] for p in frequent for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                   if j - i < len(p) and 100 * frequent[p] >= share * f[p[i:j]]}
        scored = []
        for p, a in frequent.items():
            if p not in covered:
                score, _, left, right = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                            for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, left, right, totals[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(out)


def invented():
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(60)] + ["É", "été", "THE", "the", "x\x01y", "😀", "￮"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    fixed = ["new york city", "at the end of the day", "a b a b a b a b", "s p q r", "once upon a time there was"]
    rows = []
    for i in range(400):
        parts = [draw.choice(fixed) if draw.random() < 0.1 else draw.choices(vocabulary, weights)[0] for _ in range(60)]
        text = "".join(p + draw.choice([" "] * 12 + ["  ", "\t", ". ", "\n", ",", "; "]) for p in parts)
        rows.append((i, text, ["en", "de", None, "en"][i % 4], "s", 0))
    return rows + [(1000, None, "en", None, None), (1001, "", "en", None, None), (1002, "one", "fr", None, None),
                   (1003, "of " * 5000, "it", None, None), (1004, " . ! ", "xx", None, None)]


@pytest.mark.parametrize("least, longest, top, share", [(5, 5, 2000, 100), (5, 5, 20, 100), (8, 4, 7, 60), (3, 2, 50, 100)])
def test_phrases_equal_a_count_of_every_phrase(spark, least, longest, top, share):
    rows = invented()
    got = mine(frame(spark, rows), least=least, longest=longest, top=top, share=share).collect()
    assert sorted(map(tuple, got)) == brute_force(rows, least, longest, top, share)


def test_no_documents_and_clashing_names(spark):
    assert mine(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(i, "so it goes", "en", None, None) for i in range(150)]
    clashing = frame(spark, rows).selectExpr("text", "lang", "doc_id AS key", "1 AS word", "2 AS f", "3 AS n")
    assert [tuple(r) for r in mine(clashing).collect()] == [("en", 1, "so it goes", 150, 150, 150, 450, 3000)]


def test_bit_tables_hold_all_their_keys(spark):
    keys = [0, 1, -1, 63, 64, 2**62, -2**63, 12345678901234567]
    table = collocations.BitTable.of(spark.createDataFrame([(k,) for k in keys], "key bigint"))
    assert table.has(np.array(keys, np.int64).view(np.uint64)).all()
    assert not table.has(np.array([2**61], np.uint64)).any()
