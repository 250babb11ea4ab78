"""The jobs over a data folder and the corpus pipeline, on small tables made up for the tests."""

import hashlib
import random
import zlib
from collections import defaultdict

import pytest

import corpus_pipeline
from firnline.llm import jobs
from tests.conftest import spark
from tests.llm.rows import LINE, SCHEMA, documents
from tests.llm.test_decontamination import ITEMS, expected
from tests.llm.test_models import sentence, texts


def store(spark, folder, docs, labels=(), items=()):
    for name, rows, schema in (("documents", docs, SCHEMA), ("labels", labels, "doc_id bigint, quality int, toxic int"),
                               ("benchmark", items, "item_id bigint, text string")):
        spark.createDataFrame(list(rows), schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def fold(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


@pytest.fixture(scope="module")
def odd_folder(spark, tmp_path_factory):
    return store(spark, tmp_path_factory.mktemp("odd"), documents(), items=ITEMS)


def test_digest_of_items(spark, odd_folder):
    found = {r.doc_id: r for r in jobs.benchmark_contamination(spark, odd_folder).collect()}
    for doc, (n_words, n_hit, items, contaminated) in expected(documents(), ITEMS).items():
        assert tuple(found[doc]) == (doc, n_words, n_hit, len(items), sha256(",".join(items)), contaminated)


def test_digest_of_lines(spark, odd_folder):
    key = lambda line: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(" \t\n\v\f\r"))
    holders = defaultdict(set)
    for doc, text, *_ in documents():
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    found = {r.doc_id: tuple(r) for r in jobs.shared_lines(spark, odd_folder).collect()}
    for doc, text, *_ in documents():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or doc == max(holders[key(x)])]
        assert found[doc] == (doc, len(lines), len(lines) - len(kept), sha256("\n".join(kept)))


def test_held_out_labels_teach_nothing(spark, tmp_path):
    rows = texts(120)
    labels = [(i, 1, i % 2) for i in range(120)]
    other = [(i, 1, 1 - t if fold(i, 4) == 2 else t) for i, _, t in labels]
    moved = [(i, t, "bb" if fold(i, 5) == 0 else lang, *rest) for i, t, lang, *rest in rows]
    one, two = store(spark, tmp_path / "one", rows, labels), store(spark, tmp_path / "two", moved, other)
    for job, folds, held in ((jobs.toxicity_scores, 4, 2), (jobs.predicted_languages, 5, 0)):
        first, second = ({r.doc_id: tuple(r) for r in job(spark, base).collect()} for base in (one, two))
        assert first == second and all(r[1] == (fold(i, folds) == held) for i, r in first.items())


def test_pipeline_keeps_clean_documents_only(spark, tmp_path):
    draw = random.Random(8)
    passage, clean = sentence(draw, "aa", 30), texts(200)
    rows = [(i, f"{text}\n{LINE}" if i < 5 else text, *rest) for i, text, *rest in clean]
    rows += [(300, clean[10][1], "aa", "s", 1), (301, f"{passage} {sentence(draw, 'aa')}", "aa", "s", 1)]
    rows += [(400 + i, " ".join(w.upper() + "#$%" for w in clean[i][1].split()), clean[i][2], "s", 1) for i in range(20)]
    base = store(spark, tmp_path, rows, [(i, 1, 0) for i in range(150)], [(0, passage)])
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, base).checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert set(kept) <= set(range(200)) | {300} and len(kept) >= 190 and not {10, 300} <= set(kept)
    assert sum(LINE in text for text in kept.values()) <= 1 and all(kept[i].startswith(clean[i][1]) for i in kept if i < 200)
    mixed = corpus_pipeline.run(spark, base)
    assert mixed.columns == [*docs.columns, "copy", "shuffle_key"]
    drawn = {r.doc_id for r in mixed.collect()}
    assert drawn <= set(kept) and len(drawn) > len(kept) / 2
