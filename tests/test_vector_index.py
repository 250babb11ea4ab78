"""The vector index against a brute-force cosine, with odd vectors."""

import math
import tracemalloc

import numpy as np
import pytest

from firnline.operators import vector_index
from firnline.plans import retrieval
from tests.conftest import data_dir

SCHEMA = "vec_id long, embedding array<float>"


def _rows(groups=12, each=500):
    """Made-up vectors around some centres, with copies, another length and rows without a direction."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(groups, 16))
    points = np.concatenate([c + 0.4 * rng.normal(size=(each, 16)) for c in centres])
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    rows += [(10_000 + i, rows[5][1]) for i in range(30)] + [(20_000 + i, [float(i + 1), 1.0]) for i in range(5)]
    odd = [None, [], [0.0] * 16, [math.nan] + [1.0] * 15, [math.inf] + [1.0] * 15, [None] + [1.0] * 15]
    return rows, [(30_000 + i, v) for i, v in enumerate(odd)] + [(40_000, [1e-30] * 16), (40_001, [1e30] * 16)]


def _recall(found, rows, k):
    """Check similarities and ranks, and return the share of rows that are true matches."""
    vectors = {key: np.array(v, np.float32).astype(float) for key, v in rows}
    unit = {key: v / np.linalg.norm(v / np.abs(v).max()) / np.abs(v).max() for key, v in vectors.items()}
    right = total = 0
    for dim in {len(v) for v in vectors.values()}:
        keys = [key for key in vectors if len(vectors[key]) == dim]
        matrix = np.array([unit[key] for key in keys])
        like = matrix @ matrix.T
        np.fill_diagonal(like, -2)
        for key, row in zip(keys, like):
            got = sorted(found.pop(key))
            assert [r for r, *_ in got] == list(range(1, min(k, len(keys) - 1) + 1))
            assert all(abs(s - unit[key] @ unit[m]) < 1e-9 and m != key for _, m, s in got)
            limit = np.sort(row)[-len(got)] - 1e-6
            right += sum(s >= limit for *_, s in got)
            total += len(got)
    assert not found
    return right / total


def _by_query(df):
    out = {}
    for r in df.collect():
        out.setdefault(r[0], []).append(tuple(r)[1:4])
    return out


def test_directions_need_little_memory_beside_their_result():
    vectors = np.random.default_rng(5).normal(size=(4096, 256))
    tracemalloc.start()
    try:
        found = vector_index.directions(vectors)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert np.allclose(found, vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
    assert most < 1.25 * vectors.nbytes


def test_recall_and_exact_search(spark, monkeypatch):
    monkeypatch.setattr(vector_index, "BLOCK", 256)
    rows, odd = _rows()
    frame = spark.createDataFrame(rows + odd, SCHEMA).repartition(3)
    built = vector_index.build_index(frame, "test_vectors", key="vec_id", vector="embedding", k=5)
    index = vector_index.open_index(spark, "test_vectors")
    assert index.probes.get(16) == built.probes[16] < len(index.centres[16])
    for exact, least in ((False, 0.9), (True, 1.0)):
        assert _recall(_by_query(index.search(index.blocks, 5, exact=exact, skip_same_key=True)), rows + odd[-2:], 5) >= least


def test_empty_tables_and_unknown_lengths(spark):
    empty = spark.createDataFrame([], SCHEMA)
    index = vector_index.build_index(empty, "no_vectors", key="vec_id", vector="embedding")
    assert index.search(index.blocks, 3).count() == 0
    asked = spark.createDataFrame([(1, [1.0, 2.0, 3.0])], SCHEMA)
    assert index.search(index.pack(asked, "vec_id", "embedding"), 3).count() == 0
    assert vector_index.open_index(spark, "never_built") is None


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_stored_embeddings(spark, sf):
    table = spark.read.parquet(data_dir(sf) + "/embeddings.parquet")
    rows = [tuple(r) for r in table.where(vector_index.usable("embedding")).select("vec_id", "embedding").distinct().collect()]
    found = _by_query(retrieval.search_embeddings(spark, data_dir(sf)))
    if len({key for key, _ in rows}) == table.where(vector_index.usable("embedding")).count():
        assert _recall(found, rows, 10) >= 0.9


def test_questions_find_their_own_words_among_chunk_vectors(spark):
    found = retrieval.search_chunk_vectors(spark, data_dir("sf0.001"), k=3)
    assert found.columns == ["question_id", "rank", "id", "chunk_index", "similarity"]
    best = found.where("rank = 1").selectExpr("min(similarity)", "count(*)").first()
    assert best[0] > 0 and best[1] > 0
