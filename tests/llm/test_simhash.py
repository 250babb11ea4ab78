import pytest
import xxhash
from pyspark.sql import functions as F

from firnline.llm import simhash
from firnline.llm.components import connected_components
from tests.conftest import spark
from tests.llm.rows import SCHEMA, documents, frame


def plain_fingerprint(text, width=3):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + width]) for i in range(len(words) - width + 1)] or [b" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(marks, distance):
    """Smallest reachable id, by comparing all pairs."""
    root = {i: i for i, _ in marks}
    changed = True
    while changed:
        changed = False
        for i, a in marks:
            for j, b in marks:
                if (a ^ b).bit_count() <= distance and root[j] < root[i]:
                    root[i], changed = root[j], True
    return root


@pytest.mark.parametrize("distance", [1, 2, 3, 5])
def test_equals_brute_force(spark, distance):
    rows = documents()
    marks = [(i, plain_fingerprint(t)) for i, t, *_ in rows]
    found = simhash.near_duplicates(frame(spark), distance=distance).collect()
    assert {r.doc_id: r.fingerprint for r in found} == {i: f"{m:016x}" for i, m in marks}
    assert {r.doc_id: r.component_id for r in found} == plain_groups(marks, distance)


def test_long_texts_in_blocks(monkeypatch):
    text = " ".join(f"Word{i % 97}x{i % 31}" for i in range(900))
    monkeypatch.setattr(simhash, "_BLOCK_BYTES", 50)
    for part in (text, text[:60], text[:7], "", " \n"):
        assert simhash.fingerprint(part.encode(), 3) & (1 << 64) - 1 == plain_fingerprint(part)


@pytest.mark.parametrize("distance", [2, 4])
def test_all_close_pairs_meet(spark, distance):
    bits = [(b ^ f) - (1 << 63) for b in (0, 0x0123456789ABCDEF, (1 << 64) - 1) for f in [0] + [1 << i | 1 << i // 3 for i in range(64)]]
    frame_ = spark.createDataFrame([(b,) for b in set(bits)], "bits bigint")
    pairs = {frozenset(r) for r in simhash.near_fingerprints(frame_, distance).collect()}
    unsigned = lambda b: b & (1 << 64) - 1
    assert pairs == {frozenset((a, b)) for a in bits for b in bits if a != b and (unsigned(a) ^ unsigned(b)).bit_count() <= distance}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 200), (300, 299), (299, 300)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()))
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)} | {299: 299, 300: 299}


@pytest.mark.parametrize("broadcast", ["10m", "-1"])
def test_groups_without_or_with_shared_ids_stay(spark, broadcast):
    different = [t for _, t, *_ in documents()[:12]]
    ids = [None] * 5 + [7] * 4 + [8, 9, 10]
    rows = [(i, t, "en", "a", 1) for i, t in zip(ids, different)] + [(None, different[10], "en", "a", 1), (None, different[0], "en", "b", 1)]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        kept = simhash.keep_first(frame(spark, rows)).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sorted((r.text, r.doc_id or 0) for r in kept) == sorted((t, i or 0) for i, t in zip(ids, different))


def test_one_document_of_each_group_stays(spark):
    docs = frame(spark).unionByName(frame(spark))
    groups = simhash.near_duplicates(frame(spark))
    kept = simhash.keep_first(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r[0] for r in groups.select("component_id").distinct().collect())
    assert simhash.keep_first(spark.createDataFrame([], SCHEMA)).count() == 0
    assert simhash.near_duplicates(docs.where("doc_id = 3").withColumn("bits", F.lit("clash"))).count() == 2
