"""Deleted users stay away from every later job; raw uploads are left as they are."""

import pytest

from firnline import storage
from firnline.plans import clusters, slopes
from firnline.sources import erasures
from tests.conftest import data_dir

BASE = data_dir("sf0.001")


@pytest.fixture
def ledger(spark, tmp_path):
    spark.conf.set(erasures.LEDGER_CONF, str(tmp_path / "ledger"))
    yield
    spark.conf.unset(erasures.LEDGER_CONF)


def _users(df):
    return {r[0] for r in df.select("persona_guid").distinct().collect()}


def test_no_job_returns_deleted_users(spark, ledger):
    before = slopes.recommend_centroid(spark, BASE)
    gone = sorted(_users(before))[:2]
    clusters.recommendation_report(spark, BASE)
    kept = slopes.delete_user_history(spark, BASE, gone)
    assert _users(kept) and not _users(kept) & set(gone)
    for table in ("centroid_recommendations", "recommendation_report"):
        assert not _users(storage.read_current(spark, table)) & set(gone)
    for job in (slopes.recommend_centroid, slopes.flatten_activity, slopes.seen_items, clusters.recommendation_report):
        assert _users(job(spark, BASE)) and not _users(job(spark, BASE)) & set(gone)
    slopes.delete_user_history(spark, BASE, gone + ["nobody"])
    assert erasures.ledger(spark).count() == 3


def test_requests_are_honoured(spark, ledger):
    asked = _users(spark.read.parquet(f"{BASE}/erasure_requests.parquet"))
    everyone = _users(spark.read.parquet(f"{BASE}/track_batches.parquet"))
    kept = slopes.honour_erasure_requests(spark, BASE)
    assert asked & everyone and _users(kept) <= everyone - asked
    assert not _users(slopes.user_centroids(spark, BASE)) & asked


def test_without_a_ledger_later_jobs_read_all_uploads(spark):
    everyone = _users(slopes.flatten_activity(spark, BASE))
    slopes.delete_user_history(spark, BASE, sorted(everyone)[:1])
    assert _users(slopes.flatten_activity(spark, BASE)) == everyone
    with pytest.raises(ValueError):
        erasures.record(spark.createDataFrame([("x",)], "persona_guid string"))
