import numpy as np
import pytest

from firnline import storage
from firnline.operators import kmeans
from firnline.sources.json_catalog import flatten_catalog
from tests.conftest import spark

SCHEMA = "pid bigint, metric_data array<double>"


def plain_kmeans(points, k, rounds=20):
    centres = points[:k].copy()
    for _ in range(rounds):
        nearest = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        for c in range(len(centres)):
            if (nearest == c).any():
                centres[c] = points[nearest == c].mean(axis=0).round(9)
    return centres


def test_centres_equal_a_plain_version(spark):
    points = np.random.default_rng(2).normal(size=(200, 3)) + np.repeat([[0], [4], [9], [20]], 50, axis=0)
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    fitted = kmeans.fit_seeded(spark.createDataFrame(rows, SCHEMA).repartition(5), [1, 3, 7], 3)
    for k in (1, 3, 7):
        assert np.allclose(fitted[k], plain_kmeans(points, k), atol=1e-8)


def test_few_or_no_items(spark):
    none = spark.createDataFrame([], SCHEMA)
    fitted = kmeans.fit_seeded(none, [2, 3], 3)
    assert fitted == {2: [], 3: []}
    assert kmeans.label(none, fitted[2], 3).count() == 0
    one = spark.createDataFrame([(5, [1.0, 2.0, 3.0])], SCHEMA)
    assert kmeans.fit_seeded(one, [4], 3) == {4: [[1.0, 2.0, 3.0]]}


def test_unfinished_version_is_never_current(spark):
    first = storage.publish(spark.range(3), "versions_test")
    assert first.count() == 3 and storage.read_current(spark, "versions_test").count() == 3
    # Made up: a later write that stopped before it was committed.
    spark.range(9).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        storage.table_dir(spark, "versions_test") + "/v9999999999999-stopped")
    assert storage.read_current(spark, "versions_test").count() == 3
    storage.publish(spark.range(4), "versions_test")
    assert storage.read_current(spark, "versions_test").count() == 4
    assert storage.read_current(spark, "never_written") is None


def test_fraction_in_a_whole_number_field_fails(spark):
    # Made up: a catalogue page whose length is no whole number.
    page = '{"items":[{"pid": 7, "data": {"length": %s}}], "page": 1}'
    docs = lambda value: spark.createDataFrame([(1, "piste_catalog", page % value)], "doc_id bigint, name string, content string")
    assert flatten_catalog(docs('"1500"')).first().length == 1500
    with pytest.raises(Exception, match="not a whole number"):
        flatten_catalog(docs("1500.7")).collect()
