"""Surrogate ids that last, and slope snapshots that join without a shuffle."""

from firnline.plans import slopes
from firnline.sources import flat_catalog
from tests.conftest import data_dir


def _ids(df):
    out = {}
    for row in df.collect():
        out.setdefault(tuple(row)[1:], []).append(row["id"])
    return {k: sorted(v) for k, v in out.items()}


def test_rows_keep_their_ids_when_more_are_loaded(spark):
    raw = spark.read.parquet(data_dir("odd") + "/piste_flat.parquet")
    early = raw.where("coalesce(length(name), 0) % 2 = 0")
    before = _ids(flat_catalog.load_flat_catalog(early.repartition(3), "test_ids"))
    after = _ids(flat_catalog.load_flat_catalog(raw.repartition(5), "test_ids"))
    assert before and all(set(ids) <= set(after[row]) for row, ids in before.items())
    for ids, rows in ((before, early), (after, raw)):
        assert sorted(i for held in ids.values() for i in held) == list(range(1, rows.count() + 1))


def test_joins_by_pid_do_not_shuffle_the_snapshot(spark):
    snapshot = slopes.validate_catalog(spark, data_dir("sf0.01"))
    ids = spark.range(1000).withColumnRenamed("id", "pid").hint("merge")
    plan = ids.join(snapshot, "pid")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1 and plan.index("Exchange") < plan.index("Range") < plan.index("Bucketed: true")
