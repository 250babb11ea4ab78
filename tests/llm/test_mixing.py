import math

from pyspark.sql import functions as F

from firnline.llm import mixing
from tests.conftest import spark
from tests.llm.rows import SCHEMA, frame


def test_poisson_steps(spark):
    rates = spark.createDataFrame([("a", 0.3), ("b", 40.0), ("c", 1500.0), ("d", 0.0)], "source string, rate double")
    found = {r.source: r._steps for r in mixing.poisson_steps(rates, "source").collect()}
    assert sorted(found) == ["a", "b", "c"]
    for source, rate in (("a", 0.3), ("b", 40.0)):
        total = 0.0
        for k in range(30):
            total += math.exp(-rate + k * math.log(rate) - math.lgamma(k + 1))
            assert abs(found[source][k] - total) < 1e-12
    assert 1490 < sum(p < 0.5 for p in found["c"]) < 1510


def test_large_rates_list_only_likely_counts(spark):
    rates = spark.createDataFrame([("a", 1.4e9)], "source string, rate double")
    (row,) = mixing.poisson_steps(rates, "source").selectExpr(
        "_least", "size(_steps) AS n", "size(filter(_steps, p -> p < 0.5)) AS below", "_steps[size(_steps) - 1] AS last").collect()
    assert row.n < 2_500_000 and abs(row._least + row.below - 1.4e9) < 10 and abs(row["last"] - 1) < 1e-9


def test_one_odd_row_gets_its_share(spark):
    rows = [(i, "x" * 10_000, "en", "big", 10_000) for i in range(30)] + [(99, None, "en", "odd", 0)]
    mixed = mixing.mix_sources(frame(spark, rows))
    odd = mixed.where("source = 'odd'").selectExpr("count(*) AS n", "count(DISTINCT copy) AS different", "min(copy) AS low", "max(copy) AS high").first()
    assert abs(odd.n - 150_000) < 3000 and odd.low == 1 and odd.n == odd.different == odd.high


def test_sources_reach_their_shares(spark):
    rows = [(i, f"text number {i % 10}", "en", "big" if i % 10 else "small", 13) for i in range(20_000)]
    rows += [(20_000 + i, None if i % 2 else "", "en", None, 0) for i in range(200)]
    mixed = mixing.mix_sources(frame(spark, rows), {"big": 1, "small": 3}, growth=2.0, seed=5)
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert set(counts) == {"big", "small"}
    assert abs(counts["small"] / sum(counts.values()) - 0.75) < 0.02 and abs(sum(counts.values()) - 40_000) < 1500
    again = mixing.mix_sources(frame(spark, rows).repartition(7), {"big": 1, "small": 3}, growth=2.0, seed=5)
    assert again.exceptAll(mixed).count() == 0
    assert {r.source for r in mixing.mix_sources(frame(spark, rows)).select("source").distinct().collect()} == {"big", "small", None}


def test_copies_are_numbered_and_spread(spark):
    mixed = mixing.mix_sources(frame(spark).selectExpr("*", "'x' AS Copy"), growth=5.0)
    by_doc = {}
    for r in mixed.collect():
        by_doc.setdefault(r.doc_id, []).append(r.copy)
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in by_doc.values())
    assert mixing.mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_large_rates_follow_the_distribution(spark):
    normals = [-3.0, -1.0, 0.0, 0.5, 2.0, 4.0]
    for rate in (1000.0, 20_000.0):
        frame_ = spark.createDataFrame([(z,) for z in normals], "z double")
        found = [r.n for r in frame_.select(mixing.large_poisson(F.lit(rate), F.col("z")).alias("n")).collect()]
        chance = lambda k: math.exp(-rate + k * math.log(rate) - math.lgamma(k + 1))
        for z, n in zip(normals, found):
            below, wanted = math.fsum(chance(k) for k in range(int(rate - 40 * math.sqrt(rate)) if rate > 1600 else 0, n)), 0.5 * math.erfc(-z / math.sqrt(2))
            slack = 0.01 * chance(n)
            assert below - slack <= wanted <= below + chance(n) + slack
    (huge,) = spark.range(1).select(mixing.large_poisson(F.lit(1e12), F.lit(1.0)).alias("n")).collect()
    assert huge.n == 10**12 + 10**6


def test_joins_by_source_give_the_same_copies(spark, monkeypatch):
    sent = mixing.mix_sources(frame(spark), growth=3.0).select("doc_id", "copy")
    monkeypatch.setattr(mixing, "MOST_SENT", 0)
    joined = mixing.mix_sources(frame(spark), growth=3.0).select("doc_id", "copy")
    assert sorted(map(tuple, sent.collect()), key=str) == sorted(map(tuple, joined.collect()), key=str)
