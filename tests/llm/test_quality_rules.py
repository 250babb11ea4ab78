import math
import re

from firnline.llm import quality_rules
from tests.conftest import spark
from tests.llm.rows import SCHEMA, documents, frame


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + j for i, run in enumerate(runs) if runs.count(run) > 1 for j in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_measures_equal_brute_force(spark):
    rows = documents() + [(90, "a # b\n# x\na # b\n\n\n  \n |c|<d>", None, None, 1)]
    found = quality_rules.measure(frame(spark, rows)).select("doc_id", *quality_rules.MEASURES).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == {i: expected(t) for i, t, *_ in rows}


def test_allowed_rejections_are_the_exact_binomial_bound(spark):
    sizes = spark.createDataFrame([(str(n), n) for n in (10, 300, 1000, 5000)], "by string, n bigint")
    from pyspark.sql import functions as F
    found = {int(r.by): r.k for r in quality_rules.allowed_rejections(sizes, 0.02, F.lit(0.01), ["by"]).collect()}
    for n in (10, 300, 1000, 5000):
        total, k = 0.0, -1
        while (total := total + math.comb(n, k + 1) * 0.02 ** (k + 1) * 0.98 ** (n - k - 1)) <= 0.01:
            k += 1
        assert found.get(n, -1) == k


def test_cutoffs_reject_junk_and_few_good_documents(spark):
    # Made up: 3,000 good texts whose symbol share varies a little, and junk full of symbols.
    good = [(i, " ".join(f"w{i}x{j}" + "#" * (j < i % 7) for j in range(60)), "en", "a", 1) for i in range(3000)]
    junk = [(9000 + i, " ".join(f"w{j}###" for j in range(80)), "en", "a", 1) for i in range(20)]
    short = [(9900, "a b", "en", "a", 1), (9901, None, None, "a", 1)]
    labels = spark.createDataFrame([(r[0], 1) for r in good[:2500]] + [(9000, 0), (None, 1)], "doc_id bigint, quality int")
    found = {r.doc_id: r for r in quality_rules.filter_documents(frame(spark, good + junk + short), labels, false_rejections=0.02).collect()}
    assert sum(not found[r[0]].kept for r in good) <= 60
    assert not any(found[r[0]].kept for r in junk)
    assert found[9900].base_failed and found[9901].base_failed and not found[9901].kept
    assert len(found) == 3022


def test_small_languages_get_cutoffs(spark):
    # Made up: good documents of four languages without symbols, and one junk document in each.
    sizes = {"en": 2076, "de": 507, "fr": 505, "es": 321}
    rows = [(f"{lang}{i}", lang, 100, 500 + i % 50, 0 if i else 300, 0, i % 9) for lang, n in sizes.items() for i in range(n + 1)]
    measured = spark.createDataFrame(rows, "doc_id string, lang string, " + ", ".join(f"{m} bigint" for m in quality_rules.MEASURES))
    labels = measured.where("n_symbols = 0").selectExpr("doc_id", "1 AS quality")
    cutoffs = quality_rules.choose_cutoffs(measured, labels)
    found = {r.stratum: sum(r[rule] is not None for rule in quality_rules.RULES) for r in cutoffs.collect()}
    assert found == {"=en": 4, "=de": 1, "=fr": 1}
    kept = {r.doc_id for r in quality_rules.apply_rules(measured, cutoffs).where("kept").collect()}
    assert {f"{lang}0" for lang in sizes} & kept == {"es0"}
    assert sum(f"en{i}" not in kept for i in range(1, 2077)) <= 20


def test_no_rows_and_no_labels(spark):
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    assert quality_rules.filter_documents(spark.createDataFrame([], SCHEMA), labels).count() == 0
    found = quality_rules.filter_documents(frame(spark).selectExpr("*", "5 AS kept", "1 AS _Words"), labels)
    assert all(r.kept != r.base_failed for r in found.collect())
