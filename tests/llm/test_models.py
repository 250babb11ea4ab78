"""Language, toxicity and perplexity models on small invented texts, judged on texts held out from training."""

import random
import zlib
from collections import Counter

import numpy as np

from firnline.llm import language_id, perplexity, toxicity
from tests.conftest import spark
from tests.llm.rows import SCHEMA, frame

PARTS = {"aa": "the ing and of ion er th re".split(), "bb": "sch ein ung und der ich ö ü".split()}
ODD = [(900, None, "aa", "s", 0), (901, "", "aa", "s", 0), (902, "12 !? \n", None, "s", 0), (903, "THE ING", "bb", "s", 0), (904, "the ing " * 60_000, "aa", "s", 0)]


def sentence(draw, lang, words=60):
    return " ".join("".join(draw.choice(PARTS[lang]) for _ in range(draw.randrange(1, 4))) for _ in range(words))


def texts(count=240):
    draw = random.Random(3)
    return [(i, sentence(draw, lang), lang, "s", 1) for i in range(count) for lang in [["aa", "bb"][i % 2]]]


def test_languages_of_held_out_texts(spark):
    rows = texts()
    prototypes = language_id.learn_languages(frame(spark, rows[:120] + ODD[:3]), most_per_language=40)
    found = {r.doc_id: r for r in language_id.predict_languages(frame(spark, rows + ODD), prototypes).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang, *_ in rows[120:])
    assert [found[i].lang_pred for i in range(900, 905)] == ["und", "und", "und", "aa", "aa"]
    assert all(0 <= r.score <= 1 for r in found.values())
    none = language_id.learn_languages(spark.createDataFrame([], SCHEMA))
    assert {r.lang_pred for r in language_id.predict_languages(frame(spark, ODD), none).collect()} == {"und"}


def test_toxicity_of_held_out_and_misspelt_texts(spark):
    # Made up: "grumblefrotz" stands for an insult; every third text holds it.
    draw = random.Random(4)
    rows = []
    for i, text, lang, *_ in texts(300):
        words = text.split()
        if i % 3 == 0:
            words[draw.randrange(60)] = words[draw.randrange(60)] = "grumblefrotz" if i < 200 else "grumblefrotzz"
        rows.append((i, " ".join(words), lang, "s", 1))
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)] + [(None, 1), (900, None)], "doc_id bigint, toxic int")
    model = toxicity.learn_toxicity(frame(spark, rows), labels, passes=15)
    found = {r.doc_id: r for r in toxicity.score_toxicity(frame(spark, rows + ODD), model).collect()}
    right = sum(found[i].predicted == int(i % 3 == 0) for i in range(200, 300))
    assert right >= 95
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) for r in found.values()) and len(found) == 305
    untrained = toxicity.learn_toxicity(frame(spark, rows), labels.where("doc_id < 0"))
    assert {r.score for r in toxicity.score_toxicity(frame(spark, ODD), untrained).collect()} == {0.5}


def plain_chance(grams: list[bytes], gram: bytes) -> float:
    """Kneser-Ney probability of the last byte of ``gram``, from all different n-grams and their counts."""
    if not gram:
        return 1 / 256
    counts = Counter(grams)
    seen = Counter(counts.values())
    take = {0: 0.0, 1: 0.5, 2: 1.0, 3: 1.5}
    if all(seen[k] for k in range(1, 5)):
        share = seen[1] / (seen[1] + 2 * seen[2])
        for k in (1, 2, 3):
            value = k - (k + 1) * share * seen[k + 1] / seen[k]
            take[k] = value if 0 < value < k else take[k]
    lower = plain_chance([g[1:] for g in counts], gram[1:])
    ends = {g: n for g, n in counts.items() if g[:-1] == gram[:-1]}
    if not ends:
        return lower
    total, left = sum(ends.values()), sum(take[min(n, 3)] for n in ends.values())
    n = ends.get(gram, 0)
    return (n - take[min(n, 3)] + left * lower) / total


def test_perplexity_equals_a_plain_model(spark, monkeypatch):
    monkeypatch.setattr(perplexity, "BLOCK_CHARS", 300)
    rows = [(i, sentence(random.Random(i), lang, 12), lang, "s", 1) for i in range(8) for lang in [["aa", "bb"][i % 2]]]
    rows += [(20, None, None, "s", 1), (21, "abcd", None, "s", 1), (None, "the ing", None, "s", 1), (22, "#$%&!", None, "s", 1)]
    trusted = spark.createDataFrame([(i,) for i in [0, 1, 2, 3, 20, 99]], "doc_id bigint")
    found = {r.text: r.perplexity for r in perplexity.add_perplexity(frame(spark, rows), trusted).collect()}
    cut = lambda text: [text[i:i + 5] for i in range(len(text) - 4)]
    grams = [g for r in rows[:4] for g in cut(r[1].encode())]
    assert len(found) == len(rows)
    for _, text, *_ in rows:
        costs = [-np.log2(plain_chance(grams, g)) for g in cut((text or "").encode())]
        assert found[text] is None if not costs else abs(found[text] / 2 ** np.mean(costs) - 1) < 1e-5


def test_every_language_has_its_own_threshold(spark):
    rows = texts(120) + [(500, "plain words of a third language", "cc", "s", 1)]
    labels = spark.createDataFrame([(i, 1) for i in range(120)], "doc_id bigint, quality int")
    found = perplexity.classify(frame(spark, rows), labels).collect()
    for lang in ("aa", "bb"):
        judged = [r.perplexity for r in found if r.lang == lang and zlib.crc32(str(r.doc_id).encode()) % 5 == 0]
        assert {r.threshold for r in found if r.lang == lang} == {max(judged)}
    assert [(r.threshold, r.kept) for r in found if r.lang == "cc"] == [(None, True)]


def test_junk_is_rejected_and_other_texts_stay(spark):
    rows = texts()
    junk = [(1000 + i, " ".join(w.upper() + "#$%" for w in r[1].split()), r[2], "s", 1) for i, r in enumerate(rows[:20])]
    labels = spark.createDataFrame([(i, 1) for i in range(150)] + [(1000, 0)], "doc_id bigint, quality int")
    found = {r.doc_id: r.kept for r in perplexity.classify(frame(spark, rows + junk + ODD), labels).collect()}
    assert not any(found[r[0]] for r in junk) and sum(not found[r[0]] for r in rows) <= 6
    assert found[900] and found[901] and len(found) == 265
    assert all(r.kept for r in perplexity.classify(frame(spark, rows), labels.where("doc_id < 0")).collect())
    assert perplexity.classify(spark.createDataFrame([], SCHEMA), labels).count() == 0
