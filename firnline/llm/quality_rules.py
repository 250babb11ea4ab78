"""Quality rules whose cut-offs keep false rejections under a stated risk, with DataFrame functions only.

Four ratios are measured on each text. Labelled good documents of each stratum
(a language) choose the cut-offs. If the rules together leave out the m highest
values of n good documents, the share of good documents that they reject is
above the allowed rate with the probability that a binomial count of n documents
with that rate is below m, for any distribution and however the m are dealt over
the rules (Tukey's tolerance regions). So m is the largest number that keeps
this probability within the stratum's part of the allowed error. The m are dealt
in the order of ``RULES``: a small stratum has a cut-off for the first rule, a
larger one for all. The parts of the error add up to the whole, so the promise
holds for all strata at once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firnline.llm.text_arrays import without
from firnline.storage import checkpoint_dir

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Rules in the order in which they get cut-offs. Good prose has hardly any symbols, so that rule comes first.
RULES = ["symbols", "word_length", "repeated_words", "repeated_lines"]
_SPACES = "[ \\t-\\r]"


def measure(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """Add the counts that the rules use to the documents.

    ``n_words`` counts runs of characters other than ASCII white space,
    ``word_chars`` their characters, ``n_symbols`` the characters ``#*$%&|<>``,
    ``n_dup_lines`` lines with a word that equal an earlier line, and
    ``n_repeat_words`` words inside three-word runs found at least twice in the
    text. A null or blank text has zero of each. Columns with these names are
    replaced.
    """
    docs = without(docs, MEASURES)
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    words = F.filter(F.split(whole, _SPACES + "+"), lambda w: w != "")
    lines = F.filter(F.split(whole, "\n"), lambda line: F.btrim(line, F.lit(" \t\n\u000b\f\r")) != "")
    out = docs.withColumn("_words", words).withColumn("_lines", lines)
    starts = F.sequence(F.lit(0), F.size("_words") - 3)
    word = lambda i: F.get("_words", i)
    runs = F.when(F.size("_words") >= 3, F.sort_array(F.transform(starts, lambda i: F.struct(
        F.xxhash64(word(i), word(i + 1), word(i + 2)).alias("h"), i.alias("i")))))
    out = out.withColumn("_runs", runs)
    run = lambda j: F.get("_runs", j)
    places = F.sequence(F.lit(0), F.size("_runs") - 1)
    twice = F.filter(places, lambda j: F.coalesce(run(j)["h"] == run(j - 1)["h"], F.lit(False))
                     | F.coalesce(run(j)["h"] == run(j + 1)["h"], F.lit(False)))
    out = out.withColumn("_twice", F.sort_array(F.transform(twice, lambda j: run(j)["i"])))
    covered = F.aggregate("_twice", F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")), lambda acc, i: F.struct(
        (acc["n"] + F.least(F.lit(3), i - acc["last"])).alias("n"), i.alias("last")), lambda acc: acc["n"])
    return out.select(
        *docs.columns, F.size("_words").cast("bigint").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count(whole, F.lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("bigint").alias("n_repeat_words"))


def _steps() -> dict[str, Column]:
    """The ratios that rules cut, in whole steps (rounded up, so a cut-off never rejects more)."""
    per_word = lambda count, steps: F.least(
        F.ceil(F.lit(steps) * F.col(count) / F.greatest(F.col("n_words"), F.lit(1))), F.lit(100_000)).cast("int")
    return {"word_length": per_word("word_chars", 20), "symbols": per_word("n_symbols", 1000),
            "repeated_lines": per_word("n_dup_lines", 1000), "repeated_words": per_word("n_repeat_words", 1000)}


def allowed_rejections(sizes: DataFrame, rate: float, error: Column, by: list[str]) -> DataFrame:
    """Return for rows of (``by``, ``n``) the largest k with P(binomial(n, ``rate``) <= k) <= ``error``.

    Strata too small for any k have no row. Chances are summed from logarithms.
    """
    last = F.ceil(F.col("n") * rate).cast("int")
    odds = F.log(F.col("n") - F.col("k") + 1) - F.log("k") + math.log(rate / (1 - rate))
    up_to = Window.partitionBy(by).orderBy("k")
    return (sizes.withColumn("k", F.explode(F.sequence(F.lit(0), last)))
            .withColumn("log_p", F.sum(F.when(F.col("k") == 0, F.col("n") * math.log(1 - rate)).otherwise(odds)).over(up_to))
            .withColumn("up_to", F.sum(F.exp("log_p")).over(up_to)).where(F.col("up_to") <= error)
            .groupBy(by).agg(F.max("k").alias("k")))


def share_error(sizes: DataFrame, rate: float, error: float) -> DataFrame:
    """Add to rows of (``stratum``, ``n``) the part ``error`` of the allowed error that each stratum may spend.

    Each needs at least the chance that none of its n documents is among the
    ``rate`` to reject. The largest strata need least and come first; those for
    which too little is left have no row. What remains is shared equally.
    """
    so_far = Window.orderBy(F.desc("n"), "stratum").rowsBetween(Window.unboundedPreceding, 0)
    needs = sizes.withColumn("least", F.exp(F.col("n") * math.log(1 - rate)))
    served = needs.withColumn("spent", F.sum("least").over(so_far)).where(F.col("spent") <= error)
    rest = served.agg(((F.lit(error) - F.max("spent")) / F.count("*")).alias("rest"))
    return served.crossJoin(F.broadcast(rest)).select("stratum", "n", (F.col("least") + F.col("rest")).alias("error"))


def choose_cutoffs(measured: DataFrame, labels: DataFrame, *, stratum: str = "lang", doc_id: str = "doc_id",
                   false_rejections: float = 0.01, error: float = 0.05) -> DataFrame:
    """Return ``stratum`` and one cut-off column for each rule, learnt from labelled good documents.

    ``labels`` has ``doc_id`` and ``quality`` (1: good). A null cut-off means
    that a stratum has too few good documents for that rule, which then rejects
    nothing. With the default risks the first cut-off takes 299 good documents if
    there is one stratum, and somewhat more if there are others of that size. A null stratum is a stratum of its own.
    """
    good = labels.where("quality = 1").select(F.col("doc_id").alias("_good")).distinct()
    steps = _steps()
    held = (measured.join(good, F.col(doc_id) == F.col("_good"), "left_semi")
            .select(_stratum(stratum).alias("stratum"), *[c.alias(name) for name, c in steps.items()])
            .unpivot("stratum", list(steps), "rule", "step").groupBy("stratum", "rule", "step").agg(F.count("*").alias("n")))
    sizes = held.where(F.col("rule") == RULES[0]).groupBy("stratum").agg(F.sum("n").alias("n"))
    allowed = allowed_rejections(share_error(sizes, false_rejections, error), false_rejections, F.col("error"), ["stratum"])
    # k may lie above the cut-off of a single rule; of several, each leaves out its part of the k + 1 highest values.
    dealt = F.explode(F.array(*[F.struct(F.lit(rule).alias("rule"), F.floor((F.col("k") - place) / len(RULES)).alias("k"))
                                for place, rule in enumerate(RULES)]))
    allowed = allowed.select("stratum", dealt.alias("_dealt")).select("stratum", "_dealt.*").where("k >= 0")
    above = F.sum("n").over(Window.partitionBy("stratum", "rule").orderBy(F.desc("step"))) - F.col("n")
    cut = (held.withColumn("above", above).join(allowed, ["stratum", "rule"]).where("above <= k")
           .groupBy("stratum", "rule").agg(F.min("step").alias("cutoff")))
    return cut.groupBy("stratum").pivot("rule", list(steps)).agg(F.first("cutoff"))


def _stratum(column: str) -> Column:
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit(""))


def apply_rules(measured: DataFrame, cutoffs: DataFrame, *, stratum: str = "lang", min_words: int = 50,
                max_repeated: float = 0.5) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured documents.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeated`` of them in repeated runs. ``kept``: the document passes
    these and lies above no cut-off of its stratum. Columns with these names
    are replaced.
    """
    measured = without(measured, ["base_failed", "kept"])
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    names = {name: f"_cut_{name}" for name in _steps()}
    within = F.lit(True)
    for name, step in _steps().items():
        within = within & F.coalesce(step <= F.col(names[name]), F.lit(True))
    cut = cutoffs.select(F.col("stratum").alias("_stratum"), *[F.col(c).alias(a) for c, a in names.items()])
    out = measured.withColumn("_stratum", _stratum(stratum)).join(cut, "_stratum", "left")
    return out.select(*measured.columns, failed.alias("base_failed"), (~failed & within).alias("kept"))


def filter_documents(docs: DataFrame, labels: DataFrame, *, text: str = "text", stratum: str = "lang",
                     false_rejections: float = 0.01, error: float = 0.05) -> DataFrame:
    """Return every document without its text, with its measures, ``base_failed`` and ``kept``.

    The measures are taken once and stored in the session's checkpoint folder;
    the cut-offs and the verdicts both read them there.
    """
    checkpoint_dir(docs.sparkSession)
    measured = measure(docs, text=text).drop(text).checkpoint()
    cutoffs = choose_cutoffs(measured, labels, stratum=stratum, false_rejections=false_rejections, error=error)
    return apply_rules(measured, cutoffs, stratum=stratum)
