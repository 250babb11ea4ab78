"""Quality classifier: perplexity under a Kneser-Ney n-gram model of trusted text.

The model predicts each byte of a text from the four before it. Its counts can
be as many as the corpus has different n-grams, so no task holds them all. Texts
are dealt into blocks of bounded size. Each block lists its different n-grams,
with how often they stand in its trusted texts. Added up per n-gram across the
cluster, these are the model's counts; joins by n-gram, context and ending turn
them into interpolated modified Kneser-Ney probabilities, which travel back to
the blocks that hold the n-gram. There every text is scored. A document is
rejected if its perplexity lies above a high quantile of trusted documents in
its language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firnline.llm.text_arrays import slices, utf8, without
from firnline.storage import checkpoint_dir

ORDER = 5
BLOCK_CHARS = 64_000_000
#: ``held`` is the number of a block times this, plus how often the n-gram stands in its trusted texts.
_HELD = 1 << 32


def _ngrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return every n-gram inside a text as a number, and the row of that text."""
    data, offsets = utf8(column)
    row = np.repeat(np.arange(len(column)), np.diff(offsets))
    count = max(0, len(data) - ORDER + 1)
    ngram = np.zeros(count, np.int64)
    for place in range(ORDER):
        ngram = ngram * 256 + data[place:place + count]
    inside = row[:count] == row[ORDER - 1:]
    return ngram[inside], row[:count][inside]


def _pieces(texts: pa.Table) -> Iterator[pa.RecordBatch]:
    at = texts.column_names.index("_written")
    for batch in texts.to_batches():
        yield from slices(batch, at)


def _count(texts: pa.Table, trusted: pa.Table) -> pa.Table:
    """List the n-grams of a block and count them in its trusted texts."""
    ngrams, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for piece in _pieces(texts):
        good = pc.is_in(piece.column("_id"), trusted["_id"].combine_chunks()).to_numpy(zero_copy_only=False)
        found, row = _ngrams(piece.column("_written"))
        learnt, n = np.unique(found[good[row]], return_counts=True)
        merged = np.union1d(ngrams, found)
        total = np.zeros(len(merged), np.int64)
        total[np.searchsorted(merged, ngrams)] = counts
        total[np.searchsorted(merged, learnt)] += n
        ngrams, counts = merged, total
    block = texts["_block"][0].as_py() if len(texts) else 0
    return pa.table({"ngram": ngrams, "held": block * _HELD + counts})


def _discount(counts: DataFrame) -> DataFrame:
    """Return one row with what to take from counts of one, two and more.

    The values follow from how many n-grams were seen one to four times; where
    these are too few, 0.5, 1 and 1.5 hold.
    """
    seen = counts.agg(*[F.count_if(F.col("n") == k).cast("double").alias(f"n{k}") for k in range(1, 5)])
    share = F.try_divide("n1", F.col("n1") + 2 * F.col("n2"))
    enough = F.least("n1", "n2", "n3", "n4") > 0
    values = []
    for k in (1, 2, 3):
        value = k - (k + 1) * share * F.try_divide(F.col(f"n{k + 1}"), F.col(f"n{k}"))
        values.append(F.when(enough & (value > 0) & (value < k), value).otherwise(k / 2).alias(f"d{k}"))
    return seen.select(*values)


def smooth(counts: DataFrame, order: int = ORDER) -> DataFrame:
    """Turn counts ``(ngram, n)`` into ``(ngram, chance)`` of the last byte given those before.

    Rows with a count of zero ask for the chance of an n-gram never seen. Below
    the full length, an n-gram counts the different bytes seen before it. A
    context has 256 endings at most, so no window grows with the corpus.
    """
    levels = [counts]
    for size in range(order - 1, 0, -1):
        ending = F.col("ngram").bitwiseAND(256 ** size - 1)
        levels.append(levels[-1].groupBy(ending.alias("ngram")).agg(F.count_if(F.col("n") > 0).alias("n")))
    lower = None
    for size, level in enumerate(reversed(levels), 1):
        context = Window.partitionBy(F.shiftright("ngram", 8))
        taken = F.when(F.col("n") == 0, 0.0).when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2")).otherwise(F.col("d3"))
        rows = level.crossJoin(F.broadcast(_discount(level))).withColumn("taken", taken)
        total = F.sum("n").over(context)
        rows = rows.select(
            "ngram", F.col("ngram").bitwiseAND(256 ** (size - 1) - 1).alias("ending"),
            F.coalesce(F.try_divide(F.col("n") - F.col("taken"), total), F.lit(0.0)).alias("own"),
            F.coalesce(F.try_divide(F.sum("taken").over(context), total), F.lit(1.0)).alias("left"))
        if lower is None:
            lower = rows.select("ngram", (F.col("own") + F.col("left") / 256).alias("chance"))
        else:
            shorter = lower.select(F.col("ngram").alias("ending"), F.col("chance").alias("shorter"))
            lower = rows.join(shorter, "ending").select("ngram", (F.col("own") + F.col("left") * F.col("shorter")).alias("chance"))
    return lower


def add_perplexity(docs: DataFrame, trusted: DataFrame, *, text: str = "text", doc_id: str = "doc_id",
                   keep: list[str] | None = None) -> DataFrame:
    """Return the documents with ``perplexity`` under a model of the documents whose ids ``trusted`` lists.

    It is null for texts of fewer than five bytes, and 256 for all others if no
    document is trusted. ``keep`` lists the columns to return (all if None); a
    column called ``perplexity`` is replaced.
    """
    docs = without(docs, ["perplexity"])
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() != "perplexity"]
    chars = docs.agg(F.sum(F.length(F.col(text).cast("string")))).first()[0] or 0
    blocks = int(chars // BLOCK_CHARS) + 1

    def block(key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(blocks)).alias("_block")

    # Rows without an id have no label, so their text can choose the block.
    written, key = F.col(text).cast("string"), F.col(doc_id).cast("string")
    others = [F.col(c).alias(f"_kept{i}") for i, c in enumerate(kept) if c != text]
    texts = docs.select(block(F.coalesce(key, written)), key.alias("_id"), written.alias("_written"), *others)
    good = trusted.select(F.col(trusted.columns[0]).cast("string").alias("_id")).select(block(F.col("_id")), "_id")
    asked = texts.groupBy("_block").cogroup(good.groupBy("_block")).applyInArrow(_count, "ngram bigint, held bigint")
    # Both uses read the same columns with the same filter and layout, so that Spark counts each block once.
    asked = asked.where("ngram IS NOT NULL").repartition("ngram")
    chances = smooth(asked.groupBy("ngram").agg(F.sum(F.col("held").bitwiseAND(_HELD - 1)).alias("n")))
    answers = asked.join(chances, "ngram").select(
        F.shiftright("held", 32).alias("_block"), "ngram", (-F.log2("chance")).cast("float").alias("bits"))

    names = [f"_kept{i}" if c != text else "_written" for i, c in enumerate(kept)]
    schema = T.StructType([*(T.StructField(n, texts.schema[n].dataType) for n in names), T.StructField("perplexity", T.DoubleType())])

    def score(rows: pa.Table, bits: pa.Table) -> pa.Table:
        order = np.argsort(bits["ngram"].to_numpy())
        known, cost = bits["ngram"].to_numpy()[order], bits["bits"].to_numpy()[order]
        found = [np.zeros(0)]
        for piece in _pieces(rows):
            ngram, row = _ngrams(piece.column("_written"))
            size = np.bincount(row, minlength=piece.num_rows)
            total = np.bincount(row, weights=cost[np.searchsorted(known, ngram)], minlength=piece.num_rows)
            found.append(np.where(size > 0, np.exp2(total / np.maximum(size, 1)), np.nan))
        value = pa.array(np.concatenate(found), from_pandas=True)
        return rows.select(names).append_column("perplexity", value)

    scored = texts.groupBy("_block").cogroup(answers.groupBy("_block")).applyInArrow(score, schema)
    return scored.toDF(*kept, "perplexity")


def _language(column: str) -> Column:
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit(""))


def classify(docs: DataFrame, labels: DataFrame, *, quantile: float = 0.995, text: str = "text", lang: str = "lang",
             doc_id: str = "doc_id", keep: list[str] | None = None) -> DataFrame:
    """Return the documents with ``perplexity``, ``threshold`` and ``kept``.

    Trusted are the documents that ``labels`` marks with quality 1. The model
    learns from four fifths of them, chosen by a hash of the id. A language's
    threshold is the ``quantile`` of its own documents in the other fifth, at
    any number of them: the largest value where they are few. Null languages are
    a language of their own. Texts too short for a perplexity are kept, as is
    every document of a language without documents in that fifth; its threshold
    is null. ``keep`` lists the columns to return (all if None); columns with
    the new names are replaced.
    """
    added = ["perplexity", "threshold", "kept"]
    checkpoint_dir(docs.sparkSession)
    docs = without(docs, added)
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in added]
    good = labels.where("quality = 1").select(F.col("doc_id").alias("_good"))
    judged = F.crc32(F.col("_good").cast("string")) % 5 == 0
    marked = docs.withColumns({"_lang": _language(lang), "_key": F.col(doc_id)})
    scored = add_perplexity(marked, good.where(~judged), text=text, doc_id=doc_id, keep=[*kept, "_lang", "_key"]).checkpoint()
    held = scored.select("_key", "_lang", "perplexity").join(good.where(judged), F.col("_key") == F.col("_good"), "left_semi")
    high = F.percentile_approx("perplexity", quantile, 10_000)
    # Stored, so that Spark knows its size when it joins: one row for each language, however large the language.
    limits = held.groupBy("_lang").agg(high.alias("threshold")).checkpoint()
    out = scored.join(limits, "_lang", "left")
    passed = F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True))
    return out.select(*kept, "perplexity", "threshold", passed.alias("kept"))
