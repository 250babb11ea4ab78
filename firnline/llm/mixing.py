"""Mixes sources to target weights by Poisson replication, with DataFrame functions only.

Each source gets the mean repetition rate that brings its text to its target
share of the output. A document's number of copies comes from inverting the
Poisson distribution of that mean at a number hashed from the seed and the
document, so a run can be repeated on any cluster. Copies are spread over the
cluster, and ordered there, by another hash: a global shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firnline.llm.text_arrays import without
from firnline.storage import checkpoint_dir

#: Copies of one document that a task makes in one go.
RUN = 1000
#: Above this rate, numbers of copies come from a formula instead of a list of probabilities.
LARGE_RATE = 1000
#: Probabilities that may travel to every task, 8 bytes each. Beyond it, documents are joined by source.
MOST_SENT = 1_000_000


def _uniform(*keys: Column) -> Column:
    """A number above 0 and below 1 from a hash of ``keys``."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 12) + F.lit(0.5)) / F.lit(float(1 << 52))


def poisson_steps(rates: DataFrame, by: str) -> DataFrame:
    """Return for each row of (``by``, ``rate``) the cumulative probabilities of ``_least``, ``_least`` + 1, ... copies.

    Probabilities are summed as logarithms relative to the largest, so large
    rates do not underflow. The list starts 40 standard deviations below the
    rate, or at 0: probabilities further down are zero as doubles. It ends where
    less than 1e-16 is left, so it grows with the square root of the rate.
    """
    least = F.greatest(F.floor(F.col("rate") - 40 * F.sqrt("rate")), F.lit(0)).cast("bigint")
    most = F.ceil(F.col("rate") + 12 * F.sqrt("rate") + 30).cast("bigint")
    counts = (rates.where("rate > 0").withColumn("_least", least)
              .withColumn("k", F.explode(F.sequence("_least", most))))
    up_to = Window.partitionBy(by).orderBy("k")
    whole = Window.partitionBy(by)
    step = F.when(F.col("k") == F.col("_least"), F.lit(0.0)).otherwise(F.log("rate") - F.log(F.col("k").cast("double")))
    chance = F.exp(F.col("log_p") - F.max("log_p").over(whole))
    return (counts.withColumn("log_p", F.sum(step).over(up_to)).withColumn("p", chance)
            .withColumn("up_to", F.sum("p").over(up_to) / F.sum("p").over(whole))
            .groupBy(by).agg(F.min("_least").alias("_least"), F.array_sort(F.collect_list("up_to")).alias("_steps")))


def large_poisson(rate: Column, normal: Column) -> Column:
    """Turn a standard normal number into a Poisson number of a ``rate`` of 1000 or more.

    The inverse of the distribution is expanded in powers of 1 / sqrt(rate). What
    is left out moves the result by one in about one draw of a thousand at most.
    """
    root = F.sqrt(rate)
    shape = F.lit(1 / 3) + normal * normal / 6 - (normal / 36 + F.pow(normal, F.lit(3)) / 72) / root
    return F.floor(rate + root * normal + shape).cast("bigint")


def mix_sources(docs: DataFrame, weights: Mapping[str | None, float] | None = None, *, growth: float = 1.0,
                seed: int = 0, by: str = "source", text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Return copies of the documents so that each source holds its share of the text.

    ``weights`` maps sources to relative target shares (None: equal shares for
    all sources; a source that is not listed gets none). The output holds about
    ``growth`` times the characters of the input. Added are ``copy`` (1, 2, ...)
    and ``shuffle_key``, by which every output partition is sorted. Rows with a
    null source form a source of their own. Repeated rows draw the same number
    of copies. A null text counts one character, as an empty text does, so that
    sources of empty texts have a rate too. Columns called ``copy`` or
    ``shuffle_key`` are replaced.
    """
    checkpoint_dir(docs.sparkSession)
    docs = without(docs, ["copy", "shuffle_key"])
    key = F.coalesce(F.concat(F.lit("="), F.col(by).cast("string")), F.lit(""))
    sized = docs.select(key.alias("_source"), F.greatest(F.coalesce(F.length(text), F.lit(0)), F.lit(1)).alias("n"))
    sizes = sized.groupBy("_source").agg(F.sum("n").alias("n"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.lit(1.0))
    else:
        rows = [("" if k is None else f"={k}", float(v)) for k, v in weights.items()]
        listed = docs.sparkSession.createDataFrame(rows, "_source string, weight double")
        sizes = sizes.join(listed, "_source", "left").fillna(0.0, ["weight"])
    whole = sizes.agg(F.sum("n").alias("all_n"), F.sum("weight").alias("all_weight"))
    rate = F.lit(float(growth)) * F.col("all_n") * F.col("weight") / F.col("all_weight") / F.col("n")
    # Stored, as documents would be read again for each use: one row for each source, however large the source.
    rates = sizes.crossJoin(F.broadcast(whole)).select("_source", rate.alias("rate")).checkpoint()
    listed = poisson_steps(rates.where(F.col("rate") <= LARGE_RATE), "_source").withColumn("_large", F.lit(None).cast("double"))
    large = rates.where(F.col("rate") > LARGE_RATE).select(
        "_source", F.lit(0).cast("bigint").alias("_least"), F.array().cast("array<double>").alias("_steps"), F.col("rate").alias("_large"))
    steps = listed.unionByName(large).checkpoint()
    sent = steps.agg(F.sum(F.size("_steps") + 10)).first()[0] or 0
    drawn = _uniform(F.lit(seed), F.lit("copies"), F.col(doc_id), F.col(text))
    angle = 2 * math.pi * _uniform(F.lit(seed), F.lit("angle"), F.col(doc_id), F.col(text))
    normal = F.sqrt(-2 * F.log("_drawn")) * F.cos(angle)
    copies = F.when(F.col("_large").isNull(), F.col("_least") + F.size(F.filter("_steps", lambda p: p <= F.col("_drawn"))))
    copies = copies.otherwise(large_poisson(F.col("_large"), normal))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def counted(some: DataFrame) -> DataFrame:
        some = F.broadcast(some) if sent <= MOST_SENT else some
        return (docs.withColumns({"_source": key, "_drawn": drawn}).join(some, "_source")
                .withColumn("_copies", copies).drop("_steps", "_large"))

    def dealt(some: DataFrame, size: int, first: Column, end: Column) -> DataFrame:
        """Spread a row over the cluster, once for each run of ``size`` copies from ``first`` to ``end``."""
        runs = F.sequence(F.floor(first / size), F.floor((end - 1) / size))
        return some.withColumn("_run", F.explode(runs)).repartition(parts, doc_id, "_run")

    # Documents with many copies are dealt out in runs of runs and then in runs, so that no task makes all copies of one.
    many = counted(steps.where(F.col("_large").isNotNull() | (F.col("_least") + F.size("_steps") > RUN))).where(F.col("_copies") > RUN)
    many = dealt(many, RUN * RUN, F.lit(0), F.col("_copies"))
    many = dealt(many, RUN, F.col("_run") * RUN * RUN, F.least(F.col("_copies"), (F.col("_run") + 1) * RUN * RUN))
    few = counted(steps).where(F.col("_copies").between(1, RUN)).withColumn("_run", F.lit(0).cast("bigint"))
    last = F.least(F.col("_copies"), (F.col("_run") + 1) * RUN)
    out = (few.unionByName(many).withColumn("copy", F.explode(F.sequence(F.col("_run") * RUN + 1, last)))
           .withColumn("shuffle_key", F.xxhash64(F.lit(seed), F.lit("order"), doc_id, "copy")))
    return (out.select(*docs.columns, "copy", "shuffle_key")
            .repartition(parts, "shuffle_key").sortWithinPartitions("shuffle_key"))
