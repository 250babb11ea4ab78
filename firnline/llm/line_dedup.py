"""Drops lines that many documents share, with DataFrame functions only.

Lines are exploded with their position, normalised and hashed to 128 bits.
Counting distinct documents per hash aggregates in two steps, first by hash and
document, so one line shared by a third of the corpus is counted in parallel.
Only lines that go travel back to their document, which is put together again
from the positions that stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firnline.llm.text_arrays import without
from firnline.storage import checkpoint_dir

_SPACE = " \t\n\u000b\f\r"


def _key(line: Column) -> Column:
    lowered = F.translate(line, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.btrim(lowered, F.lit(_SPACE))


def drop_shared_lines(docs: DataFrame, *, min_chars: int = 20, min_docs: int = 3,
                      text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Return the documents with ``text`` rid of shared lines, and ``n_lines``, ``n_dropped``.

    A line's key is the line without white space at both ends and with A-Z in
    lower case. A key of at least ``min_chars`` characters found in at least
    ``min_docs`` documents loses all its lines, except in the largest document
    id that holds it. ``n_lines`` counts the lines before. A null or empty text
    is one empty line and comes back as an empty text. Rows with the same id
    count as one document and are each cleaned; rows with a null id count as
    one document, the smallest. Columns called ``n_lines`` or ``n_dropped``
    are replaced; other columns pass unchanged.
    """
    checkpoint_dir(docs.sparkSession)
    docs = without(docs, ["n_lines", "n_dropped"])
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    id_key = F.struct(F.col(doc_id))
    row_key = F.xxhash64(F.lit(7), whole)
    lines = docs.select(id_key.alias("_doc"), row_key.alias("_row"), F.posexplode(F.split(whole, "\n", -1)).alias("_at", "_line"))
    lines = lines.withColumn("_line", _key(F.col("_line"))).where(F.length("_line") >= min_chars)
    lines = lines.select("_doc", "_row", "_at", F.xxhash64("_line").alias("_h1"), F.xxhash64(F.lit(1), "_line").alias("_h2"))
    held = lines.groupBy("_h1", "_h2", "_doc").agg(F.lit(1).alias("_one"))
    # Stored, so that the join below reads both sides from plain shuffles and Spark can split a frequent line.
    shared = (held.groupBy("_h1", "_h2").agg(F.count("_one").alias("_docs"), F.max("_doc").alias("_keeper"))
              .where(F.col("_docs") >= min_docs).drop("_docs").checkpoint())
    gone = (lines.join(shared, ["_h1", "_h2"]).where(~F.col("_doc").eqNullSafe(F.col("_keeper")))
            .groupBy("_doc", "_row").agg(F.collect_set("_at").alias("_gone")))
    joined = docs.withColumns({"_doc": id_key, "_row": row_key}).join(gone, ["_doc", "_row"], "left")
    split = F.split(whole, "\n", -1)
    none = F.array().cast("array<int>")
    stay = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), F.coalesce("_gone", none))
    kept = F.transform(stay, lambda at: F.get(F.col("_lines"), at))
    out = joined.withColumn("_lines", split).withColumns({
        text: F.when(F.col("_gone").isNull(), whole).otherwise(F.array_join(kept, "\n")),
        "n_lines": F.size("_lines").cast("bigint"),
        "n_dropped": F.size(F.coalesce("_gone", none)).cast("bigint"),
    })
    return out.select(*docs.columns, "n_lines", "n_dropped")
