"""Removes passages that occur more than once in the corpus, by parsing it relative to itself.

Each document is parsed from left to right into factors in the manner of
relative Lempel-Ziv compression. The reference is the whole corpus. Its index
is cut into blocks by seed, and a factor goes to the one block that can hold a
copy of it. The seed of a passage of ``length`` words is its run of eight words
with the smallest hash, so equal passages have equal seeds wherever they stand,
and neighbouring passages with one seed form one factor.

A factor found elsewhere as a whole is a duplicate span. Where only its seed is
found elsewhere, a copied passage begins or ends inside the factor; at these
boundaries each passage of ``length`` words is checked on its own. Both steps
compare one example of each distinct factor, so large groups of copies are
counted and never paired.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firnline.llm.text_arrays import NOT_SPACE, hash_spans, hash_windows, mix, slices, utf8, without, words
from firnline.storage import checkpoint_dir

SEED_WORDS = 8
#: A place is the first word of a factor times this, plus the number of passages in the factor.
_PLACE = 1 << 16


def _hashed_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = utf8(column)
    starts, ends, first = words(data, offsets, NOT_SPACE)
    return hash_spans(data, starts, ends), first


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Return the place of the smallest (leftmost of equals) of every ``width`` neighbouring values."""
    best, size = np.arange(len(values)), 1
    while size < width:
        step = min(size, width - size)
        left, right = best[:-step], best[step:]
        best, size = np.where(values[right] < values[left], right, left), size + step
    return best


def parse(hashed: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Return first word, number of passages, seed and content hash of every factor."""
    passages = hash_windows(hashed, length)
    if not len(passages):
        return (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64))
    seed_words = min(SEED_WORDS, length)
    seeds = hash_windows(hashed, seed_words)
    owner = _smallest(seeds, length - seed_words + 1)
    text_of = np.repeat(np.arange(len(first) - 1), np.diff(first))
    whole = text_of[:len(passages)] == text_of[length - 1:]
    new = whole.copy()
    new[1:] &= ~whole[:-1] | (owner[1:] != owner[:-1])
    start = np.flatnonzero(new)
    ends = np.flatnonzero(whole & np.append(~whole[1:] | new[1:], True)) + 1
    content = mix(passages[start] * np.uint64(3) + passages[ends - 1]) + (ends - start).astype(np.uint64)
    return start, ends - start, seeds[owner[start]], content


def _factors(texts: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, 0):
                hashed, first = _hashed_words(piece.column(0))
                start, count, seed, content = parse(hashed, first, length)
                text = np.searchsorted(first, start, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(seed.view(np.int64)), pa.array(content.view(np.int64)), piece.column(1).take(pa.array(text)),
                     pa.array((start - first[text]) * _PLACE + count)], names=["seed", "content", "key", "place"])

    return texts.select("text", "key").mapInArrow(run, "seed bigint, content bigint, key bigint, place bigint")


def _passages(asked: DataFrame, text: str, length: int) -> DataFrame:
    """Return the hash of each passage at the ``_places`` of each text, with its own place."""
    at = [asked.columns.index(c) for c in (text, "_key", "_places")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, at[0]):
                written, key, asked_for = (piece.column(i) for i in at)
                hashed, first = _hashed_words(written)
                passages = hash_windows(hashed, length)
                places = asked_for.flatten().to_numpy()
                of = np.repeat(np.arange(len(key)), asked_for.value_lengths().to_numpy())
                count = places % _PLACE
                nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                start, of = np.repeat(places // _PLACE, count) + nth, np.repeat(of, count)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(passages[start + first[of]].view(np.int64)), key.take(pa.array(of)), pa.array(start * _PLACE + 1)],
                    names=["passage", "key", "place"])

    return asked.mapInArrow(run, "passage bigint, key bigint, place bigint")


def _without_places(text: str | None, places: np.ndarray, length: int) -> tuple[str, int, int]:
    parts = (text or "").encode().split()
    if not len(places):
        return b" ".join(parts).decode(), len(parts), 0
    edges = np.zeros(len(parts) + 1, np.int64)
    np.add.at(edges, places // _PLACE, 1)
    np.add.at(edges, places // _PLACE + places % _PLACE + length - 1, -1)
    stay = np.flatnonzero(np.cumsum(edges)[:-1] == 0)
    return b" ".join([parts[i] for i in stay.tolist()]).decode(), len(parts), len(parts) - len(stay)


def drop_repeated_passages(docs: DataFrame, *, length: int = 35, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Return the documents with ``text`` rid of repeated passages, and ``n_words``, ``n_removed``.

    Words are runs of characters other than ASCII white space. Every word goes
    that lies in a run of ``length`` words of one document which also starts
    anywhere else, in the same document or another; all copies go. What stays
    is joined by single spaces. Null, empty and blank texts become empty.
    Repeated rows are copies of each other. Columns called ``n_words`` or
    ``n_removed`` are replaced; other columns pass unchanged.
    """
    checkpoint_dir(docs.sparkSession)
    docs = without(docs, ["n_words", "n_removed"])
    docs = docs.withColumn(text, F.col(text).cast("string")).withColumn("_key", F.xxhash64(doc_id, text))
    factors = _factors(docs.select(F.col(text).alias("text"), F.col("_key").alias("key")), length)
    seeds = factors.groupBy("seed").agg(F.count("*").alias("n"), F.min("content").alias("low"), F.max("content").alias("high"))
    # Stored, so that the join below reads both sides from plain shuffles and Spark can split a frequent seed.
    seeds = seeds.where("n > 1").select("seed", (F.col("low") != F.col("high")).alias("boundary")).checkpoint()
    found = factors.join(seeds, "seed").checkpoint()

    kinds = found.groupBy("seed", "content").agg(
        F.count("*").alias("n"), F.max("boundary").alias("boundary"), F.min(F.struct("key", "place")).alias("example"))
    kinds = kinds.where("n > 1 OR boundary").checkpoint()
    copied = found.join(kinds.where("n > 1").select("seed", "content"), ["seed", "content"]).select("key", "place")
    examples = kinds.where("boundary").select("example.*").groupBy(F.col("key").alias("_key"))
    passages = _passages(docs.join(examples.agg(F.collect_set("place").alias("_places")), "_key"), text, length)
    repeated = passages.groupBy("passage").agg(F.count("*").alias("n")).where("n > 1").select("passage")
    spans = copied.unionByName(passages.join(repeated, "passage").select("key", "place"))
    gone = spans.groupBy(F.col("key").alias("_key")).agg(F.collect_set("place").alias("_places"))
    return _remove(docs.join(gone, "_key", "left"), text, length)


def _remove(docs: DataFrame, text: str, length: int) -> DataFrame:
    """Cut the passages at ``_places`` out of the texts."""
    kept = docs.drop("_key", "_places").schema
    schema = T.StructType([*kept, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    at = [docs.columns.index(c) for c in (text, "_places")]
    columns = [docs.columns.index(c) for c in kept.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, at[0]):
                rows = [_without_places(t.as_py(), np.array(p.as_py() or [], np.int64), length)
                        for t, p in zip(*(piece.column(i) for i in at))]
                texts, words_, removed = (pa.array(x, t) for x, t in zip(zip(*rows), (pa.string(), pa.int64(), pa.int64())))
                passed = [texts if i == at[0] else piece.column(i) for i in columns]
                yield pa.RecordBatch.from_arrays([*passed, words_, removed], names=schema.names)

    return docs.mapInArrow(run, schema)
