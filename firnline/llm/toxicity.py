"""Toxicity scores from subword embeddings and a linear softmax, trained jointly in numpy.

A text is the mean of the vectors of its words' parts: runs of three to five
bytes, word boundaries included. A softmax over that mean tells toxic from
other texts. Misspelt words share most parts with words seen in training.
Training uses a bounded sample inside one task. Scoring needs only each part's
contribution to the difference of the two outputs, one number per part.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firnline.llm.sampling import sample_per_class
from firnline.llm.text_arrays import LETTER_OR_DIGIT, LOWER, load8, map_text, slices, utf8

SIZES = (3, 4, 5)
BUCKET_BITS = 18
VECTOR = 8
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def subwords(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, for each size, the buckets of all word parts and the index of each text's first part."""
    data = LOWER[data]
    data = np.where(LETTER_OR_DIGIT[data], data, np.uint8(32))
    data = np.append(np.insert(data, offsets[:-1], 32), np.uint8(32))
    begin = offsets + np.arange(len(offsets))
    blanks = np.cumsum(data == 32)
    numbers = load8(data)
    for size in SIZES:
        last = len(data) - size + 1
        if last < 1:
            yield np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
            continue
        whole = np.flatnonzero(blanks[size - 2:size - 2 + last] == blanks[:last])
        parts = numbers[whole] & np.uint64((1 << 8 * size) - 1)
        buckets = ((parts + np.uint64(size)) * _MULTIPLIER) >> np.uint64(64 - BUCKET_BITS)
        yield buckets.astype(np.int64), np.searchsorted(whole, begin)


def train(texts: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray, *, passes: int, rate: float,
          seed: int = 0) -> tuple[np.ndarray, float]:
    """Fit embeddings and softmax; return each bucket's contribution to the log odds, and their base.

    ``texts`` holds the distinct buckets of each text and their shares of it.
    Updates are scaled by the history of each bucket's gradients (AdaGrad).
    """
    draw = np.random.default_rng(seed)
    vectors = draw.normal(0, 0.1, (1 << BUCKET_BITS, VECTOR)).astype(np.float32)
    weights = draw.normal(0, 0.1, (2, VECTOR)).astype(np.float32)
    base, seen = np.zeros(2, np.float32), np.full(1 << BUCKET_BITS, 1e-8, np.float32)
    seen_weights, seen_base = np.full_like(weights, 1e-4), np.full_like(base, 1e-4)
    for _ in range(passes):
        for i in draw.permutation(len(texts)):
            buckets, shares = texts[i]
            own = vectors[buckets]
            mean = shares @ own
            out = weights @ mean + base
            wrong = np.exp(out - out.max())
            wrong /= wrong.sum()
            wrong[toxic[i]] -= 1
            back = wrong @ weights
            slope = np.outer(wrong, mean)
            seen[buckets] += shares * shares * (back @ back)
            vectors[buckets] = own - np.outer(rate * shares / np.sqrt(seen[buckets]), back)
            seen_weights += slope * slope
            weights -= rate * slope / np.sqrt(seen_weights)
            seen_base += wrong * wrong
            base -= rate * wrong / np.sqrt(seen_base)
    return vectors @ (weights[1] - weights[0]), float(base[1] - base[0])


def shares_of(column: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return for each text its distinct buckets and their shares of all its parts."""
    sized = list(subwords(*utf8(column)))
    out = []
    for i in range(len(column)):
        own = np.concatenate([buckets[first[i]:first[i + 1]] for buckets, first in sized])
        buckets, counts = np.unique(own, return_counts=True)
        out.append((buckets, (counts / max(1, len(own))).astype(np.float32)))
    return out


def learn_toxicity(docs: DataFrame, labels: DataFrame, *, most_per_class: int = 2500, passes: int = 6,
                   rate: float = 0.3, text: str = "text", doc_id: str = "doc_id") -> tuple[np.ndarray, float]:
    """Fit the model on about ``most_per_class`` labelled texts of each class.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null labels are left out).
    The odds are corrected from those of the sample to those of all labels.
    Without labelled texts every score is one half.
    """
    chosen = sample_per_class(labels.select(F.col("doc_id").alias("_id"), "toxic"), "toxic", "_id", most_per_class)
    rows = docs.select(F.col(doc_id).alias("_id"), F.col(text).cast("string").alias("text")).join(F.broadcast(chosen), "_id")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, toxic, ids = [], [], []
        for batch in batches:
            for piece in slices(batch, 0):
                texts += shares_of(piece.column(0))
                toxic += piece.column(1).to_pylist()
                ids += piece.column(2).to_pylist()
        if not ids:
            return
        order = sorted(range(len(ids)), key=ids.__getitem__)
        table, base = train([texts[i] for i in order], np.array(toxic, int)[order], passes=passes, rate=rate)
        odds = math.log((sum(toxic) + 0.5) / (len(toxic) - sum(toxic) + 0.5))
        yield pa.RecordBatch.from_arrays([pa.array([table.astype("<f4").tobytes()]), pa.array([base]), pa.array([odds])],
                                         names=["parts", "base", "sampled_odds"])

    model = (rows.select("text", "toxic", "_id").repartition(1)
             .mapInArrow(fit, "parts binary, base double, sampled_odds double").first())
    if model is None:
        return np.zeros(1 << BUCKET_BITS, np.float32), 0.0
    share = labels.agg(F.avg("toxic")).first()[0]
    prior = math.log(share / (1 - share)) - model.sampled_odds if 0 < share < 1 else 0.0
    return np.frombuffer(model.parts, "<f4"), model.base + prior


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, float], *, cutoff: float = 0.3, text: str = "text",
                   keep: list[str] | None = None) -> DataFrame:
    """Return the documents with ``score`` (chance of being toxic) and ``predicted`` (1 from ``cutoff`` on).

    Null and empty texts, and texts without letters or digits, get the score of
    a mean of nothing. ``keep`` lists the columns to return (all if None);
    columns called ``score`` or ``predicted`` are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def annotate(column: pa.Array) -> list[pa.Array]:
        table, base = shared.value
        total, count = np.zeros(len(column)), np.zeros(len(column))
        for buckets, first in subwords(*utf8(column)):
            sums = np.concatenate([[0.0], np.cumsum(table[buckets], dtype=np.float64)])
            total += sums[first[1:]] - sums[first[:-1]]
            count += np.diff(first)
        scores = 1 / (1 + np.exp(-(total / np.maximum(count, 1) + base)))
        return [pa.array(scores), pa.array((scores >= cutoff).astype(np.int32))]

    return map_text(docs, text, "score double, predicted int", annotate, docs.columns if keep is None else keep)
