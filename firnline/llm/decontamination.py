"""Finds passages of benchmark items in training documents with a positional inverted index.

The index is split by document: each task stores, for the documents it holds, a
postings list of word positions for every word that the benchmark uses. A
phrase is looked up from its rarest word outwards: the positions in that word's
list, less the word's place in the phrase, are the candidate starts, and each
further list, adjusted by its own place, keeps those that it confirms. With
``slack`` above 0 a list confirms a start when its word stands within that many
words of its place, which finds near phrases (proximity matches).

Documents are never shuffled. The benchmark travels to the tasks in blocks of
bounded size; each block adds one pass over the documents inside the same job.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firnline.llm.text_arrays import LETTER_OR_DIGIT, LOWER, hash_spans, hash_windows, map_text, utf8, without, words

BLOCK_CHARS = 16_000_000
_CANDIDATES = 4_000_000
_WINDOWS = 200_000
_SPANS = "array<struct<item_id:string,start:bigint,length:bigint>>"


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = utf8(column)
    data = LOWER[data]
    starts, ends, first = words(data, offsets, LETTER_OR_DIGIT)
    return hash_spans(data, starts, ends), first


class Phrases:
    """The windows of benchmark items: where each starts in the sequence of all their words.

    ``term`` holds that sequence as places in ``terms``, the distinct words.
    ``by_length`` maps a window's length to the items and starts of its windows.
    """

    def __init__(self, item_ids: list[str], texts: list[str | None], width: int):
        hashed, first = _words(pa.array(texts, pa.string()))
        self.terms, term = np.unique(hashed, return_inverse=True)
        self.term, self.items, self.by_length = term.astype(np.int32), item_ids, {}
        size = np.diff(first)
        length = np.minimum(size, width)
        for each in np.unique(length[length > 0]):
            chosen = np.flatnonzero(length == each)
            count = size[chosen] - each + 1
            item = np.repeat(chosen, count)
            start = np.arange(len(item)) - np.repeat(np.cumsum(count) - count, count) + first[item]
            window = hash_windows(hashed, int(each))[start]
            order = np.lexsort((window, item))
            new = np.ones(len(order), bool)
            new[1:] = (np.diff(item[order]) != 0) | (window[order][1:] != window[order][:-1])
            self.by_length[int(each)] = item[order][new], start[order][new]


class Postings:
    """Sorted word positions of a run of documents, for the words that phrases use."""

    def __init__(self, hashed: np.ndarray, first: np.ndarray, terms: np.ndarray):
        place = np.searchsorted(terms, hashed)
        place[place == len(terms)] = 0
        at = np.flatnonzero(terms[place] == hashed) if len(terms) else np.zeros(0, np.int64)
        order = np.argsort(place[at], kind="stable")
        self.positions, term = at[order], place[at][order]
        self.span = len(hashed) + 1
        self.keys = term * self.span + self.positions
        self.begin = np.searchsorted(term, np.arange(len(terms) + 1))
        self.text_of = np.repeat(np.arange(len(first) - 1), np.diff(first))
        self.first = first

    def find(self, term: np.ndarray, starts: np.ndarray, length: int, slack: int) -> tuple[np.ndarray, np.ndarray]:
        """Return, for every match of a window of ``term``, its place in ``starts`` and where it starts here."""
        size = np.diff(self.begin)
        absent = np.concatenate([[0], np.cumsum(size[term] == 0)])
        possible = np.flatnonzero(absent[starts + length] == absent[starts])
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for chosen in np.split(possible, range(_WINDOWS, len(possible), _WINDOWS)):
            phrases = term[starts[chosen][:, None] + np.arange(length)]
            rarest = np.argsort(size[phrases], axis=1, kind="stable")
            sizes = np.concatenate([[0], np.cumsum(size[phrases[np.arange(len(chosen)), rarest[:, 0]]])])
            low = 0
            while low < len(chosen):
                high = max(low + 1, int(np.searchsorted(sizes, sizes[low] + _CANDIDATES, side="right")) - 1)
                row, start = self._confirm(phrases, np.arange(low, high), rarest[low:high], slack)
                found.append((chosen[row], start))
                low = high
        return tuple(np.concatenate(part) for part in zip(*found))

    def _confirm(self, phrases, rows, rarest, slack):
        length, term = phrases.shape[1], phrases[rows, rarest[:, 0]]
        size = self.begin[term + 1] - self.begin[term]
        of = np.repeat(np.arange(len(rows)), size)
        nth = np.arange(len(of)) - np.repeat(np.cumsum(size) - size, size)
        anchor = self.positions[self.begin[term][of] + nth]
        start = anchor - rarest[of, 0]
        text = self.text_of[anchor]
        ok = (start >= self.first[text]) & (start + length <= self.first[text + 1])
        of, start, text = of[ok], start[ok], text[ok]
        for step in range(1, length):
            place = rarest[of, step]
            base = phrases[rows[of], place].astype(np.int64) * self.span
            low = np.maximum(start + place - slack, self.first[text])
            high = np.minimum(start + place + slack, self.first[text + 1] - 1)
            at = np.searchsorted(self.keys, base + low)
            ok = self.keys[np.minimum(at, len(self.keys) - 1)] <= base + high
            ok &= at < len(self.keys)
            of, start, text = of[ok], start[ok], text[ok]
        return rows[of], start


def _runs(item: np.ndarray, start: np.ndarray, length: np.ndarray, text_of: np.ndarray) -> tuple[np.ndarray, ...]:
    """Merge overlapping or touching matches of one item in one text into runs."""
    order = np.lexsort((start, item))
    item, start, end = item[order], start[order], (start + length)[order]
    reach = np.maximum.accumulate(end + item * (1 << 40)) - item * (1 << 40)
    new = np.ones(len(item), bool)
    text = text_of[start]
    new[1:] = (item[1:] != item[:-1]) | (text[1:] != text[:-1]) | (start[1:] > reach[:-1])
    head = np.flatnonzero(new)
    tail = np.append(head[1:], len(item)) - 1 if len(head) else head
    return item[head], start[head], reach[tail] - start[head]


def _search(phrases: Phrases, slack: int):
    def annotate(column: pa.Array) -> list[pa.Array]:
        hashed, first = _words(column)
        index = Postings(hashed, first, phrases.terms)
        item, start, length = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for size, (items, starts) in phrases.by_length.items():
            row, at = index.find(phrases.term, starts, size, slack)
            item.append(items[row])
            start.append(at)
            length.append(np.full(len(at), size))
        item, start, length = _runs(*(np.concatenate(x) for x in (item, start, length)), index.text_of)
        order = np.argsort(start, kind="stable")
        item, start, length = item[order], start[order], length[order]
        text = index.text_of[start]
        names = pa.array(phrases.items, pa.string()).take(pa.array(item))
        spans = pa.StructArray.from_arrays(
            [names, pa.array(start - first[text]), pa.array(length)], names=["item_id", "start", "length"])
        ends = np.searchsorted(text, np.arange(len(first))).astype(np.int32)
        return [pa.array(np.diff(first), pa.int64()), pa.ListArray.from_arrays(pa.array(ends), spans)]

    return annotate


def find_passages(docs: DataFrame, benchmark: DataFrame, *, width: int = 13, slack: int = 0,
                  keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """Return the documents with ``n_words`` and ``passages``: where benchmark items occur in them.

    Words are runs of ASCII letters and digits and of all non-ASCII characters,
    with A-Z in lower case. An item is searched by each ``width`` neighbouring
    words, or as a whole where it is shorter. A passage is a run of words
    (``start``, ``length``) covered by windows of one item. Items and documents
    without words (null, empty, punctuation) have none. Repeated documents and
    items are each reported; items without an id have passages with a null
    ``item_id``. Columns of the documents called ``n_words`` or
    ``passages`` are replaced; ``keep`` lists the columns to return (all if None).
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // BLOCK_CHARS) or 1
    kept = list(docs.columns if keep is None else keep)
    found = docs.select([docs[c] for c in dict.fromkeys([*kept, text])])
    found = without(found, ["n_words", "passages"])
    names = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toPandas()
        phrases = spark.sparkContext.broadcast(Phrases(list(rows["item_id"]), list(rows["text"]), width))
        last = block == blocks - 1
        through = [c for c in found.columns if not last or c in kept or c in names]
        names.append(f"_passages_{block}")
        found = map_text(found, text, f"n_words bigint, {names[-1]} {_SPANS}",
                         lambda column, shared=phrases: _search(shared.value, slack)(column), through)
    return found.withColumn("passages", F.flatten(F.array(*names))).drop(*names)


def contamination(passages: DataFrame, *, share: float = 0.05) -> DataFrame:
    """Add ``n_hit``, ``items`` and ``contaminated`` to the result of ``find_passages``.

    ``n_hit`` counts the words inside any passage, ``items`` lists the items
    found, sorted. A document is contaminated if its hit words are at least
    ``share`` of its words, and at least one.
    """
    places = F.transform("passages", lambda p: F.sequence(p["start"], p["start"] + p["length"] - 1))
    out = without(passages, ["n_hit", "items", "contaminated"])
    out = out.withColumn("n_hit", F.size(F.array_distinct(F.flatten(places))).cast("bigint"))
    out = out.withColumn("items", F.array_sort(F.array_distinct(F.transform("passages", lambda p: p["item_id"]))))
    least = F.lit(Decimal(str(share))) * F.col("n_words")
    return out.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= least))
