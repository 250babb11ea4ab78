"""Token-id files: texts as the ids of a tokenizer, compressed by grammars that allow random access.

``write_tokens`` encodes documents in the order of their key and stores one row
for each shard of about a million ids. A shard holds a Re-Pair grammar: pairs
of neighbouring ids that occur often are replaced by new symbols, again and
again, and each new symbol is a rule of two older ones. The number of ids that
a rule stands for is stored with it, so that a reader finds any position of the
id stream by summing lengths and unfolds only the symbols around it.

Shards are rows of Parquet files: Spark commits them whole, and any store that
Spark reads can hold them.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from firnline.llm.text_arrays import byte_class, slices, utf8

FIRST_SYMBOL = 1 << 24          # symbols from here on are rules; tokenizer ids are lower
LEAST_USES = 16                 # a pair becomes a rule only if a shard holds it this often
ROUND_SPAN = 64                 # and, in one round, this part as often as the most frequent pair
CACHED_PIECES = 1_000_000       # distinct pieces of text whose ids a Python worker remembers
JOINED = 100                    # words that the tokenizer gets as one text
_CODED_SPACE = "\u0120"         # how byte-level vocabularies write a space
_SPACE = byte_class(lambda b: b == 0x20 or 0x09 <= b <= 0x0D)
_LETTER = byte_class(lambda b: b < 0x80 and chr(b).isalpha())
_MARK = byte_class(lambda b: 0x20 < b < 0x7F and not chr(b).isalnum())
# After a space: printed characters. These first bytes of longer characters can begin white space.
_INK = byte_class(lambda b: b > 0x20 and b not in (0xC2, 0xE1, 0xE2, 0xE3))


def words_apart(definition: str) -> bool:
    """Whether a tokenizer encodes words apart from all text around them.

    This holds for byte-level tokenizers that split texts by their built-in
    pattern and neither normalise texts nor hold added tokens with spaces.
    """
    parts = json.loads(definition)
    split = parts.get("pre_tokenizer") or {}
    plain = all(not (t.get("lstrip") or t.get("rstrip") or t.get("single_word") or " " in t["content"])
                for t in parts.get("added_tokens") or [])
    return (split.get("type") == "ByteLevel" and bool(split.get("use_regex", True)) and plain
            and not split.get("add_prefix_space") and not parts.get("normalizer")
            and not parts.get("post_processor"))


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return where texts can be cut without changing the ids: before most spaces, and after ASCII words.

    A single space belongs to the word after it, and white space never to the
    characters before it.
    """
    start = np.zeros(len(data) + 1, bool)
    before, here = data[:-1], data[1:]
    start[1:-1] = (_LETTER[before] & (_MARK[here] | _SPACE[here])) | (_MARK[before] & _SPACE[here])
    start[:-2] |= (before == 0x20) & _INK[here]
    # A space that ends one text does not belong to the next text's first word.
    ends = offsets[1:-1][offsets[1:-1] > offsets[:-2]]
    lone = ends[data[ends - 1] == 0x20] - 1
    lone = lone[(lone > 0) & ~np.isin(lone, offsets)]
    start[lone] = _LETTER[data[lone - 1]] | _MARK[data[lone - 1]]
    start[offsets] = True
    start[-1] = False
    return np.flatnonzero(start)


def spaced_words(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether each piece is one space and a word that ends in ASCII: such pieces in a row have the ids that each has alone."""
    spaces = np.concatenate([[0], np.cumsum(data == 0x20)])[offsets]
    plain = np.diff(offsets) > 1
    first, last = offsets[:-1][plain], offsets[1:][plain] - 1
    plain[plain] = (data[first] == 0x20) & _INK[data[first + 1]] & (_LETTER | _MARK)[data[last]]
    return plain & (np.diff(spaces) == 1)


class Encoder:
    """Encodes text columns, asking the tokenizer once for each distinct piece of text.

    Strings of special tokens in a text are ordinary text.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.apart = words_apart(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.opens = np.zeros(max(vocabulary.values(), default=0) + 1, bool)    # ids that begin with a space
        self.opens[[i for token, i in vocabulary.items() if token.startswith(_CODED_SPACE)]] = True
        self.forget()

    def forget(self) -> None:
        self.known = pa.array([], pa.large_string())
        self.ids = np.zeros(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def _ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids of all texts in a row and the number of ids of each."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum())), sizes

    def learn(self, pieces: pa.Array) -> None:
        """Remember the ids of new pieces; most are words after a space, which are encoded as one text."""
        together = pa.array(spaced_words(*utf8(pieces)) & self.apart)
        words, others = pieces.filter(together), pieces.filter(pc.invert(together))
        data, offsets = utf8(words)
        bounds = np.append(offsets[:-1:JOINED], len(data))
        ids, _ = self._ids([data[start:stop].tobytes().decode() for start, stop in zip(bounds, bounds[1:])])
        sizes = np.diff(np.append(np.flatnonzero(self.opens[ids]), len(ids)))
        if len(sizes) != len(words):
            ids, sizes = self._ids(words.to_pylist())
        more, more_sizes = self._ids(others.to_pylist())
        self.known = pa.concat_arrays([self.known, words, others])
        self.ids = np.concatenate([self.ids, ids, more])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.concatenate([sizes, more_sizes]))])

    def encode(self, column: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids of all texts in a row, ``end_id`` after each, and the number of ids of each text."""
        data, offsets = utf8(column)
        starts = piece_starts(data, offsets) if self.apart and len(data) else np.unique(offsets[offsets < len(data)])
        bounds = np.append(starts, len(data))
        pieces = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
        coded = pieces.dictionary_encode()
        if len(self.known) > CACHED_PIECES:
            self.forget()
        at = pc.index_in(coded.dictionary, value_set=self.known)
        if at.null_count:
            before = len(self.known)
            self.learn(coded.dictionary.filter(at.is_null()))
            new = pc.add(pc.index_in(coded.dictionary, value_set=self.known[before:]), pa.scalar(before, pa.int32()))
            at = pc.coalesce(at, new)
        at = at.to_numpy()[coded.indices.to_numpy()]
        sizes = self.ends[at + 1] - self.ends[at]
        before = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.arange(before[-1]) + np.repeat(self.ends[at] - before[:-1], sizes)]
        per_text = np.diff(before[np.searchsorted(starts, offsets)])
        out = np.full(len(ids) + len(per_text), end_id, np.uint32)
        is_id = np.ones(len(out), bool)
        is_id[np.cumsum(per_text + 1) - 1] = False
        out[is_id] = ids
        return out, per_text + 1


@lru_cache(maxsize=1)
def _encoder(definition: str) -> Encoder:
    # Spark's tasks already fill all cores; the tokenizer's own threads only add work.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


def fold(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compress ids by a grammar: return its symbols and its rules (two symbols a row).

    Each round makes rules of all pairs that occur often, down to a fixed part of
    the uses of the most frequent one. Where such pairs overlap, the left one is
    replaced. Pairs are first counted by a hash, so that rare ones are not sorted.
    """
    symbols, rules = ids.astype(np.uint64), [np.zeros((0, 2), np.uint32)]
    made = 0
    while len(symbols) > 1:
        pairs = symbols[:-1] << np.uint64(32) | symbols[1:]
        bucket = (pairs * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(46)).view(np.int64)
        at = np.flatnonzero((np.bincount(bucket, minlength=1 << 18) >= LEAST_USES)[bucket])
        near = pairs[at]
        ordered = np.sort(near)
        first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])[:len(ordered)])
        uses = np.diff(np.append(first, len(ordered)))
        chosen = ordered[first[uses >= max(LEAST_USES, uses.max(initial=0) // ROUND_SPAN)]]
        if not len(chosen):
            break
        rule = np.minimum(np.searchsorted(chosen, near), len(chosen) - 1)
        found = chosen[rule] == near
        hit, rule = at[found], rule[found]
        # Of neighbouring hits, every second one stays.
        order = np.arange(len(hit))
        begins = np.where(np.diff(hit, prepend=-2) > 1, order, 0)
        stays = (order - np.maximum.accumulate(begins)) % 2 == 0
        hit, rule = hit[stays], rule[stays]
        symbols[hit] = (FIRST_SYMBOL + made + rule).astype(np.uint64)
        symbols = np.delete(symbols, hit + 1)
        rules.append(np.stack([chosen >> np.uint64(32), chosen & np.uint64(0xFFFFFFFF)], 1).astype(np.uint32))
        made += len(chosen)
    return symbols.astype(np.uint32), np.concatenate(rules)


def rule_lengths(rules: np.ndarray) -> np.ndarray:
    """Return how many ids each rule stands for."""
    lengths = np.zeros(len(rules), np.int64)
    todo = np.arange(len(rules))
    while len(todo):
        parts = rules[todo].astype(np.int64) - FIRST_SYMBOL
        sizes = np.where(parts < 0, 1, lengths[np.maximum(parts, 0)])
        ready = (sizes > 0).all(1)
        lengths[todo[ready]] = sizes[ready].sum(1)
        todo = todo[~ready]
    return lengths


def unfold(symbols: np.ndarray, rules: np.ndarray) -> np.ndarray:
    """Return the ids that a row of symbols stands for."""
    while True:
        composed = symbols >= FIRST_SYMBOL
        if not composed.any():
            return symbols
        at = np.cumsum(composed + 1) - 1 - composed
        out = np.empty(len(symbols) + int(composed.sum()), np.uint32)
        out[at] = symbols
        parts = rules[symbols[composed] - FIRST_SYMBOL]
        out[at[composed]], out[at[composed] + 1] = parts[:, 0], parts[:, 1]
        symbols = out


def write_tokens(docs: DataFrame, path: str, definition: str, *, key: str = "doc_id", text: str = "text",
                 end_id: int = 0) -> None:
    """Encode every whole text, append ``end_id`` to it, and write shards in ascending order of ``key``.

    ``definition`` is the JSON text of a tokenizer. Each task remembers a
    bounded number of text pieces and holds one shard of about two megabytes of
    text, or one longer text. Null and empty texts hold the end id only. Null
    keys come first; rows with equal keys are ordered by a hash of their text.
    Other columns are left out. An empty table gives files without shards.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["_key", "_tie"]
    rows = docs.select(docs[text].cast("string").alias("_text"), docs[key].alias("_key"),
                       F.xxhash64(docs[text]).alias("_tie"))
    rows = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order).drop("_tie")
    schema = T.StructType.fromDDL("part int, first bigint, n_ids bigint, sizes array<bigint>, symbols binary, "
                                  "rules binary, lengths binary")
    schema = schema.add("keys", T.ArrayType(docs.schema[key].dataType))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first = TaskContext.get().partitionId(), 0
        for batch in batches:
            for piece in slices(batch, 0):
                ids, sizes = _encoder(definition).encode(piece.column(0), end_id)
                symbols, rules = fold(ids)
                keys = pa.ListArray.from_arrays(pa.array([0, piece.num_rows], pa.int32()), piece.column(1))
                yield pa.RecordBatch.from_arrays([
                    pa.array([part], pa.int32()), pa.array([first]), pa.array([len(ids)]), pa.array([sizes]),
                    pa.array([symbols.astype("<u4").tobytes()]), pa.array([rules.astype("<u4").tobytes()]),
                    pa.array([rule_lengths(rules).astype("<i8").tobytes()]), keys], names=schema.names)
                first += len(ids)

    rows.mapInArrow(run, schema).write.parquet(path)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Return the stored shards; ``first`` is each one's first position among all ids of the files."""
    shards = spark.read.parquet(path)
    # One row for each task that wrote shards, however large they are.
    totals = shards.groupBy("part").agg(F.sum("n_ids").alias("_ids"))
    before = totals.select("part", (F.sum("_ids").over(Window.orderBy("part")) - F.col("_ids")).alias("_before"))
    return (shards.join(F.broadcast(before), "part").withColumn("first", F.col("first") + F.col("_before"))
            .drop("_before"))


def read_documents(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Return each document's key, the position of its first id (``start``) and its ids.

    ``ids`` are little-endian unsigned 32-bit numbers, the end id included.
    """
    shards = read_shards(spark, path).select("first", "keys", "sizes", "symbols", "rules")
    schema = T.StructType([T.StructField(key, shards.schema["keys"].dataType.elementType),
                           *T.StructType.fromDDL("start bigint, ids binary")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                first, _, sizes, symbols, rules = (column[i] for column in batch.columns)
                ids = unfold(np.frombuffer(symbols.as_py(), "<u4"), np.frombuffer(rules.as_py(), "<u4").reshape(-1, 2))
                ends = np.concatenate([[0], np.cumsum(sizes.values.to_numpy())])
                values = pa.Array.from_buffers(pa.large_binary(), len(ends) - 1,
                                               [None, pa.py_buffer(4 * ends), pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1)[i].values, pa.array(first.as_py() + ends[:-1]), values.cast(pa.binary())],
                    names=schema.names)

    return shards.mapInArrow(run, schema)


def read_range(spark: SparkSession, path: str, start: int, length: int) -> np.ndarray:
    """Return ``length`` ids from position ``start`` on, unfolding only the symbols that hold them."""
    near = read_shards(spark, path).where((F.col("first") < start + length) & (F.col("first") + F.col("n_ids") > start))
    out = [np.zeros(0, np.uint32)]
    for row in near.orderBy("first").select("first", "symbols", "rules", "lengths").toLocalIterator():
        symbols = np.frombuffer(row["symbols"], "<u4")
        lengths = np.frombuffer(row["lengths"], "<i8")
        composed = symbols >= FIRST_SYMBOL
        sizes = np.ones(len(symbols), np.int64)
        sizes[composed] = lengths[symbols[composed] - FIRST_SYMBOL]
        ends = row["first"] + np.cumsum(sizes)
        low = int(np.searchsorted(ends, start, side="right"))
        high = int(np.searchsorted(ends, start + length, side="left")) + 1
        skipped = max(0, start - int(ends[low] - sizes[low]))
        ids = unfold(symbols[low:high], np.frombuffer(row["rules"], "<u4").reshape(-1, 2))
        out.append(ids[skipped:][:length - sum(map(len, out))])
    return np.concatenate(out)
