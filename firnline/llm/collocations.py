"""Phrases whose words occur together more often than chance, the best of each language.

Phrases grow word by word, best first. No phrase that begins or ends with a word
of frequency ``f`` can score above ``n / f`` (``n``: words of the language), so
rare words are expanded first: all frequent phrases that begin or end with them
are counted. The score of the last phrase wanted then tells which other words
could still begin a better one or a tie; only these are expanded afterwards, and
the result is settled.

Texts are read once for each phrase length. Tasks leave out windows that hold a
part known to be rare; they ask bit tables of fixed size for that, in which
another phrase's bit may let a window pass, so counts stay exact. Words and
phrases are told apart by 64-bit hashes. Phrase tables are joined, never
collected.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firnline.llm.text_arrays import LOWER, byte_class, hash_spans, mix, slices, utf8, words
from firnline.storage import checkpoint_dir

FILTER_BITS = 26                # a bit table has 2 to the power of this many bits (8 MB)
FIRST_SHARE = 8                 # the first words expanded hold up to one part in so many of all words
_BREAK = byte_class(lambda b: chr(b) in ".,;:!?" or 0x0A <= b <= 0x0D)
_WORD = byte_class(lambda b: b not in (0x20, 0x09)) & ~_BREAK


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Key of the phrase whose first words and whose last words, all but one each, have these keys."""
    return mix(left * np.uint64(0x9E3779B97F4A7C15) ^ mix(right + np.uint64(1)))


def _parse(piece: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Return the lower-cased bytes, start, end, key, text and sentence part of every word."""
    data, offsets = utf8(piece.column(0))
    data = LOWER[data]
    starts, ends, first = words(data, offsets, _WORD)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    names, bounds = utf8(piece.column(1))
    language = hash_spans(names, bounds[:-1], bounds[1:])
    part = np.cumsum(_BREAK[data])[starts] if len(starts) else starts
    return data, starts, ends, joined(language[text], hash_spans(data, starts, ends)), text, part


@dataclass(frozen=True)
class BitTable:
    """A set of keys of fixed size that may also hold others. It travels to the tasks compressed."""

    bits: np.ndarray

    def __reduce__(self) -> tuple:
        return _unpacked, (zlib.compress(self.bits.tobytes(), 1),)

    @classmethod
    def of(cls, keys: DataFrame) -> BitTable:
        """Gather ``key`` of all rows; at most the table itself comes to the driver."""
        place = F.shiftrightunsigned("key", 64 - FILTER_BITS)
        cells = keys.select(F.shiftright(place, 6).alias("cell"), F.expr(
            f"shiftleft(1L, cast(shiftrightunsigned(key, {64 - FILTER_BITS}) & 63 AS int))").alias("bit"))
        found = cells.groupBy("cell").agg(F.bit_or("bit").alias("bits")).toArrow()
        bits = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
        bits[found["cell"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
        return cls(bits)

    def has(self, keys: np.ndarray) -> np.ndarray:
        """Tell for each key whether the set may hold it."""
        place = keys >> np.uint64(64 - FILTER_BITS)
        return self.bits[(place >> np.uint64(6)).view(np.int64)] >> (place & np.uint64(63)) & np.uint64(1) != 0


def _unpacked(packed: bytes) -> BitTable:
    return BitTable(np.frombuffer(zlib.decompress(packed), np.uint64))


@dataclass(frozen=True)
class Frontier:
    """What tasks need to know: frequent words, expanded words, words expanded before, frequent phrases so far."""

    frequent: BitTable
    expanded: BitTable
    before: BitTable | None = None
    phrases: BitTable | None = None
    length: int = 1             # words in ``phrases``


def count_words(texts: DataFrame, least: int) -> DataFrame:
    """Count each language's words: ``lang``, ``word``, ``key``, ``f``; the row without a word has the number of all.

    Words with ``f < least`` are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, 0):
                data, starts, ends, keys, text, _ = _parse(piece)
                distinct, at, uses = np.unique(keys, return_index=True, return_counts=True)
                sizes = (ends - starts)[at]
                bounds = np.concatenate([[0], np.cumsum(sizes)])
                held = data[np.arange(bounds[-1]) + np.repeat(starts[at] - bounds[:-1], sizes)]
                word = pa.Array.from_buffers(pa.large_string(), len(at), [None, pa.py_buffer(bounds), pa.py_buffer(held)])
                names = ["lang", "word", "key", "f"]
                yield pa.RecordBatch.from_arrays(
                    [piece.column(1).take(pa.array(text[at])), word.cast(pa.string()),
                     pa.array(distinct.view(np.int64)), pa.array(uses)], names=names)
                yield pa.RecordBatch.from_arrays(
                    [piece.column(1), pa.nulls(piece.num_rows, pa.string()), pa.array(np.zeros(piece.num_rows, np.int64)),
                     pa.array(np.bincount(text, minlength=piece.num_rows))], names=names)

    counted = texts.mapInArrow(run, "lang string, word string, key bigint, f bigint")
    counted = counted.groupBy("lang", "word", "key").agg(F.sum("f").alias("f"))
    return counted.where((F.col("f") >= least) | F.col("word").isNull())


def count_phrases(texts: DataFrame, lengths: Sequence[int], known: Frontier, least: int) -> DataFrame:
    """Count phrases that begin or end with an expanded word: ``length``, ``prefix``, ``suffix``, ``key``, ``f``.

    ``prefix`` and ``suffix`` are the keys of the phrase without its last and
    its first word. Phrases that earlier expansions counted are left out, and so
    are those with ``f < least``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, 0):
                _, _, _, keys, text, part = _parse(piece)
                frequent, expanded = known.frequent.has(keys), known.expanded.has(keys)
                before = known.before.has(keys) if known.before else np.zeros(len(keys), bool)
                phrase, whole = keys, frequent
                possible = frequent
                for length in range(2, max(lengths) + 1):
                    if len(keys) < length:
                        break
                    n = len(keys) - length + 1
                    first, last = slice(0, n), slice(length - 1, None)
                    together = (text[first] == text[last]) & (part[first] == part[last])
                    possible = possible[:-1] & possible[1:] & together
                    prefix, suffix = phrase[:-1], phrase[1:]
                    phrase = joined(prefix, suffix)
                    if length == known.length:
                        counted = expanded[first] | expanded[last]
                        at = np.flatnonzero(possible & counted)
                        rare = at[~known.phrases.has(phrase[at])]
                        possible[rare] = False
                    if length in lengths:
                        at = np.flatnonzero(possible & (expanded[first] | expanded[last]) & ~(before[first] | before[last]))
                        table = pa.table({"prefix": prefix[at].view(np.int64), "suffix": suffix[at].view(np.int64)})
                        table = table.group_by(["prefix", "suffix"], use_threads=False).aggregate([([], "count_all")])
                        table = table.append_column("length", pa.array(np.full(len(table), length, np.int64)))
                        yield from table.select(["length", "prefix", "suffix", "count_all"]).rename_columns(
                            ["length", "prefix", "suffix", "f"]).to_batches()

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefix, suffix = (batch.column(i).to_numpy().view(np.uint64) for i in (1, 2))
            yield batch.append_column("key", pa.array(joined(prefix, suffix).view(np.int64)))

    columns = "length bigint, prefix bigint, suffix bigint, f bigint"
    counted = texts.mapInArrow(run, columns).groupBy("length", "prefix", "suffix").agg(F.sum("f").alias("f"))
    return counted.where(F.col("f") >= least).mapInArrow(keyed, columns + ", key bigint")


def _describe(vocabulary: DataFrame, counted: dict[int, DataFrame]) -> dict[int, DataFrame]:
    """Add to each phrase its text and the frequencies of its first and last parts, where these are known."""
    nothing = F.array().cast("array<bigint>")
    shorter = vocabulary.select("lang", "key", "f", F.col("word").alias("phrase"), F.col("word").alias("last"),
                                nothing.alias("firsts"), nothing.alias("rests"))
    out = {}
    for length, phrases in counted.items():
        head = shorter.select("lang", F.col("key").alias("prefix"), F.col("phrase").alias("_head"),
                              F.concat("firsts", F.array("f")).alias("firsts"))
        tail = shorter.select(F.col("key").alias("suffix"), "last", F.concat(F.array("f"), "rests").alias("rests"))
        shorter = phrases.join(head, "prefix", "left").join(tail, "suffix", "left").select(
            "lang", "key", "f", F.concat_ws(" ", "_head", "last").alias("phrase"), "last", "firsts", "rests",
            "prefix", "suffix").checkpoint()
        out[length] = shorter
    return out


def _scored(described: dict[int, DataFrame], limits: DataFrame, share: int) -> DataFrame:
    """Score the phrases between expanded words and drop those that a longer phrase stands for."""
    out = None
    for length, phrases in described.items():
        found = phrases.join(limits, "lang").where(
            (F.col("firsts")[0] <= F.col("most")) & (F.element_at("rests", -1) <= F.col("most")))
        if length + 1 in described:
            longer = described[length + 1]
            uses = longer.select(F.col("prefix").alias("key"), F.col("f").alias("_longer")).unionByName(
                longer.select(F.col("suffix").alias("key"), F.col("f").alias("_longer")))
            uses = uses.groupBy("key").agg(F.max("_longer").alias("_longer"))
            found = found.join(uses, "key", "left").where(
                F.coalesce(F.lit(100) * F.col("_longer") < F.lit(share) * F.col("f"), F.lit(True)))
        exact = "decimal(38,0)"
        cuts = F.expr(f"""transform(firsts, (l, i) -> struct(
            (1000 * cast(f AS {exact}) * cast(n AS decimal(20,0))) div (cast(l AS decimal(19,0)) * cast(rests[i] AS decimal(19,0)))
            AS score, i AS cut, l AS l, rests[i] AS r))""")
        found = found.withColumn("_cut", F.array_min(cuts)).select(
            "lang", "phrase", F.col("f").alias("a"), "_cut.l", "_cut.r", "n", "_cut.score")
        out = found if out is None else out.unionByName(found)
    return out


def _best(scored: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= top)


def collocations(docs: DataFrame, *, text: str = "text", lang: str = "lang", least: int = 100, longest: int = 5,
                 top: int = 2000, share: int = 100) -> DataFrame:
    """Return each language's ``top`` phrases of 2 to ``longest`` words that occur ``least`` times or more.

    Letters A-Z are lower-cased; marks (``.,;:!?``) and line ends separate
    phrases, spaces and tabs words. A phrase of frequency ``a`` cut in two parts
    of frequencies ``l`` and ``r`` scores ``floor(1000 a n / (l r))``; the cut
    with the lowest score counts. Phrases are dropped where a longer one occurs
    ``share`` percent as often or more. Equal scores are ordered by ``a``, then
    by phrase. Null texts have no words; null languages are ``und``. Other
    columns are left out. Columns: ``lang``, ``rank``, ``phrase``, ``a``, ``l``,
    ``r``, ``n``, ``score``.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(docs[text].cast("string").alias("text"), F.coalesce(docs[lang], F.lit("und")).alias("lang"))
    counted = count_words(texts, least).checkpoint()
    vocabulary = counted.where("word IS NOT NULL")
    totals = counted.where("word IS NULL").select("lang", F.col("f").alias("n"))
    frequent = BitTable.of(vocabulary)
    frontier = Frontier(frequent, frequent)

    # The rarest words, up to a share of all: by frequencies in steps of a twelfth or less.
    steps = vocabulary.groupBy("lang", F.floor(F.log2("f") * 8).alias("_step")).agg(
        F.sum("f").alias("_sum"), F.max("f").alias("_most"))
    so_far = F.sum("_sum").over(Window.partitionBy("lang").orderBy("_step"))
    rare = steps.withColumn("_sum", so_far).join(totals, "lang").where(F.col("_sum") * FIRST_SHARE <= F.col("n"))
    limits = totals.join(rare.groupBy("lang").agg(F.max("_most").alias("most")), "lang", "left").select(
        "lang", "n", F.coalesce("most", F.lit(0)).alias("most")).checkpoint()

    phrases: dict[int, DataFrame] = {}
    scans = [range(2, 3), range(3, 4), range(4, longest + 1)]
    while True:
        chosen = vocabulary.join(limits, "lang").where("f <= most")
        frontier = replace(frontier, expanded=BitTable.of(chosen), phrases=None, length=1)
        for lengths in scans:
            lengths = [n for n in lengths if n <= longest]
            if not lengths:
                break
            found = count_phrases(texts, lengths, frontier, least).checkpoint()
            for n in lengths:
                new = found.where(F.col("length") == n)
                phrases[n] = phrases[n].unionByName(new) if n in phrases else new
            frontier = replace(frontier, phrases=BitTable.of(phrases[lengths[0]]), length=lengths[0])
        best = _best(_scored(_describe(vocabulary, phrases), limits, share), top).checkpoint()
        # Words that could begin or end a phrase as good as the last one wanted, or any phrase if some are missing.
        last = best.where(F.col("rank") == top).select("lang", F.col("score").alias("_last"))
        bound: Column = F.expr("(1000 * cast(n AS decimal(38,0))) div f")
        open_words = vocabulary.join(limits, "lang").join(last, "lang", "left").where(
            (F.col("f") > F.col("most")) & (bound >= F.coalesce("_last", F.lit(0))))
        reach = open_words.groupBy("lang").agg(F.max("f").alias("_reach")).checkpoint()
        if reach.isEmpty():
            return best.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
        limits = limits.join(reach, "lang", "left").select(
            "lang", "n", F.coalesce("_reach", "most").alias("most")).checkpoint()
        frontier = replace(frontier, before=frontier.expanded)
