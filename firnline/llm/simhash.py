"""Near-duplicate documents by SimHash fingerprints and a covering code of anchor points.

The 64 bits of a fingerprint are cut into blocks, so many that two fingerprints
within the bit distance differ by at most one bit in some block. In each block
the anchors are the words of a perfect Hamming code: every pattern lies within
one bit of exactly one anchor, its home. A fingerprint is copied to all anchors
within two bits (covering radius plus the distance left for the block), so two
linked fingerprints always meet at the home of either; there the whole
fingerprints are compared. Equal fingerprints are merged first, so groups of
copies add nothing to the comparisons.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firnline.llm.components import connected_components
from firnline.llm.text_arrays import map_text
from firnline.storage import checkpoint_dir

BITS = 64
_BLOCK_BYTES = 4_000_000
_SPACE = re.compile(rb"[ \t-\r]")
_SHIFTS = np.arange(8, dtype=np.uint64)[:, None]
_LOWEST = np.uint64(0x0101010101010101)


def _shingles(text: bytes, width: int) -> Iterator[np.ndarray]:
    """Yield the hashes of all shingles, a few megabytes of text at a time."""
    words: list[bytes] = []
    start, shingled = 0, False
    while start < len(text):
        space = _SPACE.search(text, start + _BLOCK_BYTES)
        end = space.start() if space else len(text)
        words += text[start:end].split()
        start = end
        count = len(words) - width + 1
        if count < 1:
            continue
        joined = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = np.concatenate([[0], ends[:-1] + 1])
        spans = zip(starts[:count].tolist(), ends[width - 1:].tolist())
        yield np.fromiter((xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans), np.uint64, count)
        words, shingled = words[count:], True
    if words and not shingled:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(words), 42)], np.uint64)


def fingerprint(text: bytes, width: int) -> int:
    """Set each bit that over half of the shingle hashes set; 0 for a text without words."""
    ones, total = np.zeros((8, 8), np.int64), 0
    for hashes in _shingles(text.lower(), width):
        total += len(hashes)
        padded = np.zeros(-(-len(hashes) // 255) * 255, np.uint64)
        padded[:len(hashes)] = hashes
        bytewise = ((padded >> _SHIFTS) & _LOWEST).reshape(8, -1, 255).sum(axis=2)
        ones += bytewise.view(np.uint8).reshape(8, -1, 8).sum(axis=1, dtype=np.int64)
    bits = (2 * ones > total).T.reshape(-1)
    return int(np.packbits(bits, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, *, width: int = 3, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Return ``doc_id`` and ``bits`` (the fingerprint as a signed number) of every row."""
    def annotate(column: pa.Array) -> list[pa.Array]:
        texts = column.cast(pa.large_binary())
        return [pa.array([fingerprint(t.as_py() or b"", width) for t in texts], pa.int64())]

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return map_text(rows, "text", "bits bigint", annotate, ["doc_id"])


def _flip(pattern: Column, place: Column) -> Column:
    """Flip bit ``place`` (counted from 1; 0 flips none)."""
    return pattern.bitwiseXOR(F.when(place == 0, F.lit(0)).otherwise(F.call_function("shiftleft", F.lit(1).cast("bigint"), place - 1)))


def near_fingerprints(distinct: DataFrame, distance: int) -> DataFrame:
    """Return the pairs ``a``, ``b`` of different ``bits`` that differ in at most ``distance`` bits."""
    blocks = distance // 2 + 1
    order = (BITS // blocks + 1).bit_length() - 1
    length = (1 << order) - 1
    if order < 2:
        raise ValueError(f"distance {distance} is too large for fingerprints of {BITS} bits")
    shifted = F.call_function("shiftrightunsigned", F.col("bits"), F.col("block") * (BITS // blocks))
    patterns = (distinct.select("bits", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
                .withColumn("pattern", shifted.bitwiseAND(F.lit((1 << length) - 1))))
    syndrome = F.lit(0)
    for k in range(order):
        checked = sum(1 << (place - 1) for place in range(1, length + 1) if place >> k & 1)
        odd = F.bit_count(F.col("pattern").bitwiseAND(F.lit(checked))) % 2
        syndrome = syndrome + odd * (1 << k)
    patterns = patterns.withColumn("syndrome", syndrome.cast("int"))
    home = _flip(F.col("pattern"), F.col("syndrome"))
    places = F.filter(F.sequence(F.lit(1), F.lit(length)), lambda i: i < i.bitwiseXOR(F.col("syndrome")))
    others = F.when(F.col("syndrome") == 0, F.array().cast("array<bigint>")).otherwise(F.transform(
        places, lambda i: _flip(_flip(F.col("pattern"), i), i.bitwiseXOR(F.col("syndrome")))))
    homes = patterns.select("block", home.alias("anchor"), F.col("bits").alias("a"))
    copies = patterns.select("block", F.explode(F.concat(F.array(home), others)).alias("anchor"), F.col("bits").alias("b"))
    close = (F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)
    return homes.join(copies, ["block", "anchor"]).where(close).select("a", "b")


def near_duplicates(docs: DataFrame, *, width: int = 3, distance: int = 2,
                    text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every row.

    Shingles are ``width`` neighbouring words with A-Z in lower case; a shorter
    text is one shingle. Documents whose fingerprints differ in at most
    ``distance`` bits are linked; ``component_id`` is the smallest id that
    links reach. Null, empty and blank texts have fingerprint zero and are
    linked like others. Repeated ids give one row each; null ids pass and are
    never a component's id unless all of its ids are null.
    """
    checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs, width=width, text=text, doc_id=doc_id).checkpoint()
    distinct = marked.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(near_fingerprints(distinct.select("bits"), distance))
    rooted = distinct.join(roots.withColumnRenamed("node", "bits"), "bits", "left")
    rooted = rooted.withColumn("root", F.coalesce("root", "bits"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = rooted.join(smallest, "root").select("bits", "component_id")
    digits = F.lower(F.lpad(F.hex("bits"), 16, "0"))
    return marked.join(labels, "bits").select("doc_id", digits.alias("fingerprint"), "component_id")


def keep_first(docs: DataFrame, *, width: int = 3, distance: int = 2) -> DataFrame:
    """Return one document of each group of near duplicates: a row with the smallest id, text included.

    Rows are told apart by id and text, so rows of different groups may share
    an id or have none. A null id stays only where a group has no other.
    """
    digest = F.sha2(F.coalesce(F.col("text").cast("string"), F.lit("")), 256)
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), digest.alias("digest"))
    keyed = docs.withColumn("_row", row)
    stay = near_duplicates(keyed, width=width, distance=distance, doc_id="_row").select(F.col("component_id").alias("_row")).distinct()
    return keyed.join(stay, "_row", "left_semi").dropDuplicates(["_row"]).select(docs.columns)
