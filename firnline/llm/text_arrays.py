"""Numpy views of Arrow text columns: words and their hashes without one Python object per word.

Texts are handled as UTF-8 bytes. ``map_text`` runs a function over bounded
slices of a text column inside Spark's Arrow map, so a task holds a few
megabytes of text at a time, or one document where that is longer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

PIECE_BYTES = 2_000_000
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)


def without(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the columns called ``names``, in any letter case."""
    taken = {n.lower() for n in names}
    return df.select([df[c] for c in df.columns if c.lower() not in taken])


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of all texts in a row and the offset of each text (null: empty)."""
    column = column.fill_null("") if column.null_count else column
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if len(offsets) == 0 or column.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: int, most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``most`` bytes of text, or one row."""
    offsets = utf8(batch.column(column))[1]
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[start] + most, side="right")) - 1
        end = min(max(end, start + 1), batch.num_rows)
        yield batch.slice(start, end - start)
        start = end


def map_text(docs: DataFrame, text: str, results: str, function: Callable, keep: Sequence[str]) -> DataFrame:
    """Return the columns ``keep`` and, after them, the columns ``results`` made from the texts.

    ``results`` is a DDL column list. ``function`` gets the slice's text column
    as an Arrow array and returns one Arrow array for each result column.
    """
    made = T.StructType.fromDDL(results)
    kept = [c for c in keep if c.lower() not in {f.name.lower() for f in made}]
    schema = T.StructType([*(docs.schema[c] for c in kept), *made])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, 0):
                columns = [piece.column(i + 1) for i in range(len(kept))]
                yield pa.RecordBatch.from_arrays([*columns, *function(piece.column(0))], names=names)

    texts = docs.select(docs[text].cast("string").alias("_text"), *[docs[c] for c in kept])
    return texts.mapInArrow(run, schema)


def byte_class(members: Callable[[int], bool]) -> np.ndarray:
    return np.array([members(b) for b in range(256)])


NOT_SPACE = byte_class(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
LETTER_OR_DIGIT = byte_class(lambda b: b >= 0x80 or chr(b).isalnum())
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def words(data: np.ndarray, offsets: np.ndarray, member: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return start and end of each run of ``member`` bytes, and the index of each text's first word."""
    inside = member[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    filled = offsets[:-1] < offsets[1:]
    begins, ends = offsets[:-1][filled], offsets[1:][filled] - 1
    first[begins], last[ends] = inside[begins], inside[ends]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others (splitmix64's last steps)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def load8(data: np.ndarray) -> np.ndarray:
    """Return, for each byte, the 64-bit number that starts there (zeros follow the end)."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the bytes of each span to 64 bits, eight bytes at a time."""
    numbers = load8(data)
    hashed = (ends - starts).astype(np.uint64)
    at, rows = starts, np.arange(len(starts))
    while len(rows):
        left = ends[rows] - at
        value = numbers[at] & _LOW_BYTES[np.minimum(left, 8)]
        hashed[rows] = mix((hashed[rows] ^ value) * _MULTIPLIER)
        more = left > 8
        rows, at = rows[more], at[more] + 8
    return hashed


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix(left * _MULTIPLIER + right)


def hash_windows(hashed: np.ndarray, width: int) -> np.ndarray:
    """Hash each run of ``width`` neighbouring values, from hashes of runs of 1, 2, 4, ..."""
    if len(hashed) < width:
        return np.zeros(0, np.uint64)
    block, size, out, taken = hashed, 1, None, 0
    while True:
        if width & size:
            part = block[taken:]
            out = part if out is None else _join(out[:len(part)], part)
            taken += size
        if taken == width:
            return out
        block, size = _join(block[:-size], block[size:]), size * 2


def per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum ``values`` over each text's words."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[first[1:]] - total[first[:-1]]
