"""Recursive text splitting into bounded chunks.

A text of at most ``size`` code points is one piece. A longer text is split on
the first separator it contains (paragraph break, line break, space, then
single characters); neighbouring parts are joined back with that separator
while the result stays within ``size``; a part that is itself too long closes
the current chunk and is split with the later separators. Chunks are finally
trimmed and empty ones dropped. There is no overlap between chunks.

The splitting of one text is a small pure function; Spark runs it over Arrow
batches of texts in a pandas UDF and explodes the chunk lists into rows.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_SIZE = 1000
SEPARATORS = ("\n\n", "\n", " ", "")


def split_text(text: str, size: int = DEFAULT_SIZE, separators=SEPARATORS) -> list[str]:
    """Chunks of ``text`` (trimmed, non-empty), in text order."""
    return [c.strip() for c in _split(text, size, tuple(separators)) if c.strip()]


def _split(text: str, size: int, separators: tuple[str, ...]) -> list[str]:
    if len(text) <= size:
        return [text]
    for i, sep in enumerate(separators):
        if sep == "" or sep in text:
            break
    rest = separators[i + 1:]
    parts = list(text) if sep == "" else text.split(sep)
    chunks: list[str] = []
    current: str | None = None
    for part in parts:
        if len(part) > size:
            if current is not None:
                chunks.append(current)
                current = None
            chunks.extend(_split(part, size, rest))
        elif current is None:
            current = part
        elif len(current) + len(sep) + len(part) <= size:
            current = current + sep + part
        else:
            chunks.append(current)
            current = part
    if current is not None:
        chunks.append(current)
    return chunks


def chunk_column(size: int = DEFAULT_SIZE):
    @F.pandas_udf(T.ArrayType(T.StringType()))
    def _chunks(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [] if t is None else split_text(t, size))

    return _chunks


def chunk_documents(docs: DataFrame, size: int = DEFAULT_SIZE, key: str = "id",
                    text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``(key, chunk_index, chunk, *keep)``: one row per chunk, index from 0."""
    keep = keep or []
    exploded = docs.select(key, *keep, F.posexplode(chunk_column(size)(F.col(text))))
    return exploded.select(key, F.col("pos").cast("int").alias("chunk_index"),
                           F.col("col").alias("chunk"), *keep)
