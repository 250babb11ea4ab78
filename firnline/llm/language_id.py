"""Language identification with hyperdimensional profiles of letter trigrams.

Every letter has a fixed random vector of +1 and -1. A trigram's vector binds
three of them: their product, after rotating each by its place. A text is the
sum of its trigrams' vectors, a language the sum of its texts, each scaled to
length one. The language with the largest cosine to a text is predicted.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firnline.llm.sampling import sample_per_class
from firnline.llm.text_arrays import map_text

DIMENSIONS = 256
UNKNOWN = "und"
_PART_CHARS = 1_000_000
_MOST_TRIGRAMS = 60_000


@functools.cache
def _letters() -> np.ndarray:
    return np.array([chr(code).isalpha() for code in range(0x110000)])


@functools.cache
def _letter(code: int) -> np.ndarray:
    return np.random.default_rng(code).integers(0, 2, DIMENSIONS, np.int8) * 2 - 1


class Encoder:
    """Turns texts into vectors, remembering the vectors of trigrams it has met."""

    def __init__(self):
        self._forget()

    def _forget(self) -> None:
        self.known, self.slots = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.vectors = np.empty((4096, DIMENSIONS), np.float32)

    def _rows(self, trigrams: np.ndarray) -> np.ndarray:
        """Return the places of the trigrams' vectors, making those that are new."""
        new = np.setdiff1d(trigrams, self.known, assume_unique=True)
        if len(new) + len(self.known) > _MOST_TRIGRAMS:
            self._forget()
            new = trigrams
        if len(new):
            used = len(self.known)
            while used + len(new) > len(self.vectors):
                self.vectors = np.concatenate([self.vectors, np.empty_like(self.vectors)])
            for row, trigram in enumerate(new.tolist(), used):
                first, second, third = trigram >> 42, trigram >> 21 & 0x1FFFFF, trigram & 0x1FFFFF
                self.vectors[row] = np.roll(_letter(first), 2) * np.roll(_letter(second), 1) * _letter(third)
            known = np.concatenate([self.known, new])
            order = np.argsort(known)
            self.known, self.slots = known[order], np.concatenate([self.slots, np.arange(used, len(known))])[order]
        return self.slots[np.searchsorted(self.known, trigrams)]

    def encode(self, text: str | None) -> np.ndarray | None:
        """Return the text's vector scaled to length one, or None without letters."""
        total = np.zeros(DIMENSIONS, np.float32)
        for start in range(0, len(text or ""), _PART_CHARS):
            part = text[start:start + _PART_CHARS + 2].lower()
            codes = np.frombuffer(f" {part} ".encode("utf-32-le", "surrogatepass"), "<u4")
            codes = np.where(_letters()[codes], codes, 0).astype(np.uint64)
            codes = codes[np.concatenate([[True], (codes[1:] != 0) | (codes[:-1] != 0)])]
            trigrams = codes[:-2] << np.uint64(42) | codes[1:-1] << np.uint64(21) | codes[2:]
            trigrams, counts = np.unique(trigrams, return_counts=True)
            for low in range(0, len(trigrams), _MOST_TRIGRAMS // 2):
                some = slice(low, low + _MOST_TRIGRAMS // 2)
                rows = self._rows(trigrams[some])
                total += counts[some].astype(np.float32) @ self.vectors[rows]
        length = np.linalg.norm(total)
        return total / length if length else None


def learn_languages(labelled: DataFrame, *, most_per_language: int = 2000, text: str = "text",
                    lang: str = "lang", doc_id: str = "doc_id") -> dict[str, np.ndarray]:
    """Return one prototype for each language of ``labelled``.

    At most about ``most_per_language`` texts are used for each. Tasks add up
    their texts first; Spark adds up the tasks. Null labels are left out.
    """
    rows = sample_per_class(labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text"),
                                            F.col(doc_id).alias("doc_id")), "lang", "doc_id", most_per_language)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, totals = Encoder(), {}
        for batch in batches:
            for value, written in zip(batch.column(0), batch.column(1)):
                vector = encoder.encode(written.as_py())
                if vector is not None:
                    totals[value.as_py()] = totals.get(value.as_py(), 0) + vector
        for value, total in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([value] * DIMENSIONS), pa.array(np.arange(DIMENSIONS)), pa.array(total.astype(float))],
                names=["lang", "place", "value"])

    parts = rows.select("lang", "text").mapInArrow(add_up, "lang string, place bigint, value double")
    prototypes: dict[str, np.ndarray] = {}
    for row in parts.groupBy("lang", "place").agg(F.sum("value")).collect():
        prototypes.setdefault(row[0], np.zeros(DIMENSIONS, np.float32))[row[1]] = row[2]
    return {name: vector / np.linalg.norm(vector) for name, vector in sorted(prototypes.items())}


def predict_languages(docs: DataFrame, prototypes: dict[str, np.ndarray], *, text: str = "text",
                      keep: list[str] | None = None) -> DataFrame:
    """Return the documents with ``lang_pred`` and ``score`` (the cosine, 0 where negative).

    A text that is null or has no letters is ``und`` with score 0, as is every
    text without prototypes. Equal cosines go to the name that sorts first.
    ``keep`` lists the columns to return (all if None); columns called
    ``lang_pred`` or ``score`` are replaced.
    """
    names, encoder = [*prototypes], Encoder()
    profiles = np.array([prototypes[n] for n in names], np.float32).reshape(-1, DIMENSIONS)

    def annotate(column: pa.Array) -> list[pa.Array]:
        found, scores = [], []
        for written in column:
            vector = encoder.encode(written.as_py()) if names else None
            cosines = profiles @ vector if vector is not None else [0.0]
            found.append(names[int(np.argmax(cosines))] if vector is not None else UNKNOWN)
            scores.append(min(1.0, max(0.0, float(np.max(cosines)))))
        return [pa.array(found, pa.string()), pa.array(scores, pa.float64())]

    return map_text(docs, text, "lang_pred string, score double", annotate, docs.columns if keep is None else keep)
