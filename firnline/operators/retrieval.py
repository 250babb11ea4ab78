"""Term-vector retrieval of chunks for questions, and prompt assembly.

The offline text model is a bag of words: tokens are maximal runs of Unicode
letters and digits, lower-cased; a text's vector holds token counts. Cosine
similarity is the dot product over shared tokens divided by both norms, and 0
when either side has no tokens. It is lexical, not semantic.

Every question is compared with every chunk, in numpy and block by block: a task
counts a block's shared tokens for some questions and keeps only each question's
best ``top_k`` of all blocks that it has read. Chunks lie in a fixed number of
stripes, so what tasks pass on grows with the questions alone; a per-question
window keeps the best of all stripes. Neither pairs nor shared tokens are ever
rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firnline import storage

TOKEN_PATTERN = r"[\p{L}\p{N}]+"
SYSTEM_PROMPT = "You are a friendly and helpful chatbot"
USER_TEMPLATE = ("Given the context\n:", "\nAnswer the question: ")
DEFAULT_TOP_K = 1
SIMILARITY_DECIMALS = 9
BLOCK = 8192                    # chunks or questions in a packed row
STRIP = 512                     # question tokens that are counted in a block of chunks at a time
STRIPES = 32                    # tasks that share the chunks between them for the same questions
SLOTS = 1 << 20                 # hashes that tell which chunks can be hits
ALWAYS = (1 << 63) - 1


def tokens(col: str) -> F.Column:
    return F.regexp_extract_all(F.lower(F.col(col)), F.lit(TOKEN_PATTERN), 0)


def _norms(texts: pa.ListArray) -> np.ndarray:
    """Lengths of the vectors of texts given as lists of coded tokens."""
    code = texts.flatten()
    text = np.repeat(np.arange(len(texts)), np.diff(texts.offsets.to_numpy()))
    pairs, counts = np.unique(text * max(len(code.dictionary), 1) + code.indices.to_numpy(), return_counts=True)
    squares = np.bincount(pairs // max(len(code.dictionary), 1), counts.astype(float) ** 2, minlength=len(texts))
    return np.sqrt(squares)


def _pack(rows: DataFrame, order: list[str]) -> DataFrame:
    """Pack rows in compressed blocks sorted by ``order``; their last column, ``tokens``, is coded, and each row's ``norm`` added."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                held = batch.slice(at, BLOCK)
                held = held.take(pc.sort_indices(held, sort_keys=[(c, "ascending") for c in order], null_placement="at_start"))
                *columns, words = held.columns
                words = pa.ListArray.from_arrays(words.offsets, words.flatten().dictionary_encode())
                block = pa.RecordBatch.from_arrays([*columns, words, pa.array(_norms(words))], names=[*held.schema.names, "norm"])
                yield pa.RecordBatch.from_arrays([pa.array([storage.compress(block)], pa.binary())], names=["block"])

    return rows.mapInArrow(run, "block binary")


def _strips(ends: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut texts, given where their tokens end, into runs of about ``STRIP`` tokens and as many texts at most."""
    start = 0
    while start < len(ends) - 1:
        stop = int(np.searchsorted(ends, ends[start] + STRIP, side="right")) - 1
        stop = min(max(stop, start + 1), start + STRIP, len(ends) - 1)
        yield start, stop
        start = stop


class _Postings:
    """Which chunks of a block hold each token of some questions, and how often."""

    def __init__(self, code: pa.DictionaryArray, chunks: pa.ListArray):
        held = chunks.flatten()
        found = pc.index_in(held.dictionary, value_set=code.dictionary).take(held.indices)
        at = np.flatnonzero(found.is_valid().to_numpy(zero_copy_only=False))
        token = found.fill_null(0).to_numpy()[at]
        order = np.argsort(token, kind="stable")
        self.asked, self.chunks = code.indices.to_numpy(), len(chunks)
        self.holders = np.repeat(np.arange(len(chunks)), np.diff(chunks.offsets.to_numpy()))[at[order]]
        self.bounds = np.searchsorted(token[order], np.arange(len(code.dictionary) + 1))

    def dots(self, ends: np.ndarray) -> np.ndarray:
        """Dot products of the count vectors of all chunks and of the questions whose tokens lie between ``ends``."""
        counts, out = {}, np.zeros((len(ends) - 1, self.chunks))
        for row, start, stop in zip(out, ends, ends[1:]):
            for token in self.asked[start:stop].tolist():
                if token not in counts:
                    held = self.holders[self.bounds[token]:self.bounds[token + 1]]
                    counts[token] = np.bincount(held, minlength=self.chunks).astype(float)
                row += counts[token]
        return out


def _keep_best(found: pa.Table) -> pa.Table:
    """Keep the best ``k`` rows of each question, given by its place ``row``."""
    chunk = found.column("key").combine_chunks()
    ordered = pa.table({"row": found.column("row"), "score": np.floor(found.column("similarity").to_numpy() * 10 ** SIMILARITY_DECIMALS + 0.5),
                        "id": pc.struct_field(chunk, "id").cast(pa.string()), "chunk_index": pc.struct_field(chunk, "chunk_index")})
    found = found.take(pc.sort_indices(ordered, sort_keys=[("row", "ascending"), ("score", "descending"), ("id", "ascending"), ("chunk_index", "ascending")],
                                       null_placement="at_start"))
    row = found.column("row").to_numpy()
    return found.filter(pa.array(np.arange(len(row)) - np.searchsorted(row, row) < found.column("k").to_numpy()))


def _candidates(chunks: DataFrame, questions: DataFrame, keys: list[str], default_k: int) -> DataFrame:
    """Each question's best chunks of every stripe: ``(question_id, k, *keys, similarity)``."""
    storage.checkpoint_dir(chunks.sparkSession)
    words = lambda text: F.coalesce(tokens(text), F.array().cast("array<string>")).alias("tokens")
    # Stored, as every block of questions reads them.
    held = _pack(chunks.select(F.struct(*keys).alias("key"), F.col("id").cast("string").alias("_id"), "chunk_index", "_since", "_until",
                               words("chunk")), ["_id", "chunk_index"]).checkpoint()
    asking = _pack(questions.select("question_id", F.coalesce("top_k", F.lit(default_k)).alias("k"), "_asked", words("question")), ["question_id"])
    asking = asking.select(F.monotonically_increasing_id().alias("number"), F.col("block").alias("asking"))
    schema = T.StructType([questions.schema["question_id"], T.StructField("k", T.IntegerType()),
                           T.StructField("key", T.StructType([chunks.schema[c] for c in keys])), T.StructField("similarity", T.DoubleType())])

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, kept_rows = None, []
        for batch in batches:
            for i in range(batch.num_rows):
                if number != batch.column(0)[i].as_py():
                    for table in kept_rows:
                        yield from table.select(schema.names).to_batches()
                    number, kept_rows = batch.column(0)[i].as_py(), []
                    ids, *numbers, words, norm = storage.expand(batch.column(1)[i]).columns
                    wanted, asked, norm = (c.to_numpy() for c in (*numbers, norm))
                key, _, _, since, until, chunk_words, chunk_norm = storage.expand(batch.column(2)[i]).columns
                since, until, chunk_norm = (c.to_numpy() for c in (since, until, chunk_norm))
                postings = _Postings(words.flatten(), chunk_words)
                ends = np.concatenate([[0], np.cumsum(np.diff(words.offsets.to_numpy()))])
                for start, stop in _strips(ends):
                    near = postings.dots(ends[start:stop + 1])
                    size = norm[start:stop, None] * chunk_norm
                    near = np.divide(near, size, out=np.zeros_like(near), where=size > 0)
                    # Rounded similarity first, then the place in the sorted block: no two are equal.
                    score = np.floor(near * 10 ** SIMILARITY_DECIMALS + 0.5) * len(key) + np.arange(len(key))[::-1]
                    now = asked[start:stop, None]
                    score[(now < since) | (now >= until)] = -1
                    most = int(np.clip(wanted[start:stop].max(), 1, len(key)))
                    top = np.argpartition(-score, most - 1, axis=1)[:, :most]
                    order = np.argsort(-np.take_along_axis(score, top, axis=1), axis=1)
                    top = np.take_along_axis(top, order, axis=1)
                    kept = (np.take_along_axis(score, top, axis=1) >= 0) & (np.arange(most) < wanted[start:stop, None])
                    row, nth = np.nonzero(kept)
                    found = top[row, nth]
                    kept_rows.append(pa.Table.from_arrays([ids.take(pa.array(row + start)), pa.array(wanted[row + start]), key.take(pa.array(found)),
                                                           pa.array(near[row, found]), pa.array(row + start)], names=[*schema.names, "row"]))
                kept_rows = [_keep_best(pa.concat_tables(kept_rows).combine_chunks())] if kept_rows else []
        for table in kept_rows:
            yield from table.select(schema.names).to_batches()

    pairs = asking.crossJoin(held.coalesce(STRIPES).hint("shuffle_replicate_nl"))
    return pairs.mapInArrow(best, schema).select("question_id", "k", "key.*", "similarity")


def _search(chunks: DataFrame, questions: DataFrame, keys: list[str], default_k: int) -> DataFrame:
    """``(question_id, rank, *keys, similarity)`` among the chunks with ``_since <= _asked < _until``."""
    near = _candidates(chunks, questions, keys, default_k)
    w = Window.partitionBy("question_id").orderBy(
        F.round("similarity", SIMILARITY_DECIMALS).desc(), F.col("id").cast("string"), "chunk_index")
    return near.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.col("k")).select("question_id", "rank", *keys, "similarity")


def search(chunks: DataFrame, questions: DataFrame, default_k: int = DEFAULT_TOP_K) -> DataFrame:
    """``(question_id, rank, id, chunk_index, similarity)`` for every question."""
    always = chunks.select("id", "chunk_index", "chunk", F.lit(0).cast("bigint").alias("_since"), F.lit(ALWAYS).alias("_until"))
    return _search(always, questions.withColumn("_asked", F.lit(0).cast("bigint")), ["id", "chunk_index"], default_k)


def search_as_of(chunks: DataFrame, questions: DataFrame, default_k: int = DEFAULT_TOP_K) -> DataFrame:
    """What ``search`` would have found for every question at its ``asked_at``.

    ``chunks`` holds the chunks of every version of the documents, with the time
    from which (``since``) and before which (``until``, null: still) it was
    current. Returns ``(question_id, rank, id, since, chunk_index, similarity)``.
    """
    lives = chunks.select("id", "since", "chunk_index", "chunk", F.unix_micros("since").alias("_since"),
                          F.coalesce(F.unix_micros("until"), F.lit(ALWAYS)).alias("_until"))
    return _search(lives, questions.withColumn("_asked", F.unix_micros("asked_at")), ["id", "since", "chunk_index"], default_k)


def contexts(hits: DataFrame, chunks: DataFrame, keys: tuple[str, ...] = ("id", "chunk_index")) -> DataFrame:
    """``(question_id, context)``: hit chunk texts in rank order joined by a line feed."""
    storage.checkpoint_dir(hits.sparkSession)
    hits = hits.checkpoint()
    # Texts that nobody asked for are left where they are: a small table of hashes finds most of them.
    slot = (F.xxhash64(*keys) % SLOTS).alias("_slot")
    found = chunks.select(*keys, "chunk", slot).join(F.broadcast(hits.select(slot).distinct()), "_slot", "left_semi")
    rows = hits.join(found.drop("_slot"), list(keys))
    ordered = F.array_sort(F.collect_list(F.struct("rank", "chunk")))
    return rows.groupBy("question_id").agg(
        F.array_join(F.transform(ordered, lambda x: x["chunk"]), "\n").alias("context"))


def prompts(ctx: DataFrame, questions: DataFrame) -> DataFrame:
    """``(question_id, messages)``: system and user chat messages per question."""
    head, tail = USER_TEMPLATE
    user = F.concat(F.lit(head), F.col("context"), F.lit(tail), F.col("question"))
    msgs = F.array(
        F.struct(F.lit("system").alias("role"), F.lit(SYSTEM_PROMPT).alias("content")),
        F.struct(F.lit("user").alias("role"), user.alias("content")),
    )
    return ctx.join(questions.select("question_id", "question"), "question_id").select(
        "question_id", msgs.alias("messages"))
