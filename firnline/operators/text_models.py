"""Pluggable text models: embedding and chat generation in batches inside the tasks.

A caller supplies a function that loads a model and returns a function of a
batch: an array of texts in, a matrix of vectors out for embedding, and a list of
answers out for chat. Only the loading function travels; each Python worker loads
an embedding model once and keeps it for all its tasks. The defaults work offline:

* ``hashed_embedder``: token counts hashed into a fixed number of buckets and
  L2-normalised (lexical, not semantic).
* ``extractive_generator``: answers with the context sentence that shares most
  tokens with the question, cut to the token budget. It stands in for a chat
  model where none is available.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import regex
import xxhash
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firnline import storage

_TOKEN = regex.compile(r"[\p{L}\p{N}]+")
HASH_DIM = 256
MAX_ANSWER_TOKENS = 100


def text_tokens(text: str | None) -> list[str]:
    return [] if not text else _TOKEN.findall(text.lower())


def hashed_embedder(dim: int = HASH_DIM) -> Callable[[np.ndarray], np.ndarray]:
    def embed(texts: np.ndarray) -> np.ndarray:
        out = np.zeros((len(texts), dim))
        for vector, text in zip(out, texts):
            for token in text_tokens(text):
                vector[xxhash.xxh64_intdigest(token) % dim] += 1.0
        norms = np.linalg.norm(out, axis=1, keepdims=True)
        return out / np.where(norms > 0, norms, 1)

    return embed


def embed_column(load: Callable[[], Callable[[np.ndarray], np.ndarray]] | None = None, batch_size: int = 256):
    """Column function that embeds texts with the model that ``load`` returns."""
    return predict_batch_udf(load or hashed_embedder, return_type=T.ArrayType(T.DoubleType()), batch_size=batch_size)


def extractive_generator(max_tokens: int = MAX_ANSWER_TOKENS):
    """Stand-in chat model: best-overlapping context sentence, at most ``max_tokens`` words."""
    def generate(messages: Iterable) -> list[str]:
        out = []
        for msgs in messages:
            user = next((m["content"] for m in msgs if m["role"] == "user"), "")
            context, _, question = user.partition("\nAnswer the question: ")
            context = context.removeprefix("Given the context\n:")
            q = set(text_tokens(question))
            sentences = [s for s in regex.split(r"(?<=[.!?])\s+|\n", context) if s.strip()]
            best = max(sentences, key=lambda s: len(q & set(text_tokens(s))), default="")
            out.append(" ".join(best.split()[:max_tokens]))
        return out

    return generate


def generate_answers(prompts: DataFrame, load: Callable[[], Callable] | None = None, *, model: str = "extractive",
                     store: str | None = None) -> DataFrame:
    """``(question_id, answer)`` from ``(question_id, messages)``; the model sees each distinct prompt once.

    With ``store``, answers are kept in a table of that name by a digest of the
    prompt and the name ``model``; later runs ask the model only about new
    prompts. A changed model needs a new name.
    """
    load = load or extractive_generator

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        answer = load()
        for rows in batches:
            yield pd.DataFrame({"digest": rows["digest"], "answer": answer(rows["messages"])})

    digest = F.sha2(F.concat_ws("\n", F.lit(model), F.to_json("messages")), 256)
    # Stored, so that prompts are built once for the model and for the answers.
    keyed = storage.keep(prompts.select("question_id", "messages", digest.alias("digest")))
    new = keyed.groupBy("digest").agg(F.first("messages").alias("messages"))
    schema = "digest string, answer string"
    if store is None:
        answers = new.mapInPandas(run, schema)
    else:
        spark = prompts.sparkSession
        folder = storage.table_dir(spark, store)
        paths = list(storage.committed_versions(spark, folder))
        if paths:
            new = new.join(spark.read.schema(schema).parquet(*paths), "digest", "left_anti")
        added = f"{folder}/{uuid.uuid4().hex}"
        new.mapInPandas(run, schema).write.parquet(added)
        # Two runs at the same time can both answer a prompt.
        answers = spark.read.schema(schema).parquet(*paths, added).groupBy("digest").agg(F.min("answer").alias("answer"))
    return keyed.join(answers, "digest").select("question_id", "answer")
