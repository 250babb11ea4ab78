"""Jobs over the document feed and the questions: collection, chunks, search,
context, prompts, embeddings, answers and the incremental chunk index."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firnline import storage
from firnline.operators import chunking, retrieval, text_models, vector_index
from firnline.sources import documents
from firnline.sources.tables import read_table
from firnline.streaming import document_upserts


def _feed(spark, base_dir):
    return read_table(spark, base_dir, "kb_documents")


def _questions(spark, base_dir):
    return read_table(spark, base_dir, "kb_questions")


def _chunks(spark, base_dir, size=chunking.DEFAULT_SIZE):
    return chunking.chunk_documents(documents.latest_versions(_feed(spark, base_dir)), size)


def upsert_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current collection (latest version per id), written as a new version."""
    return documents.upsert_documents(_feed(spark, base_dir))


def chunk_documents(spark: SparkSession, base_dir: str,
                    size: int = chunking.DEFAULT_SIZE) -> DataFrame:
    """Ordered, bounded chunks of every current document."""
    return _chunks(spark, base_dir, size)


def vector_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every question, the most similar chunks and their document keys."""
    return retrieval.search(_chunks(spark, base_dir), _questions(spark, base_dir))


def aggregate_context(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every question, its retrieved chunk texts joined in rank order."""
    # Stored, as both the search and the contexts read them.
    chunks = storage.keep(_chunks(spark, base_dir))
    hits = retrieval.search(chunks, _questions(spark, base_dir))
    return retrieval.contexts(hits, chunks)


def stale_answers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Questions whose retrieved context is no longer the one they had when they were asked, with both contexts.

    Only their answers need to be generated again. A context is null if there was no chunk to find.
    """
    versions = documents.all_versions(_feed(spark, base_dir))
    # Stored, so that every version is cut into chunks once for all searches.
    chunks = storage.keep(chunking.chunk_documents(versions, keep=["since", "until"]))
    questions = _questions(spark, base_dir)
    then = retrieval.contexts(retrieval.search_as_of(chunks, questions), chunks, ("id", "since", "chunk_index"))
    current = chunks.where("until IS NULL").select("id", "chunk_index", "chunk")
    now = retrieval.contexts(retrieval.search(current, questions), current)
    both = then.withColumnRenamed("context", "context_then").join(now.withColumnRenamed("context", "context_now"), "question_id", "full")
    return both.where(~F.col("context_then").eqNullSafe(F.col("context_now")))


def build_rag_prompts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chat messages asking a model to answer each question from its context."""
    return retrieval.prompts(aggregate_context(spark, base_dir), _questions(spark, base_dir))


def rag_generate(spark: SparkSession, base_dir: str, load_model=None, model: str | None = None) -> DataFrame:
    """One answer per question (at most 100 tokens) from its prompt with a chat model.

    Answers are stored by prompt and model name (``model``), and asked for once.
    """
    if load_model is not None and model is None:
        raise ValueError("a caller's model needs a name, under which its answers are stored")
    return text_models.generate_answers(build_rag_prompts(spark, base_dir), load_model, model=model or "extractive", store="answers")


def embed_text(spark: SparkSession, base_dir: str, model=None) -> DataFrame:
    """Vectors of every chunk and every question with a text model."""
    emb = text_models.embed_column(model)
    chunks = _chunks(spark, base_dir).select(
        F.lit("chunk").alias("kind"), "id", "chunk_index", F.lit(None).cast("bigint").alias(
            "question_id"), emb(F.col("chunk")).alias("embedding"))
    questions = _questions(spark, base_dir).select(
        F.lit("question").alias("kind"), F.lit(None).cast("string").alias("id"),
        F.lit(None).cast("int").alias("chunk_index"), "question_id",
        emb(F.col("question")).alias("embedding"))
    return chunks.unionByName(questions)


def _text_index(spark: SparkSession, base_dir: str, load_model=None) -> str:
    """Write a text index from the feed, in two portions by upload time, and return its folder.

    The second portion only adds what changed: new versions, and the chunks and
    vectors of texts that have none yet.
    """
    feed = _feed(spark, base_dir)
    root = f"{storage.table_dir(spark, 'text_index')}/{uuid.uuid4().hex}"
    cut = feed.agg(F.percentile_approx("upserted_at", 0.5)).first()[0]
    portions = [feed] if cut is None else [feed.where(F.col("upserted_at") < F.lit(cut)), feed.where(F.col("upserted_at") >= F.lit(cut))]
    for portion in portions:
        document_upserts.process_micro_batch(portion, root, load_model=load_model)
    return root


def build_text_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chunk index kept in step with the feed, without chunks of replaced versions."""
    return document_upserts.read_chunks(spark, _text_index(spark, base_dir))


def search_embeddings(spark: SparkSession, base_dir: str, k: int = 10, exact: bool = False) -> DataFrame:
    """For every stored embedding, the ``k`` most similar others, from a newly stored vector index.

    Later searches can reuse the index by its name, ``embedding_index``.
    """
    embeddings = read_table(spark, base_dir, "embeddings")
    index = vector_index.build_index(embeddings, "embedding_index", key="vec_id", vector="embedding", k=k)
    found = index.search(index.blocks, k, exact=exact, skip_same_key=True)
    return found.select(F.col("query").alias("vec_id"), "rank", F.col("match").alias("match_id"), "similarity")


def search_chunk_vectors(spark: SparkSession, base_dir: str, k: int = 5, exact: bool = False, load_model=None) -> DataFrame:
    """For every question, the ``k`` chunks of the text index whose vectors are most similar to the question's.

    Questions that the model gives no direction, such as empty ones, have no rows.
    """
    chunks = document_upserts.read_chunk_vectors(spark, _text_index(spark, base_dir, load_model))
    keyed = chunks.select(F.struct("id", "chunk_index").alias("key"), "embedding")
    index = vector_index.build_index(keyed, "chunk_vector_index", key="key", vector="embedding", k=k)
    asked = _questions(spark, base_dir).select("question_id", text_models.embed_column(load_model)("question").alias("embedding"))
    found = index.search(index.pack(asked, "question_id", "embedding"), k, exact=exact)
    return found.select(F.col("query").alias("question_id"), "rank", "match.id", "match.chunk_index", "similarity")
