"""Jobs that apply the text operators to the tables of a data folder.

Each job takes ``(spark, base_dir)``, reads ``documents`` and what else it
needs from ``<base_dir>/<table>.parquet``, and returns one row per document.
Texts that an operator rewrites are returned as SHA-256 digests here, so that
results stay small; the operators themselves return the texts.
"""

from __future__ import annotations

import os
import uuid
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firnline import storage
from firnline.llm import (collocations, decontamination, language_id, line_dedup, mixing, perplexity, quality_rules,
                          simhash, substring_dedup, token_files, toxicity)
from firnline.sources.tables import read_table


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near duplicates that it belongs to."""
    return simhash.near_duplicates(read_table(spark, base_dir, "documents"), width=3, distance=2)


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which items."""
    found = decontamination.find_passages(
        read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"), keep=["doc_id"])
    marked = decontamination.contamination(found)
    digest = F.sha2(F.array_join("items", ","), 256)
    return marked.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                         digest.alias("items_sha256"), "contaminated")


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copies of the documents, shuffled, in which every source holds the same share of the text."""
    return mixing.mix_sources(read_table(spark, base_dir, "documents"))


def rule_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality measures of every document and whether the risk-controlled rules keep it."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "lang", "text")
    return quality_rules.filter_documents(documents, read_table(spark, base_dir, "labels")).drop("lang")


def shared_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of lines and of dropped lines of every document, and a digest of what stays."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    cleaned = line_dedup.drop_shared_lines(documents, min_chars=20, min_docs=3)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def _bucket(buckets: int) -> Column:
    """Which of ``buckets`` folds a document belongs to, by the CRC-32 of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % buckets


def predicted_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document; one fold in five is held out from learning."""
    documents = read_table(spark, base_dir, "documents")
    prototypes = language_id.learn_languages(documents.where(_bucket(5) != 0))
    found = language_id.predict_languages(documents, prototypes, keep=["doc_id"])
    return found.select("doc_id", (_bucket(5) == 0).alias("held_out"), "lang_pred", "score")


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document; one fold in four is held out from learning."""
    documents = read_table(spark, base_dir, "documents")
    model = toxicity.learn_toxicity(documents, read_table(spark, base_dir, "labels").where(_bucket(4) != 2))
    found = toxicity.score_toxicity(documents, model, cutoff=0.3, keep=["doc_id"])
    return found.select("doc_id", (_bucket(4) == 2).alias("held_out"), "score", "predicted")


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of words and of removed words of every document, and a digest of what stays."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    cleaned = substring_dedup.drop_repeated_passages(documents, length=35)
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def model_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Perplexity of every document under a model of trusted text, and whether it is kept."""
    return perplexity.classify(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"),
                               keep=["doc_id", "lang"])


def token_spans(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each document's ids lie in newly written token files, their number and a checksum, read from the files.

    ``tokenizer`` is the path of a tokenizer definition that the session's
    driver can read; the default is the byte-level one in ``TOKENIZER_DIR``.
    """
    definition = Path(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).read_text("utf-8")
    path = f"{storage.table_dir(spark, 'token_files')}/{uuid.uuid4().hex}"
    token_files.write_tokens(read_table(spark, base_dir, "documents"), path, definition)
    return token_files.read_documents(spark, path).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def phrase_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The phrases of each language whose words occur together far more often than chance."""
    return collocations.collocations(read_table(spark, base_dir, "documents"))
