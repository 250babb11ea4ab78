"""Prepares a training corpus: five stages, each over all documents that the one before kept.

``STAGES`` lists them as (name, function). A function takes the session, the
documents and the data folder, and returns documents with the same columns; the
last adds the number of each copy and the key of the global shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firnline.llm import decontamination, line_dedup, mixing, perplexity, simhash
from firnline.sources.tables import read_table
from firnline.storage import publish


def reject_unlikely_text(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents whose perplexity under a model of trusted text is too high for their language."""
    judged = perplexity.classify(docs, read_table(spark, base_dir, "labels"))
    return judged.where("kept").select(docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop lines that three or more documents share, and count the characters again."""
    cleaned = line_dedup.drop_shared_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_first(docs, width=3, distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats benchmark items."""
    found = decontamination.find_passages(docs, read_table(spark, base_dir, "benchmark"))
    return decontamination.contamination(found).where("NOT contaminated").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or thin out documents so that all sources hold the same share, in random order."""
    return mixing.mix_sources(docs)


STAGES = [
    ("quality classifier", reject_unlikely_text),
    ("line dedup", drop_boilerplate),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder, storing each stage's documents for the next."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = publish(stage(spark, docs, base_dir), "corpus_after_" + name.replace(" ", "_").replace("-", "_"))
    return STAGES[-1][1](spark, docs, base_dir)
