"""What searches over texts leave on disk, and that stored rows come back as they were."""

import os
from datetime import datetime, timezone

import pandas as pd
import pytest
from pyspark.sql import functions as F

from firnline import storage
from firnline.operators import chunking, text_models
from firnline.plans import retrieval


def _used(folder):
    folder = folder.removeprefix("file:")
    return sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(folder) for f in files)


@pytest.fixture
def base(spark, tmp_path):
    at = lambda day: datetime(2024, 1, day, tzinfo=timezone.utc)
    # Made up: long texts of a few words each, all replaced by a later version.
    feed = [(f"{i}", f"snow{i} slope lift{i} open " * 150, "en", at(day)) for i in range(400) for day in (1, 9)]
    asked = [(i, f"is lift{i} open", 1, at(5)) for i in range(20)]
    spark.createDataFrame(feed, "id string, text string, lang string, upserted_at timestamp").write.parquet(str(tmp_path / "kb_documents.parquet"))
    spark.createDataFrame(asked, "question_id bigint, question string, top_k int, asked_at timestamp").write.parquet(str(tmp_path / "kb_questions.parquet"))
    return str(tmp_path)


def test_stored_rows_come_back(spark):
    rows = [("a", [1, None], datetime(2024, 1, 1, 12)), (None, None, None), ("", [], datetime(1969, 1, 1))]
    df = spark.createDataFrame(rows, "t string, n array<int>, at timestamp")
    kept = storage.keep(df)
    assert kept.schema == df.schema and sorted(map(str, kept.collect())) == sorted(map(str, df.collect()))
    assert storage.keep(df.limit(0)).count() == 0


def test_stale_answers_store_less_than_the_texts(spark, base):
    before = _used(storage.checkpoint_dir(spark))
    assert retrieval.stale_answers(spark, base).count() == 0
    assert _used(storage.checkpoint_dir(spark)) - before < 400_000     # the texts have 3 MB


def test_prompts_cut_documents_into_chunks_once(spark, base, tmp_path, monkeypatch):
    log, split = str(tmp_path / "log"), chunking.chunk_column

    def logged(size):
        @F.pandas_udf("string")
        def seen(texts: pd.Series) -> pd.Series:
            with open(log, "a") as out:
                out.write("x" * len(texts))
            return texts
        return lambda text: split(size)(seen(text))

    monkeypatch.setattr(chunking, "chunk_column", logged)
    assert retrieval.build_rag_prompts(spark, base).count() == 20
    assert os.path.getsize(log) == 400


def test_answers_build_their_prompts_once(spark, tmp_path):
    log = str(tmp_path / "log")

    @F.udf("string")
    def content(number):
        with open(log, "a") as out:
            out.write("x")
        return f"Given the context\n:snow {number}\nAnswer the question: snow"

    message = F.struct(F.lit("user").alias("role"), content("id").alias("content"))
    prompts = spark.range(30).select(F.col("id").alias("question_id"), F.array(message).alias("messages"))
    assert text_models.generate_answers(prompts).count() == 30
    assert os.path.getsize(log) == 30
