"""Models load once for each worker, and answers are asked for once."""

import os

import numpy as np
from pyspark.sql import functions as F

from firnline.operators import text_models


def test_a_worker_loads_its_model_once(spark, tmp_path, monkeypatch):
    # Workers with another environment are not shared, so none are left over from other tests.
    monkeypatch.setitem(spark.sparkContext.environment, "FIRNLINE_TEST", "models")
    loads = str(tmp_path / "loads")

    def load():
        with open(loads, "a") as log:
            log.write(f"{os.getpid()}\n")
        return lambda texts: np.array([[len(t or ""), 1.0] for t in texts])

    rows = spark.range(4000).repartition(40).select("id", F.when(F.col("id") > 0, F.repeat(F.lit("x"), (F.col("id") % 7).cast("int"))).alias("t"))
    embed = text_models.embed_column(load, batch_size=16)
    for _ in range(2):
        assert {tuple(r) for r in rows.select(F.col("id") % 7, embed("t")[0]).distinct().collect()} == {(i, i) for i in range(7)}
    workers = open(loads).read().split()
    assert len(workers) == len(set(workers)) <= 16


def test_only_new_prompts_reach_the_model(spark, tmp_path):
    asked = str(tmp_path / "asked")

    def load():
        def answer(messages):
            with open(asked, "a") as log:
                log.writelines(m[0]["content"] + "\n" for m in messages)
            return [m[0]["content"].upper() for m in messages]

        return answer

    def run(texts, model="loud", store="test_answers"):
        open(asked, "w").close()
        prompts = spark.createDataFrame([(i, [{"role": "user", "content": t}]) for i, t in enumerate(texts)],
                                        "question_id long, messages array<struct<role: string, content: string>>")
        got = text_models.generate_answers(prompts, load, model=model, store=store).collect()
        assert sorted(map(tuple, got)) == [(i, t.upper()) for i, t in enumerate(texts)]
        return sorted(open(asked).read().split())

    assert run(["a", "b", "a"]) == ["a", "b"]
    assert run(["b", "c", "a"]) == ["c"]
    assert run(["c", "a"]) == []
    assert run(["c"], model="other") == ["c"]
    assert run(["c"], store=None) == ["c"]
