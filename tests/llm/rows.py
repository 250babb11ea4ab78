"""Small document tables made up for the tests: copies, shared lines and odd rows."""

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int"
PASSAGE = " ".join(f"shared{i}" for i in range(60))
LINE = "A line that very many documents hold."


def invented(seed: int, words: int = 120, stem: str = "w") -> str:
    draw = random.Random(seed)
    parts = [f"{stem}{draw.randrange(400)}" + draw.choice([" ", " ", " ", "\n", ". "]) for _ in range(words)]
    return "".join(parts).strip()


def documents() -> list[tuple]:
    texts = [invented(i) for i in range(24)]
    texts += [texts[0], texts[0], texts[1].replace("w1", "W1"), texts[2] + " end"]
    texts += [f"{texts[i]}\n {LINE.upper() if i % 2 else LINE}\t\n{texts[i + 1]}" for i in range(3, 9)]
    texts += [f"{texts[i]} {PASSAGE} {texts[i + 2]}" for i in range(10, 14)]
    texts += ["again and again and " * 40, "of " * 90, "a b", "one", "  \n\t ", "", None, "äöü ÄÖÜ é\n\n!!!", "x" * 30_000]
    texts += [" ".join(texts[15:20]) * 5]
    rows = [(i, t, ["en", "de", None][i % 3], f"src{min(i % 5, 2)}", len(t or "")) for i, t in enumerate(texts)]
    return rows


def frame(spark, rows=None):
    return spark.createDataFrame(documents() if rows is None else rows, SCHEMA).repartition(3)
