"""Token files against the tokenizer itself, and exact round trips of the grammar."""

import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from firnline.llm import jobs, token_files
from tests.llm.rows import documents, frame

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
# Made up for the test: white space of all kinds, contractions, digits and the text of a special token.
ODD = ["a b  c  d   e  f 　 x", " lead", "trail ", "x  ", "\n a\t b \n\n c", "it's I'll 12 3a 4!! ?", " ", "   ",
       "äöü  é.  è", "\u0085 q \u0085w", "end<|endoftext|> of", "a   b", "“q”. (x) #1", "日本語 テキスト。"]


def definition() -> str:
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text("utf-8")


def expected(texts: list) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(definition())
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for t in texts]


def test_files_hold_the_ids_of_every_text_in_key_order(spark, tmp_path):
    rows = documents() + [(1000 + i, t, None, None, None) for i, t in enumerate(ODD)]
    path = str(tmp_path / "tokens")
    token_files.write_tokens(frame(spark, rows).withColumnRenamed("source", "part"), path, definition())
    got = sorted(token_files.read_documents(spark, path).collect())
    ids = expected([r[1] for r in sorted(rows)])
    starts = np.cumsum([0] + [len(i) for i in ids])
    assert [r["doc_id"] for r in got] == sorted(r[0] for r in rows)
    assert [r["start"] for r in got] == list(starts[:-1])
    assert [np.frombuffer(r["ids"], "<u4").tolist() for r in got] == ids
    stream = np.concatenate(ids)
    for start, length in [(0, 5), (0, len(stream)), (len(stream) - 3, 3), (1234, 7000), (777, 1), (5000, 0)]:
        assert token_files.read_range(spark, path, start, length).tolist() == stream[start:start + length].tolist()


def test_no_documents_and_null_or_repeated_keys(spark, tmp_path):
    token_files.write_tokens(frame(spark, []), str(tmp_path / "none"), definition())
    assert token_files.read_documents(spark, str(tmp_path / "none")).count() == 0
    rows = [(None, "b", None, None, None), (3, "c", None, None, None), (3, "c", None, None, None)]
    token_files.write_tokens(frame(spark, rows), str(tmp_path / "some"), definition())
    got = token_files.read_documents(spark, str(tmp_path / "some")).collect()
    assert sorted((r["start"], r["doc_id"]) for r in got) == [(0, None), (2, 3), (4, 3)]


@pytest.mark.parametrize("ids", [[], [5], [7] * 1000, [1, 2] * 300 + [2, 1] * 300, list(range(500)) * 40])
def test_grammars_unfold_to_the_same_ids(ids):
    ids = np.array(ids, np.uint32)
    symbols, rules = token_files.fold(ids)
    assert token_files.unfold(symbols, rules).tolist() == ids.tolist()
    for i, length in enumerate(token_files.rule_lengths(rules)):
        assert length == len(token_files.unfold(np.array([token_files.FIRST_SYMBOL + i], np.uint32), rules))


def test_spans_of_stored_documents(spark, tmp_path):
    rows = documents()
    frame(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    got = sorted(jobs.token_spans(spark, str(tmp_path)).collect())
    ids = expected([r[1] for r in rows])
    assert [(r["n_tokens"], r["ids_crc32"]) for r in got] == [
        (len(i), zlib.crc32(np.array(i, "<u4").tobytes())) for i in ids]


def test_new_words_are_encoded_together():
    # Made up: 3,000 different words, and pieces that need an encoding of their own.
    text = "".join(f" w{i}x" for i in range(3000)) + " é (ö) it's  2  \n x"
    encoder, given = token_files.Encoder(definition()), []
    tokenizer = encoder.tokenizer

    class Counted:
        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    encoder.tokenizer = Counted()
    for texts in ([text], [text, None, " new w1x"]):
        ids, sizes = encoder.encode(pa.array(texts, pa.string()), 0)
        assert ids.tolist() == sum(expected(texts), []) and sizes.tolist() == [len(i) for i in expected(texts)]
    assert len(given) < 100
