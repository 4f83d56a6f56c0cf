"""Chunked encoding against encoding whole texts at once."""

import random

import numpy as np
import pytest

from changeflow.llm.byte_bpe import decode, encode, encoder, multilingual_ranks

#: Made up: contractions, digits, runs of white space and of one letter, and characters of several bytes.
PIECES = ["the", " cat", "'s", "'re", "'", "  ", "\n\n", "\t", "12", "3", "é", "漢字", "🙂", "!?", " a", "z" * 40, " " * 30, " "]


@pytest.mark.parametrize("size, overlap", [(50, 20), (200, 64), (1 << 16, 1 << 10)])
def test_ids_equal_those_of_whole_texts(spark, size, overlap):
    rng = random.Random(size)
    texts = ["".join(rng.choices(PIECES, k=rng.randrange(200))) for _ in range(60)] + [None, "", "a" * 5000, "x y " * 40_000]
    rows = [(i, t, "extra") for i, t in enumerate(texts)] + [(None, texts[0], ""), (1, texts[1], "extra")]
    ranks = multilingual_ranks()
    got = decode(encode(spark.createDataFrame(rows, "doc_id long, text string, ids string"), ranks, size, overlap), ranks)
    found = sorted((str(r.doc_id), np.frombuffer(r.ids, "<u4").tolist(), bytes(r.decoded)) for r in got.collect())
    assert found == sorted((str(i), encoder(ranks).encode_ordinary(t or ""), (t or "").encode()) for i, t, _ in rows)


def test_empty_table(spark):
    assert encode(spark.createDataFrame([], "doc_id long, text string"), multilingual_ranks()).count() == 0


def test_very_long_runs_of_blanks(spark):
    texts = [" " * 2_000_000, "a" + "\n" * 150_000 + " b's 12", "x" * 300_000]
    ranks = multilingual_ranks()
    got = decode(encode(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), ranks), ranks).collect()
    assert {r.doc_id: bytes(r.decoded).decode() for r in got} == dict(enumerate(texts))
    ids = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in got}
    assert ids[1] == encoder(ranks).encode_ordinary(texts[1])
