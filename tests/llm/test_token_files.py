"""Token files: exact round trips, and pieces that encode as whole texts do."""

import random
from glob import glob

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from changeflow.llm.elias_fano import EliasFano
from changeflow.llm.token_files import byte_bpe_file, piece_encoder, read_token_files, write_token_files
from tests.llm.test_byte_bpe import PIECES


@pytest.mark.parametrize("numbers", [[], [7], [-5, -5, 0, 3], list(range(1000)), [0] * 300, [1, 2**40, 2**40 + 1]])
def test_elias_fano_returns_every_number(numbers):
    coded = EliasFano.encode(np.array(numbers, np.int64))
    assert coded.all().tolist() == numbers == [coded.select(i) for i in range(len(numbers))]


def test_elias_fano_is_small():
    numbers = np.cumsum(np.random.default_rng(3).integers(1, 1000, 50_000))
    coded = EliasFano.encode(numbers)
    assert coded.select(31_234) == numbers[31_234]
    assert 8 * (len(coded.low) + len(coded.high) + len(coded.samples)) < 13 * len(numbers)


def whole_text_ids(texts):
    tokenizer = Tokenizer.from_file(byte_bpe_file())
    tokenizer.encode_special_tokens = True
    return [x.ids for x in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_pieces_encode_as_in_the_text():
    rng = random.Random(4)
    made_up = PIECES + ["\0", "\x1c", "　", "\xa0", "<|endoftext|>", ".\n", "x", " x", " y."]
    texts = ["".join(rng.choices(made_up, k=rng.randrange(40))) for _ in range(3000)]
    got = [np.frombuffer(x, "<u2").tolist() for x in piece_encoder(byte_bpe_file()).encode(texts)]
    assert got == whole_text_ids(texts)


@pytest.mark.parametrize("segment_bytes", [50, 8 << 20])
def test_files_return_all_documents_in_order(spark, tmp_path, segment_bytes):
    rows = [(i * 5 % 301 - 9, f"text {i} é\n" * (i % 7), "extra") for i in range(301)]
    rows += [(None, "no id", ""), (900, None, ""), (901, "", ""), (902, "long " * 20_000, ""), rows[0]]
    path = str(tmp_path / "ids")
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string, ids string"), path, byte_bpe_file(),
                      segment_bytes=segment_bytes)
    got = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0]))
    ids = [x + [0] for x in whole_text_ids([t or "" for _, t, _ in ordered])]
    assert [r.doc_id for r in got] == [r[0] for r in ordered]
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in got] == ids
    assert [r.start for r in got] == np.cumsum([0] + [len(x) for x in ids[:-1]]).tolist()
    some = sorted(read_token_files(spark, path, [902, -9, 5, rows[0][0], 10**6]).collect(), key=lambda r: r.start)
    assert some == [r for r in got if r.doc_id in (902, -9, 5, rows[0][0])]
    files = [pq.read_table(f) for f in sorted(glob(f"{path}/*.parquet"))]
    segments = [(r["range"], r["segment"]) for f in files for r in f.select(["range", "segment"]).to_pylist()]
    assert segments == sorted(segments) and len(files) > 1


def test_empty_table(spark, tmp_path):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "ids"), byte_bpe_file())
    assert read_token_files(spark, str(tmp_path / "ids")).count() == 0
