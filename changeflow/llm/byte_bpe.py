"""Byte-level BPE encoding and decoding by ranked merges, over texts of any length.

A text is first parted into pre-tokens by a pattern, and each pre-token is
encoded alone.  A long text is cut into overlapping chunks that are
pre-tokenised in parallel.  A chunk may begin inside a pre-token, but soon its
boundaries agree with those of the chunk before; from the first boundary in the
overlap that both have, they stay the same.  The chunks are stitched there, and
the pieces between stitches are encoded in parallel, each as if the whole text
had been encoded.  Decoding concatenates the bytes of the ids.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.llm.staging import staged, text_steps

#: The pre-token pattern published with the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of a chunk, and by how many it reaches into the next one.
CHUNK, OVERLAP = 1 << 16, 1 << 10
#: The pattern looks at most so far past the end of a pre-token.
_LOOKAHEAD = 3
#: Longest run of white space that the tokenizer's own pattern matcher is given.
_MOST_BLANKS = 100_000
_BLANKS = regex.compile(rf"\s{{{_MOST_BLANKS}}}")


def multilingual_ranks(folder: str | None = None) -> str:
    """Path of the multilingual rank file in a tokenizer folder (default: ``TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@lru_cache(maxsize=2)
def encoder(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@lru_cache(maxsize=2)
def token_bytes(path: str) -> dict[int, bytes]:
    return {rank: token for token, rank in encoder(path)._mergeable_ranks.items()}


def encode_ids(text: str, path: str) -> bytes:
    """The ids of a text, as little-endian unsigned 32-bit integers."""
    if len(text) > _MOST_BLANKS and _BLANKS.search(text):
        # The tokenizer's own matcher runs out of stack on such a run of white space.
        pieces = (encoder(path)._encode_single_piece(m.group().encode()) for m in regex.finditer(PATTERN, text))
        return np.fromiter(chain.from_iterable(pieces), "<u4").tobytes()
    return np.array(encoder(path).encode_ordinary(text), "<u4").tobytes()


def decode_ids(ids: bytes, path: str) -> bytes:
    """The bytes that the ids stand for; they need not end at a character's end."""
    return b"".join(map(token_bytes(path).__getitem__, np.frombuffer(ids, "<u4").tolist()))


def boundaries(chunk: str, size: int, overlap: int) -> tuple[list[int], list[int]]:
    """Where pre-tokens end in the first and in the last ``overlap`` characters of a chunk.

    Places count from the chunk's own start and from the next one's (``size``
    characters on).  Only ends after a visible character count, as the pattern
    parts white space by what follows it, and none so near the end of the chunk
    that the text missing there could move it.
    """
    ends = [m.end() for m in regex.finditer(PATTERN, chunk) if not chunk[m.end() - 1].isspace()]
    last = len(chunk) - _LOOKAHEAD
    return [e for e in ends if e <= min(last, overlap)], [e - size for e in ends if size < e <= last]


def _encoded(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` by ``ids``."""
    for part in text_steps(batches):
        ids = [encode_ids(text, path) for text in part.column("text").to_pylist()]
        yield part.drop_columns("text").append_column("ids", pa.array(ids, pa.binary()))


def _decoded(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    for part in text_steps(batches, "ids"):
        texts = [None if ids is None else decode_ids(ids, path) for ids in part.column("ids").to_pylist()]
        yield part.append_column("decoded", pa.array(texts, pa.binary()))


def _chunked(batches: Iterator[pa.RecordBatch], size: int, overlap: int) -> Iterator[pa.RecordBatch]:
    for part in text_steps(batches):
        for i, text in enumerate(part.column("text").to_pylist()):
            for at in range(0, len(text), size):
                chunk = text[at:at + size + overlap]
                head, tail = boundaries(chunk, size, overlap)
                yield pa.RecordBatch.from_arrays(
                    [part.column("row").slice(i, 1), pa.array([at // size], pa.int32()), pa.array([chunk]),
                     pa.array([head], pa.list_(pa.int32())), pa.array([tail], pa.list_(pa.int32()))],
                    ["row", "chunk", "text", "head", "tail"])


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in batches:
        ids = [b"".join(x["ids"] for x in sorted(pieces, key=lambda x: x["chunk"]))
               for pieces in part.column("pieces").to_pylist()]
        yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(ids, pa.binary())], ["row", "ids"])


def _long_ids(texts: DataFrame, ranks: str, size: int, overlap: int) -> DataFrame:
    """``row, ids`` of long texts, encoded in pieces between stitches."""
    chunks = staged(texts.select("row", "text").repartition("row").mapInArrow(
        partial(_chunked, size=size, overlap=overlap),
        "row long, chunk int, text string, head array<int>, tail array<int>"), "chunks")
    own = Window.partitionBy("row").orderBy("chunk")  # places only, one row for each chunk of a text
    cuts = (chunks.select("row", "chunk", F.array_min(F.array_intersect("head", F.lag("tail").over(own))).alias("start"))
            .withColumn("start", F.when(F.col("chunk") == 0, 0).otherwise(F.col("start")))
            .withColumn("stop", F.lead("start").over(own) + size)
            .withColumn("whole", F.count(F.when(F.col("start").isNull(), 1)).over(Window.partitionBy("row")) > 0))
    pieces = (chunks.select("row", "chunk", "text").join(cuts.where("not whole"), ["row", "chunk"])
              .selectExpr("row", "chunk", "if(stop is null, substring(text, start + 1), "
                          "substring(text, start + 1, stop - start)) as text"))
    # A text with an overlap that one pre-token fills has no stitch there and is encoded as one piece.
    unparted = texts.join(cuts.where("whole").select("row").distinct(), "row").selectExpr("row", "0 as chunk", "text")
    encoded = (pieces.unionByName(unparted).repartition("row", "chunk")
               .mapInArrow(partial(_encoded, path=ranks), "row long, chunk int, ids binary"))
    return (encoded.groupBy("row").agg(F.collect_list(F.struct("chunk", "ids")).alias("pieces"))
            .mapInArrow(_joined, "row long, ids binary"))


def encode(docs: DataFrame, ranks: str, size: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``doc_id, ids`` for every row of ``docs`` (``doc_id, text``).

    ``ids`` holds little-endian unsigned 32-bit integers.  A null text encodes
    as empty.  Every row is encoded, also where ``doc_id`` is null or repeated.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    short = texts.where(F.char_length("text") <= size).mapInArrow(
        partial(_encoded, path=ranks), "doc_id long, ids binary")
    long = staged(texts.where(F.char_length("text") > size)
                  .select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"), "long-texts")
    return short.unionByName(long.select("row", "doc_id").join(_long_ids(long, ranks, size, overlap), "row").drop("row"))


def decode(encoded: DataFrame, ranks: str) -> DataFrame:
    """``doc_id, ids`` with the bytes they stand for as ``decoded``; null ids stay null."""
    return encoded.select("doc_id", "ids").mapInArrow(partial(_decoded, path=ranks),
                                                      "doc_id long, ids binary, decoded binary")


def encoded_documents(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Every document of the ``documents`` table encoded and decoded: token count and digests of both."""
    ranks = ranks or multilingual_ranks()
    both = decode(encode(spark.read.parquet(f"{folder}/documents.parquet"), ranks), ranks)
    return both.select("doc_id", F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
