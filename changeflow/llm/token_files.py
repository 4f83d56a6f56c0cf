"""Token-id files: concatenated ids with Elias-Fano document boundaries.

A token file is a table of segments in Parquet, so Spark's writer commits it
whole and any executor reads it.  Its files, in order of name, hold the documents
in ascending order of ``doc_id``.  A segment holds the ids of neighbouring
documents, in ascending order of ``doc_id``, as one little-endian array (two
bytes an id where the vocabulary allows), and two Elias-Fano sequences: where
each document's ids end, and the documents' ids.  Selecting in the first gives
a document's slice without a table of 64-bit offsets.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import asdict
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.llm.elias_fano import EliasFano
from changeflow.llm.ranges import RANGES_PER_PARTITION, range_ends, range_of, shuffle_partitions
from changeflow.llm.staging import text_steps
from changeflow.session import work_folder

END_ID = 0
#: Bytes of ids after which a segment ends; a longer document is a segment of its own.
SEGMENT_BYTES = 4 << 20
#: Segments up to which their places are broadcast (16 bytes each); beyond that they are joined by a shuffle.
BROADCAST_SEGMENTS = 500_000
#: Pieces of text whose ids a Python worker remembers, about 200 bytes each.
MEMORY = 1_700_000

_SEQUENCE = "struct<first: long, count: long, low_bits: int, low: binary, high: binary, samples: binary>"
SEGMENTS = f"range int, segment int, n_ids long, id_bytes int, ids binary, ends {_SEQUENCE}, docs {_SEQUENCE}"


def byte_bpe_file(folder: str | None = None) -> str:
    """Path of the byte-level BPE tokenizer in a tokenizer folder (default: ``TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class PieceEncoder:
    """Encodes texts with a byte-level BPE tokenizer, remembering the ids of the pieces between blanks.

    Pre-tokens never reach from a visible character over a blank, so a text
    parts before every blank that follows a visible character, and the pieces
    encode alone as they do in the text.
    """

    cut = re.compile(r"(?<=\S)(?=[ \n])")

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        size = self.tokenizer.get_vocab_size()
        self.lengths = np.array([len(self.tokenizer.id_to_token(i) or "") for i in range(size)])
        self.kind = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        self.known: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, self.kind) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, pieces: set[str]) -> None:
        """Encode pieces: those that begin with a blank and end visibly in one go, the others alone."""
        marked = [x for x in pieces if x[-1:] in (",", ".") and x[-2:-1].isalpha()]  # a word's ids, then the mark's
        plain = pieces.difference(marked).union([x[:-1] for x in marked], ",.").difference(self.known)
        joined = [x for x in plain if x[:1] in (" ", "\n") and not x[-1].isspace()]
        if joined:
            ids = self._ids(["".join(joined)])[0]
            ends = np.cumsum([len(x.encode()) for x in joined])
            stops = ((np.searchsorted(np.cumsum(self.lengths[ids]), ends) + 1) * self.kind.itemsize).tolist()
            self.known.update(zip(joined, map(ids.tobytes().__getitem__, map(slice, [0, *stops], stops))))
        alone = list(plain.difference(joined))
        self.known.update(zip(alone, (x.tobytes() for x in self._ids(alone))))
        self.known.update([(x, self.known[x[:-1]] + self.known[x[-1]]) for x in marked])

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as an array of ``kind``."""
        # Cutting before every blank is fast, and right unless a piece then is empty or ends in white space.
        parted = [x.replace(" ", "\0 ").replace("\n", "\0\n").split("\0") if "\0" not in x else [""] for x in texts]
        pieces = set().union(*parted)
        if len(self.known) > MEMORY:  # go on with those of this step, which hold the frequent ones
            self.known = {x: self.known[x] for x in pieces if x in self.known}
        new = pieces.difference(self.known)
        odd = {x for x in new if not x or x[-1].isspace()}
        if odd:
            parted = [pieces if odd.isdisjoint(pieces) else self.cut.split(x) for x, pieces in zip(texts, parted)]
            new = set().union(*parted).difference(self.known)
        self._learn(new)
        ids = [b"".join(map(self.known.__getitem__, pieces)) for pieces in parted]
        for piece in new:
            if not piece or piece[-1].isspace():  # must stay new, to show up above
                del self.known[piece]
        return ids


@lru_cache(maxsize=1)
def piece_encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


def _encoded(batches: Iterator[pa.RecordBatch], path: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder = piece_encoder(path)
    end = np.array([end_id], encoder.kind).tobytes()
    for part in text_steps(batches):
        ids = [x + end for x in encoder.encode(part.column("text").to_pylist())]
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array([encoder.kind.itemsize] * len(ids), pa.int32()), pa.array(ids, pa.binary())],
            ["doc_id", "id_bytes", "ids"])


def _segments(batches: Iterator[pa.RecordBatch], segment_bytes: int) -> Iterator[pa.RecordBatch]:
    """Pack documents that come sorted by range and id."""
    place, number, id_bytes, held_bytes = None, 0, 0, 0
    docs: list[int | None] = []
    held: list[bytes] = []

    def segment() -> pa.RecordBatch:
        ends = np.cumsum([len(x) for x in held]) // id_bytes
        known = [x for x in docs if x is not None]  # those without an id stand first
        row = {"range": place, "segment": number, "n_ids": int(ends[-1]), "id_bytes": id_bytes, "ids": b"".join(held),
               "ends": asdict(EliasFano.encode(ends)), "docs": asdict(EliasFano.encode(np.array(known, np.int64)))}
        return pa.RecordBatch.from_pylist([row], schema)

    part = pa.struct([("first", pa.int64()), ("count", pa.int64()), ("low_bits", pa.int32()),
                      ("low", pa.binary()), ("high", pa.binary()), ("samples", pa.binary())])
    schema = pa.schema([("range", pa.int32()), ("segment", pa.int32()), ("n_ids", pa.int64()), ("id_bytes", pa.int32()),
                        ("ids", pa.binary()), ("ends", part), ("docs", part)])
    for batch in batches:
        for at, doc, size, ids in zip(*(batch.column(c).to_pylist() for c in ("range", "doc_id", "id_bytes", "ids"))):
            if held and (at != place or held_bytes + len(ids) > segment_bytes):
                yield segment()
                number, held_bytes, docs, held = (number + 1 if at == place else 0), 0, [], []
            place, id_bytes = at, size
            docs.append(doc)
            held.append(ids)
            held_bytes += len(ids)
    if held:
        yield segment()


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID,
                      segment_bytes: int = SEGMENT_BYTES) -> None:
    """Encode every text of ``docs`` (``doc_id, text``) and write the ids to new token files at ``path``.

    ``end_id`` closes each document; a null text has only that.  Documents
    stand in ascending order of ``doc_id``, those without one first; rows that
    repeat an id stand in the order of their ids' bytes.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    place = range_of("doc_id", range_ends(texts, "doc_id"))
    (texts.mapInArrow(partial(_encoded, path=tokenizer, end_id=end_id), "doc_id long, id_bytes int, ids binary")
     .withColumn("range", place[0])
     # Neighbouring ranges go to one file, so that the files are in order too.
     .repartitionById(shuffle_partitions(docs), F.expr(f"int(range div {RANGES_PER_PARTITION})")).sortWithinPartitions("range", "doc_id", "ids")
     .mapInArrow(partial(_segments, segment_bytes=segment_bytes), SEGMENTS)
     .write.option("compression", "zstd").parquet(path))


def _places(docs: EliasFano, n_docs: int, wanted: list[int] | None) -> Iterable[int]:
    """Places in a segment of the documents to read; those without an id stand first."""
    if wanted is None:
        return range(n_docs)
    nameless = n_docs - docs.count
    found = []
    for doc in wanted:
        at = bisect_left(range(docs.count), doc, key=docs.select)
        while at < docs.count and docs.select(at) == doc:
            found.append(nameless + at)
            at += 1
    return found


def _documents(batches: Iterator[pa.RecordBatch], wanted: list[int] | None) -> Iterator[pa.RecordBatch]:
    """Cut documents out of the segments, each by selecting where it and the one before it end."""
    piece_encoder.cache_clear()  # a worker that has encoded before needs its memory for the segments
    for part in batches:
        for row in part.to_pylist():
            ends, docs, size = EliasFano(**row["ends"]), EliasFano(**row["docs"]), row["id_bytes"]
            places = _places(docs, ends.count, wanted)
            stops = [ends.select(i) for i in places]
            # Neighbours share an end: read in order, only the first start has to be selected.
            starts = [0, *stops[:-1]] if wanted is None else [ends.select(i - 1) if i else 0 for i in places]
            nameless = ends.count - docs.count
            ids = [np.frombuffer(row["ids"], f"<u{size}", b - a, a * size).astype("<u4").tobytes() for a, b in zip(starts, stops)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([docs.select(i - nameless) if i >= nameless else None for i in places], pa.int64()),
                 pa.array([row["base"] + a for a in starts], pa.int64()), pa.array([b - a for a, b in zip(starts, stops)], pa.int64()),
                 pa.array(ids, pa.binary())],
                ["doc_id", "start", "n_tokens", "ids"])


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of the documents in the files at ``path``: all, or the few in ``doc_ids``.

    ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian unsigned 32-bit integers.
    """
    segments = spark.read.schema(SEGMENTS).parquet(path)
    # One row for each segment of several megabytes, without its ids.
    before = Window.orderBy("range", "segment").rowsBetween(Window.unboundedPreceding, -1)
    bases = segments.select("range", "segment", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("base"))
    if segments.count() <= BROADCAST_SEGMENTS:
        bases = F.broadcast(bases)
    wanted = None if doc_ids is None else sorted(set(doc_ids))
    if wanted is not None:  # a segment that begins after the last of them holds none
        segments = segments.where(F.col("docs.first") <= max(wanted, default=0))
    return segments.join(bases, ["range", "segment"]).mapInArrow(
        partial(_documents, wanted=wanted), "doc_id long, start long, n_tokens long, ids binary")


def token_file_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write the ``documents`` table to token files and list its documents from them, with checksums."""
    path = f"{work_folder(spark, 'token-files')}/ids"
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), path, tokenizer or byte_bpe_file())
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
