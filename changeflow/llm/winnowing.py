"""Document fingerprints by winnowing.

Every run of ``gram`` characters is hashed, and of each ``window`` neighbouring
hashes the least is kept, the rightmost of equals, with its position.  Any
passage of ``gram + window - 1`` characters that two texts share therefore
leaves at least one common fingerprint, and no passage under ``gram``
characters does.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.ranges import range_ends, range_of, shuffle_partitions
from changeflow.llm.staging import text_steps
from changeflow.llm.words import least_in_windows, mix, run_fingerprints

GRAM, WINDOW = 12, 28


def winnow(text: str, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """The kept hashes (32 bits) of a text and their positions in code points.

    A text shorter than a gram has one hash, of all of it; an empty text none.
    """
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)
    if not len(codes):
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    gram = min(gram, len(codes))
    places = np.arange(len(codes) - gram + 1)
    hashes = run_fingerprints(mix(codes + np.uint64(1)), places, places + gram) >> np.uint64(32)
    kept = least_in_windows(hashes, min(window, len(hashes)), rightmost=True)
    kept = kept[np.r_[True, kept[1:] != kept[:-1]]]
    return hashes[kept].astype(np.uint32), kept


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Share of fingerprints in common: 1 for equal sets, two empty ones included, 0 for none."""
    one, other = np.unique(one), np.unique(other)
    total = len(one) + len(other)
    return 2 * len(np.intersect1d(one, other, assume_unique=True)) / total if total else 1.0


def _fingerprinted(batches: Iterator[pa.RecordBatch], gram: int, window: int) -> Iterator[pa.RecordBatch]:
    for part in text_steps(batches):
        found = [winnow(x or "", gram, window) for x in part.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array([h.astype(np.int64) for h, _ in found], pa.list_(pa.int64())),
             pa.array([p for _, p in found], pa.list_(pa.int64()))], ["doc_id", "hashes", "positions"])


def fingerprints(docs: DataFrame, gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """``doc_id, hashes, positions`` for every row of ``docs`` (``doc_id, text``); a null text is empty."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        partial(_fingerprinted, gram=gram, window=window), "doc_id long, hashes array<long>, positions array<long>")


def _with_next(batches: Iterator[pa.RecordBatch], gram: int, window: int) -> Iterator[pa.RecordBatch]:
    """Compare each text with the one after it and with itself ending in that one's beginning."""
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "positions"]

    def compared(doc: int | None, text: str, marks: np.ndarray, places: np.ndarray, after: str, after_marks: np.ndarray) -> tuple:
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        edited_marks = marks if edited == text else winnow(edited, gram, window)[0]
        return (doc, len(text), hashlib.sha256(edited.encode()).hexdigest(), base64.b64encode(marks.tobytes()).decode(),
                base64.b64encode(edited_marks.tobytes()).decode(), likeness(marks, edited_marks), likeness(marks, after_marks), places.astype(np.int32))

    held = None  # the row that waits for the next one of its range
    for part in text_steps(batches):
        rows = []
        for place, guest, doc, text in zip(*(part.column(c).to_pylist() for c in ("range", "guest", "doc_id", "text"))):
            marks, at = winnow(text, gram, window)
            if held:
                if held[0] != place:
                    raise ValueError(f"the document after {held[1]} did not come")
                rows.append(compared(*held[1:], text, marks))
            held = None if guest or doc is None else (place, doc, text, marks, at)
            if doc is None:
                rows.append(compared(doc, text, marks, at, "", marks[:0]))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x) if n != "doc_id" else pa.array(x, pa.int64())
                                              for n, x in zip(names, zip(*rows))], names)
    if held:
        raise ValueError(f"the document after {held[1]} did not come")


def compare_with_next(docs: DataFrame, gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how near both and the next document are.

    Documents stand in descending order of ``doc_id`` (rows with equal ids in
    the order of their texts), and the first follows the last.  The edited copy
    ends in the next document's beginning: it replaces the last half of the
    characters by as many of the next one's first, or all if it has fewer.  A
    null text is empty.  ``positions`` holds the places of the document's own
    hashes, in code points.  A row without ``doc_id`` has no next document and is
    compared with an empty one.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    places = range_of("doc_id", range_ends(texts, "doc_id"), with_next=True)
    dealt = (texts.select("doc_id", "text", F.posexplode(places).alias("guest", "range"))
             .repartition(shuffle_partitions(docs), "range")
             .sortWithinPartitions("range", "guest", F.desc_nulls_first("doc_id"), "text"))
    return dealt.mapInArrow(partial(_with_next, gram=gram, window=window),
                            "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                            "edited_fingerprint string, near_edited double, near_next double, positions array<int>")


def fingerprinted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Winnowed fingerprints of the ``documents`` table, each compared with an edit and its neighbour."""
    return compare_with_next(spark.read.parquet(f"{folder}/documents.parquet"))
