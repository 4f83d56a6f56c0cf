"""Substring dedup: cut passages that an earlier document already holds.

A passage is a window of ``min_words`` consecutive words of one document.  A
word goes when a window over it also stands, word for word, in a document with
a smaller id; windows are judged on the input, not on what is left.

Repeats are the deep internal nodes of a suffix tree over all documents.  The
tree is never held whole:

1. *Merge copies.*  Every window names the least fingerprint of the word grams
   in it as its anchor, so equal windows have equal anchors, and neighbouring
   windows that share an anchor form a run.  Runs whose whole text an earlier
   document repeats are settled by one aggregate.  What remains are runs at the
   edges of copies, one for each different text around an anchor.
2. *Deal out suffixes by prefix.*  Each window of a remaining run starts a
   suffix.  Its path in the tree is the fingerprints of its prefixes at
   growing lengths, ``min_words`` last.  A suffix is dealt by its shortest
   prefix; where more than ``group_size`` suffixes share that, by the next
   longer one, so every group fits in memory.  A group that is still too large
   at the full length is a single node, and an aggregate finds its first document.
3. *Walk each subtree.*  Suffixes sorted by path are the leaves in order; where
   neighbours share the full length they hang below the same deep node, whose
   first leaf names the earliest document.

Adjoining windows below deep nodes join to maximal repeats when the passages
are cut from the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.staging import staged, text_steps
from changeflow.llm.words import Words, least_in_windows, mix, run_fingerprints, words_of

MIN_WORDS = 50
#: Most suffixes that one subtree may hold in a task.
GROUP_SIZE = 200_000

_RUNS = "row long, doc_id long, anchor long, context long, start int, windows int"


def _signed(values: np.ndarray) -> np.ndarray:
    return values.astype(np.uint64).view(np.int64)


def _runs(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """Runs of neighbouring windows with the same anchor, of every document."""
    gram = max(1, 2 * min_words // 5)
    for part in text_steps(batches):
        words = words_of(part.column("text"))
        n_windows = len(words.starts) - min_words + 1
        if n_windows < 1:
            continue
        marks, row = words.fingerprints(), words.row()
        places = np.arange(len(marks) - gram + 1)
        grams = run_fingerprints(marks, places, places + gram)
        at = least_in_windows(grams, min_words - gram + 1)
        whole = np.flatnonzero(row[:n_windows] == row[min_words - 1:])
        if not len(whole):
            continue
        at, row = at[whole], row[whole]
        new = np.flatnonzero(np.r_[True, (at[1:] != at[:-1]) | (row[1:] != row[:-1])])
        first, last = whole[new], whole[np.r_[new[1:], len(whole)] - 1]
        context = run_fingerprints(marks, first, last + min_words) ^ mix((at[new] - first).astype(np.uint64))
        row = row[new]
        yield pa.RecordBatch.from_arrays([
            part.column("row").take(pa.array(row)), part.column("doc_id").take(pa.array(row)),
            pa.array(_signed(grams[at[new]])), pa.array(_signed(context)),
            pa.array((first - words.first[row]).astype(np.int32)),
            pa.array((last - first + 1).astype(np.int32))],
            ["row", "doc_id", "anchor", "context", "start", "windows"])


def _spread(spans: pa.ListArray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Of lists of (start, windows): every single window's first word, and its text."""
    lengths = np.diff(spans.offsets.to_numpy())
    flat = spans.flatten()
    start = flat.field("start").to_numpy(zero_copy_only=False)
    count = flat.field("windows").to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(spans)), lengths)
    begin = np.repeat(np.cumsum(count) - count, count)
    return np.repeat(start + words.first[row], count) + np.arange(count.sum()) - begin, np.repeat(row, count)


def _suffixes(batches: Iterator[pa.RecordBatch], depths: tuple[int, ...]) -> Iterator[pa.RecordBatch]:
    """The path of each suffix that begins in an open run."""
    for part in text_steps(batches):
        words = words_of(part.column("text"))
        at, row = _spread(part.column("spans"), words)
        marks = words.fingerprints()
        yield pa.RecordBatch.from_arrays([
            part.column("row").take(pa.array(row)), part.column("doc_id").take(pa.array(row)),
            pa.array((at - words.first[row]).astype(np.int32)),
            *(pa.array(_signed(run_fingerprints(marks, at, at + d))) for d in depths)],
            ["row", "doc_id", "start", *(f"path{i}" for i in range(len(depths)))])


def _walk(batches: Iterator[pa.RecordBatch], levels: int) -> Iterator[pa.RecordBatch]:
    """Leaves below deep nodes that an earlier document also hangs from.

    Suffixes come sorted by path and then by document, so the first leaf of a
    node names its earliest document; only that leaf is carried between batches.
    """
    names = [f"path{i}" for i in range(levels)]
    node, earliest = None, 0
    for part in batches:
        if not part.num_rows:
            continue
        path = np.stack([part.column(x).to_numpy(zero_copy_only=False) for x in names])
        doc = part.column("doc_id").to_numpy(zero_copy_only=False)
        shared = np.cumprod(path[:, 1:] == path[:, :-1], axis=0).sum(axis=0)  # depth of the node above two neighbours
        opens = np.r_[node is None or bool((path[:, 0] != node).any()), shared < levels]
        first = np.maximum.accumulate(np.where(opens, np.arange(len(doc)), -1))
        least = np.where(first >= 0, doc[first], earliest)
        node, earliest = path[:, -1], least[-1]
        yield part.filter(pa.array(doc > least)).select(["row", "start"])


def _cut(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """Take the words under repeated windows out of the texts."""
    for part in text_steps(batches):
        words = words_of(part.column("text"))
        at, _ = _spread(part.column("spans"), words)
        cover = np.zeros(len(words.starts) + 1, np.int64)
        np.add.at(cover, at, 1)
        np.add.at(cover, at + min_words, -1)
        gone = np.cumsum(cover[:-1]) > 0
        n_words, n_gone = np.diff(words.first), np.diff(np.r_[0, np.cumsum(gone)][words.first])
        texts = part.column("text").to_pylist()
        for i in np.flatnonzero(n_gone):
            lo, hi = words.first[i], words.first[i + 1]
            edge = np.flatnonzero(np.diff(np.r_[False, gone[lo:hi], False]))
            stops = np.r_[words.starts[lo:hi], words.texts[i + 1]]
            keep = np.r_[words.texts[i], stops[edge], words.texts[i + 1]]
            texts[i] = b"".join(words.data[a:b].tobytes() for a, b in zip(keep[::2], keep[1::2])).decode()
        yield pa.RecordBatch.from_arrays(
            [part.column("doc"), pa.array(texts, pa.string()), pa.array(n_words), pa.array(n_gone)],
            ["doc", "kept_text", "n_words", "n_removed"])


def repeated_suffixes(suffixes: DataFrame, levels: int, group_size: int = GROUP_SIZE) -> DataFrame:
    """``row, start`` of the suffixes whose deep node an earlier document shares."""
    last = f"path{levels - 1}"
    rest, groups = suffixes, []
    for level in range(levels):
        name = f"path{level}"
        large = rest.groupBy(name).count().where(F.col("count") > group_size).select(name)
        large = staged(large, "large-prefixes")
        if large.isEmpty():
            groups.append(rest.withColumn("prefix", F.col(name)))
            rest = None
            break
        groups.append(rest.join(large, name, "left_anti").withColumn("prefix", F.col(name)))
        rest = rest.join(large, name, "left_semi")
    dealt = groups[0]
    for group in groups[1:]:
        dealt = dealt.unionByName(group)
    paths = [f"path{i}" for i in range(levels)]
    found = (dealt.repartition("prefix").sortWithinPartitions("prefix", *paths, "doc_id")
             .select("row", "doc_id", "start", *paths)
             .mapInArrow(partial(_walk, levels=levels), "row long, start int"))
    if rest is not None:
        earliest = rest.groupBy(last).agg(F.min("doc_id").alias("earliest"))
        found = found.unionByName(rest.join(earliest, last).where("doc_id > earliest").select("row", "start"))
    return found


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS, group_size: int = GROUP_SIZE) -> DataFrame:
    """Cut repeated passages of at least ``min_words`` words from ``text``.

    Returns ``doc`` (a struct of all columns given), ``kept_text``, ``n_words``
    and ``n_removed``.  White space between kept words stays, and a text
    without repeats is returned unchanged.  A null text has no words and stays
    null.  A row without ``doc_id`` has no place in the order: it is returned
    whole and removes nothing elsewhere.  Rows that repeat a ``doc_id`` are the
    same document and do not remove one another's words.
    """
    texts = docs.select(F.xxhash64("doc_id", "text").alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                        F.col("text"), F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("doc"))
    runs = staged(texts.where("doc_id is not null").select("row", "doc_id", "text")
                  .mapInArrow(partial(_runs, min_words=min_words), _RUNS), "window-runs")
    contexts = runs.groupBy("anchor", "context").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest"))
    anchors = contexts.groupBy("anchor").agg(F.count("*").alias("contexts")).where("contexts > 1")
    shared = (contexts.join(anchors, "anchor", "left").where("latest > earliest or contexts > 1")
              .select("anchor", "context", "earliest", F.col("contexts").isNotNull().alias("open")))
    marked = staged(runs.join(shared, ["anchor", "context"])
                    .select("row", "start", "windows", (F.col("doc_id") > F.col("earliest")).alias("settled"), "open")
                    .where("settled or open"), "shared-runs")

    def listed(spans: DataFrame) -> DataFrame:
        return spans.groupBy("row").agg(F.collect_set(F.struct("start", "windows")).alias("spans"))

    depths = tuple(sorted({max(1, min_words // 4), max(1, 5 * min_words // 8), min_words}))
    path = ", ".join(f"path{i} long" for i in range(len(depths)))
    suffixes = staged(texts.join(listed(marked.where("not settled")), "row")
                      .mapInArrow(partial(_suffixes, depths=depths), f"row long, doc_id long, start int, {path}"),
                      "suffixes")
    repeats = (marked.where("settled").select("row", "start", "windows")
               .unionByName(repeated_suffixes(suffixes, len(depths), group_size).withColumn("windows", F.lit(1))))
    doc = texts.schema["doc"].dataType.simpleString()
    return (texts.join(listed(repeats), "row", "left")
            .mapInArrow(partial(_cut, min_words=min_words),
                        f"doc {doc}, kept_text string, n_words long, n_removed long"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the ``documents`` table: words, words removed, and a digest of what is kept."""
    kept = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    one_spaced = F.regexp_replace(F.btrim("kept_text", F.lit(" \t\n\x0b\f\r")), r"[\x20\x09-\x0D]+", " ")
    return kept.select("doc.doc_id", "n_words", "n_removed",
                       F.sha2(F.coalesce(one_spaced, F.lit("")).cast("binary"), 256).alias("kept_sha256"))
