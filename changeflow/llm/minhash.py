"""MinHash near-duplicates by an inverted join of signature coordinates.

A signature keeps, for each of ``COORDINATES`` hash functions, the least hash of
a document's word shingles; two documents agree on a coordinate with a
probability equal to the similarity of their sets.

1. *Classes.*  Documents with equal sets are one class and are compared once.
2. *Postings.*  Every coordinate-value pair has a list of the classes that hold
   it.  Classes that agree on ``MATCHES`` coordinates share a value among the
   first ``COORDINATES - MATCHES + 1`` of each, in any order common to all, so
   only this prefix is posted.  Frequent values come last in that order: a
   passage that many documents hold fills no long lists.
3. *Merging.*  Within a list, the agreeing coordinates of two classes are
   counted and pairs below ``MATCHES`` are dropped.  Pairs that earlier finds
   have joined already are skipped, so a list gives fewer links than members.
4. *Confirmation.*  What these links join is a candidate group; any true link
   lies within one.  There the full sets decide, again skipping joined pairs.

Lists and groups too large for one task are cut into blocks, and every pair of
blocks is one task's work.  With the values below, a pair at the least similarity
is missed with a probability of about 1.5e-7, a closer pair with less.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.components import least_members
from changeflow.llm.staging import staged, text_steps
from changeflow.llm.words import mix, run_fingerprints, words_of

SHINGLE = 5
SIMILARITY = 85  # per cent
COORDINATES, MATCHES = 24, 10
#: Members of one posting list, and shingles of one candidate group, that a task compares.
LIST_SIZE, GROUP_SHINGLES = 100_000, 1_000_000
#: Values are counted in so many buckets; those well above the mean count as frequent.
BUCKETS = 1 << 20

_SEEDS = np.random.Generator(np.random.PCG64(7)).integers(0, 2**64, (2, COORDINATES), np.uint64) | np.uint64(1)


def shingle_sets(texts: pa.Array, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text, one text after the other, and how many each has.

    Only A-Z are lower-cased.  A text with fewer than ``size`` words is one
    shingle; a text without words, or null, has none.
    """
    words = words_of(texts)
    capital = (words.data >= ord("A")) & (words.data <= ord("Z"))
    marks = replace(words, data=words.data + capital * np.uint8(32)).fingerprints()
    n_words = np.diff(words.first)
    count = np.where(n_words < size, n_words > 0, n_words - size + 1)
    row = np.repeat(np.arange(len(count)), count)
    begin = np.cumsum(count) - count
    starts = words.first[row] + np.arange(len(row)) - begin[row]
    hashes = run_fingerprints(marks, starts, np.minimum(starts + size, words.first[row + 1]))
    sets = [np.unique(hashes[a:a + n]) for a, n in zip(begin.tolist(), count.tolist())]
    return np.concatenate([hashes[:0], *sets]), np.array([len(s) for s in sets], np.int64)


def signatures(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The signature (32-bit values) of each set; sets are not empty."""
    begin = np.cumsum(counts) - counts
    found = np.empty((len(counts), COORDINATES), np.uint32)
    for i, (flip, factor) in enumerate(_SEEDS.T):
        found[:, i] = np.minimum.reduceat((hashes ^ flip) * factor, begin) >> np.uint64(32)
    return found


def _set_names(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One number for each set, equal for equal sets."""
    sums = np.r_[np.uint64(0), np.cumsum(mix(hashes))]
    ends = np.cumsum(counts)
    return mix(sums[ends] - sums[ends - counts] + counts.astype(np.uint64)).view(np.int64)


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_steps(batches):
        hashes, counts = shingle_sets(part.column("text"))
        some = counts > 0
        marks = np.zeros((len(counts), COORDINATES), np.uint32)
        if some.any():
            marks[some] = signatures(hashes, counts[some])
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(counts), pa.array(_set_names(hashes, counts), mask=~some),
             pa.array([m.tobytes() for m in marks], pa.binary())], ["doc_id", "n_shingles", "class", "signature"])


def _values(batch: pa.RecordBatch) -> np.ndarray:
    """Coordinate-value pairs of each signature, as single numbers."""
    marks = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint32).reshape(-1, COORDINATES)
    return marks.astype(np.int64) | np.arange(COORDINATES) << 32


def _buckets(values: np.ndarray) -> np.ndarray:
    return (mix(values.astype(np.uint64)) & np.uint64(BUCKETS - 1)).astype(np.int64)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            bucket, n = np.unique(_buckets(_values(batch)), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(bucket), pa.array(n)], ["bucket", "n"])


def _posted(batches: Iterator[pa.RecordBatch], frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The prefix of each signature: its rarest values, with a byte of every coordinate to count matches by."""
    rank = np.zeros(BUCKETS, np.int64)
    rank[frequent[0]] = frequent[1]
    for batch in batches:
        if not batch.num_rows:
            continue
        values = _values(batch)
        order = np.argsort(rank[_buckets(values)], axis=1, kind="stable")[:, :COORDINATES - MATCHES + 1]
        row = np.repeat(np.arange(len(values)), order.shape[1])
        sketch = pa.array([v.tobytes() for v in values.astype(np.uint8)], pa.binary())
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.take_along_axis(values, order, 1).ravel()), batch.column("class").take(pa.array(row)),
             sketch.take(pa.array(row))], ["group", "class", "sketch"])


def spanning_links(groups: np.ndarray, near: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the members of each group into its parts; ``groups`` is sorted.

    ``near(members, pivots)`` tells which pairs link.  Each member in turn is
    the pivot of its group and meets the later ones that no link has joined to it yet.
    """
    new = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
    sizes = np.diff(np.r_[new, len(groups)])
    first, size = np.repeat(new, sizes), np.repeat(sizes, sizes)
    part, moved = np.arange(len(groups)), np.arange(len(groups))
    rows, turn, found = np.flatnonzero(size > 1), 0, []
    while len(rows):
        pivot = first[rows] + turn
        apart = (rows > pivot) & (part[rows] != part[pivot])
        met, pivot = rows[apart], pivot[apart]
        hit = near(met, pivot)
        met, pivot = met[hit], pivot[hit]
        if len(met):
            old, at = np.unique(part[met], return_index=True)
            found.append((met[at], pivot[at]))
            moved[old] = part[pivot[at]]
            part[rows] = moved[part[rows]]
        turn += 1
        divided = np.zeros(len(groups), bool)
        divided[first[rows[part[rows] != part[first[rows]]]]] = True
        rows = rows[divided[first[rows]] & (size[rows] > turn + 1)]
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    a, b = zip(*found)
    return np.concatenate(a), np.concatenate(b)


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows of whole groups, from batches sorted by ``group`` and ``pair``, and the number of each row's group."""
    held: list[pa.RecordBatch] = []

    def joined() -> tuple[pa.RecordBatch, np.ndarray]:
        rows = pa.Table.from_batches(held).combine_chunks().to_batches(max_chunksize=None)[0]
        keys = np.column_stack([rows.column(c).to_numpy() for c in ("group", "pair")])
        return rows, np.cumsum(np.r_[False, (keys[1:] != keys[:-1]).any(axis=1)])

    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.column_stack([batch.column(c).to_numpy() for c in ("group", "pair")])
        last = np.flatnonzero((keys != keys[-1]).any(axis=1)).max(initial=-1) + 1  # where the last group begins
        if held and (last or (held[-1].column("group")[-1].as_py(), held[-1].column("pair")[-1].as_py()) != tuple(keys[0].tolist())):
            held.append(batch.slice(0, last))
            yield joined()
            held = []
        elif last:
            held = [batch.slice(0, last)]
            yield joined()
            held = []
        held.append(batch.slice(last))
    if held:
        yield joined()


def _small_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The same with a few whole groups at a time: about as many shingles as one large group has."""
    for rows, groups in _whole_groups(batches):
        total = np.cumsum(rows.column("n_shingles").to_numpy())
        starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
        step = total[starts] // GROUP_SHINGLES
        edges = [*starts[np.r_[True, step[1:] != step[:-1]]].tolist(), len(groups)]
        for a, b in zip(edges, edges[1:]):
            yield rows.slice(a, b - a), groups[a:b]


def _links(rows: pa.RecordBatch, a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    names = rows.column("class")
    return pa.RecordBatch.from_arrays([names.take(pa.array(a)), names.take(pa.array(b))], ["a", "b"])


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count agreeing coordinates within posting lists."""
    for rows, groups in _whole_groups(batches):
        sketch = np.frombuffer(b"".join(rows.column("sketch").to_pylist()), np.uint8).reshape(-1, COORDINATES)
        yield _links(rows, *spanning_links(groups, lambda a, b: (sketch[a] == sketch[b]).sum(axis=1) >= MATCHES))


def _confirm(batches: Iterator[pa.RecordBatch], similarity: int) -> Iterator[pa.RecordBatch]:
    """Compare full sets within candidate groups."""
    for rows, groups in _small_groups(batches):
        sets = [shingle_sets(part.column("text")) for part in text_steps([rows])]
        hashes, counts = (np.concatenate(x) for x in zip(*sets))
        right = _set_names(hashes, counts) == rows.column("class").to_numpy()  # an id may name several texts
        if not right.all():
            hashes, counts, groups, rows = hashes[np.repeat(right, counts)], counts[right], groups[right], rows.filter(pa.array(right))
        own = mix(groups.astype(np.uint64) + np.uint64(1))
        _, marks = np.unique(hashes ^ np.repeat(own, counts), return_inverse=True)  # shingles of different groups never meet
        begin, held = np.cumsum(counts) - counts, np.zeros(len(marks) + 1, bool)

        def shingles(of: np.ndarray) -> np.ndarray:
            n = counts[of]
            return marks[np.repeat(begin[of] - np.cumsum(n) + n, n) + np.arange(n.sum())]

        def near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            close = 100 * np.minimum(counts[a], counts[b]) >= similarity * np.maximum(counts[a], counts[b])
            at = np.flatnonzero(close)
            if len(at):
                pivots = shingles(np.unique(b[at]))
                held[pivots] = True
                both = np.add.reduceat(held[shingles(a[at])].astype(np.int64), np.cumsum(counts[a[at]]) - counts[a[at]])
                held[pivots] = False
                close[at] = 100 * both >= similarity * (counts[a[at]] + counts[b[at]] - both)
            return close

        yield _links(rows, *spanning_links(groups, near))


def _paired(rows: DataFrame, weight: Column, limit: int) -> DataFrame:
    """Cut groups above ``limit`` into blocks, and deal their rows to every ``pair`` of blocks they belong to."""
    large = staged(rows.groupBy("group").agg(F.sum(weight).alias("weight")).where(F.col("weight") > limit)
                   .select("group", F.ceil(F.col("weight") / limit).alias("blocks")), "large-groups")
    whole = F.lit(0).cast("long")
    if large.isEmpty():
        return rows.withColumn("pair", whole)
    own = F.pmod(F.xxhash64("class"), F.col("blocks"))
    pairs = F.transform(F.sequence(whole, F.col("blocks") - 1),
                        lambda other: F.least(own, other) * F.col("blocks") + F.greatest(own, other))
    return (rows.join(large, "group", "left")
            .withColumn("pair", F.explode(F.when(F.col("blocks").isNull(), F.array(whole)).otherwise(pairs))).drop("blocks"))


def _grouped(rows: DataFrame) -> DataFrame:
    return rows.repartition("group", "pair").sortWithinPartitions("group", "pair")


def _frequent(classes: DataFrame) -> np.ndarray:
    """Buckets of frequent values and how frequent they are, as powers of two; at most a quarter of ``BUCKETS``."""
    counts = staged(classes.select("signature").mapInArrow(_counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")),
                    "value-counts")
    mean = (counts.agg(F.sum("n")).first()[0] or 0) / BUCKETS
    rows = counts.where(F.col("n") > 4 * mean + 16).select("bucket", F.floor(F.log2("n")).alias("rank")).collect()
    return np.array([tuple(r) for r in rows], np.int64).reshape(-1, 2).T


def near_duplicates(docs: DataFrame, similarity: int = SIMILARITY, list_size: int = LIST_SIZE,
                    group_shingles: int = GROUP_SHINGLES) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row of ``docs`` (``doc_id, text``).

    Documents link where their shingle sets share at least ``similarity`` per
    cent of their union, and ``component_id`` is the least ``doc_id`` that links
    reach.  A text without words, or null, links with nothing.  A row without
    ``doc_id`` names no component, but takes that of documents with the same
    set; repeated rows are returned as often as they come.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = staged(texts.mapInArrow(_described, "doc_id long, n_shingles long, class long, signature binary"), "signatures")
    classes = staged(described.where("class is not null and doc_id is not null").groupBy("class")
                     .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
                          F.first("signature").alias("signature")), "classes")
    posted = classes.select("class", "signature").mapInArrow(partial(_posted, frequent=_frequent(classes)),
                                                             "group long, class long, sketch binary")
    candidates = least_members(_grouped(_paired(posted, F.lit(1), list_size)).mapInArrow(_merge, "a long, b long"))
    members = staged(classes.join(candidates.select(F.col("node").alias("class"), F.col("component").alias("group")), "class")
                     .select("group", "class", "doc_id", "n_shingles"), "candidates")
    # Merged at every size: the candidates grow with the corpus, so no plan may count on sending them to every task.
    compared = texts.join(_paired(members, F.col("n_shingles"), group_shingles).hint("merge"), "doc_id")
    parts = least_members(_grouped(compared).mapInArrow(partial(_confirm, similarity=similarity), "a long, b long"))
    named = classes.join(parts.select(F.col("node").alias("class"), "component"), "class", "left").select(
        "class", "doc_id", F.coalesce("component", "class").alias("part"))
    least = named.groupBy("part").agg(F.min("doc_id").alias("component_id"))
    return (described.select("doc_id", "n_shingles", "class")
            .join(named.join(least, "part").select("class", "component_id"), "class", "left")
            .select("doc_id", "n_shingles", F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
                    .alias("component_id")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every document of the ``documents`` table, and whether it is the one to keep."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
