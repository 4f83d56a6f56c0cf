"""SimHash near-duplicates, with fingerprints compared as bit planes.

A document's 64-bit fingerprint is the bitwise majority of the hashes of its
word shingles, so texts that share most shingles differ in few bits.  Two
documents link when at most ``radius`` bits differ, and linked documents form
components.

*Candidates.*  The 64 bits are cut into ``radius + 3`` blocks.  Fingerprints
within the radius agree on at least three blocks, so each fingerprint is dealt
once for every choice of three, and only those that agree there meet.  Where a
group is too large, the bits left over are cut in the same way again; what
then remains free is so few bits that a group is bounded by their values.

*Comparison.*  A group is stored vertically: plane ``b`` holds bit ``b`` of 64
fingerprints in each machine word.  Comparing the planes with themselves
shifted by ``s`` places compares every fingerprint with the one ``s`` places
on.  Differing bits are added up in carry-save counters, one addition for 64
pairs, and a block of 64 pairs is abandoned once all of them exceed the radius.
Only links that join two parts of a group are returned, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.components import least_members
from changeflow.llm.staging import staged, text_steps

SHINGLE = 3
RADIUS = 3
SEED = 42
#: Fingerprints that may share a group before its free bits are cut again.
GROUP_SIZE = 4096

_ALL = np.uint64(2**64 - 1)


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The majority of the shingle hashes' bits; 0 for a text without words."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z change, and ASCII white space parts words
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(x, SEED) for x in map(b" ".join, runs)), np.uint64)
    set_bits = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        set_bits += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view(np.uint64)[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for part in text_steps(batches):
        values = np.array([fingerprint(x.as_py(), shingle) for x in part.column("text")], np.uint64)
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(values.view(np.int64))], ["doc_id", "bits"])


def block_masks(free: int, radius: int) -> list[int]:
    """Masks of which two values within ``radius`` must agree on one, over the set bits of ``free``."""
    places = [b for b in range(64) if free >> b & 1]
    cuts = [len(places) * i // (radius + 3) for i in range(radius + 4)]
    blocks = [sum(1 << b for b in places[i:j]) for i, j in zip(cuts, cuts[1:])]
    return [sum(chosen) for chosen in combinations(blocks, 3)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Bit ``b`` of all values, 64 values to a word, in row ``b``; one spare word at the end."""
    bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.zeros((64, (len(values) // 64 + 2) * 8), np.uint8)
    packed = np.packbits(bits.T, axis=1, bitorder="little")
    planes[:, :packed.shape[1]] = packed
    return planes.view(np.uint64)


def _lanes(flags: np.ndarray, words: int) -> np.ndarray:
    packed = np.zeros(words * 8, np.uint8)
    bits = np.packbits(flags, bitorder="little")
    packed[:len(bits)] = bits
    return packed.view(np.uint64)


def near_at(planes: np.ndarray, shift: int, wanted: np.ndarray, radius: int) -> np.ndarray:
    """Places ``i`` among ``wanted`` whose value and that of ``i + shift`` differ in at most ``radius`` bits."""
    step, rest = divmod(shift, 64)
    over = ~_lanes(wanted, planes.shape[1] - 1)
    live = np.flatnonzero(over != _ALL)
    over = over[live]
    depth = max(1, radius.bit_length())
    start = (1 << depth) - 1 - radius  # a counter overflows at radius + 1 differing bits
    counters = [np.full(len(live), _ALL if start >> d & 1 else 0, np.uint64) for d in range(depth)]
    for b in range(64):
        if not len(live):
            break
        plane = planes[b]
        right = plane[live + step]
        if rest:
            right = (right >> np.uint64(rest)) | (plane[np.minimum(live + step + 1, len(plane) - 1)] << np.uint64(64 - rest))
        carry = plane[live] ^ right
        for d in range(depth):
            counters[d], carry = counters[d] ^ carry, counters[d] & carry
        over = over | carry
        if b % 4 == 3:
            keep = over != _ALL
            if not keep.all():
                live, over, counters = live[keep], over[keep], [c[keep] for c in counters]
    if not len(live):
        return live
    lanes = np.unpackbits((~over).view(np.uint8), bitorder="little").reshape(-1, 64)
    word, lane = np.nonzero(lanes)
    return live[word] * 64 + lane


def group_links(values: np.ndarray, groups: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the values of each group into its parts; ``groups`` is sorted."""
    sizes = np.diff(np.r_[np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]]), len(groups)])
    size = np.repeat(sizes, sizes)
    part, found = np.arange(len(values)), []
    chosen, shift = np.flatnonzero(size > 1), 1
    while len(chosen):
        planes, group, largest = bit_planes(values[chosen]), groups[chosen], int(size[chosen].max())
        for shift in range(shift, min(2 * shift, largest)):
            near = near_at(planes, shift, group[shift:] == group[:-shift], radius)
            a, b = chosen[near], chosen[near + shift]
            new = part[a] != part[b]
            if new.any():
                for x, y in zip(a[new].tolist(), b[new].tolist()):
                    x_top, y_top = x, y
                    while part[x_top] != x_top:
                        x_top = part[x_top]
                    while part[y_top] != y_top:
                        y_top = part[y_top]
                    if x_top != y_top:
                        part[max(x_top, y_top)] = min(x_top, y_top)
                        found.append((x, y))
                while (part[part] != part).any():
                    part = part[part]
        shift += 1
        chosen = chosen[size[chosen] > shift]
    pairs = np.array(found, np.int64).reshape(-1, 2)
    return pairs[:, 0], pairs[:, 1]


def _compare(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links inside the groups of a partition that comes sorted by group."""
    held = np.zeros((0, 4), np.int64)  # rows of a group that the next batch may go on with

    def links(rows: np.ndarray) -> pa.RecordBatch:
        new = np.r_[True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1)]
        a, b = group_links(rows[:, 2].copy().view(np.uint64), np.cumsum(new), radius)
        return pa.RecordBatch.from_arrays([pa.array(rows[a, 3]), pa.array(rows[b, 3])], ["a", "b"])

    for batch in batches:
        columns = [batch.column(c).to_numpy() for c in ("mask", "shared", "bits", "node")]
        rows = np.concatenate([held, np.column_stack(columns)])
        whole = np.flatnonzero((rows[:, :2] != rows[-1:, :2]).any(axis=1)).max(initial=-1) + 1
        if whole:
            yield links(rows[:whole])
        held = rows[whole:]
    if len(held):
        yield links(held)


def fingerprint_links(nodes: DataFrame, radius: int = RADIUS, group_size: int = GROUP_SIZE) -> DataFrame:
    """Edges ``a, b`` that connect all ``node`` ids whose ``bits`` differ in at most ``radius`` places."""
    masks = block_masks(2**64 - 1, radius)
    dealt = nodes.select("node", "bits", F.explode(F.array(*(F.lit(_signed(m)) for m in masks))).alias("mask"))
    dealt = dealt.withColumn("shared", F.col("bits").bitwiseAND(F.col("mask")))
    large = staged(dealt.groupBy("mask", "shared").count().where(F.col("count") > group_size)
                   .select("mask", "shared"), "large-groups")
    groups = dealt
    if not large.isEmpty():
        finer = nodes.sparkSession.createDataFrame(
            [(_signed(m), _signed(m | more)) for m in masks for more in block_masks(~m & (2**64 - 1), radius)],
            "mask long, finer long")  # a few hundred rows, whatever the input
        again = (dealt.join(large, ["mask", "shared"], "left_semi").join(F.broadcast(finer), "mask")
                 .select("node", "bits", F.col("finer").alias("mask"),
                         F.col("bits").bitwiseAND(F.col("finer")).alias("shared")))
        groups = dealt.join(large, ["mask", "shared"], "left_anti").select(again.columns).unionByName(again)
    return (groups.repartition("mask", "shared").sortWithinPartitions("mask", "shared")
            .mapInArrow(partial(_compare, radius=radius), "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS,
                    group_size: int = GROUP_SIZE) -> DataFrame:
    """``doc_id, bits, component_id`` of every row of ``docs`` (``doc_id, text``).

    ``component_id`` is the least ``doc_id`` that links reach.  A null text
    counts as empty; texts without words have fingerprint 0 and link like any
    other.  Rows without ``doc_id`` are returned, but name no component and
    link nothing; repeated rows are returned as often as they come.
    """
    marked = staged(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                    .mapInArrow(partial(_fingerprints, shingle=shingle), "doc_id long, bits long"), "fingerprints")
    nodes = staged(marked.groupBy("bits").agg(F.min("doc_id").alias("node")).where("node is not null"), "distinct-bits")
    parts = least_members(fingerprint_links(nodes, radius, group_size))
    named = (nodes.join(parts, "node", "left")
             .select("bits", F.coalesce("component", "node").alias("component_id")))
    return marked.join(named, "bits", "left").select("doc_id", "bits", "component_id")


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document of the ``documents`` table."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
