"""Runs of words that repeat with a period, found from minimizers at several scales.

A run is a stretch of words with smallest period ``p`` (words ``p`` apart are
identical) that is at least ``max(MIN_WORDS, REPEATS * p)`` words long and that no
neighbouring word extends.

*Short periods* are found by scanning: a run of period ``p`` is a stretch where
each word equals the one ``p`` places on.

*Longer periods* go by scale.  For periods above ``W / 2`` and up to ``W``, grams of
``W`` words are hashed and the least of each ``W / 2`` neighbours is marked.  Grams
within one period of a run all differ and its windows repeat, so a marked gram
is next met exactly one period on, marked again.  Such pairs, a few in every
``W`` words at most, seed runs that are then extended word by word.

All texts of a step are scanned together, parted by words that occur once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.llm.staging import text_steps
from changeflow.llm.words import least_in_windows, run_fingerprints, words_of

MIN_WORDS = 6
REPEATS = 4
#: Periods up to this many words are scanned for directly.
SCANNED = 8


def _scanned(marks: np.ndarray, period: int, least: int) -> np.ndarray:
    """``start, end, period`` of all stretches of at least ``least`` words that repeat after ``period`` words."""
    same = np.r_[False, marks[period:] == marks[:-period], False]
    edges = np.flatnonzero(same[1:] != same[:-1])
    start, end = edges[::2], edges[1::2] + period
    long = end - start >= least
    return np.column_stack([start[long], end[long], np.full(long.sum(), period)])


def _reach(marks: np.ndarray, at: int, period: int, step: int) -> int:
    """How many words from ``at`` on, in steps of 1 or -1, equal the word ``period`` later."""
    done, size = 0, 256
    while True:
        low = at + done * step
        near = marks[low:low + size] if step > 0 else marks[max(0, low - size + 1):low + 1][::-1]
        far = marks[low + period:low + period + size] if step > 0 else marks[max(0, low - size + 1) + period:low + 1 + period][::-1]
        n = min(len(near), len(far))
        other = np.flatnonzero(near[:n] != far[:n])
        if len(other) or n < size:
            return done + (int(other[0]) if len(other) else n)
        done, size = done + size, 2 * size


def _seeded(marks: np.ndarray, scale: int, repeats: int) -> np.ndarray:
    """Runs with a period above ``scale / 2`` and up to ``scale`` words."""
    places = np.arange(len(marks) - scale + 1)
    grams = run_fingerprints(marks, places, places + scale)
    marked = np.unique(least_in_windows(grams, scale // 2))
    order = np.argsort(grams[marked], kind="stable")
    at, value = marked[order], grams[marked][order]
    period = at[1:] - at[:-1]
    seeds = np.flatnonzero((value[1:] == value[:-1]) & (period > scale // 2) & (period <= scale))
    found, ends = [], {}
    for place, p in sorted(zip(at[seeds].tolist(), period[seeds].tolist())):
        if ends.get(p, -1) > place:  # within the run that an earlier seed gave
            continue
        start = place - (_reach(marks, place - 1, p, -1) if place else 0)
        ends[p] = place + _reach(marks, place, p, 1)
        if ends[p] + p - start >= repeats * p:
            found.append((start, ends[p] + p, p))
    return np.array(found, np.int64).reshape(-1, 3)


def runs_of(marks: np.ndarray, texts: np.ndarray, min_words: int = MIN_WORDS, repeats: int = REPEATS) -> np.ndarray:
    """``start, end, period`` of every run in ``marks``, by start and then period.

    ``marks`` are the words of all texts as numbers; text ``i`` has those from
    ``texts[i]`` to ``texts[i + 1]``.
    """
    sizes, found, scale = np.diff(texts), [np.zeros((0, 3), np.int64)], 0
    while True:
        # Only texts that can hold a run at this scale, each followed by a word of its own.
        chosen = np.flatnonzero(sizes >= max(min_words, repeats * (scale // 2 + 1)))
        if not len(chosen):
            break
        n = sizes[chosen] + 1
        begin = np.cumsum(n) - n
        shift = np.repeat(texts[chosen] - begin, n)
        place = np.arange(n.sum()) + shift
        some = marks[np.minimum(place, len(marks) - 1)]
        some[begin + n - 1] = np.random.default_rng(scale).integers(0, 2**64, len(n), np.uint64)
        if scale:
            runs = _seeded(some, scale, repeats)
        else:
            runs = np.concatenate([_scanned(some, p, max(min_words, repeats * p)) for p in range(1, min(SCANNED, len(some) - 1) + 1)])
        runs[:, :2] += shift[runs[:, 0]][:, None]
        found.append(runs)
        scale = 2 * (scale or SCANNED)
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A stretch that also has a smaller period was found under that one too.
    runs = runs[np.r_[True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1)][:len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapsed(batches: Iterator[pa.RecordBatch], min_words: int, repeats: int) -> Iterator[pa.RecordBatch]:
    for part in text_steps(batches):
        words = words_of(part.column("text"))
        runs = runs_of(words.fingerprints(), words.first, min_words, repeats)
        start, end, period = runs.T
        cover = np.zeros(len(words.starts) + 1, np.int64)
        np.add.at(cover, start + period, 1)
        np.add.at(cover, end, -1)
        kept = np.cumsum(cover[:-1]) == 0
        row = np.searchsorted(words.first, start, side="right") - 1
        spans = pa.StructArray.from_arrays([pa.array(start - words.first[row]), pa.array(end - start), pa.array(period)],
                                           ["start", "length", "period"])
        held = words.data.tobytes()
        texts = []
        for lo, hi in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
            own = np.flatnonzero(kept[lo:hi]) + lo
            texts.append(b" ".join([held[a:b] for a, b in zip(words.starts[own].tolist(), words.ends[own].tolist())]).decode())
        offsets = pa.array(np.searchsorted(row, np.arange(part.num_rows + 1)).astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [part.column("doc"), pa.array(np.diff(words.first)), pa.ListArray.from_arrays(offsets, spans), pa.array(texts, pa.string())],
            ["doc", "n_words", "runs", "collapsed_text"])


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS, repeats: int = REPEATS) -> DataFrame:
    """Find the periodic runs of every ``text``, and the text with one period left of each.

    Returns ``doc`` (a struct of all other columns), ``n_words``, ``runs`` (``start,
    length, period`` in words, by start and then period) and ``collapsed_text``:
    the words that no run repeats, parted by single spaces.  A null or empty
    text has no words, no runs and an empty collapsed text.  Rows are handled
    one by one, so ids may be null or repeat.
    """
    texts = docs.select("text", F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("doc"))
    return texts.mapInArrow(partial(_collapsed, min_words=min_words, repeats=repeats),
                            f"doc {texts.schema['doc'].dataType.simpleString()}, n_words long, "
                            "runs array<struct<start: long, length: long, period: long>>, collapsed_text string")
