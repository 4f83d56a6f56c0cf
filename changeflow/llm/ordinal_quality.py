"""Quality classifier: ordinal cumulative-link regression on graded ratings.

One weight for each hashed text feature gives a document a score ``s``, and
ordered thresholds ``t`` part the scores into grades: ``P(grade <= j) =
sigmoid(t[j] - s)``.  All grades share the weights, so few ratings of one grade
still learn from the others.  The expected grade orders documents, and the tail
probability of a grade or better selects them.

Features are the words a text holds, and the first five, first eight and last
two bytes of its words, each counted once and hashed into ``2 ** BITS`` places,
and how many words repeat the one before.  Every feature gets a weight; the less
its texts' grades differ from the others', the more its weight is held down, so
a rare word of poor texts counts while the many words of a long text do not add
up to noise.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.staging import text_steps
from changeflow.llm.words import run_fingerprints, words_of

BITS = 18
#: Shares of words that repeat the word before them; a text has a feature for each that it exceeds.
REPEATS = (0.02, 0.1, 0.3)
#: Most ratings that the model is fitted on; beyond that, those with the least hashes of their ids.
MAX_RATINGS = 16_000
#: Pairs of text and feature whose values a gradient step holds at a time.
PAIRS = 1 << 20
#: Evidence (see ``evidence``) from which a feature's weight is held down no more than any other's.
SURE = 50.0
#: Least probability of the wanted grade, or better, at which a document is kept.
LEAST_TAIL = 0.5


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Places of the features of all texts in turn, and where each text's begin (and the end)."""
    words = words_of(texts)
    letters = words.data.astype(np.uint64) + np.uint64(1)
    begins = run_fingerprints(letters, words.starts, np.minimum(words.starts + 5, words.ends))
    stems = run_fingerprints(letters, words.starts, np.minimum(words.starts + 8, words.ends))
    ends = run_fingerprints(letters, np.maximum(words.starts, words.ends - 2), words.ends)
    marks, row, n_words = words.fingerprints(), words.row(), np.diff(words.first)
    again = np.bincount(row[1:][(marks[1:] == marks[:-1]) & (row[1:] == row[:-1])], minlength=len(texts))
    hashed = np.concatenate([marks, begins ^ np.uint64(1), stems ^ np.uint64(3), ends ^ np.uint64(2)]) >> np.uint64(64 - BITS)
    held = np.unique(np.concatenate([
        np.tile(row, 4) << BITS | hashed.astype(np.int64),
        *(np.flatnonzero(again > share * n_words) << BITS | place for place, share in enumerate(REPEATS))]))
    return held & (1 << BITS) - 1, np.searchsorted(held >> BITS, np.arange(len(texts) + 1))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


@dataclass
class OrdinalModel:
    weights: np.ndarray     #: of each feature
    thresholds: np.ndarray  #: ascending, one less than there are grades

    def tails(self, places: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """For each text, the probability of a grade above 0, above 1, and so on."""
        sums = np.r_[0, np.cumsum(self.weights[places], dtype=np.float64)]
        return _sigmoid((sums[begins[1:]] - sums[begins[:-1]])[:, None] - self.thresholds)


def evidence(places: np.ndarray, begins: np.ndarray, grades: np.ndarray, n_grades: int) -> np.ndarray:
    """How surely each feature's texts have some grade more or less often than the texts without it.

    That is the likelihood ratio statistic of the clearest grade, which also
    holds for features of few texts.
    """
    n, total = len(grades), np.bincount(places, minlength=1 << BITS)
    found = np.zeros(1 << BITS)
    for grade in range(n_grades):
        size = (grades == grade).sum()
        held = np.bincount(places[np.repeat(grades == grade, np.diff(begins))], minlength=1 << BITS)
        gain = np.zeros(1 << BITS)
        for seen, rows, columns in ((held, total, size), (total - held, total, n - size),
                                    (size - held, n - total, size), (n - size - total + held, n - total, n - size)):
            some = seen > 0
            gain[some] += 2 * seen[some] * np.log(seen[some] * n / (rows * float(columns))[some])
        found = np.maximum(found, gain)
    return found


def _sums(values: np.ndarray, at: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Sums of ``values[at]`` over the runs of ``at`` that start at ``begins`` and end where the next does; the last of ``begins`` is the end.

    About ``PAIRS`` values are taken at a time, so a step needs no copy as long as ``at``.
    """
    sums = np.zeros(len(begins) - 1)
    edges = np.unique(np.r_[np.searchsorted(begins, np.arange(0, begins[-1], PAIRS)), len(sums)])
    for first, end in zip(np.r_[0, edges[:-1]], edges):
        some = first + np.flatnonzero(np.diff(begins[first:end + 1]))
        if len(some):
            sums[some] = np.add.reduceat(values[at[begins[first]:begins[end]]], begins[some] - begins[first])
    return sums


def fit(places: np.ndarray, begins: np.ndarray, grades: np.ndarray, n_grades: int,
        penalty: float = 1.0, steps: int = 200, rate: float = 0.05) -> OrdinalModel:
    """Most likely weights and thresholds, by gradient steps with running moments and a squared penalty.

    ``places`` and ``begins`` are the rated texts' ``features``.  The penalty is
    on each weight divided by its feature's strength, which grows with the
    evidence up to 1.
    """
    places = places.astype(np.int32, copy=False)
    strength = np.minimum(1, evidence(places, begins, grades, n_grades) / SURE)
    size = len(strength)
    # The same pairs of text and feature, by feature: both sums of a step then run over neighbouring values.
    held = np.r_[0, np.cumsum(np.bincount(places, minlength=size))]
    pairs = places.astype(np.int64)
    pairs <<= 32
    pairs |= np.repeat(np.arange(len(grades), dtype=np.int32), np.diff(begins))
    pairs.sort()
    holders = pairs.astype(np.int32)  # the lower half
    del pairs
    counts = np.bincount(grades, minlength=n_grades) + 1.0
    share = np.cumsum(counts)[:-1] / counts.sum()
    thresholds = np.log(share / (1 - share))
    values = np.r_[np.zeros(size), thresholds]  # weights divided by strength, then thresholds
    mean, square = np.zeros(len(values)), np.zeros(len(values))
    for step in range(1, steps + 1):
        weights, thresholds = values[:size], values[size:]
        score = _sums(weights * strength, places, begins)
        cuts = np.r_[-np.inf, thresholds, np.inf]
        above, below = _sigmoid(cuts[grades + 1] - score), _sigmoid(cuts[grades] - score)
        likely = np.maximum(above - below, 1e-9)
        slope = np.r_[  # of the log likelihood
            _sums(above + below - 1, holders, held) * strength - penalty * weights,
            (np.bincount(grades + 1, above * (1 - above) / likely, n_grades + 1)
             - np.bincount(grades, below * (1 - below) / likely, n_grades + 1))[1:-1]]
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        values = values + rate * (1 - step / steps) * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-3)
        values[size:] = np.maximum.accumulate(values[size:])
    return OrdinalModel((values[:size] * strength).astype(np.float32), values[size:])


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_steps(batches):
        places, begins = features(part.column("text"))
        yield pa.RecordBatch.from_arrays(
            [part.column("grade"), pa.ListArray.from_arrays(begins.astype(np.int32), places.astype(np.int32))],
            ["grade", "places"])


def fit_ratings(docs: DataFrame, ratings: DataFrame, n_grades: int, max_ratings: int = MAX_RATINGS) -> OrdinalModel:
    """Fit on ``ratings`` (``doc_id, grade`` from 0 up) of ``docs`` (``doc_id, text``), ``max_ratings`` at most.

    Ratings without a document, an id or a grade are left out; without any,
    every grade is as likely as any other.
    """
    chosen = (ratings.select("doc_id", F.col("grade").cast("int").alias("grade"))
              .where(F.col("doc_id").isNotNull() & F.col("grade").between(0, n_grades - 1))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(max_ratings))
    rated = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # max_ratings rows
    found = rated.select("grade", "text").mapInArrow(_features, "grade int, places array<int>").toArrow()
    places, grades = found.column("places").combine_chunks(), found.column("grade").to_numpy().astype(np.int64)
    del found
    return fit(places.values.to_numpy(), places.offsets.to_numpy(), grades, n_grades)


def _graded(batches: Iterator[pa.RecordBatch], model: OrdinalModel, wanted: int) -> Iterator[pa.RecordBatch]:
    for part in text_steps(batches):
        tails = model.tails(*features(part.column("text")))
        yield pa.RecordBatch.from_arrays([part.column("doc"), pa.array(tails.sum(1)), pa.array(tails[:, wanted - 1])],
                                         ["doc", "expected_grade", "tail_probability"])


def grade(docs: DataFrame, model: OrdinalModel, wanted: int) -> DataFrame:
    """``doc`` (a struct of all columns given), ``expected_grade`` and ``tail_probability`` of every row.

    The tail is that of grade ``wanted`` or better.  A null text is empty, and
    an empty text gets the grades' overall shares.
    """
    doc = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    rows = docs.select(doc.alias("doc"), "text")
    return rows.mapInArrow(partial(_graded, model=model, wanted=wanted),
                           f"doc {rows.schema['doc'].dataType.simpleString()}, expected_grade double, tail_probability double")


def grades_of_labels(labels: DataFrame) -> DataFrame:
    """One point for good quality and one for harmless text: grades 0 to 2."""
    return labels.select("doc_id", (F.col("quality") + 1 - F.col("toxic")).alias("grade"))


def graded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document of the ``documents`` table, and whether it is good enough to keep."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = fit_ratings(docs, grades_of_labels(spark.read.parquet(f"{folder}/labels.parquet")), 3)
    return grade(docs, model, 2).select("doc.doc_id", "expected_grade", "tail_probability",
                                        (F.col("tail_probability") >= LEAST_TAIL).alias("keep"))
