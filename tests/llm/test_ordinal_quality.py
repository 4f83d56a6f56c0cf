"""The ordinal classifier on ratings it has not seen."""

import os
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from changeflow.llm.ordinal_quality import features, fit, fit_ratings, grade, grades_of_labels


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_held_out_accuracy(spark, size):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], size)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ratings = grades_of_labels(spark.read.parquet(f"{folder}/labels.parquet"))
    held_out = F.pmod(F.xxhash64(F.col("doc_id") + 1), F.lit(4)) == 0
    model = fit_ratings(docs, ratings.where(~held_out), 3)
    got = grade(docs, model, 2).select("doc.doc_id", "tail_probability", "expected_grade").join(ratings.where(held_out), "doc_id").toPandas()
    good, kept = got.grade == 2, got.tail_probability >= 0.5
    assert kept[good].mean() > (0.97 if size == "sf0.1" else 0.9)
    assert (~kept[~good]).mean() > (0.88 if size == "sf0.1" else 0.5)
    assert got[good].expected_grade.mean() > got[got.grade == 1].expected_grade.mean() + 0.3


def test_rare_word_of_poor_texts_counts():
    # Texts and grades are made up for the test: 5 of 80 poor texts, and no good one, hold one word more.
    texts = ["some plain words"] * 395 + ["some plain words quarrelsome"] * 5
    model = fit(*features(pa.array(texts)), np.array([2] * 320 + [1] * 80), 3)
    plain, rare = model.tails(*features(pa.array(texts[-6:-4])))[:, 1]
    assert rare < plain - 0.1


def test_fit_holds_few_copies_of_its_features():
    places, begins = np.tile(np.arange(5000, dtype=np.int32), 1200), np.arange(1201) * 5000
    tracemalloc.start()
    fit(places, begins, np.arange(1200) % 3, 3, steps=2)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 5 * places.nbytes


def test_features_do_not_depend_on_neighbours():
    texts = ["one two", None, "", "two one two", "x"]
    places, begins = features(pa.array(texts, pa.string()))
    parts = [places[a:b].tolist() for a, b in zip(begins, begins[1:])]
    assert parts[0] == parts[3] and parts[1] == parts[2] == [] and len(parts[4]) == 2
    assert parts == [features(pa.array([t], pa.string()))[0].tolist() for t in texts]


def test_odd_rows(spark):
    rows = [(1, "good " * 5, "a"), (None, None, None), (2, "", "b"), (2, "bad " * 50_000, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, grade string")
    ratings = spark.createDataFrame([(1, 2), (2, 0), (9, 1), (None, 1), (1, None)], "doc_id long, grade int")
    for rated in (ratings, ratings.limit(0)):
        got = grade(docs, fit_ratings(docs, rated, 3), 2).collect()
        assert sorted(str(r.doc.grade) for r in got) == ["None", "a", "b", "c"]
        assert all(0 <= r.tail_probability <= 1 and np.isfinite(r.expected_grade) for r in got)
    assert grade(docs.limit(0), fit_ratings(docs, ratings, 3), 2).count() == 0
