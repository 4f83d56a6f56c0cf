"""MinHash near-duplicates against a comparison of all pairs of full sets."""

import random

import numpy as np
import pytest

from changeflow.llm.minhash import near_duplicates, spanning_links


def set_of(text):
    words = (text or "").encode().lower().split()  # bytes: only A-Z change, and ASCII white space parts words
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows, similarity=85):
    sets = [set_of(text) for _, text in rows]
    label = [doc for doc, _ in rows]
    moved = True
    while moved:
        moved = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if label[i] != label[j] and a and b and 100 * len(a & b) >= similarity * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
                    moved = True
    return sorted((doc, len(s), part) for (doc, _), s, part in zip(rows, sets, label))


def edited(rng, words, n):
    """The words with ``n`` of them replaced."""
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return words


def corpus(rng):
    """Made-up texts: clusters of near copies, chains of edits, and a passage that many share."""
    def words(n):
        return [f"w{rng.randrange(500)}" for _ in range(n)]
    texts, shared = [], words(60)
    for _ in range(12):
        base = words(rng.randrange(40, 200))
        texts += [edited(rng, base, rng.randrange(4)) for _ in range(rng.randrange(2, 12))]
    chain = words(150)
    for _ in range(15):
        chain = edited(rng, chain, 2)
        texts.append(chain)
    texts += [words(20) + shared + words(30) for _ in range(60)]
    texts = [" ".join(t) for t in texts]
    texts += [t.upper().replace(" ", "\t\n ") for t in rng.sample(texts, 10)]
    rng.shuffle(texts)
    return [(i * 3 + 1, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("limits", [{}, {"list_size": 3, "group_shingles": 600}])
def test_components_equal_all_pairs(spark, limits):
    rows = corpus(random.Random(4))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as class", "2 as `group`"), **limits)
    assert sorted(tuple(r) for r in found.collect()) == expected(rows)


def test_links_span_the_parts_of_groups():
    rng = np.random.default_rng(1)
    values, groups = rng.integers(0, 60, 300), np.sort(rng.integers(0, 9, 300))
    a, b = spanning_links(groups, lambda x, y: abs(values[x] - values[y]) <= 2)
    assert len(a) < 300 and (groups[a] == groups[b]).all() and (abs(values[a] - values[b]) <= 2).all()
    label = np.arange(300)
    for _ in label:
        least = np.minimum(label[a], label[b])
        np.minimum.at(label, a, least)
        np.minimum.at(label, b, least)
    for g in range(9):
        own = np.flatnonzero(groups == g)
        for i in own:
            for j in own:
                if abs(values[i] - values[j]) <= 2:
                    assert label[i] == label[j]


def test_odd_rows(spark):
    long = " ".join(f"w{i % 977}" for i in range(40_000))
    rows = [(5, None), (4, ""), (7, "a b c"), (7, "a b c"), (3, "A b  c"), (9, "x y z u v w"), (9, long), (2, long + " end"),
            (None, "a b c"), (None, "alone"), (8, " \n")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in found) == sorted([
        ("5", 0, "5"), ("4", 0, "4"), ("7", 1, "3"), ("7", 1, "3"), ("3", 1, "3"), ("9", 2, "9"), ("9", 977, "2"), ("2", 978, "2"),
        ("None", 1, "3"), ("None", 1, "None"), ("8", 0, "8")])
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
