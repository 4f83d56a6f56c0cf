"""Winnowed fingerprints: the definition, the match guarantee and neighbours in id order."""

import hashlib
import random

from changeflow.llm.winnowing import compare_with_next, fingerprints, likeness, winnow
from changeflow.llm.words import run_fingerprints, mix


def test_least_hash_of_each_window_rightmost_of_equals():
    import numpy as np

    text = "abababababéabab" + "c" * 20
    hashes, places = winnow(text, 3, 4)
    codes = np.array([ord(c) for c in text], np.uint64)
    starts = np.arange(len(text) - 2)
    grams = (run_fingerprints(mix(codes + np.uint64(1)), starts, starts + 3) >> np.uint64(32)).tolist()
    kept = sorted({max(range(i, i + 4), key=lambda j: (-grams[j], j)) for i in range(len(grams) - 3)})
    assert places.tolist() == kept and hashes.tolist() == [grams[i] for i in kept]


def test_shared_passages_leave_a_common_fingerprint():
    rng = random.Random(1)
    word = lambda n: "".join(rng.choices("abcdefg ", k=n))
    for _ in range(50):
        passage = word(12 + 28 - 1)
        one, other = (winnow(word(rng.randrange(90)) + passage + word(rng.randrange(90)))[0] for _ in range(2))
        assert likeness(one, other) > 0
    assert likeness(winnow("")[0], winnow("")[0]) == 1 and likeness(winnow("a")[0], winnow("")[0]) == 0


def test_each_document_meets_the_next_lower_id(spark):
    rng = random.Random(2)
    rows = [(i * 3 - 50, rng.choice(["", "é", "ab"]) * rng.randrange(80) + str(i)) for i in range(300)] + [(2000, None)]
    got = {r.doc_id: r for r in compare_with_next(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    order = sorted(((i, t or "") for i, t in rows), reverse=True)
    assert len(got) == len(rows)
    for (i, text), (_, after) in zip(order, order[1:] + order[:1]):
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert got[i].positions == winnow(text)[1].tolist()
        assert got[i].near_next == likeness(winnow(text)[0], winnow(after)[0])
        assert got[i].near_edited == likeness(winnow(text)[0], winnow(edited)[0])


def test_large_random_ids_lose_no_document(spark):
    rng = random.Random(8)
    ids = [rng.getrandbits(62) for _ in range(2000)] + [2**60 - 1, 5, 2**63 - 1, -2**63]
    rows = [(i, f"text of {i}") for i in ids] + [(None, f"none {i}") for i in range(20)]
    rng.shuffle(rows)
    got = compare_with_next(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows)
    order = sorted(ids, reverse=True)
    after = {i: f"text of {j}" for i, j in zip(order, order[1:] + order[:1])}
    for r in got:
        if r.doc_id is not None:
            text = f"text of {r.doc_id}"
            half = len(text) // 2
            assert r.edited_sha256 == hashlib.sha256((text[:len(text) - half] + after[r.doc_id][:half]).encode()).hexdigest()


def test_odd_rows(spark):
    schema = "doc_id long, text string, range string, guest string"
    rows = [(1, "same", "", ""), (1, "same", "", ""), (None, "x" * 100_000, "", ""), (None, None, "", "")]
    got = compare_with_next(spark.createDataFrame(rows, schema)).collect()
    assert len(got) == 4 and {r.near_next for r in got if r.doc_id == 1} == {1.0}
    assert compare_with_next(spark.createDataFrame(rows[:1], schema)).first().near_next == 1
    assert compare_with_next(spark.createDataFrame([], schema)).count() == 0
    assert fingerprints(spark.createDataFrame(rows, schema)).count() == 4
