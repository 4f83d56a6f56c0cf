"""Passage cutting against a direct search over all windows."""

import random
import re

from changeflow.llm.substring_dedup import remove_repeats

SCHEMA = "doc_id long, text string, doc string"


def brute_force(rows, size):
    words = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, *_ in rows]
    first = {}
    for i, w in words:
        for p in range(len(w) - size + 1):
            if i is not None:
                key = tuple(w[p:p + size])
                first[key] = min(first.get(key, i), i)
    out = []
    for i, w in words:
        gone = set()
        for p in range(len(w) - size + 1):
            if i is not None and first[tuple(w[p:p + size])] < i:
                gone.update(range(p, p + size))
        out.append((i, len(w), len(gone), [x for k, x in enumerate(w) if k not in gone]))
    return out


def made_up_rows():
    """Texts over few words, so that windows repeat often; made up for the test."""
    rng = random.Random(5)
    passage = " ".join(rng.choice("abcdefgh") for _ in range(30))
    rows = []
    for i in range(120):
        text = rng.choice([" ", "\n", " \t "]).join(rng.choice(["a", "b", "é", "dd"]) for _ in range(rng.randrange(0, 40)))
        if i % 3 == 0:
            cut = rng.randrange(12)
            text = f"{text} {passage[2 * cut:]} x{i % 5}"
        rows.append((i * 7 % 120, text, "other"))
    rows += [(200, "", None), (201, None, None), (202, "a" * 50_000, None), (None, passage, None), (203, " \n ", None)]
    return rows + rows[:3] + [(rows[0][0], passage + " end", "same id")]


def check(spark, rows, size, group_size):
    got = remove_repeats(spark.createDataFrame(rows, SCHEMA), size, group_size).select("doc.doc_id", "*").collect()
    found = sorted((str(r.doc_id), r.n_words, r.n_removed, (r.kept_text or "").split()) for r in got)
    assert found == sorted((str(i), n, gone, kept) for i, n, gone, kept in brute_force(rows, size))
    assert {r.doc.doc for r in got} == {r[2] for r in rows}


def test_matches_a_direct_search(spark):
    check(spark, made_up_rows(), 7, 200_000)


def test_large_groups_go_by_longer_prefixes(spark):
    check(spark, made_up_rows(), 7, 3)


def test_texts_without_repeats_keep_their_white_space(spark):
    rows = [(1, "one  two\nthree ", None), (2, "four\t five", None)]
    got = remove_repeats(spark.createDataFrame(rows, SCHEMA), 2).collect()
    assert {r.doc.doc_id: r.kept_text for r in got} == {1: "one  two\nthree ", 2: "four\t five"}


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
