"""Periodic runs against a scan of every period of every text."""

import random

import numpy as np

from changeflow.llm.periodic_runs import collapse_runs, runs_of


def plain_runs(words, min_words=6, repeats=4):
    found = {}
    for p in range(1, len(words) // repeats + 1):
        start = None
        for i in range(len(words) - p + 1):
            if i < len(words) - p and words[i] == words[i + p]:
                start = i if start is None else start
            elif start is not None:
                if i + p - start >= max(min_words, repeats * p):
                    found.setdefault((start, i + p), p)
                start = None
    return sorted((s, p, e - s) for (s, e), p in found.items())


def collapsed(words, runs):
    gone = {i for start, period, length in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def repetitive(rng):
    """Made-up words: random stretches between runs of random periods, some nested or broken."""
    words = []
    for _ in range(rng.randrange(1, 6)):
        words += [str(rng.randrange(3000)) for _ in range(rng.randrange(30))]
        unit = [rng.choice("abc") for _ in range(rng.choice([1, 2, 3, 5, 8, 9, 16, 17, 33, 70]))]
        if rng.random() < 0.3:
            unit = unit * 3 + ["x"]
        words += (unit * 7)[:rng.randrange(len(unit), 7 * len(unit) + 1)]
    return words


def test_runs_equal_a_full_scan():
    rng = random.Random(3)
    texts = [repetitive(rng) for _ in range(300)] + [[], ["a"], ["a"] * 6, ["a", "b"] * 4, list("abcabcabcabc") * 50]
    texts += [[rng.choice("ab") for _ in range(400)] for _ in range(20)]
    numbers = {w: rng.getrandbits(64) for w in sorted({w for t in texts for w in t})}
    marks = np.array([numbers[w] for t in texts for w in t], np.uint64)
    ends = np.cumsum([0] + [len(t) for t in texts])
    found = runs_of(marks, ends)
    for words, lo, hi in zip(texts, ends[:-1], ends[1:]):
        own = found[(found[:, 0] >= lo) & (found[:, 0] < hi)]
        assert [(s - lo, p, e - s) for s, e, p in own.tolist()] == plain_runs(words)


def test_texts_keep_one_period_of_each_run(spark):
    rng = random.Random(5)
    texts = [rng.choice([" ", "\n", " \t"]).join(repetitive(rng)) for _ in range(40)] + [None, "", " \n", "É é " * 9]
    texts += [" ".join(str(i % 5000) for i in range(30_000)), "a" * 100_000]
    docs = spark.createDataFrame([(None if i == 3 else i // 2, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = collapse_runs(docs.selectExpr("*", "'x' as runs", "1 as doc")).collect()
    got = sorted((str(r.doc.doc_id), r.n_words, [(x.start, x.period, x.length) for x in r.runs], r.collapsed_text) for r in found)
    wanted = []
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = plain_runs(words) if len(words) < 9000 else [(0, 5000, 30_000)]
        wanted.append((str(None if i == 3 else i // 2), len(words), runs, collapsed(words, runs)))
    assert got == sorted(wanted)
    assert collapse_runs(docs.limit(0)).count() == 0
