"""Exponents against their definition, and drawn rows against the budgets."""

import math
from collections import Counter, defaultdict

import pytest

from changeflow.llm.temperature_mixing import bisect_exponent, mix

SCHEMA = "doc_id long, text string, source string, name string, stop long"


def entropy(shares, exponent):
    weights = [s ** exponent for s in shares]
    return -sum(w / sum(weights) * math.log(w / sum(weights)) for w in weights)


def test_exponent_meets_the_target(spark):
    shares = [0.6, 0.3, 0.07, 0.03]
    sources = spark.createDataFrame([(s,) for s in shares], "share double")
    exponent = bisect_exponent(sources, least_entropy=0.9)
    assert entropy(shares, exponent) >= 0.9 * math.log(4) > entropy(shares, exponent + 1e-6)
    exponent = bisect_exponent(sources, max_epochs=2.0)
    assert (0.6 / 0.03) ** (1 - exponent) <= 2.0 < (0.6 / 0.03) ** (1 - exponent + 1e-6)
    assert bisect_exponent(sources, least_entropy=0.0) == 1.0
    assert bisect_exponent(sources, 1.0, 2.0) == exponent


def made_up():
    return [(i, "w " * (i % 9 + 1), "big" if i % 10 else "small" if i % 20 else None, "", i) for i in range(6000)]


@pytest.mark.parametrize("budget_share", [None, 0.5])
def test_each_source_gets_its_part_of_the_budget(spark, budget_share):
    rows = made_up()
    got = mix(spark.createDataFrame(rows, SCHEMA), least_entropy=0.8, max_epochs=None, budget_share=budget_share).collect()
    held, drawn, times = Counter(), Counter(), defaultdict(Counter)
    for i, text, source, *_ in rows:
        held[source] += len(text.split())
    for r in got:
        drawn[r.doc.source] += len(r.doc.text.split())
        times[r.doc.source][r.doc.doc_id] += 1
    total = sum(held.values())
    exponent = bisect_exponent(spark.createDataFrame([(n / total,) for n in held.values()], "share double"), 0.8)
    weights = {s: (n / total) ** exponent for s, n in held.items()}
    whole = max(held[s] / weights[s] for s in held) if budget_share is None else budget_share * total / sum(weights.values())
    for source in held:
        assert 0 <= whole * weights[source] - drawn[source] <= 10
        assert max(times[source].values()) - min(times[source].values()) <= 1
    if budget_share is None:
        assert {r.doc.doc_id for r in got} == {r[0] for r in rows}


def test_odd_rows(spark):
    rows = [(1, None, "a", "x", 1), (2, "", "a", "x", 1), (None, "b " * 50_000, None, "x", 1), (3, "c", "c", None, None),
            (3, "c", "c", None, None), (4, " ", "empty", None, None)]
    got = mix(spark.createDataFrame(rows, SCHEMA)).where("epoch = 0").collect()
    assert sorted(str(r.doc.doc_id) for r in got) == ["1", "2", "3", "3", "4", "None"]
    assert mix(spark.createDataFrame([], SCHEMA)).count() == 0
