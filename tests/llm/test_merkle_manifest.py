"""Merkle manifests against trees built in plain Python."""

import hashlib

import pytest

from changeflow.llm import merkle_manifest
from changeflow.llm.merkle_manifest import ARITY, audit

FIELDS = ["doc_id", "lang", "text"]


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(*values):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(digests):
    """The root, and for each place its siblings on every level as (before, after)."""
    steps, at = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        for place, i in enumerate(at):
            run = digests[i // ARITY * ARITY:][:ARITY]
            steps[place].append((run[:i % ARITY], run[i % ARITY + 1:]))
        at = [i // ARITY for i in at]
        digests = [h(*digests[i:i + ARITY]) for i in range(0, len(digests), ARITY)]
    return digests[0], steps


def expected(rows):
    """Per row (doc_id, lang, text, received): digests as the manifest should give them."""
    groups = {}
    for doc, lang, text, received in rows:
        groups.setdefault(lang, []).append((doc is not None, doc, leaf_of(doc, lang, text), leaf_of(doc, lang, received)))
    names = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    built = {}
    for name in names:
        groups[name].sort(key=lambda x: (x[0], x[1] or 0, x[2]))
        built[name] = tree([leaf for _, _, leaf, _ in groups[name]])
    root, above = tree([built[name][0] for name in names])
    found = []
    for place, name in enumerate(names):
        subroot, steps = built[name]
        for (_, doc, leaf, received), own in zip(groups[name], steps):
            path, folded = own + above[place], received
            for before, after in path:
                folded = h(*before, folded, *after)
            found.append((str(doc), leaf, subroot, root, h(*(x for step in path for side in step for x in side)), folded, folded == root))
    return sorted(found)


def audited(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, received string")
    docs = docs.selectExpr("*", "1 as tree", "'x' as digest")  # other columns may have any name
    found = audit(docs, FIELDS, "lang", "doc_id", {"text": "received"}).collect()
    return sorted((str(r.id), r.leaf, r.subroot, r.root, r.proof_sha256, r.folded_root, r.verified) for r in found)


@pytest.mark.parametrize("upper", [8192, 8])
def test_proofs_equal_plain_trees(spark, monkeypatch, upper):
    monkeypatch.setattr(merkle_manifest, "UPPER_NODES", upper)
    rows = [(i * 7 % 1009, ["en", "en", "en", "fr", "É", None][i % 6], f"Text {i}", f"Text {i}" if i % 3 else f"text {i}")
            for i in range(1009)]
    rows += [(5000 + i, f"l{i:02}", None, None) for i in range(9)] + [(None, "en", "a", "a"), (3, "en", "b", "b"), (3, "en", "b", "b")]
    assert audited(spark, rows) == expected(rows)


def test_small_tables(spark):
    for rows in ([(1, "en", "", "")], [(1, None, None, "x"), (2, None, "B", "b")], [(1, "a", "x", "x"), (2, "b", "y", "Y")]):
        assert audited(spark, rows) == expected(rows)
    assert audited(spark, []) == []
