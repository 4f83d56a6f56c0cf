"""Near-duplicate components against a comparison of all pairs."""

import random

import numpy as np
import xxhash

from changeflow.llm.components import least_members
from changeflow.llm.simhash import fingerprint, fingerprint_links, group_links, near_duplicates


def parts_of(values, radius):
    label = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if (a ^ b).bit_count() <= radius and label[i] != label[j]:
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    return label


def clustered(rng, n):
    """Distinct fingerprints in tight clusters, so that chains of links arise."""
    centres = [rng.getrandbits(64) for _ in range(n // 20 + 1)]
    found = {0, 2**64 - 1}
    while len(found) < n:
        value = rng.choice(centres)
        for _ in range(rng.randrange(6)):
            value ^= 1 << rng.randrange(64)
        found.add(value)
    return sorted(found)


def test_fingerprint_is_the_majority_of_the_shingle_hashes():
    assert fingerprint(None) == fingerprint(" \n") == 0
    assert fingerprint("One TWO") == xxhash.xxh64_intdigest(b"one two", 42)
    hashes = [xxhash.xxh64_intdigest(x, 42) for x in (b"a b c", b"b c \xc3\x89")]
    assert fingerprint("A  b\tC É") == hashes[0] & hashes[1]


def test_bit_planes_find_the_parts_of_groups():
    for radius in (0, 1, 3, 5):
        rng = random.Random(radius)
        values = clustered(rng, 150)
        rng.shuffle(values)
        groups = np.sort(np.array([rng.randrange(3) for _ in values]))
        a, b = group_links(np.array(values, np.uint64), groups, radius)
        assert len(a) < len(values) and all((values[i] ^ values[j]).bit_count() <= radius for i, j in zip(a, b))
        label = list(range(len(values)))
        for _ in label:
            for i, j in zip(a, b):
                label[i] = label[j] = min(label[i], label[j])
        for g in range(3):
            own = np.flatnonzero(groups == g)
            assert [label[i] - own[0] for i in own] == parts_of([values[i] for i in own], radius)


def test_links_connect_all_near_fingerprints(spark):
    values = clustered(random.Random(9), 300)
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    nodes = spark.createDataFrame(list(enumerate(signed)), "node long, bits long")
    expected = parts_of(values, 3)
    for group_size in (4096, 4):
        found = dict(least_members(fingerprint_links(nodes, 3, group_size)).collect())
        assert [found.get(i, i) for i in range(len(values))] == expected


def test_long_chains_end_in_their_least_member(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(99, 98), (98, 99), (5, 5)], "x long, y long")
    found = dict(least_members(edges).collect())
    assert found == {i: 0 for i in range(61)} | {98: 98, 99: 98}


def test_odd_rows(spark):
    rows = [(5, None), (4, ""), (7, "a b c d"), (7, "a b c d"), (3, "A b  c d"), (None, "a b c d"), (None, "x"), (8, "z " * 30_000)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.component_id) for r in got if r.component_id is not None) == [
        ("3", 3), ("4", 4), ("5", 4), ("7", 3), ("7", 3), ("8", 8), ("None", 3)]
    assert len(got) == len(rows)
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
