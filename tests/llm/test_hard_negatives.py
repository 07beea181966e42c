"""Mined negatives against a plain search over all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from teebox.llm import hard_negatives
from teebox.llm.hard_negatives import Tree, mine_hard_negatives

SCHEMA = "vec_id bigint, embedding array<double>, label int, x string"


def by_all_pairs(rows, step):
    usable = {}
    for i, vector, label, _ in sorted((r for r in rows if None not in r[:3]), key=lambda r: (r[0], r[2]), reverse=True):
        if all(c is not None and math.isfinite(c) for c in vector):
            usable[i] = ([math.floor(256 * c) for c in vector], label)
    score = lambda a, b: sum(p * q for p, q in zip(usable[a][0], usable[b][0]))
    found = []
    for a in (i for i in usable if i % step == 0):
        ranked = sorted((-score(a, b), b) for b in usable if b != a)
        same = [(s, b) for s, b in ranked if usable[b][1] == usable[a][1]][:5]
        for s, p in same:
            fits = [(n, b) for n, b in ranked if usable[b][1] != usable[a][1] and 50 * -s <= 100 * -n <= 95 * -s]
            found += [(a, p, k, b, -s, -n) for k, (n, b) in enumerate(fits[:3], 1)]
    return sorted(found)


def mined(spark, rows, step=5):
    frame = spark.createDataFrame(rows, SCHEMA)
    return sorted(tuple(r) for r in mine_hard_negatives(frame, F.col("vec_id") % step == 0).collect())


@pytest.mark.parametrize("numbers", [2**18, 400])
def test_negatives_match_all_pairs(spark, monkeypatch, numbers):
    """Clustered vectors with ties and copies, in one block and in many."""
    monkeypatch.setattr(hard_negatives, "BLOCK_NUMBERS", numbers)
    random = np.random.default_rng(3)
    centres = random.normal(size=(6, 4))
    vectors = centres[random.integers(0, 6, 300)] + random.normal(size=(300, 4)) * 0.05
    vectors[40:80] = vectors[7]
    rows = [(i, v.round(2).tolist(), int(random.integers(0, 3)), "") for i, v in enumerate(vectors)]
    expected = by_all_pairs(rows, 5)
    assert len(expected) > 300
    assert mined(spark, rows) == expected


def test_odd_rows(spark):
    """Unusable rows take no part, short vectors and zero vectors do, and a repeated row counts once."""
    rows = [
        (0, [1.0, 0.5], 1, "a"), (0, [1.0, 0.5], 1, "b"), (1, [1.0], 1, None), (2, [0.7, 0.1], 2, None), (3, [0.6], 2, None),
        (4, None, 1, None), (6, [None, 1.0], 1, None), (7, [math.nan, 1.0], 2, None), (8, [math.inf], 2, None),
        (9, [0.7, 0.1], None, None), (None, [0.7, 0.1], 2, None), (11, [0.0, 0.0], 2, None), (12, [1e300], 2, None), (5, [], 3, None),
    ]
    assert mined(spark, rows) == by_all_pairs([r for r in rows if r[0] != 12 and r[3] != "b"], 5)
    assert mined(spark, []) == []


def test_large_numbers_stay_exact(spark):
    rows = [(0, [3e5, 1.0], 0, ""), (1, [3e5, 2.0], 0, ""), (2, [2.5e5, 1 / 256], 1, ""), (3, [2.5e5, 2 / 256], 1, "")]
    assert mined(spark, rows) == by_all_pairs(rows, 5)


def test_bounds_hold_below_every_node():
    random = np.random.default_rng(5)
    centres = random.normal(size=(20, 3)) * 100
    x = np.floor(centres[random.integers(0, 20, 2000)] + random.normal(size=(2000, 3)))
    tree, queries = Tree(x), np.floor(random.normal(size=(7, 3)) * 90)
    assert sum(map(len, tree.children)) > 20
    low, high = tree.bounds(np.arange(len(tree.members)), queries)
    for node, members in enumerate(tree.members):
        scores = queries @ x[members].T
        assert (low[:, node] <= scores.min(axis=1)).all() and (high[:, node] >= scores.max(axis=1)).all()
        if len(tree.children[node]):
            assert sorted(np.concatenate([tree.members[c] for c in tree.children[node]])) == sorted(members)
