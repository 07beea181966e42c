"""Near-duplicate groups against all pairs compared by definition."""

from __future__ import annotations

import re

import numpy as np
import pytest
from teebox.llm import near_duplicates as near
from teebox.llm.components import connected_components


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def smallest_reachable(nodes, links):
    least = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return least


def groups_by_definition(rows):
    sets = {i: shingles(t) for i, t in rows if i is not None}
    ids = sorted(sets)
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    return {i: (len(sets[i]), c, i == c) for i, c in smallest_reachable(ids, links).items()}


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_match_all_pairs(spark, seed):
    rng = np.random.default_rng(seed)
    vocabulary = [f"w{i}" for i in range(3000)]
    passage, texts = list(rng.choice(vocabulary, 40)), [None, "", " \n", "a b", "A  b", "a b c", "one two three four five", "One two three four five"]
    for _ in range(25):  # groups of edits around a text, with similarities on both sides of the limit
        base = list(rng.choice(vocabulary, rng.integers(5, 300)))
        for _ in range(rng.integers(1, 14)):
            own = list(base)
            for at in rng.integers(0, len(own), rng.integers(0, 1 + len(own) // 40)):
                own[at] = str(rng.choice(vocabulary))
            texts.append(" ".join(own + passage * int(rng.integers(0, 2))))
    rows = [(int(i), t) for i, t in zip(rng.permutation(len(texts)), texts)]
    got = {r.doc_id: tuple(r)[1:] for r in near.find_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got == groups_by_definition(rows)


@pytest.mark.parametrize(("words", "added"), [(35, 10), (260, 85)])
def test_pairs_on_both_sides_of_a_sketch_width_are_linked(spark, words, added):
    rows = [(2 * i + j, " ".join(f"w{i}x{k}" for k in range(words + j * added))) for i in range(40) for j in (0, 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {r.doc_id: r.component_id for r in near.find_near_duplicates(docs).collect()} == {i: i - i % 2 for i, _ in rows}
    apart = docs.selectExpr("doc_id as id", "doc_id as component")
    assert {(r.a, r.b) for r in near.pairs_across(apart, docs).collect()} == {(i, i + 1) for i in range(0, 80, 2)}


def test_a_common_template_doesnt_list_all_pairs(spark):
    """300 shared words and 60 of each document's own: just below the limit.  A few documents share more."""
    template = " ".join(f"t{k}" for k in range(300))
    own = lambda i: " ".join(f"o{i}x{k}" for k in range(60))
    rows = [(i, f"{template} {own(i)}") for i in range(300)] + [(300 + i, f"{template} {own(i)} end") for i in range(0, 20)]
    rows += [(400 + i, f"{template[: 4 * 250]} {own(900 + i)}") for i in range(40)] + [(500, template)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    pairs = near.pairs_across(docs.selectExpr("doc_id as id", "doc_id as component"), docs)
    assert pairs.count() < len(rows)
    got = {r.doc_id: tuple(r)[1:] for r in near.find_near_duplicates(docs).collect()}
    assert got == groups_by_definition(rows)


def test_odd_rows(spark):
    long = " ".join(map(str, range(50_000)))
    rows = [(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (9, long), (8, long + " end")]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id bigint, text string, component bigint, set_id string")
    got = sorted((tuple(r) for r in near.find_near_duplicates(docs).collect()), key=str)
    assert got == sorted([(None, 2, None, True), (3, 2, 3, True), (3, 2, 3, True), (8, 49_997, 8, True), (9, 49_996, 8, False)], key=str)
    assert near.find_near_duplicates(docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 160)] + [(300, 299), (299, 300), (5, 5)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(chain, "a bigint, b bigint")).collect()}
    assert found == smallest_reachable({x for e in chain for x in e}, chain)
