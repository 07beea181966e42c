"""Quality rules against definitions written out with regular expressions."""

from __future__ import annotations

import re

import numpy as np
from teebox.llm import quality_rules as rules

# All texts here are made up for the tests.
TEXTS = [
    None, "", " \n\t ", "one", "a b c d e a b c d e", "x y\u0085z \x1c tab\tand\x0bmore\r\nlines",
    "same line\nsame line\n\n  \nother\nsame line ", "## $5 & <b>|x|</b> 100%", "na " * 40, "é ü 漢字 \U0001f600 ok\n" * 3,
    "the cat sat on the mat and the cat sat on the rug",
]


def counts_by_definition(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))


def test_counts_follow_their_definitions():
    rng = np.random.default_rng(1)
    random = [" ".join(rng.choice(["a", "b\n", "cc", "\n"], n)) for n in range(60)]
    for text in TEXTS + random:
        assert rules.text_counts(text)[:5] == counts_by_definition(text), text


def test_forest_isolates_an_unusual_value_of_a_constant_feature():
    rng = np.random.default_rng(2)
    usual = np.column_stack([rng.normal(5, 1, 500), np.zeros(500)])
    forest = rules.IsolationForest.grow(usual, np.array([2.0, 0.0]), np.array([8.0, 1.0]))
    assert forest.score(np.array([[5.0, 0.9]]))[0] > np.quantile(forest.score(usual), 0.99)


def test_calibration_bounds_the_loss_of_good_rows():
    scores, good = np.arange(100) / 100, np.arange(100) < 60
    assert 0.58 <= rules.calibrate(scores, good, 0.05) < 0.61
    assert rules.calibrate(scores, np.ones(100, bool), 0.05) == float("inf")


def test_judging_keeps_other_columns_and_rejects_junk(spark):
    good = [(i, " ".join(f"word{(i * 7 + k) % 97}x{k}" for k in range(60)), "src") for i in range(80)]
    junk = [(100 + i, " ".join(f"w{(i * 5 + k) % 89}y{k}###" for k in range(60)), "src") for i in range(80)]
    odd = [(None, None, None), (500, "", "a"), (501, "only a few words", "a"), (1, good[1][1], "src")]
    docs = spark.createDataFrame(good + junk + odd, "doc_id bigint, text string, counts string")
    labels = spark.createDataFrame([(i, int(i < 100), 0) for i in [*range(80), *range(100, 180)]] + [(None, 1, None), (3, None, 0)], "doc_id bigint, quality int, toxic int")
    out = rules.judge(docs, labels)
    assert out.columns == ["doc_id", "text", "counts", "rules"]
    kept = {(r.doc_id, r.rules.kept) for r in out.collect()}
    assert out.count() == len(good + junk + odd)
    assert sum(k for i, k in kept if i is not None and i < 80) >= 78
    assert not any(k for i, k in kept if i is None or i >= 100)


def test_without_labels_only_base_rules_reject(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g h i j k"), (2, "a b")], "doc_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert {r.doc_id: r.rules.kept for r in rules.judge(docs, labels).collect()} == {1: True, 2: False}
    assert rules.judge(docs.limit(0), labels).count() == 0


def test_every_labelled_document_counts(spark):
    # Texts made up for the test; documents of a kind are alike, so the forest has a row for each.
    docs = spark.range(0, 50_000, 1, 4).selectExpr("id doc_id", "concat('some usual words that follow each other in a text here ', id) text")
    labels = docs.selectExpr("doc_id", "int(doc_id % 10 > 0) quality")
    forest, _ = rules.fit(docs, labels)
    assert 22_000 < forest.rows < 23_000


def test_leaf_counts_of_parts_add_up():
    rows = np.random.default_rng(3).normal(5, 1, (400, 2))
    low, high = np.array([2.0, 2.0]), np.array([8.0, 8.0])
    drawn = rules.IsolationForest.draw(low, high)
    parts = drawn.filled(drawn.counts(rows[:150]) + drawn.counts(rows[150:]))
    assert (parts.score(rows) == rules.IsolationForest.grow(rows, low, high).score(rows)).all()
