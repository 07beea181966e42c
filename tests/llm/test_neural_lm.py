"""Language-model scores: base scores by definition, normalised probabilities, and a gain on held-out text."""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from teebox.llm import neural_lm as lm


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def test_base_scores_follow_their_definition(spark, monkeypatch):
    monkeypatch.setattr(lm, "HELD_WORDS", 5)
    monkeypatch.setattr(lm, "CLASS_SHARE", 0.1)
    texts = [None, "", "A a b\u0085 c", "É é d d d", "new words here", "a b a b f g h"] * 3
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    held_out = lambda i: zlib.crc32(str(i).encode()) % 5 == 1
    training = docs.where(F.col("doc_id").isin([i for i, _ in rows if not held_out(i)]))
    count = Counter(t for i, text in rows if not held_out(i) for t in tokens(text))
    total = sum(count.values())
    for r in lm.score_documents(docs, training).collect():
        own = tokens(texts[r.doc_id])
        expected = sum(math.log10((count[t] + 0.5) / (total + 0.5 * (len(count) + 1))) for t in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(t in count for t in own), total)
        assert math.isclose(r.base_score, expected, rel_tol=1e-9) and r.score < 0


def test_probabilities_sum_to_one():
    model = lm.LogBilinear.start(np.arange(1.0, 9.0))
    every = np.arange(8)
    assert math.isclose((10 ** model.log10(np.full(8, 3), np.full(8, 5), every)).sum(), 1, rel_tol=1e-5)


def test_probabilities_sum_to_one_over_groups_of_classes():
    model = lm.LogBilinear.start(1e6 / np.arange(1.0, 2001.0))
    assert 20 < len(model.starts) < 60
    assert math.isclose((10 ** model.log10(np.full(2000, 3), np.full(2000, 1500), np.arange(2000))).sum(), 1, rel_tol=1e-4)


def test_word_probabilities_sum_to_one_with_shared_classes(spark, monkeypatch):
    monkeypatch.setattr(lm, "HELD_WORDS", 40)
    monkeypatch.setattr(lm, "CLASS_SHARE", 0.018)
    monkeypatch.setattr(lm, "SHARED", 4)
    words = [f"w{i}" for i in range(90)]
    training = spark.createDataFrame([(i, " ".join(words[: 3 * i])) for i in range(31)], "doc_id bigint, text string")
    texts = spark.createDataFrame(list(enumerate(["", *words])), training.schema)
    scores = [10 ** r.score for r in lm.score_documents(texts, training).orderBy("doc_id").collect()]
    vocabulary, _ = lm.learn_vocabulary(training)
    model, end = lm.train_model(training, vocabulary), vocabulary.classes
    # A one-word text is the word after two ends, then an end; the probabilities of unseen words are left over.
    homes = np.array([vocabulary.encode([w.encode()])[1][0] for w in words])
    ends = 10 ** model.log10(homes, np.full(90, end), np.full(90, end))
    unseen = 0.5 * 10 ** (model.log10(np.full(4, end), np.full(4, end), end + 1 + np.arange(4)) - vocabulary.division()[end + 1 :])
    assert 0 < vocabulary.classes < 40
    assert math.isclose(scores[0] + (np.array(scores[1:]) / ends).sum() + unseen.sum(), 1, rel_tol=1e-4)


def test_classes_do_not_depend_on_the_size_of_the_corpus(spark, monkeypatch):
    monkeypatch.setattr(lm, "CLASS_SHARE", 0.02)
    once = spark.createDataFrame([(i, " ".join(f"w{j}" for j in range(i))) for i in range(60)], "doc_id bigint, text string")
    small, large = lm.learn_vocabulary(once)[0], lm.learn_vocabulary(once.crossJoin(spark.range(7).select()))[0]
    assert 7 * small.tokens == large.tokens and small.ranks.keys() == large.ranks.keys()
    assert small.classes == large.classes > 0 and (small.homes == large.homes).all()


def test_every_frequent_word_is_a_class_that_learns(spark, monkeypatch):
    monkeypatch.setattr(lm, "CLASS_SHARE", 1e-4)
    text = " ".join(f"w{i}" for i in range(1500))
    training = spark.createDataFrame([(i, text) for i in range(60)] + [(99, "rare words")], "doc_id bigint, text string")
    vocabulary, _ = lm.learn_vocabulary(training)
    assert vocabulary.classes == 1500
    start, model = lm.LogBilinear.start(vocabulary.class_counts()), lm.train_model(training, vocabulary)
    assert (model.last[:1500] != start.last[:1500]).any(1).all() and (model.target[:1500] != start.target[:1500]).any(1).all()


def test_network_beats_word_frequencies_on_held_out_text(spark, data_dir):
    scored = lm.document_scores(spark, os.path.join(data_dir, "sf0.1")).where("held_out")
    base, score = scored.agg(F.sum("base_score"), F.sum("score")).first()
    assert score > 0.975 * base


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert lm.score_documents(none, none).count() == 0
    some = spark.createDataFrame([(1, "a b"), (None, None)], none.schema)
    assert [r.n_known for r in lm.score_documents(some, none).collect()] == [0, 0]
