"""License findings: base phrases against a word-by-word search, signature rules on known notices."""

from __future__ import annotations

import itertools
import re

import pytest
from teebox.llm import license_scan as scan


def places_by_words(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(i, label) for phrase, label in scan.PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    return len(words), sorted(i for i, _ in found), ",".join(sorted({label for _, label in found}))


def test_phrases_match_a_word_by_word_search():
    bits = ["CC", "by", "MIT", "License", "apache", "É", "gnu general public", "x_y"]
    texts = [None, "", "cc by cc by", "Emit license", *("-".join(p) for p in itertools.product(bits, repeat=4))]
    for text in texts:
        got = scan.scan_text(text)
        n, starts, labels = places_by_words(text)
        assert (got["n_words"], got["n_base"], got["base_labels"]) == (n, len(starts), labels), text
        assert (got["first_word"], got["last_word"]) == ((starts[0], starts[-1]) if starts else (None, None)), text
        assert set(filter(None, labels.split(","))) <= set(got["labels"].split(",")) and 0 <= got["score"] <= 1


@pytest.mark.parametrize(("text", "labels"), [
    ("// SPDX-License-Identifier: BSD-3-Clause", ["bsd-3-clause"]),
    ("Licensed under the Apache License, Version 2.0 (the License)", ["apache-2.0"]),
    ("under the GNU Lesser General Public License, version 2.1", ["lgpl-2.1"]),
    ("See https://www.mozilla.org/MPL/2.0/", ["mpl-2.0"]),
    ("http://creativecommons.org/licenses/by-nc-sa/4.0/", ["cc-by-nc-sa"]),
    ("Under the Expat License", ["mit"]),
    ("See the X11 license", ["mit"]),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", ["mit"]),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that", ["bsd"]),
    ("licensed under GPLv3", ["gpl-3.0"]), ("Licensed under Apache 2.0.", ["apache-2.0"]), ("GNU GPL v3", ["gpl-3.0"]),
    ("Released under the BSD license", ["bsd"]), ("the new BSD license", ["bsd-3-clause"]), ("MIT licence", ["mit"]), ("CC BY-SA 4.0", ["cc-by-sa"]),
    ("CC-BY-NC-SA", ["cc-by-nc-sa"]), ("LGPL v2.1 or GPL-2", ["lgpl-2.1", "gpl-2.0"]), ("gpl 35 apache 29", []),
    ("This text has no license at all.", []),
])
def test_signatures_and_suppression(text, labels):
    assert [d["label"] for d in scan.scan_text(text)["detections"]] == labels


def test_there_are_hundreds_of_rules_in_order_of_kind():
    assert len(scan.RULES) > 200
    assert [r.priority for r in scan.RULES] == sorted(r.priority for r in scan.RULES)


def alternatives(pattern):
    """What a pattern made of words, groups and optional parts can match, at its shortest."""
    pattern = re.sub(r"\(\?<?=.\)|\\[dw][*+]?|\[[^]]*\]", "_", pattern)
    pattern = re.sub(r"(?<=[a-z0-9_ ])\?", "", pattern)
    while inner := re.search(r"\(\?:([^()]*)\)(\??)", pattern):
        options = [""] if inner[2] else inner[1].split("|")
        return [x for option in options for x in alternatives(pattern[: inner.start()] + option + pattern[inner.end() :])]
    return pattern.split("|")


def test_every_keyword_occurs_in_all_that_its_rule_matches():
    for rule in scan.RULES:
        assert all(rule.keyword.decode() in text for text in alternatives(rule.pattern.pattern.decode())), rule


def test_frame_keeps_rows_and_columns(spark):
    docs = spark.createDataFrame([(1, None, 5), (1, None, 5), (None, "MIT License " * 50_000, 6)], "doc_id bigint, text string, score int")
    rows = scan.scan_licenses(docs).orderBy("score").collect()
    assert [r.licenses.n_base for r in rows] == [0, 0, 50_000] and [r.score for r in rows] == [5, 5, 6]
    assert scan.scan_licenses(docs.limit(0)).count() == 0
