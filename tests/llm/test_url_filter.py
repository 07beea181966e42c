"""Rules for addresses, words in host names, and hosts judged by their words."""

from __future__ import annotations

from itertools import product

import pytest

from teebox.llm.url_filter import judge_urls, likeliest_words

SCHEMA = "page_id bigint, url string, html string, host string"
WORDS = "free casino spins and jackpot games news from the garden club about red roses"


def judged(spark, urls, **options):
    rows = [(i, u, f"<p class='x'>{WORDS}</p>", "") for i, u in enumerate(urls)]
    return {r["page_id"]: r for r in judge_urls(spark.createDataFrame(rows, SCHEMA), **options).collect()}


def test_host_path_and_rules(spark):
    cases = [
        ("http://Blog.Example.COM/en/1?x=/a", "blog.example.com", "/en/1", "example.com/en/", "block"),
        ("https://www.example.com/en/", "www.example.com", "/en/", "www.example.com/en/", "allow"),
        ("https://m.www.example.com/en/2", "m.www.example.com", "/en/2", "www.example.com/en/", "allow"),
        ("https://www.example.com/EN/", "www.example.com", "/EN/", "com/", "allow"),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
        ("http://a.net/fr/1#top", "a.net", "/fr/1", "net/fr/", "block"),
        ("http://a.net/de/1", "a.net", "/de/1", None, "allow"),
        ("http://example.com", "example.com", "", None, "allow"),
        ("http://example.com?u=http://b.net/fr/", "example.com", "", None, "allow"),
        ("example.com/en/", "", "", None, "allow"), (None, "", "", None, "allow"), ("", "", "", None, "allow"),
        ("x\ny://garden.org/a\nb", "garden.org", "/a\nb", None, "allow"),
        ("http://" + "ab" * 50000 + ".com/" + "c/" * 50000, "ab" * 50000 + ".com", "/" + "c/" * 50000, "com/", "allow"),
    ]
    found = judged(spark, [c[0] for c in cases])
    assert [tuple(found[i][c] for c in ("host", "path", "rule", "verdict")) for i in range(len(cases))] == [c[1:] for c in cases]


def test_words_of_hosts_decide_without_a_rule(spark):
    bad = [f"http://{a}casino{b}.org/play/{i}" for i, (a, b) in enumerate(product(["free", "red", "the"], ["spins", "games", "club"]))]
    good = [f"http://{a}{b}.org/read/{i}" for i, (a, b) in enumerate(product(["garden", "red", "the", "news"], ["roses", "club", "about"]))]
    unseen = ["http://freespins.org/play/7", "http://gardennews.org/read/7"]
    found = judged(spark, bad * 2 + good * 3 + unseen)
    verdicts = [found[i]["verdict"] for i in range(len(found))]
    assert verdicts == ["block"] * 18 + ["allow"] * 36 + ["block", "allow"]


def test_empty_table(spark):
    assert judged(spark, []) == {}


@pytest.mark.parametrize("name", ["redroses", "thecat", "xqz", "a", "theredxcat"])
def test_cut_is_the_likeliest_of_all(name):
    import math

    often, total = {"red": 9, "roses": 4, "the": 50, "there": 3, "cat": 5, "a": 30, "re": 1}, 102
    price = lambda w: math.log(often[w] / total) if w in often else math.log(10 / total) - len(w) * math.log(10)
    best = -math.inf
    for cuts in product([False, True], repeat=len(name) - 1):
        words, start = [], 0
        for i, cut in enumerate([*cuts, True], 1):
            if cut:
                words.append(name[start:i])
                start = i
        best = max(best, sum(map(price, words)))
    found = likeliest_words(name, often, total)
    assert "".join(found) == name and sum(map(price, found)) == pytest.approx(best)
