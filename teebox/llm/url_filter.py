"""Pages judged by their address: listed rules first, then a classifier of the words in host and path.

Host names run words together.  A unigram model of the pages' own text splits
them: of all ways to cut a name, Viterbi's algorithm finds the one whose words are
likeliest.  A multinomial naive Bayes model then scores the words.  It learns from
the addresses themselves: hosts that name an unwanted topic are its examples of
what to block, all others of what to allow.  So it also finds hosts that name no
such topic but use the words that such hosts do.

Word counts, words of hosts and scores stay distributed tables.  Addresses that
differ only in numbers are scored once.
"""

from __future__ import annotations

import math
import re
import sys
from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from teebox.llm.words import lower_ascii
from teebox.sources.stages import run_table
from teebox.sources.tables import read_table

# Ship this module's code with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Host with the start of a path, and the verdict on all addresses below; the longest that fits wins.
RULES = (
    ("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
    ("net/es/", "block"), ("net/fr/", "block"),
)
#: Host words that name an unwanted topic.
UNWANTED = (
    "adult", "bet", "bets", "betting", "bingo", "casino", "escort", "gambling", "jackpot", "nude", "poker", "porn",
    "sex", "slots", "warez", "xxx",
)
LONGEST_WORD = 20
#: A part of a host name has at most 63 characters.  A longer run of letters is no name, and stays whole.
LONGEST_NAME = 63
_TAG, _WORD = re.compile(r"<[^>]*>"), re.compile(r"[^\W\d_]+")


def host_of(url: Column) -> Column:
    """From after the first ``://`` up to the path, A-Z in lower case; empty if there is none."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """From the end of the host up to the query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """``rule, verdict`` of the longest rule that fits a host or one of its subdomains; null without one."""
    fitting = []
    for rule, verdict in sorted(rules, key=lambda r: -len(r[0])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        fitting.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fitting, F.lit(None).cast("struct<rule: string, verdict: string>"))


def text_words(pages: DataFrame) -> DataFrame:
    """``word, often``: how often each word stands in the text of all pages."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            often: Counter[str] = Counter()
            for html in batch.column("html"):
                often.update(_WORD.findall(_TAG.sub(" ", (html.as_py() or "").lower())))
            words = [w for w in often if len(w) <= LONGEST_WORD]
            yield pa.record_batch([pa.array(words, pa.string()), pa.array([often[w] for w in words], pa.int64())], ["word", "often"])

    return pages.select("html").mapInArrow(count, "word string, often bigint").groupBy("word").agg(F.sum("often").alias("often"))


def likeliest_words(name: str, often: dict[str, int], total: int) -> list[str]:
    """``name`` cut into the words with the highest product of probabilities.

    A string that is no known word costs more the longer it is.
    """
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        options = []
        for start in range(max(0, end - LONGEST_WORD), end):
            known = often.get(name[start:end])
            chance = math.log(known / total) if known else math.log(10 / total) - (end - start) * math.log(10)
            options.append((best[start][0] + chance, start))
        best.append(max(options))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def split_names(names: DataFrame, words: DataFrame) -> DataFrame:
    """``name, words`` for every distinct ``name``, by the counts in ``words``."""
    total = words.agg(F.sum("often")).first()[0] or 1
    short = names.where(F.char_length("name") <= LONGEST_NAME)
    starts = short.select("name", F.explode(F.sequence(F.lit(1), F.char_length("name"))).alias("start"))
    lengths = F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), F.char_length("name") - F.col("start") + 1))
    parts = starts.select("name", "start", F.explode(lengths).alias("n")).select("name", F.substring("name", F.col("start"), F.col("n")).alias("word"))
    known = parts.distinct().join(words, "word").groupBy("name").agg(F.map_from_entries(F.collect_list(F.struct("word", "often"))).alias("often"))

    @F.arrow_udf(from_arrow_type(pa.list_(pa.string())))
    def cut(whole: pa.Array, often: pa.Array) -> pa.Array:
        found = [[n] if len(n) > LONGEST_NAME else likeliest_words(n, dict(o or ()), total) for n, o in zip(whole.to_pylist(), often.to_pylist())]
        return pa.array(found, pa.list_(pa.string()))

    return names.join(known, "name", "left").select("name", cut("name", "often").alias("words"))


def word_weights(tokens: DataFrame) -> DataFrame:
    """``word, weight``: log of how much likelier a word is in an address to block; ``tokens`` has ``word, n, unwanted``.

    Either share is smoothed towards the word's share in all addresses, with the
    weight of one occurrence per distinct word.
    """
    counts = run_table(tokens.groupBy("word").agg(
        F.sum(F.when(F.col("unwanted"), F.col("n")).otherwise(0)).alias("bad"),
        F.sum(F.when(F.col("unwanted"), 0).otherwise(F.col("n"))).alias("good")), "word-counts")
    words, bad, good = counts.agg(F.count("*"), F.sum("bad"), F.sum("good")).first()
    usual = (F.col("bad") + F.col("good")) * (words / max(1, (bad or 0) + (good or 0)))
    share = lambda column, total: F.log((F.col(column) + usual) / float((total or 0) + words))
    return counts.select("word", (share("bad", bad) - share("good", good)).alias("weight"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, unwanted: Sequence[str] = UNWANTED) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` for every row of ``pages``.

    ``score`` is the model's log odds for blocking.  It decides where no rule fits.
    An address that is null or has no ``://`` has an empty host and path, and is
    judged by the model alone; so is one without any word.  ``pages`` needs ``page_id``,
    ``url`` and ``html``; repeated rows and ids stay as they are.
    """
    numbers = r"[0-9]+"
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    urls = run_table(urls.withColumn("kind", F.regexp_replace(F.lower("path"), numbers, "0")), "urls")
    kinds = run_table(urls.groupBy("host", "kind").agg(F.count("*").alias("n")).withColumn("id", F.monotonically_increasing_id()), "kinds")

    letters = F.lit(r"(\p{L}+)")
    named = kinds.select("id", "n", F.explode(F.regexp_extract_all("host", letters)).alias("name"))
    split = run_table(split_names(named.select("name").distinct(), run_table(text_words(pages), "text-words")), "names")
    in_host = named.join(split, "name").select("id", "n", F.explode("words").alias("word"))
    in_path = kinds.select("id", "n", F.explode(F.regexp_extract_all("kind", F.lit(r"(\p{L}+|0)"))).alias("word"))
    topics = run_table(in_host.groupBy("id").agg(F.max(F.col("word").isin(*unwanted)).alias("unwanted")), "topics")
    tokens = run_table(in_host.union(in_path).join(topics, "id", "left").withColumn("unwanted", F.coalesce("unwanted", F.lit(False))), "url-words")

    bad, every = kinds.join(topics, "id", "left").agg(F.sum(F.when(F.col("unwanted"), F.col("n")).otherwise(0)), F.sum("n")).first()
    prior = math.log(((bad or 0) + 1) / ((every or 0) - (bad or 0) + 1))
    scores = tokens.join(run_table(word_weights(tokens), "weights"), "word").groupBy("id").agg(F.sum("weight").alias("weight"))
    scored = kinds.join(scores, "id", "left").select("host", "kind", (F.coalesce("weight", F.lit(0.0)) + prior).alias("score"))
    rule = rule_for(F.col("host"), F.col("path"), rules)
    judged = urls.join(run_table(scored, "scores"), ["host", "kind"]).withColumn("r", rule)
    verdict = F.coalesce("r.verdict", F.when(F.col("score") > 0, F.lit("block")).otherwise(F.lit("allow")))
    return judged.select("page_id", "host", "path", "r.rule", verdict.alias("verdict"), "score")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every address of the pages table."""
    return judge_urls(read_table(spark, root, "pages"))
