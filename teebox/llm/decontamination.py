"""Benchmark decontamination by a prefix-filtered join of word shingles.

A benchmark item is a set of windows of 13 consecutive words.  Wherever a
window stands in a document, so do all its three-word shingles.  It is enough
to look for its rarest one: shingles are ordered by how often they occur in the
documents, and only the first of each window is joined.  Positions then give
the place where the window would have to begin, and the words there are
compared one for one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from teebox.llm.words import plain_words
from teebox.sources.stages import run_table
from teebox.sources.tables import read_table

WINDOW = 13
SHINGLE = 3
#: Up to this many rows of two numbers, a benchmark's shingles are broadcast; beyond, Spark chooses the join.
BROADCAST_ROWS = 2_000_000


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``words, length, items``: each distinct window with the ids (as strings) of the items that have it.

    An item shorter than a window is one window; an item without words has none.
    """
    n = F.size("w")
    starts = F.when(n > 0, F.sequence(F.lit(1), F.greatest(n - window + 1, F.lit(1))))
    return (
        benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), plain_words(F.col("text")).alias("w"))
        .select("item", "w", F.explode(starts).alias("at"))
        .groupBy(F.slice("w", F.col("at"), window).alias("words"))
        .agg(F.array_sort(F.collect_set("item")).alias("items"))
        .withColumn("length", F.size("words"))
    )


def _shingles(words: Column) -> Column:
    """For every position, the word there and the two after it (null past the end)."""
    return F.arrays_zip(words.alias("a"), F.slice(words, 2, F.greatest(F.size(words), F.lit(1))).alias("b"), F.slice(words, 3, F.greatest(F.size(words), F.lit(1))).alias("c"))


def _bounded_broadcast(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def find_windows(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, text_hash, places``: where windows may begin in a document, their words not yet compared."""
    windows = run_table(benchmark_windows(benchmark, window).withColumn("window_id", F.monotonically_increasing_id()), "windows")
    size = F.least("length", F.lit(SHINGLE))
    own = run_table(
        windows.select("window_id", size.alias("size"), "words", F.posexplode(F.sequence(F.lit(1), F.col("length") - size + 1)).alias("offset", "at"))
        .select("window_id", "offset", "size", F.xxhash64(F.slice("words", F.col("at"), F.col("size")), "size").alias("shingle")), "shingles")

    # Items of one or two words are rare; only the shingle sizes that occur are looked for.
    sizes = sorted(r[0] for r in own.select("size").distinct().collect())
    key = [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]
    at = documents.select(*key, F.posexplode(_shingles(plain_words(F.col("text")))).alias("position", "s"))
    columns = ("s.a", "s.b", "s.c")
    hashes = [F.xxhash64(F.array(*columns[:n]), F.lit(n)) for n in sizes]
    found = at.select("doc_id", "text_hash", "position", F.explode(F.array(*hashes)).alias("shingle") if len(sizes) > 1 else
                      (hashes[0] if sizes else F.lit(0).cast("long")).alias("shingle"))
    found = run_table(found.join(_bounded_broadcast(own.select("shingle").distinct()), "shingle"), "matches")

    # A shingle that no document has rules out its windows: the rarest one of a window must occur.
    often = found.groupBy("shingle").count()
    rarest = (
        own.join(often, "shingle", "left").groupBy("window_id")
        .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "shingle", "offset")).alias("first"))
        .where("first.count > 0").select("window_id", "first.shingle", "first.offset")
    )
    begin = F.col("position") - F.col("offset")
    return (
        found.join(rarest, "shingle").where(begin >= 0).join(windows, "window_id")
        .groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct(begin.alias("begin"), "words", "items")).alias("places"))
    )


def mark_contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, percent: int = 5) -> DataFrame:
    """``documents`` with a new or replaced column ``benchmark_overlap``.

    It counts the document's words (``n_words``), those inside a window
    (``n_hit``) and the items that have such windows.  ``contaminated`` is
    true from ``percent`` hits per hundred words on.  Null and empty texts have
    no words and aren't contaminated; repeated rows are judged alike; items
    without an id count under an empty one.
    """
    places = find_windows(documents.select("doc_id", "text"), benchmark, window)
    places = places.select(F.col("doc_id").alias("for_id"), F.col("text_hash").alias("for_hash"), "places")
    row = documents.select(F.struct("*").alias("doc"))
    same = F.col("doc.doc_id").eqNullSafe(F.col("for_id")) & (F.xxhash64("doc.text") == F.col("for_hash"))
    joined = row.join(places, same, "left").select("doc", "places", plain_words(F.col("doc.text")).alias("words"))
    real = F.filter("places", lambda p: F.slice("words", p.begin + 1, F.size(p.words)) == p.words)
    joined = joined.select("doc", F.size("words").cast("long").alias("n_words"), F.when(F.col("places").isNotNull(), real).alias("places"))
    inside = F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(p.begin, p.begin + F.size(p.words) - 1))))
    items = F.array_sort(F.array_distinct(F.flatten(F.col("places.items"))))
    counted = joined.select("doc", "n_words", F.coalesce(F.size(inside), F.lit(0)).cast("long").alias("n_hit"), F.coalesce(items, F.array().cast("array<string>")).alias("items"))
    counted = counted.withColumn("n_hit", F.greatest("n_hit", F.lit(0)))
    overlap = F.struct("n_words", "n_hit", "items", ((F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words"))).alias("contaminated"))
    return counted.select(*(F.col(f"doc.`{c}`") for c in documents.columns if c != "benchmark_overlap"), overlap.alias("benchmark_overlap"))


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark words, items and verdict for every document."""
    marked = mark_contamination(read_table(spark, root, "documents").select("doc_id", "text"), read_table(spark, root, "benchmark"))
    found = F.col("benchmark_overlap")
    return marked.select(
        "doc_id", found.n_words.alias("n_words"), found.n_hit.alias("n_hit"), F.size(found["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(found["items"], ",").cast("binary"), 256).alias("items_sha256"), found.contaminated.alias("contaminated"))
