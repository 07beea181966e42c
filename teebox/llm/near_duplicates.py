"""Near-duplicate documents by bottom-k sketches.

A document is its set of distinct five-word shingles.  One hash function
orders all shingles, and each document keeps its ``SKETCH`` smallest.  Inverted
lists of these retained values bring documents together; the sketch of a
pair's union estimates their similarity; and the full sets confirm each link.

Nothing lists all pairs of a group.  Documents with equal sets count once.
Each document is indexed only under its rarest retained values, as many as a
similar pair must share one of, so a passage that many unlike documents quote
brings none together.  Each inverted list is first compared with one of its
documents only.  Documents that this leaves apart are then compared by their
full sets: all pairs at rare shingles, but at frequent ones, such as those of a
common template, only with one document for each set of frequent shingles.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from teebox.llm.components import connected_components
from teebox.sources.stages import run_table
from teebox.sources.tables import read_table

SHINGLE = 5
PERCENT = 75
#: Retained values of a sketch, and how many of them two similar sets share but for a chance of one in five million.
SKETCH, SHARED = 32, 11
#: A shingle of more documents than this is frequent; pairs aren't listed there.
FEW = 32
#: Estimates from 32 values have a standard deviation of 0.08 for a pair at the limit, so such a pair is six of them above this.
LEAST_ESTIMATE = 0.3
BROADCAST_ROWS = 2_000_000
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_SET = pa.struct([("n_shingles", pa.int64()), ("set_id", pa.binary()), ("sketch", pa.list_(pa.int64()))])


def shingle_hashes(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a whole text.

    A text of fewer than five words has one shingle, all of it; a text without
    words has none.
    """
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return np.empty(0, np.uint64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE, len(words))
    mixed = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ hashed[i : len(words) - width + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def _sketch(text: str, width: int | None) -> Column:
    """``n_shingles``, ``set_id`` (equal for equal sets) and the ``width`` smallest hashes (None: all) of a text column."""
    @F.arrow_udf(from_arrow_type(_SET))
    def sketch(texts: pa.Array) -> pa.Array:
        sizes, ids, kept = [], [], [np.empty(0, np.uint64)]
        for value in texts:
            hashes = shingle_hashes(value.as_py())
            sizes.append(len(hashes))
            ids.append(xxhash.xxh3_128_digest(hashes.tobytes()))
            kept.append(hashes[:width].copy())
        ends = pa.array(np.cumsum([len(k) for k in kept]), pa.int32())
        sketches = pa.ListArray.from_arrays(ends, np.concatenate(kept).view(np.int64))
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()), sketches], fields=list(_SET))

    return sketch(text)


@lru_cache(maxsize=32)
def _cached_hashes(text: str | None) -> np.ndarray:
    """For runs of pairs that share a document."""
    return shingle_hashes(text)


@F.arrow_udf(from_arrow_type(pa.bool_()))
def _similar_udf(left: pa.Array, right: pa.Array) -> pa.Array:
    found = []
    for a, b in zip(left, right):
        x, y = _cached_hashes(a.as_py()), _cached_hashes(b.as_py())
        shared = len(np.intersect1d(x, y, assume_unique=True))
        found.append(100 * shared >= PERCENT * (len(x) + len(y) - shared))
    return pa.array(found, pa.bool_())


def rare_values(sets: DataFrame, width: int, shared: int) -> DataFrame:
    """``value, id, n``: every set under the rarest values of its sketch, without those that no other set has.

    A set isn't indexed under values with fewer left, rarest first, than a similar pair shares.
    """
    values = sets.select("id", "n", F.explode("sketch").alias("value"))
    common = run_table(values.groupBy("value").agg(F.count("*").alias("often")).where("often > 1"), "common")
    per_set = values.join(common, "value").groupBy("id", "n").agg(F.array_sort(F.collect_list(F.struct("often", "value"))).alias("v"))
    listed = per_set.select("id", "n", F.size("v").alias("size"), F.posexplode("v.value").alias("at", "value"))
    # A similar set can be larger by a third; only if that fits a sketch too do both sketches hold all that is shared.
    least = F.when(F.col("n") <= width * PERCENT / 100, F.col("n") * PERCENT / 100).otherwise(shared)
    return listed.where(F.col("size") - F.col("at") >= least).select("value", "id", "n")


def confirmed(pairs: DataFrame, sets: DataFrame, documents: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets are similar enough."""
    of = lambda side: sets.select(F.col("id").alias(side), F.col("sketch").alias(f"sketch_{side}"))
    both = pairs.join(of("a"), "a").join(of("b"), "b")
    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, SKETCH)
    shared = F.size(F.array_intersect(F.array_intersect("sketch_a", "sketch_b"), union))
    likely = run_table(both.where(shared >= LEAST_ESTIMATE * F.size(union)).select("a", "b"), "likely")
    needed = likely.select(F.col("a").alias("doc_id")).union(likely.select("b")).distinct()
    needed = F.broadcast(needed) if likely.count() <= BROADCAST_ROWS else needed
    texts = run_table(documents.select("doc_id", "text").join(needed, "doc_id", "left_semi"), "texts")
    full = likely.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return run_table(full.where(_similar_udf("text_a", "text_b")).select("a", "b").distinct(), "links")


def _close(a: str, b: str) -> Column:
    """Whether sets of these sizes can be similar."""
    return 100 * F.least(a, b) >= PERCENT * F.greatest(a, b)


def pairs_across(groups: DataFrame, documents: DataFrame) -> DataFrame:
    """``a, b``: pairs of documents ``id`` that link all similar ones in different groups ``component``.

    With shingles in order of rarity, two similar sets first meet within the prefix of
    either.  If they meet at a rare shingle, the pair is listed.  If not, they share
    frequent shingles only, and each is at least as similar to the smallest set with the
    other's frequent shingles.  So it is compared with that one, which is linked likewise.
    """
    few = F.broadcast(groups) if groups.count() <= BROADCAST_ROWS else groups
    rows = documents.select(F.col("doc_id").alias("id"), "text").join(few, "id", "left_semi").select("id", _sketch("text", None).alias("s"))
    # A plain explode would filter on its input, and so sketch all documents before the others are dropped.
    values = run_table(rows.select("id", F.col("s.n_shingles").alias("n"), F.explode_outer("s.sketch").alias("value")), "shingles")
    often = run_table(values.groupBy("value").agg(F.count("*").alias("often")).where("often > 1"), "often")
    shared = values.join(often, "value").groupBy("id", "n").agg(F.array_sort(F.collect_list(F.struct("often", "value"))).alias("v"))
    common = F.transform(F.filter("v", lambda x: x.often > FEW), lambda x: x.value)
    # Shingles that no other set has come first in the order.
    prefix = F.col("n") - F.ceil(F.col("n") * PERCENT / 100) + 1 - (F.col("n") - F.size("v"))
    listed = F.transform(F.slice("v", 1, F.greatest(prefix, F.lit(0)).cast("int")), lambda x, i: F.struct(x.often.alias("often"), x.value.alias("value"), F.get(F.col("v.value"), i - 1).alias("before"), (F.size("v") - i).alias("rest")))
    sets = shared.join(groups.distinct(), "id").select("id", "n", "component", F.struct(F.xxhash64(common), F.xxhash64(common, F.lit(1))).alias("common"), listed.alias("v"))
    sets = run_table(sets, "prefixes")
    smallest = run_table(sets.groupBy("common").agg(F.min(F.struct("n", "id")).alias("s")).select("s.id").distinct(), "smallest")

    one, other = (sets.select("id", "n", "component", F.inline("v")).select("value", "often", *(F.col(c).alias(f"{c}_{side}") for c in ("before", "rest", "id", "n", "component"))) for side in "ab")
    # From where they first meet, either set must have enough shingles left for all that similar sets share.
    enough = (100 + PERCENT) * F.least("rest_a", "rest_b") >= PERCENT * (F.col("n_a") + F.col("n_b"))
    # Where both sets have the same value before this one, they have met there.
    first = F.coalesce(F.col("before_a") != F.col("before_b"), F.lit(True))
    apart = (F.col("component_a") != F.col("component_b")) & _close("n_a", "n_b") & enough & first
    rare = one.where(F.col("often") <= FEW).join(other.drop("often"), "value").where(apart & (F.col("id_a") < F.col("id_b")))
    frequent = one.where(F.col("often") > FEW).join(run_table(other.drop("often").join(smallest.toDF("id_b"), "id_b"), "stand-ins"), "value").where(apart)
    return rare.select("id_a", "id_b").union(frequent.select("id_a", "id_b")).select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")).distinct()


def link_sets(sets: DataFrame, documents: DataFrame) -> DataFrame:
    """``id, component`` for every set that is linked with another."""
    index = run_table(rare_values(sets, SKETCH, SHARED), "index")
    centre = index.groupBy("value").agg(F.min(F.struct("id", "n")).alias("centre"))
    stars = run_table(
        index.join(centre, "value").where((F.col("id") != F.col("centre.id")) & _close("n", "centre.n"))
        .select(F.col("centre.id").alias("a"), F.col("id").alias("b")).distinct(), "stars")
    links = confirmed(stars, sets, documents)

    grouped = index.join(connected_components(links), "id", "left").select("value", "id", F.coalesce("component", "id").alias("component"))
    grouped = run_table(grouped, "grouped")
    apart = grouped.groupBy("value").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("value")
    left = run_table(grouped.join(apart, "value", "left_semi").select("id", "component").distinct(), "apart")
    across = run_table(pairs_across(left, documents).join(stars, ["a", "b"], "left_anti"), "across")
    return connected_components(links.union(confirmed(across, sets, documents)))


def find_near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``documents``.

    ``component_id`` is the smallest id that links lead to; the document that
    has it is kept.  Null texts and texts without words are linked with
    nothing.  Rows that share an id count as one document.  A row without an id
    isn't linked, has no component and is kept.
    """
    rows = run_table(documents.select("doc_id", _sketch("text", SKETCH).alias("s")).select("doc_id", "s.*"), "sketches")
    usable = rows.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    sets = run_table(usable.groupBy("set_id").agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch")), "sets")
    components = link_sets(sets.drop("set_id").dropDuplicates(["id"]), documents)
    of_set = sets.select("set_id", "id").join(components, "id", "left").select("set_id", F.coalesce("component", "id").alias("component"))
    found = rows.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0), F.col("set_id")).alias("set_id"))
    found = found.join(of_set, "set_id", "left").withColumn("component_id", F.coalesce("component", "doc_id"))
    return found.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return find_near_duplicates(read_table(spark, root, "documents").select("doc_id", "text"))
