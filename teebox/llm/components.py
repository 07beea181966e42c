"""Connected components of a large graph, by contraction."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teebox.sources.stages import run_table


def connected_components(edges: DataFrame) -> DataFrame:
    """``id, component``: for every node of ``edges (a, b)``, the smallest id that it can reach.

    In each turn every node joins its first neighbour (or stays, if it comes
    first itself), and the edges between the joined nodes go on to the next.
    Turns order nodes by id, which folds a star around a small id at once, and
    by a hash that differs each time, which folds long chains.  Only minima are
    grouped, so a node with very many edges is no burden.
    """
    rest, joined = run_table(edges.select("a", "b").where("a != b"), "edges"), []
    while not rest.isEmpty():
        order = F.col("b") if len(joined) % 2 == 0 else F.struct(F.xxhash64("b", F.lit(len(joined))), "b")
        both = rest.union(rest.select("b", "a"))
        closed = both.union(both.select("a", F.col("a").alias("b")))
        first = run_table(closed.groupBy("a").agg(F.min_by("b", order).alias("first")).select(F.col("a").alias("id"), "first"), "joined")
        joined.append(first)
        rest = run_table(
            rest.join(first.toDF("a", "new_a"), "a").join(first.toDF("b", "new_b"), "b")
            .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")).where("a != b").distinct(), "edges")
    if not joined:
        return edges.select(F.col("a").alias("id"), F.col("a").alias("component")).limit(0)

    def follow(found: DataFrame, step: DataFrame) -> DataFrame:
        return found.join(step.toDF("component", "next"), "component", "left").select("id", F.coalesce("next", "component").alias("component"))

    found = reduce(follow, joined[1:], joined[0].toDF("id", "component"))
    least = found.groupBy("component").agg(F.min("id").alias("least"))
    return run_table(found.join(least, "component").select("id", F.col("least").alias("component")), "components")
