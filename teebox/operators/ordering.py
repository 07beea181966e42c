"""Gap-free ordinals over a sorted set of rows, without a single-task sort.

A plain ``row_number()`` over an unpartitioned window moves every row into
one task.  Here the order is split into a coarse part (such as a year or a
date) and a fine part: rows are numbered within each coarse value by a
window partitioned on it, and each coarse value's starting offset comes
from a running sum over the per-value counts.  Only that count table, one
row per coarse value, is ordered in one task and broadcast back.
All keys sort ascending with nulls last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ordinal(df: DataFrame, coarse: Sequence[str], fine: Sequence[str], out: str = "order") -> DataFrame:
    """Adds ``out``: 0, 1, 2, ... over ``df`` sorted by ``coarse`` then ``fine``.

    Rows should be unique on ``coarse + fine`` for the numbering to be
    deterministic.
    """
    coarse = list(coarse)
    counts = df.groupBy(*coarse).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy(*[F.col(c).asc_nulls_last() for c in coarse]).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(*coarse, F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*coarse).orderBy(*[F.col(c).asc_nulls_last() for c in fine])
    numbered = df.withColumn("_rn", F.row_number().over(within))
    cond = None
    for c in coarse:
        term = numbered[c].eqNullSafe(offsets[c])
        cond = term if cond is None else cond & term
    joined = numbered.join(F.broadcast(offsets), cond, "inner")
    return joined.select(
        *[numbered[c] for c in df.columns],
        (F.col("_offset") + F.col("_rn") - 1).cast("bigint").alias(out),
    )
