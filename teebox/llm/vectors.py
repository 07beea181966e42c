"""Embedding vectors as whole numbers, so that sums and products are exact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Steps between two whole numbers that a component is rounded down to.
SCALE = 256


def whole_vectors(embeddings: DataFrame, *keep: str, scale: int = SCALE) -> DataFrame:
    """``keep`` and ``x``: the ``embedding`` of each usable row, times ``scale`` and rounded down.

    A row is usable if it has a vector and all its components are finite and
    fit a long once scaled.
    """
    fits = F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c.cast("double") * scale) < float(2**63)))
    usable = embeddings.where(F.col("embedding").isNotNull() & fits)
    return usable.select(*keep, F.transform("embedding", lambda c: F.floor(c.cast("double") * scale)).alias("x"))


def pad_vectors(rows: DataFrame) -> tuple[DataFrame, int]:
    """``rows`` with every ``x`` filled up with zeros to the length of the longest, and that length."""
    width = rows.agg(F.max(F.size("x"))).first()[0] or 0
    others = [c for c in rows.columns if c != "x"]
    zeros = F.array_repeat(F.lit(0).cast("bigint"), F.lit(width) - F.size("x"))
    return rows.select(*others, F.concat("x", zeros).alias("x")), width
