"""Fill counts and sparse-column pruning.

Counting every column is one aggregation pass with partial aggregation on
each task; its single result row is the only data brought to the driver.
NaN counts as missing, as it does in the tables this replaces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def _present(df: DataFrame, c: str):
    col = F.col(f"`{c}`")
    if isinstance(df.schema[c].dataType, (DoubleType, FloatType)):
        return F.when(~F.isnan(col), col)
    return col


def fill_flags(df: DataFrame, c: str) -> Column:
    """1 where column ``c`` has a value, else 0."""
    return _present(df, c).isNotNull().cast("bigint")


def fill_counts(df: DataFrame) -> DataFrame:
    """Long table (column, non_null, rows) for every column of ``df``.

    A single aggregate row is unpivoted with ``stack`` so that the result
    stays a DataFrame.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count(_present(df, c)).alias(f"_n{i}") for i, c in enumerate(df.columns)
    ]
    one = df.agg(*aggs)
    pairs = ", ".join(f"'{c.replace(chr(39), chr(92) + chr(39))}', _n{i}" for i, c in enumerate(df.columns))
    return one.select(
        F.expr(f"stack({len(df.columns)}, {pairs}) as (column, non_null)"), F.col("_rows").alias("rows")
    ).select("column", "non_null", "rows")


def prune_decisions(counts: DataFrame, fraction: float = 0.2) -> DataFrame:
    """Adds threshold = ceil(fraction * rows), exactly, and kept = non_null >= threshold."""
    num, den = _as_ratio(fraction)
    threshold = F.expr(f"(rows * {num} + {den - 1}) div {den}")
    return counts.select("column", "non_null", "rows", threshold.cast("bigint").alias("threshold")).withColumn(
        "kept", F.col("non_null") >= F.col("threshold"))


def _as_ratio(fraction: float) -> tuple[int, int]:
    from fractions import Fraction

    f = Fraction(str(fraction)).limit_denominator(10**6)
    return f.numerator, f.denominator


def kept_columns(df: DataFrame, fraction: float = 0.2) -> list[str]:
    """Names of the columns of ``df`` that meet the fill threshold, in order."""
    decisions = prune_decisions(fill_counts(df), fraction).where("kept").select("column").collect()
    keep = {r["column"] for r in decisions}
    return [c for c in df.columns if c in keep]


def prune_sparse(df: DataFrame, fraction: float = 0.2) -> DataFrame:
    """``df`` without the columns whose fill is below ``ceil(fraction * rows)``."""
    return df.select(*[F.col(f"`{c}`") for c in kept_columns(df, fraction)])


def ceil_fraction(rows: int, fraction: float = 0.2) -> int:
    num, den = _as_ratio(fraction)
    return -((-rows * num) // den) if rows else 0

