"""Long-to-wide reshaping with exact, predictable column names.

A long table keyed by (entity keys, cell) becomes one row per entity with a
column per (cell, measure).  The cell vocabulary is fixed up front, so the
output schema does not depend on the data and every column is present even
when no row fills it.

Each row's cell index is computed narrowly before any shuffle: every cell
column is looked up in its own small vocabulary (``array_position``), the
positions are combined into one mixed-radix number, and a literal array maps
that number to the output cell.  The cost per row is a few short lookups,
whatever the number of cells.  The reshaping itself is Spark's ``pivot`` on
that integer, which uses the array-buffer pivot aggregate for numeric
measures: each input row touches one slot instead of every output column.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _vocabularies(cells: Sequence[tuple[str, ...]], width: int) -> list[list[str]]:
    vocab: list[list[str]] = [[] for _ in range(width)]
    for cell in cells:
        for j, v in enumerate(cell):
            if v not in vocab[j]:
                vocab[j].append(v)
    return vocab


def cell_index(cell_cols: Sequence[str], cells: Sequence[tuple[str, ...]]) -> Column:
    """0-based position of each row's (cell_cols) tuple in ``cells``; null outside it."""
    vocab = _vocabularies(cells, len(cell_cols))
    strides, size = [], 1
    for values in reversed(vocab):
        strides.insert(0, size)
        size *= len(values)
    lookup = [-1] * size
    for i, cell in enumerate(cells):
        lookup[sum(vocab[j].index(v) * strides[j] for j, v in enumerate(cell))] = i
    positions = [F.array_position(F.array(*[F.lit(v) for v in values]), F.col(c))
                 for c, values in zip(cell_cols, vocab)]
    known = None
    number = F.lit(0).cast("bigint")
    for p, stride in zip(positions, strides):
        known = (p > 0) if known is None else (known & (p > 0))
        number = number + (p - 1) * stride
    slot = F.element_at(F.array(*[F.lit(i) for i in lookup]), (number + 1).cast("int"))
    return F.when(known, F.when(slot >= 0, slot))


def widen(
    long: DataFrame,
    keys: Sequence[str],
    cell_cols: Sequence[str],
    cells: Sequence[tuple[str, ...]],
    measures: Sequence[str],
    name: Callable[[tuple[str, ...], str], str],
) -> DataFrame:
    """Pivot ``measures`` over the fixed ``cells`` of ``cell_cols``.

    ``cells`` lists the vocabulary tuples in output order; ``name(cell,
    measure)`` gives each column's name.  Rows whose cell is outside the
    vocabulary fill no column, but their keys keep a row.  Input should hold at most one row per (keys,
    cell); otherwise the first non-null value is taken.
    """
    tagged = long.select(*keys, cell_index(cell_cols, cells).alias("_cell"), *measures)
    aggs = [F.first(m, ignorenulls=True).alias(m) for m in measures]
    pivoted = tagged.groupBy(*keys).pivot("_cell", list(range(len(cells)))).agg(*aggs)
    single = len(measures) == 1
    return pivoted.select(
        *keys,
        *[F.col(f"`{i}`" if single else f"`{i}_{m}`").alias(name(cell, m))
          for i, cell in enumerate(cells) for m in measures],
    )
