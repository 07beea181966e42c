"""Full outer merges of feed tables on the player-event key.

When both sides carry a non-key column of the same name, the left copy
wins: the right one is dropped before the join (or, with ``coalesce``, used
only where the left is null).  Keys use plain equality by default, so null
keys never match; ``null_safe`` matches nulls with each other for inputs
that carry such rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def outer_merge(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    coalesce: bool = False,
    null_safe: bool = False,
) -> DataFrame:
    keys = list(keys)
    shared = [c for c in right.columns if c in left.columns and c not in keys]
    if coalesce and shared:
        r = right.select(*keys, *[F.col(c).alias(f"_r_{c}") for c in shared],
                         *[c for c in right.columns if c not in keys and c not in shared])
    else:
        r = right.drop(*shared)
    if null_safe:
        cond = None
        for k in keys:
            term = left[k].eqNullSafe(r[k])
            cond = term if cond is None else cond & term
        joined = left.join(r, cond, "full")
        key_cols = [F.coalesce(left[k], r[k]).alias(k) for k in keys]
        rest = [left[c] for c in left.columns if c not in keys] + [r[c] for c in r.columns if c not in keys]
        joined = joined.select(*key_cols, *rest)
    else:
        joined = left.join(r, keys, "full")
    if coalesce and shared:
        for c in shared:
            joined = joined.withColumn(c, F.coalesce(F.col(c), F.col(f"_r_{c}"))).drop(f"_r_{c}")
    order = keys + [c for c in left.columns if c not in keys] + [
        c for c in right.columns if c not in keys and c not in shared]
    return joined.select(*order)
