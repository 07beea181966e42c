"""Whitened embeddings from exact covariances.

A covariance needs products of two dimensions.  Here only squares are added
up: of every dimension, and of the sum of every two dimensions.  As

    var(a + b) = var(a) + var(b) + 2 cov(a, b),

the differences of these variances give all covariances.  Vectors are whole
numbers and are centred before they are squared (``n * x - S`` for ``n`` vectors
with sums ``S``), so every sum is exact and no digits cancel.

Each task sends one total per dimension pair; the driver gets their sums, whose
number depends on the dimensions only, and solves for the eigenvectors.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from teebox.llm.vectors import pad_vectors, whole_vectors
from teebox.sources.stages import run_table
from teebox.sources.tables import read_table

# Ship this module's code with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COMPONENTS = 4
#: Rows squared at a time: so many squares of 24-bit numbers fit a 64-bit sum.
SLICE = 8192
_WHITE = pa.struct([("deviation", pa.int64()), ("whitened", pa.list_(pa.float64()))])
OUTPUT = ("vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, "
          "identity_error double")


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """A column of vectors, all of length ``width``, as rows of a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), width)


def centred(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """``n * x - sums``, as Python integers where 64 bits might not hold it."""
    largest = max((int(abs(f(x))) for f in (np.max, np.min)), default=0) if x.size else 0
    if 2 * n * max(largest, 1) + max(map(abs, sums), default=0) >= 2**62:
        return x.astype(object) * n - np.array(sums, object)
    return x * n - np.array(sums, np.int64)


def squared_sums(values: np.ndarray) -> np.ndarray:
    """The exact sum of squares of each column, as Python integers; at most ``SLICE`` rows."""
    if values.dtype == object or (values.size and max(values.max(), -values.min()) >= 2**48):
        return (values.astype(object) ** 2).sum(axis=0)
    high, low = values >> 24, values & (2**24 - 1)
    add = lambda a, b: np.einsum("ij,ij->j", a, b).astype(object)
    return add(high, high) * 2**48 + add(high, low) * 2**25 + add(low, low)


def pair_squares(x: np.ndarray) -> np.ndarray:
    """Sums of squares of dimension 0, of 0 + 1, 0 + 2, ..., of dimension 1, of 1 + 2, and so on."""
    found = []
    for i in range(x.shape[1]):
        both = x[:, i:] + x[:, i : i + 1]
        both[:, 0] = x[:, i]
        found.append(squared_sums(both))
    return np.concatenate(found)


def totals(rows: DataFrame, width: int, measure: Callable[[np.ndarray], np.ndarray]) -> list[int]:
    """``measure`` added up over all vectors; each task sends one row per number."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            x = matrix(batch.column("x"), width)
            for start in range(0, len(x), SLICE):
                total = total + measure(x[start : start + SLICE])
        if isinstance(total, np.ndarray):
            amounts = pa.array([Decimal(int(t)) for t in total], pa.decimal128(38, 0))
            yield pa.record_batch([pa.array(range(len(total)), pa.int64()), amounts], ["at", "total"])

    parts = rows.select("x").mapInArrow(add, "at bigint, total decimal(38,0)")
    return [int(r["total"]) for r in parts.groupBy("at").agg(F.sum("total").alias("total")).orderBy("at").collect()]


def covariance(n: int, width: int, squares: list[int]) -> np.ndarray:
    """The covariances of the vectors, from the sums of ``pair_squares`` over all centred vectors."""
    both = np.zeros((width, width), object)
    both[np.triu_indices(width)] = squares
    own = both.diagonal()
    cross = both - own[:, None] - own[None, :]
    upper = np.array([[(int(own[i]) if i == j else int(cross[i, j]) / 2) / n**3 if i <= j else 0.0
                       for j in range(width)] for i in range(width)], float)
    return upper + np.triu(upper, 1).T


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each usable vector on the ``components`` main axes, scaled so that they have the covariance of noise.

    One row per row of ``embeddings`` and component.  The axes are fitted on the
    distinct vectors.  ``deviation`` is the squared distance from their mean, times
    n squared; null where a long can't hold it.  ``explained`` is the component's
    share of the variance.  ``identity_error`` tells how far the covariance of the
    result is from the identity.

    Rows without a usable vector are left out; rows without an id stay.  Shorter
    vectors are filled up with zeros.  A direction in which the vectors don't
    differ has no component, so equal vectors alone, or an empty table, give no rows.
    """
    rows = run_table(whole_vectors(embeddings, "vec_id"), "vectors")
    rows, width = pad_vectors(rows)
    fit = run_table(rows.select("x").distinct(), "distinct-vectors")
    n = fit.count()
    nothing = embeddings.sparkSession.createDataFrame([], OUTPUT)
    if not n or not width:
        return nothing
    sums = totals(fit, width, lambda x: x.astype(object).sum(axis=0))
    squares = totals(fit, width, lambda x: pair_squares(centred(x, n, sums)))
    matrix_v = covariance(n, width, squares)
    values, axes = np.linalg.eigh(matrix_v)
    order = np.argsort(-values, kind="stable")[:components]
    order = order[values[order] > values.max() * width * np.finfo(float).eps]
    if not len(order):
        return nothing
    explained = (values[order] / matrix_v.trace()).tolist()
    onto = axes[:, order] / np.sqrt(values[order]) / n

    @F.arrow_udf(from_arrow_type(_WHITE))
    def project(vectors: pa.Array) -> pa.Array:
        x, found = matrix(vectors, width), []
        for start in range(0, len(x), SLICE):
            off = centred(x[start : start + SLICE], n, sums)
            far = (off.astype(object) ** 2).sum(axis=1) if off.dtype == object else (
                np.einsum("ij,ij->i", off, off) if int(np.abs(off).max()) ** 2 < 2**62 // width
                else [sum(int(v) ** 2 for v in row) for row in off])
            white = off.astype(float) @ onto
            found += [{"deviation": int(d) if d < 2**63 else None, "whitened": w} for d, w in zip(far, white)]
        return pa.array(found, _WHITE)

    places = range(len(order))
    white = fit.select(project("x").alias("p")).select(*(F.get("p.whitened", i).alias(f"w{i}") for i in places))
    pairs = [(i, j) for i in places for j in places if i <= j]
    spread = white.agg(*(F.covar_pop(f"w{i}", f"w{j}") for i, j in pairs)).first()
    error = max(abs(spread[k] - (i == j)) for k, (i, j) in enumerate(pairs))

    placed = rows.select("vec_id", project("x").alias("p"))
    placed = placed.select("vec_id", "p.deviation", F.posexplode("p.whitened").alias("at", "whitened"))
    return placed.select(
        "vec_id", (F.col("at") + 1).cast("int").alias("component"), F.lit(n).cast("bigint").alias("n"), "deviation",
        "whitened", F.get(F.array(*map(F.lit, explained)), F.col("at")).alias("explained"),
        F.lit(float(error)).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The whitened vector of every row of the embeddings table."""
    return whiten(read_table(spark, root, "embeddings"))
