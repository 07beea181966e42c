"""The DraftKings points model, validated year by year.

A linear model needs no more of its training rows than sums: of each value, and of
each product of two values.  One pass over all rows gives these sums per year.  Added up
through time, they hold what the model for any year may know, so all models come from
that pass.  A year's rows never enter its own model, nor an earlier one.

A missing value is 0 with a flag beside it.  The sums also tell the mean of the values that
aren't missing, which then takes its place.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from teebox.plans.catalog import MARKETS
from teebox.plans.features import KEYS, feature_inputs
from teebox.sources.stages import run_table

# The sums are made in Python workers; ship their code with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PROBABILITIES = ("win", "top_5", "top_10", "top_20", "make_cut")
#: Weight of the penalty on the standardised coefficients.
RIDGE = 1.0


def points_rows_from(odds_long: DataFrame, dfs_long: DataFrame, preds_long: DataFrame) -> DataFrame:
    """``KEYS, label, values``: DraftKings points with what was known before the event.

    Values are the books' mean prices, the model's probabilities, the salary, and the
    player's mean points in earlier years, each with a flag that tells that it is missing.
    """
    scored = dfs_long.where((F.col("site") == "draftkings") & F.col("total_pts").isNotNull()).select(
        *KEYS, F.col("total_pts").alias("label"), F.col("salary").cast("double").alias("salary"))
    prices = [F.avg(F.when(F.col("market") == m, F.col(f"{at}_odds"))).alias(f"{m}_{at}") for m in MARKETS for at in ("open", "close")]
    known = odds_long.groupBy(*KEYS).agg(*prices)
    years = scored.groupBy("dg_id", "year").agg(F.sum("label").alias("points"), F.count("*").alias("events"))
    before = Window.partitionBy("dg_id").orderBy("year").rangeBetween(Window.unboundedPreceding, -1)
    past = years.select("dg_id", "year", (F.sum("points").over(before) / F.sum("events").over(before)).alias("past_points"))
    rows = scored.join(known, list(KEYS), "left").join(preds_long.select(*KEYS, *PROBABILITIES), list(KEYS), "left").join(past, ["dg_id", "year"])
    values = [c for c in (*known.columns, *PROBABILITIES, "salary", "past_points") if c not in KEYS]
    present = lambda c: F.when(~F.isnan(c), F.col(c))
    flagged = [x for c in values for x in (F.coalesce(present(c), F.lit(0.0)), present(c).isNull().cast("double"))]
    return rows.select(*KEYS, "label", F.array(*flagged).alias("values"))


def yearly_sums(rows: DataFrame) -> dict[int, np.ndarray]:
    """Per year, the sums of products of 1, every value and the label; each task sends one matrix per year."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = defaultdict(float)
        for batch in batches:
            label, year = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("label", "year"))
            values = batch.column("values").flatten().to_numpy().reshape(len(label), -1)
            z = np.column_stack([np.ones(len(label)), values, label])
            for y in np.unique(year):
                sums[int(y)] = sums[int(y)] + z[year == y].T @ z[year == y]
        for y, s in sums.items():
            yield pa.record_batch([pa.array([y] * s.size, pa.int64()), pa.array(range(s.size), pa.int64()), pa.array(s.ravel())], ["year", "at", "total"])

    parts = rows.select("year", "label", "values").mapInArrow(add, "year bigint, at bigint, total double")
    found: dict[int, list[float]] = defaultdict(list)
    for r in parts.groupBy("year", "at").agg(F.sum("total").alias("total")).orderBy("year", "at").collect():
        found[r["year"]].append(r["total"])
    return {y: np.reshape(s, (int(len(s) ** 0.5), -1)) for y, s in found.items()}


def fit(sums: np.ndarray, ridge: float = RIDGE) -> tuple[float, float, list[float]]:
    """Mean label, intercept and coefficients of a ridge regression on the rows behind ``sums``.

    Their values come in pairs, each with the flag that tells that it is missing.
    """
    width = len(sums)
    values = np.arange(1, width - 1, 2)
    # Row by row what the model sees: 1, each value or else the mean of those that are there, the label.
    seen = np.eye(width)[[0, *values, width - 1]]
    seen[np.arange(1, len(values) + 1), values + 1] = sums[0, values] / np.maximum(sums[0, 0] - sums[0, values + 1], 1)
    sums = seen @ sums @ seen.T
    means = sums[0] / sums[0, 0]
    spread = sums / sums[0, 0] - np.outer(means, means)
    scale = np.sqrt(np.maximum(spread.diagonal(), 0))
    # A value that is the same in all rows has no say.
    varies = scale > 1e-9 * np.maximum(np.abs(means), 1)
    scale = np.where(varies, scale, 1.0)
    alike = np.where(np.outer(varies, varies), spread / np.outer(scale, scale), 0.0)[1:, 1:]
    weights = np.linalg.solve(alike[:-1, :-1] + ridge * np.eye(len(alike) - 1), alike[:-1, -1])
    weights *= scale[-1] / scale[1:-1]
    return float(means[-1]), float(means[-1] - means[1:-1] @ weights), (seen[1:-1, 1:-1].T @ weights).tolist()


def cross_validate(rows: DataFrame) -> DataFrame:
    """``KEYS, pred_y, test_y, baseline`` for all years but the first.

    ``pred_y`` comes from a model of all earlier years, ``baseline`` is their mean label.
    """
    sums, so_far, models = yearly_sums(rows), 0.0, []
    for year in sorted(sums):
        if len(np.shape(so_far)):
            models.append((year, *fit(so_far)))
        so_far = so_far + sums[year]
    # One row per year.
    models = rows.sparkSession.createDataFrame(models, "year bigint, baseline double, intercept double, weights array<double>")
    dot = F.aggregate(F.zip_with("values", "weights", lambda x, w: x * w), F.col("intercept"), lambda total, x: total + x)
    return rows.join(F.broadcast(models), "year").select(*KEYS, dot.alias("pred_y"), F.col("label").alias("test_y"), "baseline")


def points_cross_validation(spark: SparkSession, root: str) -> DataFrame:
    """Predict every year's DraftKings points with a model of the years before it."""
    return cross_validate(run_table(points_rows_from(*feature_inputs(spark, root)), "points-rows"))
