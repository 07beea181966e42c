"""Yearly models: what they may know, and how well they predict."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from teebox.plans.features import feature_inputs
from teebox.plans.validation import cross_validate, fit, points_rows_from, yearly_sums


@pytest.fixture(scope="module")
def longs(spark, sf_mid):
    return feature_inputs(spark, sf_mid)


def predictions(rows):
    return {(r["dg_id"], r["event_id"], r["year"]): r for r in cross_validate(rows).collect()}


def test_error_is_below_that_of_the_mean(longs):
    rows = points_rows_from(*longs)
    found = predictions(rows)
    years = {r["year"] for r in rows.select("year").distinct().collect()}
    assert len(found) == rows.where(F.col("year") > min(years)).count()
    assert all(math.isfinite(r["pred_y"]) for r in found.values())
    error = lambda c: math.sqrt(sum((r[c] - r["test_y"]) ** 2 for r in found.values()) / len(found))
    assert error("pred_y") <= 0.95 * error("baseline")


def test_labels_reach_later_years_only(longs):
    odds, dfs, preds = longs
    before = predictions(points_rows_from(odds, dfs, preds))
    changed = dfs.withColumn("total_pts", F.when(F.col("year") == 2022, 500 - 3 * F.col("total_pts")).otherwise(F.col("total_pts")))
    after = predictions(points_rows_from(odds, changed, preds))
    same = lambda k: after[k]["pred_y"] == pytest.approx(before[k]["pred_y"], abs=1e-6)
    assert all(same(k) for k in before if k[2] <= 2022)
    assert not any(same(k) for k in before if k[2] == 2023)


def test_sums_give_the_same_model_as_the_rows(spark):
    """Two values, one of them missing at times, and one that never changes."""
    random = np.random.default_rng(6)
    x = random.normal(size=(80, 3)) * [1, 10, 0]
    y = x @ [2, -1, 5] + random.normal(size=80)
    gone = np.arange(80) % 5 == 0
    values = np.column_stack([np.where(gone, 0, x[:, 0]), gone, x[:, 1], np.zeros(80), x[:, 2], np.zeros(80)])
    rows = [(i, 1, 2020 + i % 2, float(y[i]), values[i].tolist()) for i in range(80)]
    sums = yearly_sums(spark.createDataFrame(rows, "dg_id bigint, event_id bigint, year bigint, label double, values array<double>"))
    mean, intercept, weights = fit(sums[2020] + sums[2021], ridge=0.5)
    z = np.column_stack([np.where(gone, x[~gone, 0].mean(), x[:, 0]), x[:, 1]])
    z = (z - z.mean(axis=0)) / z.std(axis=0)
    expected = np.linalg.solve(z.T @ z / 80 + 0.5 * np.eye(2), z.T @ (y - y.mean()) / 80)
    assert mean == pytest.approx(y.mean()) and weights[4:] == [0, 0]
    assert intercept + values @ weights == pytest.approx(y.mean() + z @ expected)
