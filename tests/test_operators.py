"""Widening, outer merges, fill counts, pruning and ordinals."""

from __future__ import annotations

import math

import pytest
from helpers import sorted_rows
from pyspark.sql import functions as F

from teebox.operators.merge import outer_merge
from teebox.operators.ordering import ordinal
from teebox.operators.prune import ceil_fraction, fill_counts, kept_columns, prune_decisions, prune_sparse
from teebox.operators.widen import widen


def test_widen_fixed_vocabulary(spark):
    long = spark.createDataFrame(
        [(1, "a", "x", 1.0), (1, "b", "x", 2.0), (2, "a", "y", 3.0), (2, "zz", "x", 9.0)],
        "k bigint, c1 string, c2 string, v double")
    cells = [("a", "x"), ("b", "x"), ("a", "y")]
    out = widen(long, ["k"], ["c1", "c2"], cells, ["v"], lambda cell, m: f"{cell[0]}_{cell[1]}_{m}")
    assert out.columns == ["k", "a_x_v", "b_x_v", "a_y_v"]
    assert sorted_rows(out) == [(1, 1.0, 2.0, None), (2, None, None, 3.0)]


def test_outer_merge_left_wins_and_null_keys(spark):
    left = spark.createDataFrame([(1, "L1", 10), (None, "Lnull", 11)], "k bigint, name string, a int")
    right = spark.createDataFrame([(1, "R1", 20), (2, "R2", 21), (None, "Rnull", 22)],
                                  "k bigint, name string, b int")
    out = outer_merge(left, right, ["k"])
    assert out.columns == ["k", "name", "a", "b"]
    assert sorted_rows(out) == [(None, None, None, 22), (None, "Lnull", 11, None), (1, "L1", 10, 20),
                                (2, None, None, 21)]
    coalesced = outer_merge(left, right, ["k"], coalesce=True)
    assert sorted_rows(coalesced, "k", "name") == [(None, "Lnull"), (None, "Rnull"), (1, "L1"), (2, "R2")]
    safe = outer_merge(left, right, ["k"], null_safe=True)
    assert sorted_rows(safe) == [(None, "Lnull", 11, 22), (1, "L1", 10, 20), (2, None, None, 21)]


def test_fill_counts_treat_nan_as_missing(spark):
    df = spark.createDataFrame([(1, float("nan"), "x"), (2, 1.0, None), (3, None, None)],
                               "a bigint, b double, `c'q` string")
    got = sorted_rows(fill_counts(df))
    assert got == [("a", 3, 3), ("b", 1, 3), ("c'q", 1, 3)]


@pytest.mark.parametrize("rows,fraction", [(0, 0.2), (1, 0.2), (5, 0.2), (6, 0.2), (11, 0.2), (10, 0.35)])
def test_threshold_is_exact_ceiling(rows, fraction):
    assert ceil_fraction(rows, fraction) == math.ceil(round(rows * fraction, 9))


def test_prune_threshold_inclusive(spark):
    # Five rows: threshold ceil(0.2 * 5) = 1, so one filled value keeps a column.
    df = spark.createDataFrame([(i, 1.0 if i == 0 else None, None) for i in range(5)],
                               "k bigint, one double, none double")
    decisions = sorted_rows(prune_decisions(fill_counts(df)), "column", "threshold", "kept")
    assert decisions == [("k", 1, True), ("none", 1, False), ("one", 1, True)]
    assert kept_columns(df) == ["k", "one"]
    assert prune_sparse(df).columns == ["k", "one"]


def test_ordinal_gap_free_nulls_last(spark):
    df = spark.createDataFrame([(2024, 3), (2023, 9), (2024, 1), (None, 5), (2023, None)],
                               "year bigint, event_id bigint")
    out = ordinal(df, ["year"], ["event_id"])
    got = [(r["year"], r["event_id"], r["order"]) for r in out.orderBy("order").collect()]
    assert got == [(2023, 9, 0), (2023, None, 1), (2024, 1, 2), (2024, 3, 3), (None, 5, 4)]


def test_ordinal_independent_of_partitioning(spark):
    base = spark.range(0, 500).select((F.col("id") % 7).alias("y"), F.col("id").alias("e"))
    a = sorted_rows(ordinal(base.repartition(1), ["y"], ["e"]))
    b = sorted_rows(ordinal(base.repartition(13, "e"), ["y"], ["e"]))
    assert a == b
    assert sorted(r[2] for r in a) == list(range(500))
