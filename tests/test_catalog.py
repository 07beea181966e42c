"""Event catalog typing, the archived flag, key casts and the request manifest."""

from __future__ import annotations

from helpers import event_list, sorted_rows
from pyspark.sql import functions as F

from teebox.functions.keys import number_status, whole_number
from teebox.plans.catalog import archived_filter, event_catalog_from, feed_manifest_from


def test_whole_number_and_status(spark):
    df = spark.createDataFrame([("16",), ("16.0",), (" 7 ",), ("16.5",), ("abc",), (None,)], "t string")
    got = [(r[0], r[1], r[2]) for r in df.select(
        "t", whole_number(F.col("t")), number_status(F.col("t"))).collect()]
    assert got == [("16", 16, "ok"), ("16.0", 16, "ok"), (" 7 ", 7, "ok"), ("16.5", None, "fractional"),
                   ("abc", None, "not_numeric"), (None, None, "not_numeric")]


def test_catalog_collapses_duplicates_and_types_keys(spark):
    rows = [
        ("16", "2023", "Sentry", "yes", "2023-01-08", "pga"),
        ("16", "2023", "Sentry", "yes", "2023-01-08", "pga"),
        ("16.0", "2024", " Sentry ", None, "2024-01-07", "pga"),
        ("3", "2024", "Phoenix", "no", "2024-02-11", "pga"),
        ("3.5", "2024", "Bad", "no", "2024-02-11", "pga"),
    ]
    cat = event_catalog_from(event_list(spark, rows))
    got = sorted_rows(cat, "event_id", "year", "event_name", "archived_preds")
    assert got == [(3, 2024, "Phoenix", "no"), (16, 2023, "Sentry", "yes"), (16, 2024, "Sentry", None)]
    kept = sorted_rows(archived_filter(cat), "event_id", "year")
    assert kept == [(16, 2023), (16, 2024)]


def test_manifest_counts(spark):
    rows = [("16", "2023", "Sentry", "yes", "2023-01-08", "pga"),
            ("3", "2024", "Phoenix", "no", "2024-02-11", "pga")]
    man = feed_manifest_from(event_catalog_from(event_list(spark, rows)))
    counts = {(r["event_id"], r["feed"]): r["n"] for r in man.groupBy("event_id", "feed").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    assert counts == {(16, "odds"): 90, (16, "dfs"): 2, (16, "preds"): 1, (3, "odds"): 90, (3, "dfs"): 2}
    assert man.select("feed", "event_id", "year", "market", "book", "site").distinct().count() == man.count()
