"""The wide feature table: widening, merges, event stamping, ordering and splits."""

from __future__ import annotations

from helpers import (at, dfs_body, dfs_response, event_list, odds_body, odds_response, preds_body,
                     preds_response, responses, sorted_rows)
from pyspark.sql import functions as F

from teebox.plans.catalog import event_catalog_from
from teebox.plans.feeds import dfs_long_from, odds_long_from, predictions_long_from
from teebox.operators.prune import fill_counts, prune_sparse
from teebox.plans import features
from teebox.plans.features import (DFS_COLUMNS, ODDS_COLUMNS, chrono_split_from, chronological_order_from,
                                   dfs_wide_from, event_ordinal_from, feature_fill_counts, feature_inputs, holdout_split,
                                   odds_wide_from, players_from, predictions_outer_join_from, pruned_features_from,
                                   training_rows_from)


def _inputs(spark):
    rows = [
        odds_response(1, odds_body([{"dg_id": 1, "open_odds": 0.1, "close_odds": 0.2}]), at(1)),
        odds_response(2, odds_body([{"dg_id": 1, "open_odds": 0.3, "close_odds": 0.4},
                                    {"dg_id": 2, "open_odds": 0.5, "close_odds": 0.6}],
                                   market="top_5", book="bet365", name="Masters"), at(1),
                      market="top_5", book="bet365"),
        dfs_response(3, dfs_body([{"dg_id": 3, "salary": 7000, "fin_text": "CUT", "finish_pts": 0.0,
                                   "hole_score_pts": 11.5, "total_pts": 12.0}]), at(1)),
        dfs_response(4, dfs_body([{"dg_id": 1, "salary": 9000, "fin_text": "1", "ownership": 0.3}],
                                 site="fanduel"), at(1), site="fanduel"),
        preds_response(5, preds_body([{"dg_id": 4, "player_name": "X, Y", "win": 0.05}]), at(1)),
    ]
    catalog = event_catalog_from(event_list(spark, [("14", "2024", "The Masters", "yes", "2024-04-14", "pga")]))
    df = responses(spark, rows)
    return odds_long_from(df), dfs_long_from(df), predictions_long_from(df, catalog)


def test_wide_column_names(spark):
    odds, dfs, _ = _inputs(spark)
    ow = odds_wide_from(odds)
    assert len(ODDS_COLUMNS) == 180
    assert ow.columns[:4] == ["dg_id", "event_id", "year", "event_name"]
    assert ow.columns[4:6] == ["bet365_win_open_odds", "bet365_win_close_odds"]
    got = sorted_rows(ow, "dg_id", "pinnacle_win_close_odds", "bet365_top_5_open_odds", "event_name")
    assert got == [(1, 0.2, 0.3, "Masters"), (2, None, 0.5, "Masters")]
    dw = dfs_wide_from(dfs)
    assert dw.columns[4:] == list(DFS_COLUMNS)
    assert "draftkings_hole_score_points" in dw.columns and "fanduel_finish_points" in dw.columns
    got = sorted_rows(dw, "dg_id", "draftkings_salary", "draftkings_hole_score_points", "fanduel_salary")
    assert got == [(1, None, None, 9000), (3, 7000, 11.5, None)]


def test_every_row_is_stamped_and_keys_are_union(spark):
    odds, dfs, preds = _inputs(spark)
    full = predictions_outer_join_from(odds, dfs, preds)
    got = sorted_rows(full, "dg_id", "event_id", "year", "event_name")
    # Odds names win; a DFS-only player takes the DFS name, a predictions-only one the catalog name.
    assert got == [(1, 14, 2024, "Masters"), (2, 14, 2024, "Masters"), (3, 14, 2024, "Masters"),
                   (4, 14, 2024, "The Masters")]
    assert full.columns.count("event_name") == 1


def test_sparse_columns_are_found_first_and_never_widened(spark):
    longs = _inputs(spark)
    unpruned = predictions_outer_join_from(*longs)
    assert sorted_rows(feature_fill_counts(players_from(*longs), *longs)) == sorted_rows(fill_counts(unpruned))
    pruned, expected = pruned_features_from(*longs), prune_sparse(unpruned)
    assert pruned.columns == expected.columns and 4 < len(pruned.columns) < 30
    assert sorted(map(str, pruned.collect())) == sorted(map(str, expected.collect()))
    plan = pruned._jdf.queryExecution().optimizedPlan().toString()
    assert "bet365_top_5_open_odds" in plan and "bet365_win_open_odds" not in plan


def test_landed_tables_give_the_same_pruned_features(spark, sf_small):
    longs = feature_inputs(spark, sf_small)
    pruned, expected = pruned_features_from(*longs), prune_sparse(predictions_outer_join_from(*longs))
    assert pruned.columns == expected.columns
    assert pruned.exceptAll(expected).isEmpty() and expected.exceptAll(pruned).isEmpty()


def test_event_ordinal_and_holdout(spark):
    features = spark.createDataFrame(
        [(1, e, y) for e, y in [(5, 2023), (2, 2024), (9, 2023), (1, 2025), (3, 2024)]] + [(2, 5, 2023)],
        "dg_id bigint, event_id bigint, year bigint")
    order = sorted_rows(event_ordinal_from(features), "year", "event_id", "order")
    assert order == [(2023, 5, 0), (2023, 9, 1), (2024, 2, 2), (2024, 3, 3), (2025, 1, 4)]
    rows = training_rows_from(features)
    split = {(r["event_id"], r["year"]): r["split"] for r in rows.collect()}
    assert split == {(5, 2023): "training", (9, 2023): "training", (2, 2024): "validation",
                     (3, 2024): "validation", (1, 2025): "validation"}


def test_few_events_leave_training_empty(spark):
    df = spark.createDataFrame([(0,), (1,), (2,)], "order bigint")
    assert {r["split"] for r in holdout_split(df).collect()} == {"validation"}


def test_chronological_order_and_split(spark):
    catalog = event_catalog_from(event_list(spark, [
        ("4", "2020", "A", "yes", "2020-01-19", "pga"),
        ("3", "2020", "B", "yes", "2020-01-26", "pga"),
        ("16", "2020", "C", "yes", "2020-01-05", "pga"),
        ("7", "2020", "D", "yes", "2020-02-02", "pga"),
        ("8", "2020", "E", "yes", "2020-02-09", "pga"),
    ]))
    chrono = chronological_order_from(catalog)
    assert sorted_rows(chrono, "order", "event_id") == [(0, 16), (1, 4), (2, 3), (3, 7), (4, 8)]
    features = spark.createDataFrame([(1, e, 2020) for e in (16, 4, 3, 7, 8, 99)],
                                     "dg_id bigint, event_id bigint, year bigint")
    got = sorted_rows(chrono_split_from(features, chrono), "event_id", "split")
    assert got == [(3, "validation"), (4, "training"), (7, "validation"), (8, "validation"),
                   (16, "training")]


def test_partitions_grow_with_the_long_tables(spark, monkeypatch):
    monkeypatch.setattr(features, "ROWS_PER_TASK", 100)
    long = spark.range(5_000).selectExpr("id % 50 dg_id", "id % 10 event_id", "2020 + id % 10 year", "concat('Open ', id % 10) event_name",
                                            "if(id % 3 = 0, 'win', 'top_5') market", "if(id % 7 = 0, 'bet365', 'pinnacle') book", "id / 5000 open_odds", "id / 6000 close_odds")
    parts = features.parts_for(long)
    assert parts == 50
    assert features.odds_wide_from(long, parts).rdd.getNumPartitions() == 50


def test_long_rows_are_named_without_sorting(spark):
    long = spark.range(100).selectExpr("id dg_id", "id % 10 event_id", "2024L year", "'Open' event_name", "'win' market", "'bet365' book", "0.1D open_odds", "0.2D close_odds")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = features.odds_wide_from(long, 4)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_long_tables_are_written_without_sorting(spark, sf_small):
    for long in feature_inputs(spark, sf_small):
        assert long.inputFiles() and not any("year=" in file for file in long.inputFiles())
