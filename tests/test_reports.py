"""Reports on hand-written rows; expected values are worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import at, dfs_body, dfs_response, event_list, preds_body, preds_response, responses, sorted_rows

from teebox.plans import markets, operations, players, slates
from teebox.plans.catalog import event_catalog_from
from teebox.plans.features import chronological_order_from

ODDS = "event_id bigint, year bigint, market string, book string, dg_id bigint, open_odds double, close_odds double"
RESULTS = "event_id bigint, year bigint, site string, dg_id bigint, fin_text string"
PREDS = "event_id bigint, year bigint, dg_id bigint, win double"
A = "Data/2024-04-14 Masters"


def close(rows):
    return [tuple(pytest.approx(v) if isinstance(v, float) else v for v in r) for r in rows]


@pytest.fixture(scope="module")
def odds(spark):
    return spark.createDataFrame([
        (1, 2024, "win", "x", 1, 0.1, 0.2), (1, 2024, "win", "y", 1, 0.1, 0.4), (1, 2024, "win", "x", 2, 0.5, 0.25),
        (1, 2024, "win", "x", 3, 0.005, 0.005), (1, 2024, "win", "x", 4, None, 0.0), (1, 2024, "win", "x", 5, 0.3, None),
        (1, 2024, "top_5", "x", 1, 0.9, 0.8)], ODDS)


@pytest.fixture(scope="module")
def results(spark):
    return spark.createDataFrame([
        (1, 2024, "draftkings", 1, "T1"), (1, 2024, "fanduel", 1, "5"), (1, 2024, "fanduel", 2, "1"), (1, 2024, "draftkings", 3, "CUT"),
        (1, 2024, "draftkings", 4, "??"), (1, 2024, "fanduel", 4, "1")], RESULTS)


def test_bets_are_settled_by_the_preferred_site(odds, results):
    settled = markets.bet_settlement_from(odds, results)
    assert sorted_rows(settled, "dg_id", "book", "outcome_numeric", "outcome_text") == [
        (1, "x", 1, "paid in full"), (1, "y", 1, "paid in full"), (2, "x", 1, "paid in full"), (3, "x", 0, "loss"), (4, "x", None, None), (5, "x", None, None)]
    assert sorted_rows(markets.market_calibration_from(settled)) == close([("a", 1, 0.005, 0.0), ("f", 3, 0.85 / 3, 1.0)])


def test_expected_value_and_brier(spark, odds, results):
    preds = spark.createDataFrame([(1, 2024, 1, 0.3), (1, 2024, 3, None), (1, 2024, 4, 0.1), (2, 2024, 2, 0.9)], PREDS)
    assert sorted_rows(markets.expected_value_from(odds, preds), "dg_id", "book", "ev") == close([(1, "x", 0.5), (1, "y", -0.25), (3, "x", None), (4, "x", None)])
    assert sorted_rows(markets.prediction_brier_from(preds, results)) == close([(1, 2024, 1, 1, 0.49)])


def test_moves_consensus_and_margin(odds):
    assert sorted_rows(markets.steam_moves_from(odds, top=2)) == close([(1, 2024, 1, 2, -0.25, 1), (1, 2024, 2, 1, 0.2, 2)])
    consensus = markets.book_consensus_from(odds.where("dg_id = 1"))
    assert sorted_rows(consensus) == close([(1, 2024, "top_5", 1, 1, 0.8, 0.8, 0.0), (1, 2024, "win", 1, 2, 0.3, 0.3, 0.2)])
    assert sorted_rows(markets.book_overround_from(odds)) == close([(1, 2024, "top_5", "x", 1, 0.8, 0.9), (1, 2024, "win", "x", 4, 0.455, 0.905), (1, 2024, "win", "y", 1, 0.4, 0.1)])


def test_form_and_salary_follow_completion_dates(spark):
    """Event 9 was played before event 2."""
    chrono = chronological_order_from(event_catalog_from(event_list(spark, [
        (str(e), "2024", "E", "yes", day, "pga") for e, day in ((9, "2024-01-01"), (2, "2024-02-01"), (5, "2024-03-01"))])))
    rows = spark.createDataFrame([(e, 2024, "draftkings", 1, s, p) for e, s, p in ((2, 8000, 50.0), (9, 7000, 40.0), (5, 9500, None), (77, 1, 1.0))],
                                 "event_id bigint, year bigint, site string, dg_id bigint, salary bigint, total_pts double")
    assert sorted_rows(players.player_form_from(rows, chrono)) == [(1, 2, 2024, 50.0, 1, 40.0), (1, 9, 2024, 40.0, 0, None)]
    assert sorted_rows(players.salary_trend_from(rows, chrono), "event_id", "prev_salary", "change") == [(2, 7000, 1000), (5, 8000, 1500), (9, None, None)]


def test_registry_shows_the_latest_name(spark):
    odds = spark.createDataFrame([(1, 5, 2022), (1, 5, 2022), (9, 5, 2022)], "dg_id bigint, event_id bigint, year bigint")
    named = spark.createDataFrame([(1, 5, 2022, "Lee, Al", 8, at(3)), (1, 6, 2024, "Lee, Alan", 7, at(5)), (1, 6, 2024, "LEE, Al", 6, at(5)), (1, 7, 2023, None, 9, at(9))],
                                  "dg_id bigint, event_id bigint, year bigint, player_name string, response_id bigint, fetched_at timestamp_ntz")
    assert sorted_rows(players.player_registry_from(odds, named)) == [(1, "Alan Lee", 3, 3, 2022, 2024), (9, None, 0, 1, 2022, 2022)]


def test_drift_and_dfs_catalog(spark):
    catalog = event_catalog_from(event_list(spark, [("14", "2024", "Masters", "yes", "2024-04-14", "pga"), ("20", "2024", "Open", "no", "2024-07-14", "pga")]))
    preds = lambda i, win, day, **where: preds_response(i, preds_body([{"dg_id": 1, "win": win}]), at(day), **where)
    landed = responses(spark, [preds(1, 0.3, 5), preds(2, 0.1, 1), preds(3, None, 9), preds(4, 0.2, 3), preds(5, 0.9, 3, event_id=20),
                               dfs_response(6, dfs_body([]), at(1)), dfs_response(7, "no", at(1), site="fanduel")])
    assert sorted_rows(players.prediction_drift_from(landed, catalog)) == close([(14, 2024, 1, 3, 0.1, 0.3, 0.2, at(1), at(5))])
    assert sorted_rows(operations.dfs_event_catalog_from(landed, catalog), "event_id", "sites", "site_count") == [(14, ["draftkings"], 1), (20, [], 0)]


def test_slate_files_tell_their_event(spark):
    paths = [f"{A}/DKSalaries.csv", f"{A}/DKSalaries.csv", "Data/2024-13-01 X/entries_upload.csv", "Data/a/b/odds_pn.csv", f"{A}/notes.csv"]
    files = spark.createDataFrame([(p,) for p in paths], "source_file string")
    tables = {name: files.limit(0) for name in slates.SLATE_TABLES} | {"price_lines": files}
    assert sorted_rows(slates.slate_file_events_from(tables), "source_file", "folder_date", "folder_event", "family", "rows") == [
        (f"{A}/DKSalaries.csv", dt.date(2024, 4, 14), "Masters", "salaries", 2), (f"{A}/notes.csv", dt.date(2024, 4, 14), "Masters", "other", 1),
        ("Data/2024-13-01 X/entries_upload.csv", None, "X", "lineups", 1), ("Data/a/b/odds_pn.csv", None, "", "prices", 1)]


def test_standings_are_typed(spark):
    rows = spark.createDataFrame([(1, "f", " Al   Lee ", "18.64%", 1.0), (2, "f", "Bo", "", 2.0), (3, "f", "Cy", "x%", 3.0), (4, "f", "Di", "5", 4.0)],
                                 "row_id bigint, source_file string, player string, pct_drafted string, fpts double")
    assert sorted_rows(slates.contest_standings_normalize_from(rows)) == close([
        (1, "f", "Al Lee", 0.1864, 1.0), (2, "f", "Bo", None, 2.0), (3, "f", "Cy", None, 3.0), (4, "f", "Di", None, 4.0)])


def test_pool_needs_salary_projection_and_price(spark):
    """Al and Bo tie at the second and third price; Cy has two projections, Di none, Ed no price."""
    names = ["Al", "Bo", "Cy", "Di", "Ed", "Flo"]
    salaries = spark.createDataFrame([(f"{A}/s.csv", i, n, 100 + i, 7000 + i) for i, n in enumerate(names)] + [(f"{A}/s.csv", 9, " AL ", 999, 1)],
                                     "source_file string, row_id bigint, name string, player_id bigint, salary bigint")
    projections = spark.createDataFrame([(f"{A}/p.csv", n, p) for n, p in (("al", 50.0), ("Bo", 40.0), ("Cy", 1.0), ("cy", 2.0), ("Di", None), ("Ed", 3.0), ("Flo", 60.0))],
                                        "source_file string, name string, fpts double")
    moves = spark.createDataFrame([(f"{A}/odds_{b}.csv", n, 0.1, c, c - 0.1, 0.0) for b, n, c in
                                   (("pn", "Al", 0.2), ("pn", "Bo", 0.2), ("pn", "Cy", 0.3), ("pn", "Di", 0.4), ("pn", "Flo", 0.5), ("dk", "Ed", 0.6))],
                                  "source_file string, player_name string, odds_open double, odds_close double, odds_delta double, odds_delta_per double")
    pool = slates.player_pool_from(salaries, projections, moves)
    assert sorted_rows(pool, "name", "player_id", "salary", "fpts", "odds_rank") == [
        ("Al", 100, 7000, 50.0, 2), ("Bo", 101, 7001, 40.0, 2), ("Flo", 105, 7005, 60.0, 1)]


def test_projection_errors(spark):
    projections = spark.createDataFrame([(f"{A}/p.csv", "Al", 50.0, 10.0), (f"{A}/p.csv", "Bo", 30.0, 20.0), (f"{A}/p.csv", "Cy", 1.0, 1.0), (f"{A}/p.csv", "cy", 1.0, 1.0)],
                                        "source_file string, name string, fpts double, proj_own double")
    standings = spark.createDataFrame([(f"{A}/c.csv", "AL", "12%", 44.0), (f"{A}/c.csv", " bo", "26%", 32.0), (f"{A}/c.csv", "Cy", "5%", 9.0)],
                                      "source_file string, player string, pct_drafted string, fpts double")
    assert sorted_rows(slates.projection_error_from(projections, standings)) == close([(A, 2, 4.0, 2.0)])
    assert sorted_rows(slates.ownership_projection_error_from(projections, standings)) == close([(A, 2, 4.0, -4.0, 1.0)])
