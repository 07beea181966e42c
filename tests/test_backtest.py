"""Value bets against a plain loop over hand-written events."""

from __future__ import annotations

from helpers import event_list, sorted_rows

from teebox.plans.catalog import event_catalog_from
from teebox.plans.markets import value_bet_backtest_from


def test_profit_and_largest_fall(spark):
    """Events are listed out of order: 1 wins, 2 and 3 lose, 4 wins again."""
    events = event_list(spark, [("4", "2024", "D", "yes", "2024-04-01", "pga"), ("9", "2024", "A", "yes", "2024-01-01", "pga"),
                                ("3", "2024", "C", "yes", "2024-03-01", "pga"), ("2", "2024", "B", "yes", "2024-02-01", "pga"),
                                ("1", "2023", "E", "yes", "2023-02-01", "pga")])
    winners = {9: [1], 2: [3], 3: [3], 4: [1, 2], 1: [3]}
    prices = {"a": 0.25, "b": 0.5}
    odds = [(e, 2023 if e == 1 else 2024, "win", b, p, price if p != 4 else None)
            for e in winners for b, price in prices.items() for p in (1, 2, 4, 5)] + [(9, 2024, "top_5", "a", 1, 0.01)]
    preds = [(e, 2023 if e == 1 else 2024, p, 0.4 if e != 1 else 0.1) for e in winners for p in (1, 2, 4, 5)]
    dfs = [(e, 2023 if e == 1 else 2024, "draftkings", p, "T1" if p in won else "CUT") for e, won in winners.items() for p in (1, 2, 3)]
    found = value_bet_backtest_from(
        spark.createDataFrame(odds, "event_id bigint, year bigint, market string, book string, dg_id bigint, close_odds double"),
        spark.createDataFrame(preds, "event_id bigint, year bigint, dg_id bigint, win double"),
        spark.createDataFrame(dfs, "event_id bigint, year bigint, site string, dg_id bigint, fin_text string"),
        event_catalog_from(events))
    # At book a each event has bets on players 1 and 2 at 4.0, and an unsettled one on player 5.
    # Running profit: +2, 0, -2, +4.
    assert sorted_rows(found) == [
        (2023, "a", 0, 0, 0, 0.0, None, 0.0), (2023, "b", 0, 0, 0, 0.0, None, 0.0),
        (2024, "a", 8, 3, 4, 4.0, 0.5, 4.0), (2024, "b", 0, 0, 0, 0.0, None, 0.0)]
