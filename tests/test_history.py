"""A player's record before each event, by hand-written results."""

from __future__ import annotations

from helpers import event_list, sorted_rows

from teebox.plans.catalog import event_catalog_from
from teebox.plans.history import tournament_history_from


def test_only_earlier_starts_count(spark):
    """Player 1 starts at events 14 (2022 to 2024), 3 (on the same day as 14 in 2023) and 8 (without a date)."""
    days = {(14, 2022): "2022-04-10", (14, 2023): "2023-04-09", (3, 2023): "2023-04-09", (14, 2024): "2024-04-14", (8, 2021): "?", (5, 2024): "2024-05-01"}
    catalog = event_catalog_from(event_list(spark, [(str(e), str(y), "E", "yes", day, "pga") for (e, y), day in days.items()]))
    dfs = [(14, 2022, "draftkings", "T4", 70.0), (14, 2022, "fanduel", "1", 999.0), (14, 2023, "fanduel", "CUT", 5.0), (3, 2023, "draftkings", "2", None),
           (14, 2024, "draftkings", "1", 100.0), (8, 2021, "draftkings", "1", 100.0), (5, 2024, "draftkings", "??", 1.0)]
    dfs = spark.createDataFrame([(1, *r) for r in dfs], "dg_id bigint, event_id bigint, year bigint, site string, fin_text string, total_pts double")
    players = spark.createDataFrame([(1, *event) for event in [*days, (77, 2024)]] + [(2, 14, 2024)], "dg_id bigint, event_id bigint, year bigint")
    assert sorted_rows(tournament_history_from(players, dfs, catalog)) == [
        (1, 3, 2023, 0, 0, None, None, 1, 70.0, 364), (1, 5, 2024, 0, 0, None, None, 4, 85.0, 17), (1, 8, 2021, 0, 0, None, None, 0, None, None),
        (1, 14, 2022, 0, 0, None, None, 0, None, None), (1, 14, 2023, 1, 1, 4, 70.0, 1, 70.0, 364), (1, 14, 2024, 2, 1, 4, 70.0, 3, 70.0, 371),
        (1, 77, 2024, 0, 0, None, None, 0, None, None), (2, 14, 2024, 0, 0, None, None, 0, None, None)]
