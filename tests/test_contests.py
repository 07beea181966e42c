"""Contest players by elimination, folders and their events, and slate values in the dataset."""

from __future__ import annotations

import pytest
from helpers import event_list, sorted_rows

from teebox.plans.catalog import event_catalog_from
from teebox.plans.contests import combined_dataset_from, contest_result_players_from, folder_events_from

A, B = "Data/2024-04-14 Masters", "Data/2024-07-14 Open"
NAMES = [(1, "Lee, Ann"), (2, "Lee, Bo"), (3, "Fox, Cy"), (4, "Roe, Di"), (5, "Kim, Ed"), (6, "Kim, Flo"), (7, "Kim, Gus"), (7, "KIM, Gus")]


def named(spark, links):
    return spark.createDataFrame([(n, i, "direct" if i else "unmatched") for n, i in links.items()], "name string, dg_id bigint, status string")


def test_surnames_are_settled_by_elimination(spark):
    names = spark.createDataFrame(NAMES, "dg_id bigint, player_name string")
    aliases = spark.createDataFrame([("Didi Roe", 4)], "alias string, dg_id bigint")
    field = ["Ann Lee", "Bo  Lee", "Cy Fox", "Didi Roe", "Ed Kim", "Flo Kim"]
    salaries = spark.createDataFrame([(f"{A}/s.csv", n) for n in field] + [(f"{B}/s.csv", n) for n in field], "source_file string, name string")
    rows = [(1, A, "Ann Lee"), (2, A, " lee"), (3, A, "Fox"), (4, A, "ROE"), (5, A, "Kim"), (6, A, "Poe"),
            (7, B, "Lee"), (8, B, "Fox"), (9, B, "Fox"), (10, B, "Flo Kim"), (11, B, "Kim"), (12, "none", "Fox")]
    standings = spark.createDataFrame([(i, f"{f}/c.csv", p, float(i)) for i, f, p in rows], "row_id bigint, source_file string, player string, fpts double")
    links = {p: None for _, _, p in rows} | {"Ann Lee": 1, "Flo Kim": 6}
    found = contest_result_players_from(standings, salaries, names, aliases, named(spark, links))
    assert sorted_rows(found, "row_id", "dg_id", "status") == [
        (1, 1, "name"), (2, 2, "linked"), (3, 3, "linked"), (4, 4, "linked"),
        (5, None, "ambiguous"),                                     # Ed and Flo; Gus isn't in the field
        (6, None, "unmatched"), (7, None, "ambiguous"), (8, None, "ambiguous"), (9, None, "ambiguous"),
        (10, 6, "name"), (11, 5, "linked"), (12, None, "unmatched")]


@pytest.fixture
def catalog(spark):
    return event_catalog_from(event_list(spark, [
        ("14", "2024", "The Masters ", "yes", "2024-04-14", "pga"), ("14", "2023", "Acme Masters", "yes", "2023-04-09", "pga"),
        ("20", "2024", "Open", "yes", "2024-07-10", "pga"), ("21", "2024", "US Open", "yes", "2024-07-18", "pga"),
        ("22", "2024", "Undated Cup", "yes", "soon", "pga")]))


def test_folders_find_the_nearest_event(spark, catalog):
    folders = ["2024-04-12 MASTERS", "2020-01-01 Masters", "2024-07-14 Open", "2024-07-15 Open", "2024-07-01 US Open",
               "soon-04-12 Masters", "2024-04-12 ", "2024-04-12", "2024-04-12 Cup", "2024-04-12 Elsewhere"]
    files = spark.createDataFrame([(f"Data/{f}/x.csv",) for f in folders for _ in range(2)], "source_file string")
    assert sorted_rows(folder_events_from(files, catalog)) == [
        ("Data/2020-01-01 Masters", 14, 2023), ("Data/2024-04-12 MASTERS", 14, 2024),
        ("Data/2024-07-01 US Open", 21, 2024), ("Data/2024-07-15 Open", 21, 2024)]


def test_slate_values_count_where_sources_agree(spark, catalog):
    keys = "dg_id bigint, event_id bigint, year bigint"
    odds = spark.createDataFrame([(1, 14, 2024), (1, 14, 2024), (2, 14, 2024), (1, 20, 2024)], keys)
    dfs = spark.createDataFrame([(2, 14, 2024, "draftkings", 70.0), (2, 14, 2024, "fanduel", 99.0), (3, 14, 2024, "fanduel", 50.0)],
                                f"{keys}, site string, total_pts double")
    preds = spark.createDataFrame([(1, 14, 2024, 0.1)], f"{keys}, win double")
    salaries = spark.createDataFrame([(f"{A}/s.csv", "One", 9000), (f"{A}/s.csv", "Uno", 9000), (f"{A}/s.csv", "Two", 8000),
                                      (f"{A}/t.csv", "Two", 8100), (f"{A}/s.csv", "Nobody", 1), (f"{A}/s.csv", "Absent", 2)],
                                     "source_file string, name string, salary bigint")
    projections = spark.createDataFrame([(f"{A}/p.csv", "One", None, 4.0), (f"{A}/p.csv", "Uno", 61.5, 4.0), (f"{A}/p.csv", "Two", 5.0, 1.0)],
                                        "source_file string, name string, fpts double, proj_own double")
    standings = spark.createDataFrame([(1, f"{A}/c.csv", "Two", "25%", 70.0), (2, f"{A}/c.csv", "Two", "", 70.0)],
                                      "row_id bigint, source_file string, player string, pct_drafted string, fpts double")
    links = named(spark, {"One": 1, "Uno": 1, "Two": 2, "Nobody": None, "Absent": 9})
    found = combined_dataset_from((odds, dfs, preds), catalog, salaries, projections, standings, links)
    assert sorted_rows(found) == [
        (1, 14, 2024, 0, None, 0.1, 9000, 61.5, 4.0, None, None),
        (1, 20, 2024, 1, None, None, None, None, None, None, None),
        (2, 14, 2024, 0, 70.0, None, None, 5.0, 1.0, 0.25, 70.0),
        (3, 14, 2024, 0, None, None, None, None, None, None, None)]
