"""Slate files: paths, price dumps, probabilities, ranks and lineup checks."""

from __future__ import annotations

import pytest
from helpers import sorted_rows
from pyspark.sql import functions as F
from teebox.plans.slates import (book_dump_quotes_from, catalog_event_match_from, implied_probability_from,
                                 line_movement_from, lineup_audit_from, lineup_exposure_from, lineup_results_from,
                                 odds_rank_from, player_crosswalk_from,
                                 price_dump_rejects_from)

LINES = "row_id bigint, source_file string, line_no int, line string"
SAL = ("row_id bigint, source_file string, position string, name_and_id string, name string, player_id bigint, "
       "roster_position string, salary bigint, game_info string, team_abbrev string, avg_points_per_game double")
LINEUPS = ("row_id bigint, source_file string, entry_index int, g1 bigint, g2 bigint, g3 bigint, g4 bigint, "
           "g5 bigint, g6 bigint")
TOP = "slates/2024-04-14 Masters"


def _price_lines(spark):
    rows = [
        # name,price
        (1, f"{TOP}/odds_dk.csv", 1, "Jon Rahm,+900"),
        (2, f"{TOP}/odds_dk.csv", 2, "Scottie Scheffler,Inf"),
        (3, f"{TOP}/odds_dk.csv", 3, "Rory McIlroy,+1200"),
        (4, f"{TOP}/odds_dk.csv", 4, "Nobody,0"),
        # name,open,close
        (5, f"{TOP}/odds_pn.csv", 1, "Jon Rahm,+1000,+900"),
        (6, f"{TOP}/odds_pn.csv", 2, "Rory McIlroy,1100,-110"),
        # alternating name / price lines; the last name has no price line
        (7, f"{TOP}/odds_fd.csv", 1, "Jon Rahm"),
        (8, f"{TOP}/odds_fd.csv", 2, "+800"),
        (9, f"{TOP}/odds_fd.csv", 3, " Rory McIlroy "),
        (10, f"{TOP}/odds_fd.csv", 4, "+1200"),
        (11, f"{TOP}/odds_fd.csv", 5, "Tiger Woods"),
        # indexed under a partial header
        (12, f"{TOP}/odds_sh.csv", 1, ",Name,,"),
        (13, f"{TOP}/odds_sh.csv", 2, "0,Jon Rahm,+1000,+900"),
        (14, f"{TOP}/odds_sh.csv", 3, "1,Rory McIlroy,+900,+900"),
    ]
    return spark.createDataFrame(rows, LINES)


def test_book_dump_layouts(spark):
    quotes = book_dump_quotes_from(_price_lines(spark))
    got = sorted_rows(quotes, "book", "line_no", "player_name", "open_american", "close_american")
    assert got == [
        ("dk", 1, "Jon Rahm", None, 900.0), ("dk", 2, "Scottie Scheffler", None, float("inf")),
        ("dk", 3, "Rory McIlroy", None, 1200.0), ("dk", 4, "Nobody", None, None),
        ("fd", 1, "Jon Rahm", None, 800.0), ("fd", 3, "Rory McIlroy", None, 1200.0), ("fd", 5, "Tiger Woods", None, None),
        ("pn", 1, "Jon Rahm", 1000.0, 900.0), ("pn", 2, "Rory McIlroy", 1100.0, -110.0),
        ("sh", 2, "Jon Rahm", 1000.0, 900.0), ("sh", 3, "Rory McIlroy", 900.0, 900.0),
    ]
    rejects = sorted_rows(price_dump_rejects_from(_price_lines(spark)), "row_id", "reason")
    assert [r[0] for r in rejects] == [4, 11, 12]


def test_infinite_price_takes_file_floor_and_ranks_average(spark):
    probs = implied_probability_from(book_dump_quotes_from(_price_lines(spark)))
    dk = {r["player_name"]: r["implied_prob"] for r in probs.where("book = 'dk'").collect()}
    assert dk == {"Jon Rahm": 0.1, "Scottie Scheffler": 0.0769, "Rory McIlroy": 0.0769}
    ranks = {r["player_name"]: r["odds_rank"] for r in odds_rank_from(probs).where(
        F.col("source_file").endswith("odds_dk.csv")).collect()}
    # Two players tie on positions 2 and 3: average 2.5, rounded half to even gives 2.
    assert ranks == {"Jon Rahm": 1, "Scottie Scheffler": 2, "Rory McIlroy": 2}
    sh = {r["player_name"]: r["odds_rank"] for r in odds_rank_from(probs).where(
        F.col("source_file").endswith("odds_sh.csv")).collect()}
    # Positions 1 and 2 tie: average 1.5 rounds half to even to 2.
    assert sh == {"Jon Rahm": 2, "Rory McIlroy": 2}
    moves = {r["player_name"]: (r["odds_open"], r["odds_close"], r["odds_delta_per"])
             for r in line_movement_from(probs).where(F.col("source_file").endswith("odds_pn.csv")).collect()}
    assert moves["Jon Rahm"] == (0.0909, 0.1, pytest.approx(0.1001))
    assert moves["Rory McIlroy"][1] == 0.5238


def _salaries(spark):
    rows = [(i, f"{TOP}/DKSalaries.csv", "G", f"P{i} ({i})", f"P{i}", i, "G", s, None, "", 50.0)
            for i, s in [(1, 10000), (2, 9000), (3, 8000), (4, 8000), (5, 7500), (6, 7500), (7, 6000)]]
    rows.append((99, f"{TOP}/DKSalaries.csv", "G", "P7 (7)", "P7", 7, "G", 6500, None, "", 50.0))
    return spark.createDataFrame(rows, SAL)


def test_lineup_audit(spark):
    lineups = spark.createDataFrame([
        (1, f"{TOP}/entries_upload.csv", 1, 1, 2, 3, 4, 5, 6),       # 50,000: complete, not over
        (2, f"{TOP}/entries_upload.csv", 2, 6, 5, 4, 3, 2, 1),       # the same six in another order
        (3, f"{TOP}/entries_upload.csv", 3, 1, 2, 3, 4, 5, None),    # empty slot
        (4, f"{TOP}/entries_upload.csv", 4, 1, 2, 3, 4, 5, 42),      # unknown id
        (5, f"{TOP}/entries_upload.csv", 5, 1, 2, 3, 4, 5, 5),       # repeated golfer: same set as row 3
        (6, f"{TOP}/entries_upload.csv", 6, 1, 2, 3, 4, 6, 7),       # 48,500 with id 7 at its smaller salary
        (7, f"{TOP}/entries_upload.csv", 7, None, None, None, None, None, None),
    ], LINEUPS)
    got = sorted_rows(lineup_audit_from(_salaries(spark), lineups), "row_id", "filled", "distinct_ids", "unknown",
                      "complete", "total_salary", "over_cap", "repeats")
    assert got == [
        (1, 6, 6, 0, True, 50000, False, 2), (2, 6, 6, 0, True, 50000, False, 2),
        (3, 5, 5, 0, False, None, None, 2), (4, 6, 6, 1, False, None, None, 1),
        (5, 6, 5, 0, False, None, None, 2), (6, 6, 6, 0, True, 48500, False, 1),
        (7, 0, 0, 0, False, None, None, 1),
    ]
    exposure = {r["player_id"]: (r["lineups"], r["holding"]) for r in
                lineup_exposure_from(_salaries(spark), lineups).collect()}
    assert exposure[1] == (7, 6) and exposure[7] == (7, 1) and len(exposure) == 7


def _brute_best(players, cap=50000, size=6):
    import itertools
    best = None
    for combo in itertools.combinations(players, size):
        if sum(s for s, _ in combo) <= cap:
            total = sum(p for _, p in combo)
            best = total if best is None or total > best else best
    return best


def test_best_lineup_matches_brute_force(spark):
    import random

    from teebox.plans.slates import best_lineup_value_from

    rng = random.Random(11)
    sal_rows, proj_rows, expected = [], [], {}
    rid = 0
    for f in range(4):
        folder = f"slates/2024-0{f + 1}-01 Event {f}"
        field = []
        for i in range(11 if f < 3 else 5):  # the last slate is too small for a lineup
            rid += 1
            salary = rng.randrange(6000, 11001, 100)
            fpts = round(rng.uniform(20, 90), 2)
            sal_rows.append((rid, f"{folder}/DKSalaries.csv", "G", f"N{i}", f"Player {i}", 1000 * f + i, "G",
                             salary, None, "", 40.0))
            proj_rows.append((rid, f"{folder}/projections_draftkings.csv", i, f" player {i} ", fpts, 5.0, 1.0, 0.0,
                              salary))
            field.append((salary, fpts))
        expected[folder] = _brute_best(field)
    salaries = spark.createDataFrame(sal_rows, SAL)
    projections = spark.createDataFrame(
        proj_rows, "row_id bigint, source_file string, player_id bigint, name string, fpts double, proj_own double, "
                   "ceil double, floor double, salary bigint")
    got = {r["folder"]: r["best_fpts"] for r in best_lineup_value_from(salaries, projections).collect()}
    assert set(got) == set(expected)
    for folder, best in expected.items():
        if best is None:
            assert got[folder] is None
        else:
            assert got[folder] == pytest.approx(best)


def test_crosswalk_statuses(spark):
    known = spark.createDataFrame([(1, "Jon Rahm"), (2, "Lee Smith"), (3, "lee  smith")], "dg_id bigint, known_name string")
    aliases = spark.createDataFrame([("Rahmbo", 1), ("Rahmbo", 1), ("Two", 1), ("Two", 2)], "alias string, dg_id bigint")
    names = spark.createDataFrame([(" JON  rahm ",), ("Lee Smith",), ("rahmbo",), ("two",), ("Nobody",)], "name string")
    assert sorted_rows(player_crosswalk_from(names, known, aliases)) == [
        (" JON  rahm ", 1, "direct"), ("Lee Smith", None, "ambiguous"), ("Nobody", None, "unmatched"),
        ("rahmbo", 1, "alias"), ("two", None, "unmatched")]


def test_lineup_results_rank_ties(spark):
    standings = spark.createDataFrame(
        [(i, f"{TOP}/contest-standings-1.csv", f"P{i}", 0.1 * i) for i in range(1, 8)],
        "row_id bigint, source_file string, player string, fpts double")
    crosswalk = spark.createDataFrame([(f"P{i}", i, "direct") for i in range(1, 8)],
                                      "name string, dg_id bigint, status string")
    lineups = spark.createDataFrame([
        (1, f"{TOP}/entries_upload.csv", 1, 1, 2, 3, 4, 5, 6), (2, f"{TOP}/entries_upload.csv", 2, 6, 5, 4, 3, 2, 1),
        (3, f"{TOP}/entries_upload.csv", 3, 1, 2, 3, 4, 5, None), (4, f"{TOP}/entries_upload.csv", 4, 2, 3, 4, 5, 6, 7),
        (5, f"{TOP}/entries_upload.csv", 5, 1, 2, 3, 4, 5, 42)], LINEUPS)
    got = sorted_rows(lineup_results_from(lineups, _salaries(spark), standings, crosswalk),
                      "row_id", "filled", "scored", "total_fpts", "rank")
    assert got == [(1, 6, 6, 2.1, 2), (2, 6, 6, 2.1, 2), (3, 5, 5, None, None), (4, 6, 6, 2.7, 1),
                   (5, 6, 5, None, None)]


def test_folder_takes_the_nearest_event_however_far(spark):
    files = spark.createDataFrame([("top/2024-04-14 Masters/a.csv",), ("top/2024-04-14 Unknown/a.csv",)],
                                  "source_file string")
    parts = files.select("source_file", F.regexp_extract("source_file", "/(.*)/", 1).alias("folder")).select(
        "*", F.to_date(F.substring("folder", 1, 10)).alias("folder_date"), F.substring("folder", 12, 99).alias("folder_event"))
    catalog = spark.sql("SELECT 14L event_id, 2024L year, 'Big Masters' event_name, DATE'2024-05-14' event_completed "
                        "UNION ALL SELECT 14L, 2020L, 'Masters', DATE'2020-04-14'")
    assert sorted_rows(catalog_event_match_from(parts, catalog), "folder_event", "year", "days_off", "status") == [
        ("Masters", 2024, 30, "matched"), ("Unknown", None, None, "unmatched")]


def test_folders_and_events_of_one_name_are_not_paired(spark):
    # A name that recurs: each folder takes the nearest date, a tie the smaller event id.
    folders = spark.sql("SELECT concat('slates/', date_add(DATE'2000-01-01', int(id) * 10), ' Masters/a.csv') source_file, "
                        "date_add(DATE'2000-01-01', int(id) * 10) folder_date, concat(date_add(DATE'2000-01-01', int(id) * 10), ' Masters') folder, "
                        "'Masters' folder_event FROM range(300)")
    catalog = spark.sql("SELECT 1000 - id event_id, 2000L year, 'Big Masters' event_name, date_add(DATE'2000-01-06', int(id) * 10) event_completed FROM range(300)")
    found = catalog_event_match_from(folders, catalog)
    assert {(r["event_id"], r["days_off"]) for r in found.collect()} == {(1000 - i, 5) for i in range(300)}
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
