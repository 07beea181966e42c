"""A refreshed dataset equals one built from all responses at once."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from helpers import at, dfs_body, dfs_response, event_list, odds_body, odds_response, preds_body, preds_response, responses, sorted_rows
from pyspark.sql import functions as F

from teebox.plans import refresh as refreshing
from teebox.plans.features import feature_inputs, predictions_outer_join_from, training_rows_from, training_dataset
from teebox.plans.refresh import COMPLETE, refresh
from teebox.sources.stages import newest_complete
from teebox.sources.tables import read_table

EVENTS = [("14", "2024", "Masters", "yes", "2024-04-14", "pga"), ("20", "2024", "Open", "yes", "2024-07-14", "pga"),
          ("3", "2023", "Classic", "yes", "2023-02-01", "pga"), ("9", "2022", "Cup", "yes", "2022-02-01", "pga")]


def _odds(i, players, day, **where):
    return odds_response(i, odds_body([{"dg_id": p, "open_odds": 0.1, "close_odds": None if p == 9 else 0.2} for p in players]), at(day), **where)


FIRST = [
    _odds(1, [1, 2, 9], 1), _odds(2, [1, 2], 1, event_id=3, year=2023), _odds(3, [5], 1, event_id=9, year=2022),
    dfs_response(4, dfs_body([{"dg_id": 1, "salary": 9000, "fin_text": "1", "total_pts": 80.0}, {"dg_id": 7, "salary": 7000}]), at(2)),
    preds_response(5, preds_body([{"dg_id": 8, "player_name": "X, Y", "win": 0.1}]), at(2)),
]
BATCH = [
    _odds(10, [2], 5),                                          # players 1 and 9 leave these odds
    _odds(11, [1, 2, 3], 0 + 1, event_id=3, year=2023, book="bet365"),
    dfs_response(12, "<html>503</html>", at(6)),                # invalid: changes nothing
    dfs_response(13, dfs_body([]), at(7), event_id=9, year=2022),
    _odds(14, [4], 6, event_id=20),                             # a new event, before none of the others
    _odds(15, [6], 6, event_id=5, year=2023),                   # a new event in the middle
]


def test_batch_replaces_adds_and_renumbers(spark, tmp_path):
    events = event_list(spark, EVENTS)
    refresh(spark, str(tmp_path / "a"), responses(spark, FIRST), events)
    got = sorted_rows(refresh(spark, str(tmp_path / "a"), responses(spark, BATCH), events))
    assert got == [
        (1, 3, 2023, 1, "training", 4, 0, 0), (1, 14, 2024, 3, "validation", 0, 3, 0), (2, 3, 2023, 1, "training", 4, 0, 0),
        (2, 14, 2024, 3, "validation", 2, 0, 0), (3, 3, 2023, 1, "training", 2, 0, 0), (4, 20, 2024, 4, "validation", 2, 0, 0),
        (5, 9, 2022, 0, "training", 2, 0, 0), (6, 5, 2023, 2, "validation", 2, 0, 0), (7, 14, 2024, 3, "validation", 0, 1, 0),
        (8, 14, 2024, 3, "validation", 0, 0, 1)]
    again = sorted_rows(refresh(spark, str(tmp_path / "a"), responses(spark, BATCH), events))
    assert again == got
    assert len(list((tmp_path / "a").iterdir())) == 2           # the repeated batch has written nothing


def test_only_touched_events_are_worked_on(spark, tmp_path):
    """Saved bodies are gone when the batch comes.  A changed catalog touches its events too."""
    refresh(spark, str(tmp_path), responses(spark, FIRST), event_list(spark, EVENTS))
    closed = [(*e[:3], "no", *e[4:]) if e[0] == "14" else e for e in EVENTS]
    rows = sorted_rows(refresh(spark, str(tmp_path), responses(spark, BATCH[1:2]), event_list(spark, closed)))
    assert {r[:3] for r in rows} == {(1, 14, 2024), (2, 14, 2024), (9, 14, 2024), (7, 14, 2024), (1, 3, 2023), (2, 3, 2023), (3, 3, 2023), (5, 9, 2022)}
    run = newest_complete(spark, str(tmp_path), COMPLETE)
    assert sorted_rows(spark.read.parquet(f"{run}/features").select("event_id", "year").distinct()) == [(3, 2023), (14, 2024)]


def test_many_parts_become_one(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(refreshing, "MOST_PARTS", 1)
    events = event_list(spark, EVENTS)
    refresh(spark, str(tmp_path), responses(spark, FIRST[:2]), events)
    rows = refresh(spark, str(tmp_path), responses(spark, FIRST[2:3]), events)
    run = newest_complete(spark, str(tmp_path), COMPLETE)
    assert [r["part"] for r in spark.read.parquet(f"{run}/parts").collect()] == [f"{tmp_path}/{run.rsplit('/', 1)[1]}"]
    assert sorted_rows(rows, "dg_id", "event_id", "odds_values") == [(1, 3, 2), (1, 14, 2), (2, 3, 2), (2, 14, 2), (5, 9, 2), (9, 14, 1)]


@pytest.mark.parametrize("cutoff", [dt.datetime(2019, 1, 1), dt.datetime(2024, 4, 12)])
def test_any_cutoff_gives_the_full_dataset(spark, data_dir, tmp_path, cutoff):
    root = os.path.join(data_dir, "sf0.001")
    landed, events = read_table(spark, root, "feed_responses"), read_table(spark, root, "event_list")
    early = F.col("fetched_at") < F.lit(cutoff).cast("timestamp_ntz")
    refresh(spark, str(tmp_path), landed.where(early), events)
    rows = refresh(spark, str(tmp_path), landed.where(~early), events)
    unpruned = predictions_outer_join_from(*feature_inputs(spark, root))
    assert sorted_rows(rows.select("dg_id", "event_id", "year", "order", "split")) == sorted_rows(training_rows_from(unpruned))
    run = newest_complete(spark, str(tmp_path), COMPLETE)
    whole, found = training_dataset(spark, root), spark.read.parquet(f"{run}/dataset")
    assert sorted(found.columns) == sorted(whole.columns)
    found = found.select(*whole.columns)
    assert found.exceptAll(whole).isEmpty() and whole.exceptAll(found).isEmpty()
