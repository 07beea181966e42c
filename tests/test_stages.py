"""Saved runs: earlier results stay readable, and reuse takes one complete run or none."""

from __future__ import annotations

from helpers import sorted_rows

from teebox.plans import features
from teebox.sources.stages import latest_run, save_run, write_stage


def test_later_run_leaves_earlier_result_readable(spark, tmp_path):
    root = str(tmp_path)
    first = write_stage(spark.createDataFrame([(1, 2019)], "a bigint, year bigint"), spark, root, "t", ("year",))
    second = write_stage(spark.createDataFrame([(2, 2020)], "a bigint, year bigint"), spark, root, "t", ("year",))
    assert sorted_rows(first) == [(1, 2019)] and sorted_rows(second) == [(2, 2020)]
    assert dict(second.dtypes) == {"a": "bigint", "year": "bigint"}


def test_only_complete_runs_are_reused(spark, tmp_path):
    root = str(tmp_path)
    one = spark.range(1)
    assert latest_run(spark, root, "pair", ["x", "y"]) is None
    save_run(spark, root, "pair", {"x": one, "y": one})
    complete = latest_run(spark, root, "pair", ["x", "y"])
    save_run(spark, root, "pair", {"x": one})
    assert complete and latest_run(spark, root, "pair", ["x", "y"]) == complete


def test_feature_table_from_saved_run_is_the_same(spark, sf_small):
    built = features.feature_table(spark, sf_small)
    reused = features.stage_reuse_run(spark, sf_small)
    assert reused.columns == built.columns
    assert sorted_rows(reused, "dg_id", "event_id", "year") == sorted_rows(built, "dg_id", "event_id", "year")


def test_csv_keeps_awkward_text(spark, tmp_path):
    # Names made up to hold every character that can break a CSV line.
    names = ["a, b", 'say "hi"', "back\\slash", "two\nlines", " pad ", "Åström", "\\\"", None]
    rows = [(i, 14, 2024, "Event", name, 0.5 if i else None, i) for i, name in enumerate(names)]
    data = spark.createDataFrame(rows, "dg_id bigint, event_id bigint, year bigint, event_name string, "
                                       "player_name string, win double, `order` bigint")
    saved = save_run(spark, str(tmp_path), "csv", {"table": data}, source="csv")["table"]
    assert sorted_rows(saved) == sorted_rows(data)
    split = sorted_rows(features.split_saved_dataset(saved), "dg_id", "split", "filled")
    assert split[0] == (0, "training", 0) and split[-3:] == [
        (5, "validation", 1), (6, "validation", 1), (7, "validation", 1)]
