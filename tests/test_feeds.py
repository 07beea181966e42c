"""Feed guard, latest-response choice and record flattening."""

from __future__ import annotations

from helpers import (at, dfs_body, dfs_response, event_list, odds_body, odds_response, preds_body,
                     preds_response, responses, sorted_rows)
from pyspark.sql import functions as F

from teebox.plans.catalog import event_catalog_from
from teebox.plans.feeds import (duplicate_payload_keys_from, dfs_long_from, odds_fetch_history_from,
                                odds_long_from, odds_snapshot_asof_from, payload_rejects_from,
                                predictions_long_from)
from teebox.plans.markets import dfs_scoring_audit_from
from teebox.sources.payloads import latest_records, latest_stored, read_responses, stored_responses


def test_guard_reasons(spark):
    rows = [
        odds_response(1, "<html>502 Bad Gateway</html>", at(1)),
        odds_response(2, '{"error": "rate limited"}', at(1), book="bet365"),
        odds_response(3, odds_body("not a list"), at(1), book="betmgm"),
        odds_response(4, odds_body([]), at(1), book="circa"),
        odds_response(5, "[1, 2]", at(1), book="betway"),
        dfs_response(6, "plain error text", at(1)),
        preds_response(7, preds_body([{"dg_id": 1, "win": 0.1}]), at(1)),
    ]
    got = sorted_rows(payload_rejects_from(responses(spark, rows)), "response_id", "reason")
    assert got == [(1, "not_json"), (2, "no_record_list"), (3, "no_record_list"), (5, "not_json"),
                   (6, "not_json")]


def test_odds_long_latest_valid_and_record_rules(spark):
    recs_old = [{"dg_id": 10, "open_odds": 0.5, "close_odds": 0.4}]
    recs_new = [
        {"dg_id": "10", "open_odds": 0.2, "close_odds": 0.3},
        {"dg_id": "11.0", "open_odds": None, "close_odds": 0.1},
        {"dg_id": 12.5, "open_odds": 0.9, "close_odds": 0.9},
        {"dg_id": "abc", "open_odds": 0.9, "close_odds": 0.9},
        {"open_odds": 0.9},
        {"dg_id": 10, "open_odds": 0.7, "close_odds": 0.7},
    ]
    rows = [
        odds_response(1, odds_body(recs_old), at(1)),
        odds_response(2, odds_body(recs_new), at(2)),
        # Fetched last but not usable, so response 2 stays the latest valid one.
        odds_response(3, "Service Unavailable", at(3)),
        # Two valid responses at the same moment: the larger id wins.
        odds_response(4, odds_body([{"dg_id": 20, "close_odds": 0.1}]), at(1), book="circa"),
        odds_response(5, odds_body([{"dg_id": 21, "close_odds": 0.2}]), at(1), book="circa"),
        # Empty list: valid, no rows.
        odds_response(6, odds_body([]), at(1), book="betway"),
    ]
    out = odds_long_from(responses(spark, rows))
    assert [f.name for f in out.schema.fields] == ["event_id", "year", "market", "book", "dg_id",
                                                   "event_name", "open_odds", "close_odds", "response_id"]
    got = sorted_rows(out, "book", "dg_id", "open_odds", "close_odds", "response_id", "event_name")
    assert got == [
        ("circa", 21, None, 0.2, 5, "Masters"),
        ("pinnacle", 10, 0.2, 0.3, 2, "Masters"),
        ("pinnacle", 11, None, 0.1, 2, "Masters"),
    ]


def test_fetch_history_and_asof(spark):
    rows = [
        odds_response(1, odds_body([{"dg_id": 1, "close_odds": 0.1}]), at(1)),
        odds_response(2, odds_body([{"dg_id": 1, "close_odds": 0.2}]), at(3)),
        odds_response(3, "oops", at(2)),
    ]
    df = responses(spark, rows)
    hist = sorted_rows(odds_fetch_history_from(df), "response_id", "close_odds")
    assert hist == [(1, 0.1), (2, 0.2)]
    asof = sorted_rows(odds_snapshot_asof_from(df, at(2, 12)), "response_id", "close_odds")
    assert asof == [(1, 0.1)]


def test_dfs_long_types_and_duplicates(spark):
    recs = [
        {"dg_id": 1, "player_name": " Doe, John ", "salary": 9000, "ownership": 0.2, "fin_text": "T5",
         "total_pts": 80.5},
        {"dg_id": "1", "player_name": "Doe, John", "salary": 1, "fin_text": "CUT"},
        {"dg_id": 2, "player_name": "Roe, Jim", "salary": "7000", "fin_text": "CUT"},
    ]
    df = responses(spark, [dfs_response(1, dfs_body(recs), at(1)),
                           dfs_response(2, dfs_body(recs, site="fanduel"), at(1), site="fanduel")])
    out = dfs_long_from(df)
    got = sorted_rows(out.where(F.col("site") == "draftkings"), "dg_id", "player_name", "salary", "fin_text")
    assert got == [(1, "Doe, John", 9000, "T5"), (2, "Roe, Jim", 7000, "CUT")]
    dups = sorted_rows(duplicate_payload_keys_from(df), "response_id", "dg_id", "copies")
    assert dups == [(1, 1, 2), (2, 1, 2)]


def test_predictions_follow_catalog_flag(spark):
    catalog = event_catalog_from(event_list(spark, [
        ("14", "2024", "The Masters", "yes", "2024-04-14", "pga"),
        ("15", "2024", "Heritage", "no", "2024-04-21", "pga"),
        ("16.0", "2024", "Other", None, "2024-04-28", "pga"),
    ]))
    recs = [{"dg_id": 1, "player_name": "A, B", "win": 0.1, "top_5": 0.2}]
    df = responses(spark, [
        preds_response(1, preds_body(recs), at(1), event_id=14),
        preds_response(2, preds_body(recs), at(1), event_id=15),
        preds_response(3, preds_body(recs), at(1), event_id=16),
        preds_response(4, preds_body(recs), at(1), event_id=99),
    ])
    got = sorted_rows(predictions_long_from(df, catalog), "event_id", "event_name", "win")
    assert got == [(14, "The Masters", 0.1), (16, "Other", 0.1)]


def test_bodies_are_parsed_once_and_never_shuffled(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = odds_long_from(responses(spark, [odds_response(1, odds_body([]), at(1))]))
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("parseJson") == 1
    above_the_shuffle = plan[:plan.index("Exchange")]
    assert plan.count("Exchange") == 1 and "body" not in above_the_shuffle


def test_record_lists_are_not_sorted(spark):
    rows = [odds_response(1, odds_body([{"dg_id": 1, "close_odds": 0.1}]), at(1)), odds_response(2, "oops", at(3)),
            odds_response(3, odds_body([{"dg_id": 2, "close_odds": 0.2}]), at(2)), odds_response(4, odds_body([]), at(1), book="circa")]
    # One response has landed twice.
    read = responses(spark, [*rows, rows[2]])
    latest = latest_stored(stored_responses(read, "odds"), "odds")
    assert sorted_rows(latest, "book", "response_id") == [("circa", 4), ("pinnacle", 3)]
    assert latest.exceptAll(latest_records(read_responses(read, "odds"), "odds").select(*latest.columns)).isEmpty()
    plan = latest._jdf.queryExecution().executedPlan().toString().splitlines()
    assert not [line for line in plan if "Sort" in line and "records" in line]
    assert any("ShuffledHashJoin" in line for line in plan)


def test_repeated_json_keys_and_other_white_space(spark):
    body = '{"event_name": "x", "event_name": "\\tMasters\\n", "odds": [{"dg_id": 1, "close_odds": 0.5}]}'
    got = odds_long_from(responses(spark, [odds_response(1, body, at(1))]))
    assert sorted_rows(got, "dg_id", "event_name", "close_odds") == [(1, "Masters", 0.5)]


def test_scoring_audit(spark):
    parts = ("hole_score_pts", "streak_pts", "bogey_free_pts", "hole_in_one_pts", "sub_70_pts")

    def rec(dg_id, fin_text, finish_pts, total_pts):
        return {"dg_id": dg_id, "fin_text": fin_text, "finish_pts": finish_pts, "total_pts": total_pts,
                **{p: 10.0 for p in parts}}

    recs = [rec(1, "1", 30.0, 80.0), rec(2, "T11", 6.0, 56.0), rec(3, "T11", 7.0, 57.0), rec(4, "CUT", 0.0, 50.5),
            rec(5, "51", 0.0, 50.0), rec(6, "MDF", 0.0, 50.0), rec(7, "2", None, 70.0)]
    df = responses(spark, [dfs_response(1, dfs_body(recs), at(1)),
                           dfs_response(2, dfs_body(recs, site="fanduel"), at(1), site="fanduel")])
    got = sorted_rows(dfs_scoring_audit_from(dfs_long_from(df)), "dg_id", "expected_finish", "total_diff", "verdict")
    assert got == [(1, 30.0, 0.0, "ok"), (2, 6.0, 0.0, "ok"), (3, 6.0, 0.0, "finish"), (4, 0.0, 0.5, "total"),
                   (5, 0.0, 0.0, "ok"), (6, None, 0.0, "unknown"), (7, 20.0, None, "unknown")]
