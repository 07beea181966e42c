"""Streaming odds ingestion: arrival order does not matter and a restart adds nothing."""

from __future__ import annotations

from helpers import at, odds_body, odds_response, responses, sorted_rows

from teebox.plans.feeds import ODDS_LONG_COLUMNS, odds_long_from
from teebox.plans.markets import best_price_from
from teebox.streaming.odds_stream import run_odds_ingest
from teebox.streaming.upsert import read_long, read_rejects


def test_stream_equals_batch_in_any_arrival_order(spark, tmp_path):
    landing = str(tmp_path / "landing")
    paths = {k: str(tmp_path / k) for k in ("table", "checkpoint", "quarantine")}
    first = [
        odds_response(2, odds_body([{"dg_id": 1, "close_odds": 0.3}]), at(5)),
        odds_response(3, odds_body([{"dg_id": 7, "close_odds": 0.05}], book="circa"), at(5), book="circa"),
        odds_response(4, "<html>502</html>", at(6), book="betway"),
    ]
    # Arrives later but was fetched earlier: must not replace response 2.
    second = [
        odds_response(1, odds_body([{"dg_id": 1, "close_odds": 0.9}, {"dg_id": 2, "close_odds": 0.1}]), at(1)),
        odds_response(5, odds_body([{"dg_id": 8, "close_odds": 0.2}], book="circa"), at(7), book="circa"),
    ]
    responses(spark, first).coalesce(1).write.mode("append").parquet(landing)
    run_odds_ingest(spark, landing, paths["table"], paths["checkpoint"], paths["quarantine"])
    responses(spark, second).coalesce(1).write.mode("append").parquet(landing)
    run_odds_ingest(spark, landing, paths["table"], paths["checkpoint"], paths["quarantine"])

    streamed = sorted_rows(read_long(spark, paths["table"], "odds", ODDS_LONG_COLUMNS))
    batch = sorted_rows(odds_long_from(responses(spark, first + second)).select(*ODDS_LONG_COLUMNS))
    assert streamed == batch
    assert sorted_rows(read_long(spark, paths["table"], "odds", ODDS_LONG_COLUMNS), "book", "dg_id", "response_id") == [
        ("circa", 8, 5), ("pinnacle", 1, 2)]

    # A restart with nothing new changes nothing.
    run_odds_ingest(spark, landing, paths["table"], paths["checkpoint"], paths["quarantine"])
    assert sorted_rows(read_long(spark, paths["table"], "odds", ODDS_LONG_COLUMNS)) == streamed
    rejects = sorted_rows(read_rejects(spark, paths["quarantine"]), "response_id", "reason")
    assert rejects == [(4, "not_json")]


def test_withdrawn_price_leaves_the_board(spark, tmp_path):
    landing = str(tmp_path / "landing")
    paths = [str(tmp_path / k) for k in ("table", "checkpoint", "quarantine")]
    rows = [odds_response(1, odds_body([{"dg_id": 1, "close_odds": 0.3}]), at(1)),
            odds_response(2, odds_body([{"dg_id": 1, "close_odds": 0.2}], book="circa"), at(1), book="circa"),
            odds_response(3, odds_body([], book="circa"), at(2), book="circa")]
    for row in rows:
        responses(spark, [row]).coalesce(1).write.mode("append").parquet(landing)
        run_odds_ingest(spark, landing, *paths)
    board = best_price_from(read_long(spark, paths[0], "odds", ODDS_LONG_COLUMNS))
    assert sorted_rows(board) == sorted_rows(best_price_from(odds_long_from(responses(spark, rows))))
    assert sorted_rows(board, "best_book", "best_close_odds") == [("pinnacle", 0.3)]
