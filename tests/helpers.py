"""Small builders for hand-written test rows."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

RESPONSE_SCHEMA = (
    "response_id bigint, feed string, event_id bigint, year bigint, market string, book string, "
    "site string, fetched_at timestamp_ntz, status int, body string"
)
EVENT_LIST_SCHEMA = (
    "event_id string, calendar_year string, event_name string, archived_preds string, "
    "event_completed string, tour string"
)


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 4, day, hour)


def odds_body(records, event_id=14, name=" Masters ", market="win", book="pinnacle") -> str:
    return json.dumps({"event_id": event_id, "event_name": name, "market": market, "book": book,
                       "odds": records})


def dfs_body(records, event_id=14, site="draftkings", year=2024, name="Masters") -> str:
    return json.dumps({"tour": "pga", "event_id": event_id, "event_name": name, "site": site,
                       "year": year, "dfs_points": records})


def preds_body(records, name="Masters") -> str:
    return json.dumps({"event_name": name, "last_updated": "x", "models_available": [],
                       "baseline": records})


def odds_response(rid, body, fetched, event_id=14, year=2024, market="win", book="pinnacle", status=200):
    return (rid, "odds", event_id, year, market, book, None, fetched, status, body)


def dfs_response(rid, body, fetched, event_id=14, year=2024, site="draftkings", status=200):
    return (rid, "dfs", event_id, year, None, None, site, fetched, status, body)


def preds_response(rid, body, fetched, event_id=14, year=2024, status=200):
    return (rid, "preds", event_id, year, None, None, None, fetched, status, body)


def responses(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, RESPONSE_SCHEMA)


def event_list(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, EVENT_LIST_SCHEMA)


def sorted_rows(df: DataFrame, *cols):
    """Rows as tuples of ``cols`` (all columns by default), sorted with nulls first."""
    cols = cols or tuple(df.columns)
    out = [tuple(r[c] for c in cols) for r in df.collect()]
    return sorted(out, key=lambda t: tuple((v is not None, v) for v in t))
