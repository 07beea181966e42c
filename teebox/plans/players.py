"""Player histories: form, salary trend, registry and prediction drift.

Per-player windows are partitioned by ``dg_id``; a partition holds one
player's career, whose size is bounded by the events a player can enter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from teebox.functions.names import first_last
from teebox.plans.catalog import archived_filter, event_catalog_from
from teebox.plans.features import CHRONOLOGICAL_ORDER_SQL, chronological_order_from
from teebox.plans.feeds import DFS_LONG_SQL, dfs_long_from, odds_long_from
from teebox.sources.payloads import explode_records, latest_records, read_responses
from teebox.sources.tables import EVENT_LIST, FEED_RESPONSES, read_table

EVENT = ("event_id", "year")
FORM_WINDOW = 5


def _dk_history_sql(measure: str) -> str:
    """DuckDB text: DraftKings rows with ``measure`` of catalog events, with their completion order."""
    return f"""
SELECT d.dg_id, d.event_id, d.year, d.{measure}, c."order" AS ord
FROM ({DFS_LONG_SQL}) d JOIN ({CHRONOLOGICAL_ORDER_SQL}) c ON d.event_id = c.event_id AND d.year = c.year
WHERE d.site = 'draftkings' AND d.{measure} IS NOT NULL
"""


# Reference SQL (DuckDB, tables as views) for the player histories.
SALARY_TREND_SQL = f"""
SELECT dg_id, event_id, year, salary, lag(salary) OVER w AS prev_salary, salary - lag(salary) OVER w AS change
FROM ({_dk_history_sql("salary")}) WINDOW w AS (PARTITION BY dg_id ORDER BY ord)
"""

PLAYER_FORM_SQL = f"""
SELECT dg_id, event_id, year, total_pts, CAST(count(total_pts) OVER w AS INT) AS prior_events,
       avg(total_pts) OVER w AS form
FROM ({_dk_history_sql("total_pts")})
WINDOW w AS (PARTITION BY dg_id ORDER BY ord ROWS BETWEEN {FORM_WINDOW} PRECEDING AND 1 PRECEDING)
"""


def _dk_rows_in_time_order(dfs_long: DataFrame, chrono: DataFrame, measure: str) -> DataFrame:
    rows = dfs_long.where((F.col("site") == "draftkings") & F.col(measure).isNotNull())
    return rows.join(chrono.select(*EVENT, "order"), list(EVENT), "inner")


def player_form_from(dfs_long: DataFrame, chrono: DataFrame, window: int = FORM_WINDOW) -> DataFrame:
    """Mean DraftKings points over each player's previous ``window`` events in time order."""
    rows = _dk_rows_in_time_order(dfs_long, chrono, "total_pts")
    prior = Window.partitionBy("dg_id").orderBy("order").rowsBetween(-window, -1)
    return rows.select(
        "dg_id", *EVENT, "total_pts",
        F.count("total_pts").over(prior).cast("int").alias("prior_events"),
        F.avg("total_pts").over(prior).alias("form"),
    )


def salary_trend_from(dfs_long: DataFrame, chrono: DataFrame) -> DataFrame:
    """Change of each player's DraftKings salary from their previous event in time order."""
    rows = _dk_rows_in_time_order(dfs_long, chrono, "salary")
    w = Window.partitionBy("dg_id").orderBy("order")
    prev = F.lag("salary").over(w)
    return rows.select("dg_id", *EVENT, "salary", prev.alias("prev_salary")).withColumn(
        "change", F.col("salary") - F.col("prev_salary"))


def player_registry_from(odds_long: DataFrame, named: DataFrame) -> DataFrame:
    """One row per player id seen in any feed, with display name, spellings and event span.

    ``named`` has the rows of the feeds that name players, with each response's ``fetched_at``.
    """
    appearances = odds_long.select("dg_id", *EVENT).unionByName(named.select("dg_id", *EVENT))
    span = appearances.groupBy("dg_id").agg(
        F.count_distinct(*EVENT).alias("events"), F.min("year").alias("first_year"),
        F.max("year").alias("last_year"))
    named = named.where(F.col("player_name").isNotNull())
    names = named.groupBy("dg_id").agg(
        F.max_by("player_name", F.struct("fetched_at", "response_id")).alias("_latest"),
        F.count_distinct("player_name").alias("variants"),
    )
    out = span.join(names, "dg_id", "left")
    return out.select(
        "dg_id", first_last(F.col("_latest")).alias("player_name"),
        F.coalesce(F.col("variants"), F.lit(0)).cast("bigint").alias("variants"),
        "events", "first_year", "last_year",
    )


def prediction_drift_from(responses: DataFrame, catalog: DataFrame) -> DataFrame:
    """Movement of each player's model win probability across an event's repeated fetches."""
    kept = archived_filter(catalog).select(*EVENT)
    read = read_responses(responses, "preds").join(kept, list(EVENT), "left_semi")
    rows = explode_records(read, ["event_id", "year", "response_id", "fetched_at"])
    rows = rows.where(F.col("win").isNotNull())
    order = F.struct("fetched_at", "response_id")
    agg = rows.groupBy(*EVENT, "dg_id").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.min_by("win", order).alias("first_win"),
        F.max_by("win", order).alias("last_win"),
        F.min_by("fetched_at", order).alias("first_at"),
        F.max_by("fetched_at", order).alias("last_at"),
    )
    return agg.select(*EVENT, "dg_id", "fetches", "first_win", "last_win",
                      (F.col("last_win") - F.col("first_win")).alias("change"), "first_at", "last_at")


# ---------------------------------------------------------------- jobs

def _inputs(spark: SparkSession, root: str):
    responses = read_table(spark, root, FEED_RESPONSES)
    catalog = event_catalog_from(read_table(spark, root, EVENT_LIST))
    return responses, catalog


def player_form(spark: SparkSession, root: str) -> DataFrame:
    responses, catalog = _inputs(spark, root)
    return player_form_from(dfs_long_from(responses), chronological_order_from(catalog))


def salary_trend(spark: SparkSession, root: str) -> DataFrame:
    responses, catalog = _inputs(spark, root)
    return salary_trend_from(dfs_long_from(responses), chronological_order_from(catalog))


def player_registry(spark: SparkSession, root: str) -> DataFrame:
    responses, catalog = _inputs(spark, root)
    keep = [*EVENT, "response_id", "fetched_at"]
    rows = {feed: explode_records(latest_records(read_responses(responses, feed), feed), keep).select(*keep, "dg_id", "player_name")
            for feed in ("dfs", "preds")}
    listed = rows["preds"].join(archived_filter(catalog).select(*EVENT), list(EVENT), "left_semi")
    return player_registry_from(odds_long_from(responses), rows["dfs"].unionByName(listed))


def prediction_drift(spark: SparkSession, root: str) -> DataFrame:
    responses, catalog = _inputs(spark, root)
    return prediction_drift_from(responses, catalog)
