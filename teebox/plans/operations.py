"""Operational views of the landed feeds: fetch activity and missing requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teebox.plans.catalog import EVENT_CATALOG_SQL, FEED_MANIFEST_SQL, SITES, event_catalog_from, feed_manifest_from
from teebox.plans.feeds import RECORD_FIELD_SQL
from teebox.sources.payloads import guard
from teebox.sources.tables import EVENT_LIST, FEED_RESPONSES, read_table

EVENT = ("event_id", "year")
REQUEST = ("feed", "event_id", "year", "market", "book", "site")


# Reference SQL (DuckDB, tables as views) for the operational reports.
_GUARDED_SQL = f"""
SELECT *, coalesce(json_type(doc) = 'OBJECT' AND json_type(doc, {RECORD_FIELD_SQL}) = 'ARRAY', false) AS valid
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM feed_responses)
"""

FETCH_ACTIVITY_SQL = f"""
WITH g AS ({_GUARDED_SQL}), cat AS ({EVENT_CATALOG_SQL})
SELECT g.event_id, g.year, g.feed, count(*) AS attempts, count(*) FILTER (WHERE g.valid) AS valid,
       count(*) FILTER (WHERE CAST(g.fetched_at AS DATE) > cat.event_completed + 1) AS late,
       min(g.fetched_at) AS first_fetch, max(g.fetched_at) AS last_fetch
FROM g LEFT JOIN cat ON g.event_id = cat.event_id AND g.year = cat.year
GROUP BY g.event_id, g.year, g.feed
"""

MISSING_FEEDS_SQL = f"""
WITH m AS ({FEED_MANIFEST_SQL}),
a AS (
  SELECT feed, event_id, year, market, book, site, count(*) AS attempts, bool_or(valid) AS any_valid
  FROM ({_GUARDED_SQL}) GROUP BY feed, event_id, year, market, book, site
)
SELECT m.feed, m.event_id, m.year, m.market, m.book, m.site,
       CASE WHEN a.attempts IS NULL THEN 'never_fetched' ELSE 'invalid_only' END AS status,
       coalesce(a.attempts, 0) AS attempts
FROM m LEFT JOIN a ON m.feed = a.feed AND m.event_id IS NOT DISTINCT FROM a.event_id
  AND m.year IS NOT DISTINCT FROM a.year AND m.market IS NOT DISTINCT FROM a.market
  AND m.book IS NOT DISTINCT FROM a.book AND m.site IS NOT DISTINCT FROM a.site
WHERE NOT coalesce(a.any_valid, false)
"""


def fetch_activity_from(responses: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attempts, valid responses, late re-fetches and time span per event and feed.

    A fetch is late when its date is more than one day after the event's
    completion date in the catalog.
    """
    # Counted per day before the join, so an event that is polled all week brings a few rows to it.
    days = guard(responses).groupBy(*EVENT, "feed", F.to_date("fetched_at").alias("_day")).agg(
        F.count(F.lit(1)).alias("_attempts"), F.count_if("valid").alias("_valid"),
        F.min("fetched_at").alias("_first"), F.max("fetched_at").alias("_last"))
    joined = days.join(catalog.select(*EVENT, "event_completed"), list(EVENT), "left")
    late = F.col("_day") > F.date_add("event_completed", 1)
    return joined.groupBy(*EVENT, "feed").agg(
        F.sum("_attempts").alias("attempts"),
        F.sum("_valid").alias("valid"),
        F.sum(F.when(late, F.col("_attempts")).otherwise(0)).alias("late"),
        F.min("_first").alias("first_fetch"),
        F.max("_last").alias("last_fetch"),
    )


def missing_feeds_from(responses: DataFrame, catalog: DataFrame) -> DataFrame:
    """Expected requests with no valid response: never fetched, or fetched but invalid."""
    manifest = feed_manifest_from(catalog)
    tried = guard(responses).groupBy(*REQUEST).agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if("valid").alias("_valid"))
    cond = None
    for k in REQUEST:
        term = manifest[k].eqNullSafe(tried[k])
        cond = term if cond is None else cond & term
    joined = manifest.join(tried, cond, "left")
    missing = joined.where(F.coalesce(tried["_valid"], F.lit(0)) == 0)
    return missing.select(
        *[manifest[k] for k in REQUEST],
        F.when(tried["attempts"] > 0, F.lit("invalid_only")).otherwise(F.lit("never_fetched")).alias("status"),
        F.coalesce(tried["attempts"], F.lit(0)).cast("bigint").alias("attempts"),
    )


def dfs_event_catalog_from(responses: DataFrame, catalog: DataFrame) -> DataFrame:
    """The DFS event list: catalog events with the sites whose DFS feed answered validly."""
    valid = guard(responses.where(F.col("feed") == "dfs")).where("valid")
    sites = valid.groupBy(*EVENT).agg(F.array_sort(F.collect_set("site")).alias("sites"))
    out = catalog.join(sites, list(EVENT), "left")
    return out.select(
        *EVENT, "event_name", "event_completed",
        F.coalesce(F.col("sites"), F.array().cast("array<string>")).alias("sites"),
        F.size(F.coalesce(F.col("sites"), F.array())).cast("int").alias("site_count"),
        F.lit(len(SITES)).alias("sites_expected"),
    )


def _inputs(spark: SparkSession, root: str):
    return (read_table(spark, root, FEED_RESPONSES),
            event_catalog_from(read_table(spark, root, EVENT_LIST)))


def fetch_activity(spark: SparkSession, root: str) -> DataFrame:
    return fetch_activity_from(*_inputs(spark, root))


def missing_feeds(spark: SparkSession, root: str) -> DataFrame:
    return missing_feeds_from(*_inputs(spark, root))


def dfs_event_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The separate DFS event list, derived from the catalog and the DFS feed."""
    return dfs_event_catalog_from(*_inputs(spark, root))
