"""Feed ingestion: landed responses to typed long tables.

Each feed keeps, per request, the valid response with the latest fetch
(ties to the larger response id) and flattens its record list into one row
per player.  Invalid responses go to a quarantine table instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teebox.functions.keys import whole_number, whole_number_sql
from teebox.plans.catalog import EVENT_CATALOG_SQL, archived_filter, event_catalog_from
from teebox.sources.payloads import (
    DFS_FIELDS,
    ODDS_FIELDS,
    PREDS_FIELDS,
    RECORD_FIELD,
    REJECT_COLUMNS,
    REQUEST_KEY,
    explode_records,
    guard,
    latest_records,
    latest_stored,
    read_responses,
    stored_responses,
)
from teebox.sources.stages import write_stage
from teebox.sources.tables import EVENT_LIST, FEED_RESPONSES, read_table

ODDS_LONG_COLUMNS = ("event_id", "year", "market", "book", "dg_id", "event_name",
                     "open_odds", "close_odds", "response_id")
DFS_LONG_COLUMNS = ("event_id", "year", "site", "dg_id", "event_name") + tuple(n for n, _ in DFS_FIELDS) + ("response_id",)
PREDS_LONG_COLUMNS = ("event_id", "year", "dg_id", "event_name", "player_name", "win", "top_5",
                      "top_10", "top_20", "make_cut", "response_id")


# Reference SQL (DuckDB, tables as views).  The guard: a JSON object whose
# feed-specific record field is a list.
RECORD_FIELD_SQL = "CASE feed WHEN 'odds' THEN '$.odds' WHEN 'dfs' THEN '$.dfs_points' WHEN 'preds' THEN '$.baseline' END"

PAYLOAD_REJECTS_SQL = f"""
WITH parsed AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM feed_responses)
SELECT response_id, feed, event_id, year, status, reason FROM (
  SELECT *, CASE WHEN coalesce(json_type(doc), '') <> 'OBJECT' THEN 'not_json'
                 WHEN coalesce(json_type(doc, {RECORD_FIELD_SQL}), '') <> 'ARRAY' THEN 'no_record_list'
            END AS reason
  FROM parsed
) WHERE reason IS NOT NULL
"""

_SQL_TYPES = {"double": "DOUBLE", "bigint": "BIGINT", "string": "VARCHAR"}


def _long_sql(feed: str, field: str, key: tuple[str, ...], fields, body_name: bool) -> str:
    """DuckDB text of a feed's long table: latest valid response per request, one row per record."""
    typed = []
    for n, t in fields:
        text = f"json_extract_string(rec, '$.{n}')"
        typed.append(f"trim({text}) AS {n}" if n == "player_name" else f"TRY_CAST({text} AS {_SQL_TYPES[t]}) AS {n}")
    name = ", trim(json_extract_string(doc, '$.event_name')) AS event_name" if body_name else ""
    return f"""
WITH parsed AS (
  SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM feed_responses WHERE feed = '{feed}'
), valid AS (
  SELECT * FROM parsed WHERE json_type(doc) = 'OBJECT' AND json_type(doc, '$.{field}') = 'ARRAY'
), latest AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY {", ".join(key)} ORDER BY fetched_at DESC, response_id DESC) = 1
), recs AS (
  SELECT {", ".join(key)}, response_id{name},
         unnest(json_extract(doc, '$.{field}[*]')) AS rec,
         unnest(range(CAST(json_array_length(doc, '$.{field}') AS BIGINT))) AS pos
  FROM latest
), typed AS (
  SELECT *, {whole_number_sql("json_extract_string(rec, '$.dg_id')")} AS dg_id FROM recs
)
SELECT {", ".join(key)}, dg_id{", event_name" if body_name else ""}, {", ".join(typed)}, response_id
FROM typed WHERE dg_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY response_id, dg_id ORDER BY pos) = 1
"""


ODDS_LONG_SQL = _long_sql("odds", "odds", REQUEST_KEY["odds"], ODDS_FIELDS, True)
DFS_LONG_SQL = _long_sql("dfs", "dfs_points", REQUEST_KEY["dfs"], DFS_FIELDS, True)

PREDICTIONS_LONG_SQL = f"""
WITH p AS ({_long_sql("preds", "baseline", REQUEST_KEY["preds"], PREDS_FIELDS, False)}),
kept AS (SELECT event_id, year, event_name FROM ({EVENT_CATALOG_SQL}) WHERE archived_preds IS DISTINCT FROM 'no')
SELECT p.event_id, p.year, p.dg_id, kept.event_name, p.player_name, p.win, p.top_5, p.top_10, p.top_20,
       p.make_cut, p.response_id
FROM p JOIN kept ON p.event_id = kept.event_id AND p.year = kept.year
"""

def _record_ids_sql(feed: str, field: str) -> str:
    return f"""
  SELECT response_id, feed, event_id, year, {whole_number_sql("json_extract_string(rec, '$.dg_id')")} AS dg_id
  FROM (SELECT *, unnest(json_extract(doc, '$.{field}[*]')) AS rec FROM parsed
        WHERE feed = '{feed}' AND json_type(doc) = 'OBJECT' AND json_type(doc, '$.{field}') = 'ARRAY')"""


DUPLICATE_PAYLOAD_KEYS_SQL = f"""
WITH parsed AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM feed_responses),
ids AS ({" UNION ALL ".join(_record_ids_sql(f, r) for f, r in RECORD_FIELD.items())})
SELECT response_id, feed, event_id, year, dg_id, count(*) AS copies
FROM ids WHERE dg_id IS NOT NULL
GROUP BY response_id, feed, event_id, year, dg_id HAVING count(*) >= 2
"""


def _long(latest: DataFrame, feed: str) -> DataFrame:
    return explode_records(latest, [*REQUEST_KEY[feed], "event_name", "response_id"])


def long_from_latest(latest: DataFrame, feed: str, catalog: DataFrame) -> DataFrame:
    """A feed's long table from the latest valid response of each request.

    Prediction bodies carry no event id, so of these only the catalog's archived
    events are kept and named by it.
    """
    if feed != "preds":
        return _long(latest, feed).select(*(ODDS_LONG_COLUMNS if feed == "odds" else DFS_LONG_COLUMNS))
    kept = archived_filter(catalog).select("event_id", "year", "event_name")
    rows = explode_records(latest, ["event_id", "year", "response_id"])
    return rows.join(kept, ["event_id", "year"], "inner").select(*PREDS_LONG_COLUMNS)


# ---------------------------------------------------------------- odds

def odds_long_from(responses: DataFrame) -> DataFrame:
    """One row per (event_id, year, market, book, dg_id) of the latest valid odds response."""
    return _long(latest_records(read_responses(responses, "odds"), "odds"), "odds").select(*ODDS_LONG_COLUMNS)


def odds_fetch_history_from(responses: DataFrame) -> DataFrame:
    """Every valid odds response, superseded fetches included, one row per player."""
    keep = ["response_id", "event_id", "year", "market", "book", "fetched_at"]
    return explode_records(read_responses(responses, "odds"), keep).select(
        *keep, "dg_id", "open_odds", "close_odds")


def odds_snapshot_asof_from(responses: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Long odds as they stood at ``as_of``: per request, the latest valid response
    fetched at or before it.  Later fetches never change the result."""
    visible = responses.where(F.col("fetched_at") <= F.lit(as_of).cast("timestamp_ntz"))
    rows = explode_records(latest_records(read_responses(visible, "odds"), "odds"),
                           ["event_id", "year", "market", "book", "response_id", "fetched_at"])
    return rows.select("event_id", "year", "market", "book", "dg_id", "open_odds", "close_odds",
                       "response_id", "fetched_at")


# ---------------------------------------------------------------- dfs

def dfs_long_from(responses: DataFrame) -> DataFrame:
    """One row per (event_id, year, site, dg_id) of the latest valid DFS response."""
    return _long(latest_records(read_responses(responses, "dfs"), "dfs"), "dfs").select(*DFS_LONG_COLUMNS)


# ---------------------------------------------------------------- predictions

def predictions_long_from(responses: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per (event_id, year, dg_id) of the latest valid predictions response.

    Only catalog events are kept, and of those only events whose flag is not
    exactly 'no'.  The event name comes from the catalog; prediction bodies
    carry no event id.
    """
    return long_from_latest(latest_records(read_responses(responses, "preds"), "preds"), "preds", catalog)


# ---------------------------------------------------------------- rejects and audits

def payload_rejects_from(responses: DataFrame) -> DataFrame:
    """Responses that fail their feed's guard, with the reason."""
    return guard(responses).where(~F.col("valid")).select(*REJECT_COLUMNS)


def duplicate_payload_keys_from(responses: DataFrame) -> DataFrame:
    """Players listed more than once inside one valid response, with the count."""
    g = guard(responses).where("valid")
    ids = g.select(
        "response_id", "feed", "event_id", "year",
        F.explode(F.transform(F.col("_records"), lambda r: _record_id(r))).alias("dg_id"),
    ).where(F.col("dg_id").isNotNull())
    return (
        ids.groupBy("response_id", "feed", "event_id", "year", "dg_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def _record_id(r):
    return whole_number(F.try_variant_get(r, "$.dg_id", "string"))


# ---------------------------------------------------------------- jobs

def _responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, FEED_RESPONSES)


def current_long(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """A feed's long table over the landed responses, whose bodies are read once and stored as typed records."""
    catalog = event_catalog_from(read_table(spark, root, EVENT_LIST))
    return long_from_latest(latest_stored(stored_responses(_responses(spark, root), feed), feed), feed, catalog)


def _save_long(spark: SparkSession, root: str, feed: str, columns: tuple[str, ...]) -> DataFrame:
    """Write a feed's quarantine and long stage from one read of its bodies."""
    read = stored_responses(_responses(spark, root), feed)
    write_stage(read.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS), spark, root, f"{feed}_rejects")
    return write_stage(_long(latest_stored(read, feed), feed).select(*columns), spark, root, f"{feed}_long", ("year",))


def odds_long(spark: SparkSession, root: str) -> DataFrame:
    """Write the long odds stage (and the feed's quarantine) and return the stage."""
    return _save_long(spark, root, "odds", ODDS_LONG_COLUMNS)


def dfs_long(spark: SparkSession, root: str) -> DataFrame:
    """Write the long DFS stage (and the feed's quarantine) and return the stage."""
    return _save_long(spark, root, "dfs", DFS_LONG_COLUMNS)


def predictions_long(spark: SparkSession, root: str) -> DataFrame:
    """Write the predictions stage and return it."""
    catalog = event_catalog_from(read_table(spark, root, EVENT_LIST))
    return write_stage(predictions_long_from(_responses(spark, root), catalog), spark, root,
                       "predictions_long", ("year",))


def payload_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Write the quarantine table of unusable responses and return it."""
    return write_stage(payload_rejects_from(_responses(spark, root)), spark, root, "payload_rejects")


def duplicate_payload_keys(spark: SparkSession, root: str) -> DataFrame:
    """Players repeated inside one valid response, before widening collapses them."""
    return duplicate_payload_keys_from(_responses(spark, root))


def odds_fetch_history(spark: SparkSession, root: str) -> DataFrame:
    """Every valid odds fetch kept as a snapshot."""
    return odds_fetch_history_from(_responses(spark, root))


# Default moment for the as-of view: midway through the most-polled week.
DEFAULT_AS_OF = dt.datetime(2024, 4, 12, 0, 0, 0)


def odds_snapshot_asof(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The long odds as they stood at ``as_of``, for backtests without look-ahead."""
    return odds_snapshot_asof_from(_responses(spark, root), as_of)
