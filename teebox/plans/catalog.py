"""The event catalog and the feed requests it implies.

``event_id`` recurs every year, so only ``(event_id, year)`` names an
event.  Catalog ids arrive as text (``16`` or ``16.0``) and are read as
whole numbers; exact duplicate rows collapse to one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teebox.functions.keys import number_status, number_status_sql, whole_number, whole_number_sql
from teebox.functions.names import strip
from teebox.sources.tables import EVENT_LIST, read_table

# Markets and books of the odds feed, in request order.
MARKETS = ("win", "top_5", "top_10", "top_20", "make_cut", "mc")
BOOKS = (
    "bet365", "betcris", "betmgm", "betonline", "betway", "bovada", "corale", "circa",
    "draftkings", "fanduel", "pinnacle", "skybet", "sportsbook", "unibet", "williamhill",
)
# DFS sites.
SITES = ("draftkings", "fanduel")


# Reference SQL (DuckDB, tables as views) for the catalog jobs.
EVENT_CATALOG_SQL = f"""
SELECT event_id, year, trim(event_name) AS event_name, archived_preds,
       TRY_CAST(try_strptime(event_completed, '%Y-%m-%d') AS DATE) AS event_completed
FROM (
  SELECT {whole_number_sql('event_id')} AS event_id, {whole_number_sql('calendar_year')} AS year,
         event_name, archived_preds, event_completed,
         row_number() OVER (PARTITION BY {whole_number_sql('event_id')}, {whole_number_sql('calendar_year')}
                            ORDER BY event_name, archived_preds NULLS LAST, event_completed) AS rn
  FROM event_list
) WHERE rn = 1 AND event_id IS NOT NULL AND year IS NOT NULL
"""

ARCHIVED_EVENT_FILTER_SQL = f"""
SELECT event_id, year, archived_preds FROM ({EVENT_CATALOG_SQL})
WHERE archived_preds IS DISTINCT FROM 'no'
"""

KEY_CAST_AUDIT_SQL = f"""
SELECT event_id, calendar_year,
       {whole_number_sql('event_id')} AS event_id_num, {whole_number_sql('calendar_year')} AS year_num,
       CASE WHEN {number_status_sql('event_id')} <> 'ok' THEN {number_status_sql('event_id')}
            ELSE {number_status_sql('calendar_year')} END AS status
FROM (SELECT DISTINCT event_id, calendar_year FROM event_list)
"""


def _values_sql(name: str, values) -> str:
    return f"(SELECT unnest([{', '.join(repr(v) for v in values)}]) AS {name})"


FEED_MANIFEST_SQL = f"""
WITH cat AS ({EVENT_CATALOG_SQL})
SELECT 'odds' AS feed, event_id, year, market, book, CAST(NULL AS VARCHAR) AS site
FROM cat, {_values_sql("market", MARKETS)}, {_values_sql("book", BOOKS)}
UNION ALL
SELECT 'dfs', event_id, year, NULL, NULL, site FROM cat, {_values_sql("site", SITES)}
UNION ALL
SELECT 'preds', event_id, year, NULL, NULL, NULL FROM cat WHERE archived_preds IS DISTINCT FROM 'no'
"""


def event_catalog_from(event_list: DataFrame) -> DataFrame:
    """One typed row per (event_id, year).

    Rows whose id or year is not a whole number are left out.  When rows of
    one event differ, the row with the smallest event_name (code-point
    order), then the smallest archived_preds with null last, supplies the
    values.
    """
    keyed = event_list.select(
        whole_number(F.col("event_id")).alias("event_id"),
        whole_number(F.col("calendar_year")).alias("year"),
        F.struct(
            F.col("event_name").alias("raw_name"),
            F.col("archived_preds").isNull().alias("flag_missing"),
            F.col("archived_preds"),
            F.col("event_completed"),
        ).alias("r"),
    ).where(F.col("event_id").isNotNull() & F.col("year").isNotNull())
    chosen = keyed.groupBy("event_id", "year").agg(F.min("r").alias("r"))
    return chosen.select(
        "event_id",
        "year",
        strip(F.col("r.raw_name")).alias("event_name"),
        F.col("r.archived_preds").alias("archived_preds"),
        F.to_date(F.try_to_timestamp(F.col("r.event_completed"), F.lit("yyyy-MM-dd"))).alias("event_completed"),
    )


def event_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Clean the event catalog into one typed row per tournament and year."""
    return event_catalog_from(read_table(spark, root, EVENT_LIST))


def archived_filter(catalog: DataFrame) -> DataFrame:
    """Drop events whose predictions flag is exactly 'no'; a null flag is kept."""
    return catalog.where(~F.col("archived_preds").eqNullSafe("no"))


def archived_event_filter(spark: SparkSession, root: str) -> DataFrame:
    """Catalog events whose predictions are archived (or whose flag is missing)."""
    return archived_filter(event_catalog(spark, root)).select("event_id", "year", "archived_preds")


def key_cast_audit(spark: SparkSession, root: str) -> DataFrame:
    """How each catalog row's text keys convert, and which rows are refused."""
    pairs = read_table(spark, root, EVENT_LIST).select("event_id", "calendar_year").distinct()
    id_status = number_status(F.col("event_id"))
    year_status = number_status(F.col("calendar_year"))
    return pairs.select(
        "event_id",
        "calendar_year",
        whole_number(F.col("event_id")).alias("event_id_num"),
        whole_number(F.col("calendar_year")).alias("year_num"),
        F.when(id_status != "ok", id_status).otherwise(year_status).alias("status"),
    )


def _request_templates() -> F.Column:
    """Literal array of every request template: 90 odds pairs and 2 DFS sites."""
    structs = [
        F.struct(F.lit("odds").alias("feed"), F.lit(m).alias("market"), F.lit(b).alias("book"),
                 F.lit(None).cast("string").alias("site"))
        for m in MARKETS for b in BOOKS
    ] + [
        F.struct(F.lit("dfs").alias("feed"), F.lit(None).cast("string").alias("market"),
                 F.lit(None).cast("string").alias("book"), F.lit(s).alias("site"))
        for s in SITES
    ]
    return F.array(*structs)


def feed_manifest_from(catalog: DataFrame) -> DataFrame:
    """Every request the catalog implies, as one row each.

    The fixed request templates are expanded with ``inline`` on each catalog
    row (a narrow generate, no join); a prediction request is added unless
    the event's flag is exactly 'no'.
    """
    odds_dfs = catalog.select("event_id", "year", F.inline(_request_templates()))
    preds = archived_filter(catalog).select(
        F.lit("preds").alias("feed"), "event_id", "year",
        F.lit(None).cast("string").alias("market"), F.lit(None).cast("string").alias("book"),
        F.lit(None).cast("string").alias("site"),
    )
    cols = ["feed", "event_id", "year", "market", "book", "site"]
    return odds_dfs.select(*cols).unionByName(preds.select(*cols))


def feed_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Table of every feed request the catalog implies."""
    return feed_manifest_from(event_catalog(spark, root))
