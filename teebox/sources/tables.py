"""Readers for the landed tables.

Every table lives in ``<root>/<name>.parquet``.  Readers return lazy
DataFrames so that Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED_RESPONSES = "feed_responses"
EVENT_LIST = "event_list"
COURSE_PAGES = "course_pages"
SLATE_SALARIES = "slate_salaries"
SLATE_PROJECTIONS = "slate_projections"
LINEUP_UPLOADS = "lineup_uploads"
CONTEST_STANDINGS = "contest_standings"
PRICE_LINES = "price_lines"
NAME_ALIASES = "name_aliases"

PARSE_PARTITIONS_CONF = "spark.teebox.parsePartitions"

SLATE_TABLES = (SLATE_SALARIES, SLATE_PROJECTIONS, LINEUP_UPLOADS, CONTEST_STANDINGS, PRICE_LINES)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazy scan of one landed table.

    Documents are parsed in the tasks that scan them.  Where they landed as
    few large row groups, ``spark.teebox.parsePartitions`` deals them into
    that many partitions first; unset, nothing is shuffled.
    """
    df = spark.read.parquet(table_path(root, name))
    parts = spark.conf.get(PARSE_PARTITIONS_CONF, None) if name in (FEED_RESPONSES, COURSE_PAGES) else None
    return df.repartition(int(parts)) if parts else df
