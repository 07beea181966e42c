"""Batch merges of newly landed responses into saved long tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teebox.plans.feeds import DFS_LONG_COLUMNS
from teebox.sources.stages import run_folder
from teebox.sources.tables import FEED_RESPONSES, read_table
from teebox.streaming.upsert import merge_batch, read_long

# Default cut between the saved table and the new batch.
DEFAULT_CUTOFF = dt.datetime(2024, 1, 1)


def dfs_upsert(spark: SparkSession, batch: DataFrame, table: str, batch_id: int,
               quarantine: str | None = None) -> DataFrame:
    """Merge ``batch`` (raw feed responses) into the saved long DFS table in place."""
    merge_batch(spark, batch, "dfs", table, batch_id, quarantine)
    return read_long(spark, table, "dfs", DFS_LONG_COLUMNS)


def dfs_upsert_batch(spark: SparkSession, root: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Save the long DFS table as of ``cutoff``, then merge the responses landed since.

    The result equals the long DFS table over all responses.
    """
    responses = read_table(spark, root, FEED_RESPONSES).where(F.col("feed") == "dfs")
    at = F.lit(cutoff).cast("timestamp_ntz")
    base = run_folder(spark, "dfs-upsert")
    table = f"{base}/table"
    merge_batch(spark, responses.where(F.col("fetched_at") < at), "dfs", table, 0, f"{base}/quarantine")
    return dfs_upsert(spark, responses.where(F.col("fetched_at") >= at), table, 1, f"{base}/quarantine")
