"""Latest-response upserts into a long feed table.

The stored table holds one row per response, with its typed records inside.
A merge appends the newest usable response of each request in the batch, and
reading takes the newest of each request over all batches.  Nothing stored is
ever rewritten: a stop in the middle of a write loses nothing, a batch merged
twice changes nothing, and batches may come in any order.  An empty list is
kept like any other response, so it takes the place of an older one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teebox.sources.payloads import (
    FIELDS, REJECT_COLUMNS, REQUEST_KEY, explode_records, latest_records, read_responses,
)
from teebox.sources.stages import run_table


def stored_schema(feed: str) -> str:
    """DDL of the stored table of one feed."""
    key = [f"{name} {'bigint' if name in ('event_id', 'year') else 'string'}" for name in REQUEST_KEY[feed]]
    record = ", ".join(f"{name}: {kind}" for name, kind in (("dg_id", "bigint"), ("_pos", "int"), *FIELDS[feed]))
    return ", ".join([*key, "response_id bigint", "fetched_at timestamp_ntz", "event_name string",
                      f"records array<struct<{record}>>"])


def merge_batch(
    spark: SparkSession, batch: DataFrame, feed: str, table: str, batch_id: int, quarantine: str | None = None,
) -> None:
    """Merge raw feed responses ``batch`` into the table at ``table``.

    Unusable responses are appended to ``quarantine`` under ``batch_id``.  A
    replayed batch lists them again; ``read_rejects`` returns each once.
    """
    read = run_table(read_responses(batch, feed), f"{feed}-batch")
    if quarantine:
        rejects = read.where(F.col("reason").isNotNull())
        rejects.select(*REJECT_COLUMNS, F.lit(batch_id).alias("batch")).write.mode("append").parquet(quarantine)
    latest_records(read, feed).write.mode("append").partitionBy("year").parquet(table)


def read_long(spark: SparkSession, table: str, feed: str, columns: Sequence[str]) -> DataFrame:
    """The long table, one row per request and player, in ``columns`` order."""
    stored = spark.read.schema(stored_schema(feed)).parquet(table)
    keep = [c for c in (*REQUEST_KEY[feed], "event_name", "response_id", "fetched_at") if c in columns]
    return explode_records(latest_records(stored, feed), keep).select(*columns)


def read_rejects(spark: SparkSession, quarantine: str) -> DataFrame:
    """Each unusable response of the quarantine once."""
    return spark.read.parquet(quarantine).dropDuplicates(["response_id", "batch"])
