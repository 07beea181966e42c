"""Continuous ingestion of odds responses as they land.

``readStream`` watches the landing folder of feed responses; each
micro-batch is merged into the long odds table with the latest-response
upsert, so arrival order does not matter and a replayed batch changes
nothing.  The stream's checkpoint lets a stopped ingestion resume where it
left off, without loss or duplicates.  The best-price board is computed from
the current table, so a price that was withdrawn leaves the board.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from teebox.plans.feeds import ODDS_LONG_COLUMNS
from teebox.plans.markets import best_price_from
from teebox.sources.stages import stage_path
from teebox.sources.tables import FEED_RESPONSES, table_path
from teebox.streaming.upsert import merge_batch, read_long

BOARD_COLUMNS = ("event_id", "year", "market", "dg_id", "best_close_odds", "best_book", "books")


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()


def _landing_stream(spark: SparkSession, landing: str, files_per_batch: int | None) -> DataFrame:
    """Stream of the landing folder; a single landed file is watched through its folder."""
    schema = spark.read.parquet(landing).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if _is_dir(spark, landing):
        return reader.parquet(landing)
    folder, name = landing.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def run_odds_ingest(
    spark: SparkSession, landing: str, table: str, checkpoint: str, quarantine: str,
    files_per_batch: int | None = None,
) -> None:
    """Process everything that has landed (``availableNow``) and stop."""
    query = (_landing_stream(spark, landing, files_per_batch).writeStream
             .foreachBatch(lambda batch, batch_id: merge_batch(spark, batch, "odds", table, batch_id, quarantine))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def _paths(spark: SparkSession, root: str, name: str) -> dict[str, str]:
    base = stage_path(spark, root, name)
    return {"table": f"{base}/table", "checkpoint": f"{base}/_checkpoint",
            "quarantine": f"{base}/quarantine"}


def odds_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed feed responses into the long odds table and return it."""
    p = _paths(spark, root, "odds_stream")
    run_odds_ingest(spark, table_path(root, FEED_RESPONSES), p["table"], p["checkpoint"], p["quarantine"])
    return read_long(spark, p["table"], "odds", ODDS_LONG_COLUMNS)


def live_best_price(spark: SparkSession, root: str) -> DataFrame:
    """Streaming board of the best current closing price per player, market and event."""
    p = _paths(spark, root, "live_board")
    run_odds_ingest(spark, table_path(root, FEED_RESPONSES), p["table"], p["checkpoint"], p["quarantine"])
    return best_price_from(read_long(spark, p["table"], "odds", ODDS_LONG_COLUMNS)).select(*BOARD_COLUMNS)
