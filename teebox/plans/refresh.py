"""The training dataset, kept up to date as responses land.

A saved run is a folder with the finished dataset and a *part*: the records, the
feature rows and the column counts of the events that the run worked on.  Its
``parts`` table lists the parts of earlier runs that it builds on.  An event's rows
are those of the newest part that has the event.

A refresh parses only the new responses.  They name the events to work on; their
saved records and the new ones are merged, and only these events are widened again.
Everything that depends on all events (their order, the columns that are full
enough to keep) is then decided from small per-event counts.  Nothing saved is
changed, so a refresh that stops halfway leaves the last complete run in force.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from teebox.operators.prune import fill_flags, prune_decisions
from teebox.plans.catalog import archived_filter, event_catalog_from
from teebox.plans.features import EVENT, KEYS, event_ordinal_from, holdout_split, predictions_outer_join_from
from teebox.plans.feeds import long_from_latest
from teebox.sources.payloads import REQUEST_KEY, latest_records, read_responses
from teebox.sources.stages import new_run, newest_complete, run_folder, run_table, save_table
from teebox.sources.tables import EVENT_LIST, FEED_RESPONSES, read_table

# Measures of each feed that the dataset counts per row.
COUNTED = {
    "odds": ("open_odds", "close_odds"),
    "dfs": ("salary", "ownership", "hole_score_pts", "finish_pts", "total_pts", "fin_text"),
    "preds": ("win", "top_5", "top_10", "top_20", "make_cut"),
}
ROWS = "dataset_rows"
# What a complete run has written; the list of parts comes last.
COMPLETE = (*COUNTED, "events", "catalog", "features", "fills", "dataset", ROWS, "parts")
# A run that would build on more parts than this puts all of them into one.
MOST_PARTS = 8
DEFAULT_CUTOFF = dt.datetime(2024, 1, 1)


def _filled(longs: dict[str, DataFrame]) -> DataFrame:
    """Per player and event, the number of values that each feed has."""
    def of(feed: str) -> DataFrame:
        values = reduce(lambda a, b: a + b, [F.col(c).isNotNull().cast("bigint") for c in COUNTED[feed]])
        return longs[feed].select(*KEYS, *[(values if f == feed else F.lit(0).cast("bigint")).alias(f"{f}_values") for f in COUNTED])

    rows = reduce(DataFrame.unionByName, map(of, COUNTED))
    return rows.groupBy(*KEYS).agg(*[F.sum(f"{f}_values").alias(f"{f}_values") for f in COUNTED])


def _current(parts: list[str], table: str, like: DataFrame) -> DataFrame:
    """Rows of ``table``, with the columns of ``like``, from the newest part of each event."""
    def read(name: str, schema: StructType | str) -> DataFrame:
        stored = like.sparkSession.read.schema(schema)
        return reduce(DataFrame.unionByName, [stored.parquet(f"{part}/{name}").withColumn("_part", F.lit(i)) for i, part in enumerate(parts)])

    newest = read("events", "event_id bigint, year bigint").groupBy(*EVENT).agg(F.max("_part").alias("_part"))
    return read(table, like.schema).join(newest, [*EVENT, "_part"]).select(*like.columns)


def _changed(saved: DataFrame, new: DataFrame, feed: str) -> DataFrame:
    """Events with a request whose newest response is a new one."""
    of = lambda rows, known: rows.select(*REQUEST_KEY[feed], F.struct("fetched_at", "response_id", F.lit(known).alias("known")).alias("r"))
    newest = of(saved, True).union(of(new, False)).groupBy(*REQUEST_KEY[feed]).agg(F.max("r").alias("r"))
    return newest.where("not r.known").select(*EVENT)


def refresh(spark: SparkSession, folder: str, batch: DataFrame, event_list: DataFrame) -> DataFrame:
    """Bring the dataset in ``folder`` up to date with the feed responses ``batch``, and return its rows.

    One row per player and event, with its order, its split and the number of values
    per feed; the dataset itself is the run's table ``dataset``.  Without a complete run,
    ``batch`` is all there is.  Responses may come in any order and more than once.
    """
    saved = newest_complete(spark, folder, COMPLETE)
    parts = [r["part"] for r in spark.read.parquet(f"{saved}/parts").orderBy("at").collect()] if saved else []
    fresh = {feed: run_table(latest_records(read_responses(batch, feed), feed), f"{feed}-batch") for feed in COUNTED}
    catalog = run_table(event_catalog_from(event_list), "catalog")
    named = archived_filter(catalog).select(*EVENT, "event_name")
    known = {feed: _current(parts, feed, new) if saved else new.limit(0) for feed, new in fresh.items()}
    touched = reduce(DataFrame.union, [_changed(known[feed], fresh[feed], feed) for feed in COUNTED])
    if saved:
        before = spark.read.parquet(f"{saved}/catalog")
        touched = touched.union(named.exceptAll(before).union(before.exceptAll(named)).select(*EVENT))
    touched = run_table(touched.distinct(), "touched")
    if saved and touched.isEmpty():
        return spark.read.parquet(f"{saved}/{ROWS}")
    if len(parts) >= MOST_PARTS:
        touched = run_table(touched.union(_current(parts, "events", touched)).distinct(), "touched")

    run = new_run(folder)
    save_table(touched, f"{run}/events")
    save_table(named, f"{run}/catalog")
    longs = {}
    for feed, new in fresh.items():
        new = latest_records(known[feed].union(new).join(touched, list(EVENT), "left_semi"), feed)
        longs[feed] = run_table(long_from_latest(save_table(new, f"{run}/{feed}", ("year",)), feed, catalog), f"{feed}-long")
    features = predictions_outer_join_from(*longs.values()).join(_filled(longs), list(KEYS))
    features = save_table(features, f"{run}/features", ("year",))
    columns = [c for c in features.columns if not c.endswith("_values")]
    filled = F.array(*[F.sum(fill_flags(features, c)) for c in columns])
    fills = save_table(features.groupBy(*EVENT).agg(F.count("*").alias("rows"), filled.alias("filled")), f"{run}/fills")

    parts = [run] if len(parts) >= MOST_PARTS else [*parts, run]
    fills = _current(parts, "fills", fills)
    counts = fills.select("rows", F.posexplode("filled").alias("at", "n")).groupBy("at").agg(F.sum("n").alias("non_null"), F.sum("rows").alias("rows"))
    name = F.get(F.array(*map(F.lit, columns)), F.col("at"))
    sparse = {r["column"] for r in prune_decisions(counts.withColumn("column", name)).where("not kept").collect()}
    kept = [c for c in columns if c not in sparse]
    everything = _current(parts, "features", features)
    order = run_table(event_ordinal_from(fills), "order")
    dataset = everything.join(order, list(EVENT), "left").select(*kept, "order")
    save_table(dataset, f"{run}/dataset", ("year",))
    rows = everything.select(*KEYS, *[f"{feed}_values" for feed in COUNTED]).join(order, list(EVENT), "left")
    rows = save_table(holdout_split(rows).select(*KEYS, "order", "split", *[f"{feed}_values" for feed in COUNTED]), f"{run}/{ROWS}")
    save_table(spark.createDataFrame(list(enumerate(parts)), "at int, part string").coalesce(1), f"{run}/parts")
    return rows


def dataset_refresh(spark: SparkSession, root: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Save the dataset as of ``cutoff``, then bring it up to date with the responses fetched since."""
    responses, events = read_table(spark, root, FEED_RESPONSES), read_table(spark, root, EVENT_LIST)
    at, folder = F.lit(cutoff).cast("timestamp_ntz"), run_folder(spark, "dataset")
    refresh(spark, folder, responses.where(F.col("fetched_at") < at), events)
    return refresh(spark, folder, responses.where(F.col("fetched_at") >= at), events)
