"""The model-ready feature table and its event ordering.

Three long feed tables are widened (odds by book and market, DFS by site),
merged with full outer joins on (dg_id, event_id, year), pruned of sparse
columns, numbered by event and split into training and validation sets.
Tables stay long until the last step: wide rows exceed whole-stage
codegen's field limit, so only the final aggregation and joins see them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from teebox.operators.merge import outer_merge
from teebox.operators.ordering import ordinal
from teebox.operators.prune import fill_counts, fill_flags, prune_decisions
from teebox.operators.widen import widen
from teebox.plans.catalog import BOOKS, EVENT_CATALOG_SQL as CATALOG_SQL, MARKETS, SITES, event_catalog_from
from teebox.plans.feeds import DFS_LONG_SQL, current_long, dfs_long_from, odds_long_from, predictions_long_from
from teebox.sources.stages import fingerprint, latest_run, read_saved, run_table, save_run, write_stage
from teebox.sources.tables import EVENT_LIST, FEED_RESPONSES, read_table, table_path

KEYS = ("dg_id", "event_id", "year")
EVENT = ("event_id", "year")

ODDS_CELLS = tuple((b, m) for b in BOOKS for m in MARKETS)
ODDS_MEASURES = ("open_odds", "close_odds")
ODDS_COLUMNS = tuple(f"{b}_{m}_{x}" for b, m in ODDS_CELLS for x in ODDS_MEASURES)

# DFS measures as stored, and the suffix each takes in the wide table.
DFS_MEASURES = (
    ("salary", "salary"),
    ("ownership", "ownership"),
    ("hole_score_pts", "hole_score_points"),
    ("finish_pts", "finish_points"),
    ("total_pts", "total_pts"),
    ("fin_text", "fin_text"),
)
_DFS_SUFFIX = dict(DFS_MEASURES)
DFS_COLUMNS = tuple(f"{s}_{suffix}" for s in SITES for _, suffix in DFS_MEASURES)
PREDICTION_COLUMNS = ("player_name", "win", "top_5", "top_10", "top_20", "make_cut")

HOLDOUT_EVENTS = 3

#: Rows of the long tables that one task widens.
ROWS_PER_TASK = 500_000

# Stages whose newest complete run other jobs start from.
LONG_TABLES = "long_tables"
TRAINING_CSV = "training_dataset_csv"

# Reference SQL (DuckDB, tables as views): DFS results widened by site.
DFS_WIDE_SQL = f"""
WITH d AS ({DFS_LONG_SQL}),
names AS (SELECT event_id, year, min(event_name) AS event_name FROM d GROUP BY event_id, year)
SELECT d.dg_id, d.event_id, d.year, names.event_name,
       {", ".join(f"max(d.{m}) FILTER (WHERE d.site = '{s}') AS {s}_{suffix}" for s in SITES for m, suffix in DFS_MEASURES)}
FROM d JOIN names ON d.event_id = names.event_id AND d.year = names.year
GROUP BY d.dg_id, d.event_id, d.year, names.event_name
"""

# Reference SQL (DuckDB, tables as views): catalog events in completion order.
CHRONOLOGICAL_ORDER_SQL = f"""
SELECT event_id, year, event_completed,
       CAST(row_number() OVER (ORDER BY event_completed NULLS LAST, event_id, year) - 1 AS BIGINT) AS "order"
FROM ({CATALOG_SQL})
"""


def parts_for(*longs: DataFrame) -> int:
    """Number of partitions in which stored long tables are widened and merged.

    It grows with the tables, so that the memory of a task doesn't.
    """
    rows = sum(long.count() for long in longs)
    return max(longs[0].sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))


def dealt(df: DataFrame, parts: int | None) -> DataFrame:
    """``df`` in ``parts`` partitions by player and event; as it is without a number."""
    return df.repartition(parts, *KEYS) if parts else df


def _event_names(long: DataFrame) -> DataFrame:
    """``event_id, year, name``: the smallest non-null name of each event's rows."""
    # The distinct names of an event are few, so only these are sorted.  The count keeps Spark from merging both steps.
    names = long.groupBy(*EVENT, "event_name").count().where("count > 0")
    return names.groupBy(*EVENT).agg(F.min("event_name").alias("name"))


def _with_event_name(long: DataFrame) -> DataFrame:
    """Attach the event-level name: the smallest non-null name of the event's rows."""
    # Events are few, so the long rows stream past a hash table of names instead of being sorted by event.
    names = _event_names(long).withColumnRenamed("name", "_event_name").hint("shuffle_hash")
    return long.drop("event_name").join(names, list(EVENT), "left").withColumnRenamed(
        "_event_name", "event_name")


def odds_wide_from(odds_long: DataFrame, parts: int | None = None) -> DataFrame:
    """One row per (dg_id, event_id, year) with a column per book, market and snapshot."""
    named = dealt(_with_event_name(odds_long), parts)
    wide = widen(named, list(KEYS) + ["event_name"], ["book", "market"], ODDS_CELLS, ODDS_MEASURES,
                 lambda cell, m: f"{cell[0]}_{cell[1]}_{m}")
    return wide.select(*KEYS, "event_name", *ODDS_COLUMNS)


def dfs_wide_from(dfs_long: DataFrame, parts: int | None = None) -> DataFrame:
    """One row per (dg_id, event_id, year) with six site-prefixed measures per site."""
    named = dealt(_with_event_name(dfs_long), parts)
    wide = widen(named, list(KEYS) + ["event_name"], ["site"], tuple((s,) for s in SITES),
                 [m for m, _ in DFS_MEASURES], lambda cell, m: f"{cell[0]}_{_DFS_SUFFIX[m]}")
    return wide.select(*KEYS, "event_name", *DFS_COLUMNS)


def odds_dfs_outer_join_from(odds_long: DataFrame, dfs_long: DataFrame, parts: int | None = None) -> DataFrame:
    """Full outer join of the wide odds and DFS tables.

    ``event_name`` is the odds name where the player has odds, else the DFS
    name, so every row carries its event's name.
    """
    return outer_merge(odds_wide_from(odds_long, parts), dfs_wide_from(dfs_long, parts), KEYS, coalesce=True)


def predictions_outer_join_from(
    odds_long: DataFrame, dfs_long: DataFrame, preds_long: DataFrame, source_flags: bool = False, parts: int | None = None
) -> DataFrame:
    """The unpruned feature table: odds, DFS and predictions merged on the player-event key.

    A name the merged sides both carry comes from the earlier feed (odds,
    then DFS, then predictions) wherever that one has it.

    With ``source_flags`` a boolean ``_in_preds`` marks rows that have a
    predictions row.  ``parts`` is the number of partitions to merge in.
    """
    preds = preds_long.select(*KEYS, "event_name", *PREDICTION_COLUMNS)
    if source_flags:
        preds = preds.withColumn("_in_preds", F.lit(True))
    return outer_merge(dealt(odds_dfs_outer_join_from(odds_long, dfs_long, parts), parts), dealt(preds, parts), KEYS, coalesce=True)


# ---------------------------------------------------------------- the pruned table

def players_from(odds_long: DataFrame, dfs_long: DataFrame, preds_long: DataFrame) -> DataFrame:
    """One row per player and event of any feed, with the event's name as the merged table has it."""
    longs = {"odds": odds_long, "dfs": dfs_long, "preds": preds_long}
    listed = reduce(DataFrame.union, [long.select(*KEYS, *[F.lit(f == feed).alias(f) for f in longs]) for feed, long in longs.items()])
    players = listed.groupBy(*KEYS).agg(*[F.max(f).alias(f) for f in longs])
    for feed, long in longs.items():
        players = players.join(_event_names(long).withColumnRenamed("name", f"{feed}_name"), list(EVENT), "left")
    return players.select(*KEYS, F.coalesce(*[F.when(F.col(f), F.col(f"{f}_name")) for f in longs]).alias("event_name"))


def feature_fill_counts(players: DataFrame, odds_long: DataFrame, dfs_long: DataFrame, preds_long: DataFrame) -> DataFrame:
    """``fill_counts`` of the merged table, counted in the long tables before anything is widened."""
    present = lambda df, c: F.sum(fill_flags(df, c))
    name = lambda *parts: F.concat_ws("_", *parts)

    def cells(long: DataFrame, by: list[str], measures: dict[str, str]) -> DataFrame:
        counted = long.groupBy(*by).agg(*[present(long, m).alias(f"n_{m}") for m in measures])
        pairs = [F.struct(name(*by, F.lit(suffix)).alias("column"), F.col(f"n_{m}").alias("non_null")) for m, suffix in measures.items()]
        return counted.select(F.inline(F.array(*pairs)))

    plain = lambda df, columns: df.agg(*[present(df, c).alias(c) for c in columns]).select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("non_null")) for c in columns])))
    # The same order as in the merged table; a cell without a row has no value.
    columns = [*KEYS, "event_name", *ODDS_COLUMNS, *DFS_COLUMNS, *PREDICTION_COLUMNS]
    every = players.agg(F.count("*").alias("rows")).select("rows", F.posexplode(F.array(*map(F.lit, columns))).alias("at", "column"))
    found = (plain(players, [*KEYS, "event_name"]).union(plain(preds_long, PREDICTION_COLUMNS))
             .union(cells(odds_long, ["book", "market"], {m: m for m in ODDS_MEASURES})).union(cells(dfs_long, ["site"], _DFS_SUFFIX)))
    return every.join(found, "column", "left").select("column", F.coalesce("non_null", F.lit(0)).alias("non_null"), "rows")


def pruned_features_from(odds_long: DataFrame, dfs_long: DataFrame, preds_long: DataFrame, ordered: bool = False) -> DataFrame:
    """The merged table without its sparse columns.  These are found first and never widened.

    With ``ordered``, each event's 0-based ``order`` comes last.
    """
    longs = (odds_long, dfs_long, preds_long)
    parts = parts_for(*longs)
    players = run_table(players_from(*longs), "players")
    kept = {r["column"] for r in prune_decisions(feature_fill_counts(players, *longs)).where("kept").collect()}

    def wide(long: DataFrame, by: list[str], cells: Sequence[tuple[str, ...]], measures: dict[str, str]) -> DataFrame:
        name = lambda cell, m: "_".join((*cell, measures[m]))
        used = [c for c in cells if any(name(c, m) in kept for m in measures)]
        if not used:
            return long.select(*KEYS).limit(0)
        table = widen(dealt(long, parts), KEYS, by, used, list(measures), name)
        return table.select(*KEYS, *[c for c in table.columns if c in kept and c not in KEYS])

    # The order is joined to the narrow rows, so that no wide row is shuffled.
    merged = dealt(players.join(event_ordinal_from(players), list(EVENT), "left") if ordered else players, parts)
    for table in (wide(odds_long, ["book", "market"], ODDS_CELLS, {m: m for m in ODDS_MEASURES}),
                  wide(dfs_long, ["site"], [(site,) for site in SITES], _DFS_SUFFIX),
                  dealt(preds_long.select(*KEYS, *PREDICTION_COLUMNS), parts)):
        merged = merged.join(table, list(KEYS), "left")
    return merged.select(*[c for c in merged.columns if c in kept], *(["order"] if ordered else []))


def _long_plans(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The long tables as plans that are only asked for their columns."""
    responses = read_table(spark, root, FEED_RESPONSES)
    catalog = event_catalog_from(read_table(spark, root, EVENT_LIST))
    return {"odds_long": odds_long_from(responses), "dfs_long": dfs_long_from(responses),
            "predictions_long": predictions_long_from(responses, catalog)}


def feature_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The long odds, DFS and prediction tables, written once as a run that later jobs can reuse.

    Widening and merging read them several times; each feed's bodies are
    parsed only here.  They are always read whole; folders by year would only
    make every task sort its rows before it writes them.
    """
    feeds = {"odds_long": "odds", "dfs_long": "dfs", "predictions_long": "preds"}
    return tuple(save_run(spark, root, LONG_TABLES, {name: current_long(spark, root, feed) for name, feed in feeds.items()}).values())


def unpruned_features(spark: SparkSession, root: str) -> DataFrame:
    longs = feature_inputs(spark, root)
    return predictions_outer_join_from(*longs, parts=parts_for(*longs))


# ---------------------------------------------------------------- ordering and splits

def event_ordinal_from(features: DataFrame) -> DataFrame:
    """Distinct events numbered by year, then event id (nulls last, no gaps)."""
    events = features.select(*EVENT).distinct()
    return ordinal(events, ["year"], ["event_id"]).select("event_id", "year", "order")


def holdout_split(with_order: DataFrame, holdout: int = HOLDOUT_EVENTS) -> DataFrame:
    """Adds split: 'validation' for order >= max - (holdout - 1), else 'training'."""
    top = with_order.agg(F.max("order").alias("_max"))
    return with_order.crossJoin(F.broadcast(top)).withColumn(
        "split",
        F.when(F.col("order") >= F.col("_max") - (holdout - 1), F.lit("validation")).otherwise(F.lit("training")),
    ).drop("_max")


def training_rows_from(features: DataFrame) -> DataFrame:
    order = event_ordinal_from(features)
    rows = features.select(*KEYS).join(order, list(EVENT), "left")
    return holdout_split(rows).select(*KEYS, "order", "split")


def chronological_order_from(catalog: DataFrame) -> DataFrame:
    """Catalog events numbered by completion date, ties by event id then year."""
    numbered = ordinal(catalog.select("event_id", "year", "event_completed"),
                       ["event_completed"], ["event_id", "year"])
    return numbered.select("event_id", "year", "event_completed", "order")


def chrono_split_from(features: DataFrame, chrono: DataFrame, holdout: int = HOLDOUT_EVENTS) -> DataFrame:
    """Rows of catalog events; the last ``holdout`` present events by date are validation."""
    rows = features.select(*KEYS).join(chrono.select(*EVENT, "order"), list(EVENT), "inner")
    last = rows.select(*EVENT, "order").distinct().orderBy(F.col("order").desc()).limit(holdout)
    flagged = rows.join(F.broadcast(last.select(*EVENT, F.lit(True).alias("_last"))), list(EVENT), "left")
    return flagged.select(
        *KEYS,
        F.when(F.col("_last"), F.lit("validation")).otherwise(F.lit("training")).alias("split"),
    )


# ---------------------------------------------------------------- jobs

def odds_wide(spark: SparkSession, root: str) -> DataFrame:
    """Odds widened to one row per player and event."""
    long = run_table(current_long(spark, root, "odds"), "odds-long")
    return odds_wide_from(long, parts_for(long))


def dfs_wide(spark: SparkSession, root: str) -> DataFrame:
    """DFS results widened to one row per player and event."""
    long = run_table(current_long(spark, root, "dfs"), "dfs-long")
    return dfs_wide_from(long, parts_for(long))


def odds_dfs_outer_join(spark: SparkSession, root: str) -> DataFrame:
    odds, dfs, _ = feature_inputs(spark, root)
    return odds_dfs_outer_join_from(odds, dfs, parts_for(odds, dfs))


def predictions_outer_join(spark: SparkSession, root: str) -> DataFrame:
    return unpruned_features(spark, root)


def column_fill_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows and non-null values of every column of the unpruned feature table."""
    return fill_counts(unpruned_features(spark, root))


def sparse_column_prune(spark: SparkSession, root: str) -> DataFrame:
    """Which feature columns survive the 20 percent fill threshold."""
    return prune_decisions(fill_counts(unpruned_features(spark, root)))


def feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Ingest, validate, widen, join twice, prune sparse columns and write the table."""
    return write_stage(pruned_features_from(*feature_inputs(spark, root)), spark, root, "feature_table", ("year",))


def player_keys(*longs: DataFrame) -> DataFrame:
    """Each (dg_id, event_id, year) of the long tables once; the merged table has the same."""
    return reduce(DataFrame.union, [long.select(*KEYS) for long in longs]).distinct()


def feature_keys(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the (dg_id, event_id, year) keys of the feature table.

    Ordering and splitting read the keys several times; staging them once
    keeps each read from re-running the feed parsing.
    """
    return write_stage(player_keys(*feature_inputs(spark, root)), spark, root, "feature_keys", ("year",))


def event_ordinal(spark: SparkSession, root: str) -> DataFrame:
    return event_ordinal_from(feature_keys(spark, root))


def training_rows(spark: SparkSession, root: str) -> DataFrame:
    """Each feature row with its event order and split; each set is written as a folder of its own."""
    return write_stage(training_rows_from(feature_keys(spark, root)), spark, root, "training_rows", ("split",))


def training_dataset(spark: SparkSession, root: str) -> DataFrame:
    """The flagship: pruned feature table plus each event's 0-based order, written."""
    dataset = pruned_features_from(*feature_inputs(spark, root), ordered=True)
    return write_stage(dataset, spark, root, "training_dataset", ("year",))


def training_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the training dataset as CSV with a header and return the file's rows.

    The newest export is the one that later jobs read.
    """
    stage = _csv_stage(spark, root)
    return save_run(spark, root, stage, {"table": training_dataset(spark, root)}, source="csv")["table"]


def _csv_stage(spark: SparkSession, root: str) -> str:
    """Exports made from the tables as they are now; those of earlier contents stay apart."""
    return f"{TRAINING_CSV}/{fingerprint(spark, [table_path(root, t) for t in (FEED_RESPONSES, EVENT_LIST)])}"


def read_training_csv(spark: SparkSession, root: str, path: str) -> DataFrame:
    """An exported dataset: the file's header names its columns, the feature table gives their types."""
    # Only the plan's column types are used; the feeds aren't read.
    unpruned = predictions_outer_join_from(*_long_plans(spark, root).values())
    kinds = {field.name: field for field in (*unpruned.schema, StructField("order", LongType()))}
    header = spark.read.option("header", True).csv(path).columns
    return read_saved(spark, path, StructType([kinds[name] for name in header]), "csv")


def split_saved_dataset(saved: DataFrame, holdout: int = HOLDOUT_EVENTS) -> DataFrame:
    """Rows of a saved training dataset with their split and their number of filled feature columns."""
    values = [c for c in saved.columns if c not in (*KEYS, "event_name", "player_name", "order")]
    filled = F.size(F.array_compact(F.array(*[F.when(F.col(c).isNotNull(), 1) for c in values]))).cast("bigint")
    name = F.col("player_name") if "player_name" in saved.columns else F.lit(None).cast("string")
    rows = saved.select(*KEYS, "order", name.alias("player_name"), filled.alias("filled"))
    return holdout_split(rows, holdout).select(*KEYS, "order", "split", "player_name", "filled")


def saved_dataset_split(spark: SparkSession, root: str) -> DataFrame:
    """Training and validation sets of the newest CSV export of these tables, made first if there is none.

    Each set is written as a folder of its own.
    """
    run = latest_run(spark, root, _csv_stage(spark, root), ["table"])
    saved = read_training_csv(spark, root, f"{run}/table") if run else training_csv_export(spark, root)
    return write_stage(split_saved_dataset(saved), spark, root, "saved_split", ("split",))


def chronological_order(spark: SparkSession, root: str) -> DataFrame:
    catalog = event_catalog_from(read_table(spark, root, EVENT_LIST))
    return chronological_order_from(catalog)


def chrono_split(spark: SparkSession, root: str) -> DataFrame:
    catalog = event_catalog_from(read_table(spark, root, EVENT_LIST))
    return chrono_split_from(feature_keys(spark, root), chronological_order_from(catalog))


def stage_reuse_run(spark: SparkSession, root: str) -> DataFrame:
    """Feature table from the long tables of the newest complete run.

    All three come from one run.  Without a complete run, all are built anew.
    """
    plans = _long_plans(spark, root)
    run = latest_run(spark, root, LONG_TABLES, list(plans))
    longs = ([read_saved(spark, f"{run}/{name}", df.schema) for name, df in plans.items()] if run
             else feature_inputs(spark, root))
    return write_stage(pruned_features_from(*longs), spark, root, "feature_table", ("year",))


def feed_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per event, players covered by each feed and by all three."""
    odds, dfs, preds = feature_inputs(spark, root)
    poj = predictions_outer_join_from(odds, dfs, preds, source_flags=True, parts=parts_for(odds, dfs, preds))
    has_odds = F.coalesce(*[F.col(c) for c in ODDS_COLUMNS]).isNotNull()
    has_dfs = F.coalesce(*[F.col(c).cast("string") for c in DFS_COLUMNS]).isNotNull()
    has_preds = F.col("_in_preds").isNotNull()
    flags = poj.select(*EVENT, has_odds.alias("o"), has_dfs.alias("d"), has_preds.alias("p"))
    return flags.groupBy(*EVENT).agg(
        F.count(F.lit(1)).alias("players"),
        F.count_if("o").alias("with_odds"),
        F.count_if("d").alias("with_dfs"),
        F.count_if("p").alias("with_preds"),
        F.count_if(F.col("o") & F.col("d") & F.col("p")).alias("in_all"),
    )
