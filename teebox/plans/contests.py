"""Slate files joined with the feeds: who is behind a contest result, and the combined dataset."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teebox.functions.names import first_last, match_key, trimmed_key
from teebox.plans.catalog import event_catalog_from
from teebox.plans.features import EVENT, KEYS, event_ordinal_from, feature_inputs
from teebox.plans.feeds import dfs_long_from, predictions_long_from
from teebox.plans.slates import (
    book_dump_quotes_from, contest_standings_normalize_from, event_of, feed_names_from, folder_of, player_crosswalk_from,
    slate_names_from,
)
from teebox.sources.stages import run_table, write_stage
from teebox.sources.tables import (
    CONTEST_STANDINGS, EVENT_LIST, FEED_RESPONSES, NAME_ALIASES, PRICE_LINES, SLATE_PROJECTIONS, SLATE_SALARIES,
    read_table,
)


def contest_result_players_from(
    standings: DataFrame, salaries: DataFrame, names: DataFrame, aliases: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """The golfer behind every standings row.

    A row whose name the crosswalk links is done.  The others, mostly bare surnames,
    are settled by elimination: candidates are the golfers in the slate's salary file
    with that name or surname whom no linked row has taken.  A row gets its candidate
    if there is one only, and no other open row of the slate could be the same golfer.
    ``names`` has the feeds' ``dg_id`` and 'Last, First' ``player_name``.
    """
    key, folder = (lambda c: match_key(c, nfc=True).alias("_k")), folder_of(F.col("source_file")).alias("folder")
    full = names.select("dg_id", key(first_last(F.col("player_name"))))
    surnames = names.where(F.contains("player_name", F.lit(","))).select("dg_id", key(F.substring_index("player_name", ",", 1)))
    listed = salaries.select(folder, key(F.col("name"))).distinct()
    field = listed.join(full.union(aliases.select("dg_id", key(F.col("alias")))), "_k").select("folder", "dg_id").distinct()

    linked = crosswalk.where(F.col("dg_id").isNotNull()).select(F.col("name").alias("player"), "dg_id")
    rows = standings.select("row_id", "source_file", "player", "fpts", folder, key(F.col("player"))).join(linked, "player", "left")
    rows = run_table(rows, "standings")
    taken = rows.where(F.col("dg_id").isNotNull()).select("folder", "dg_id").distinct()
    unnamed = rows.where(F.col("dg_id").isNull()).groupBy("folder", "_k").agg(F.count("*").alias("n"))
    options = unnamed.join(full.union(surnames).distinct(), "_k").join(field, ["folder", "dg_id"], "left_semi")
    options = run_table(options.join(taken, ["folder", "dg_id"], "left_anti"), "options")
    claims = options.groupBy("folder", "dg_id").agg(F.sum("n").alias("claims"))
    settled = options.join(claims, ["folder", "dg_id"]).groupBy("folder", "_k").agg(
        F.when((F.count("*") == 1) & (F.max("claims") == 1), F.min("dg_id")).alias("_left"), F.lit(True).alias("_some"))
    rows = rows.join(run_table(settled, "settled"), ["folder", "_k"], "left")
    status = (F.when(F.col("dg_id").isNotNull(), "name").when(F.col("_left").isNotNull(), "linked")
              .when(F.col("_some"), "ambiguous").otherwise("unmatched"))
    return rows.select("row_id", "source_file", "player", "fpts", F.coalesce("dg_id", "_left").alias("dg_id"), status.alias("status"))


def folder_events_from(files: DataFrame, catalog: DataFrame) -> DataFrame:
    """``folder, event_id, year``: the catalog event of each folder of ``files`` (``source_file``).

    The event's name ends with the folder's text, and of several such events the one
    completed nearest to the folder's date counts.  A folder with two equally near
    events, an unreadable date or no text has none.
    """
    _, date, text = event_of(F.col("source_file"))
    folders = files.select(folder_of(F.col("source_file")).alias("folder"), date, trimmed_key(text).alias("_k")).distinct()
    named = catalog.select(*EVENT, "event_completed", trimmed_key(F.col("event_name")).alias("_name")).where("_name != ''")
    endings = named.select(*EVENT, "event_completed", F.explode(F.transform(
        F.sequence(F.lit(1), F.char_length("_name")), lambda i: F.substring("_name", i, F.lit(1 << 20)))).alias("_k"))
    near = folders.join(endings, "_k").withColumn("_days", F.abs(F.datediff("event_completed", "folder_date")))
    near = near.where(F.col("_days").isNotNull()).groupBy("folder", "_days").agg(
        F.count("*").alias("_n"), F.min(F.struct(*EVENT)).alias("_event"))
    best = near.groupBy("folder").agg(F.min_by(F.struct("_n", "_event"), "_days").alias("b"))
    return best.where("b._n = 1").select("folder", "b._event.*")


def combined_dataset_from(
    longs: tuple[DataFrame, DataFrame, DataFrame], catalog: DataFrame, salaries: DataFrame, projections: DataFrame,
    standings: DataFrame, crosswalk: DataFrame,
) -> DataFrame:
    """Every player and event of the feeds with what the event's slate files say of the player.

    ``longs`` are the odds, DFS and prediction tables.  A slate value is kept only where
    all rows that have one agree.  Slate rows never add players.
    """
    odds, dfs, preds = longs
    empty = F.lit(None).cast("double")
    points = F.when(F.col("site") == "draftkings", F.col("total_pts"))
    rows = odds.select(*KEYS, empty.alias("total_pts"), empty.alias("win")).union(
        dfs.select(*KEYS, points, empty)).union(preds.select(*KEYS, empty, "win"))
    rows = run_table(rows.groupBy(*KEYS).agg(F.max("total_pts").alias("total_pts"), F.max("win").alias("win")), "players")

    sources = (
        (salaries, "name", {"slate_salary": "salary"}),
        (projections, "name", {"proj_fpts": "fpts", "proj_own": "proj_own"}),
        (contest_standings_normalize_from(standings).drop("player").join(standings.select("row_id", "player"), "row_id"),
         "player", {"drafted": "drafted", "contest_fpts": "fpts"}),
    )
    values = [value for _, _, columns in sources for value in columns]
    kind = lambda value: "bigint" if value == "slate_salary" else "double"
    said = reduce(DataFrame.union, [
        table.select(folder_of(F.col("source_file")).alias("folder"), F.col(name).alias("name"), *[
            (F.col(columns[v]) if v in columns else F.lit(None)).cast(kind(v)).alias(v) for v in values])
        for table, name, columns in sources])
    events = run_table(folder_events_from(reduce(DataFrame.union, [t.select("source_file") for t, _, _ in sources]), catalog), "folders")
    linked = crosswalk.where(F.col("dg_id").isNotNull()).select("name", "dg_id")
    one = lambda v: F.when(F.min(v) == F.max(v), F.min(v)).alias(v)
    slate = said.join(events, "folder").join(linked, "name").groupBy(*KEYS).agg(*map(one, values))
    return rows.join(event_ordinal_from(rows), list(EVENT)).join(slate, list(KEYS), "left").select(
        *KEYS, "order", "total_pts", "win", *values)


# ---------------------------------------------------------------- jobs

def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, name) for name in names]


def _crosswalk(spark: SparkSession, root: str, names: DataFrame) -> DataFrame:
    salaries, projections, standings, lines, aliases = _tables(
        spark, root, SLATE_SALARIES, SLATE_PROJECTIONS, CONTEST_STANDINGS, PRICE_LINES, NAME_ALIASES)
    slate_names = slate_names_from(salaries, projections, standings, book_dump_quotes_from(lines))
    known = names.select("dg_id", first_last(F.col("player_name")).alias("known_name"))
    return run_table(player_crosswalk_from(slate_names, known, aliases), "crosswalk")


def contest_result_players(spark: SparkSession, root: str) -> DataFrame:
    """Name the golfer behind every contest result."""
    responses, events, standings, salaries, aliases = _tables(
        spark, root, FEED_RESPONSES, EVENT_LIST, CONTEST_STANDINGS, SLATE_SALARIES, NAME_ALIASES)
    names = feed_names_from(dfs_long_from(responses), predictions_long_from(responses, event_catalog_from(events)))
    names = run_table(names, "feed-names")
    return contest_result_players_from(standings, salaries, names, aliases, _crosswalk(spark, root, names))


def combined_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the dataset with each event's slate values."""
    events, salaries, projections, standings = _tables(
        spark, root, EVENT_LIST, SLATE_SALARIES, SLATE_PROJECTIONS, CONTEST_STANDINGS)
    longs = feature_inputs(spark, root)
    names = run_table(feed_names_from(*longs[1:]), "feed-names")
    combined = combined_dataset_from(longs, event_catalog_from(events), salaries, projections, standings, _crosswalk(spark, root, names))
    return write_stage(combined, spark, root, "combined_dataset", ("year",))
