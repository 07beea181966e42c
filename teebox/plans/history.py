"""What was known of a player before each event."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from teebox.plans.catalog import event_catalog_from
from teebox.plans.features import EVENT, KEYS, feature_inputs
from teebox.plans.markets import finish_normalize_from, results_from
from teebox.sources.stages import run_table
from teebox.sources.tables import EVENT_LIST, read_table


def tournament_history_from(players: DataFrame, dfs_long: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each player and event of ``players`` with the player's record up to the day before.

    ``same_*`` columns cover earlier years of the same tournament, ``all_*`` columns all
    events.  A start counts if it has a known result and both events have a date.
    """
    points = dfs_long.where(F.col("site") == "draftkings").select(*KEYS, "total_pts")
    results = results_from(finish_normalize_from(dfs_long)).join(points, list(KEYS), "left")
    dated = players.select(*KEYS).join(catalog.select(*EVENT, F.unix_date("event_completed").alias("day")), list(EVENT), "left")
    rows = run_table(dated.join(results, list(KEYS), "left"), "starts")

    # Rows without a date sort first, so their results must not count for the others.
    counts = F.col("status").isNotNull() & F.col("day").isNotNull()
    of = lambda value: F.when(counts, value)
    before = lambda *by: Window.partitionBy(*by).orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    same, every = before("dg_id", "event_id"), before("dg_id")
    known = lambda value: F.when(F.col("day").isNotNull(), value)
    number = lambda value: F.coalesce(known(value), F.lit(0)).cast("bigint")

    def mean(value: Column, window) -> Column:
        return known(F.avg(of(value)).over(window))

    return rows.select(
        *KEYS, number(F.count(of(F.lit(1))).over(same)).alias("same_starts"),
        number(F.count(of(F.when(F.col("status") == "finished", 1))).over(same)).alias("same_cuts"),
        known(F.min(of(F.col("position"))).over(same)).cast("bigint").alias("same_best"), mean(F.col("total_pts"), same).alias("same_points"),
        number(F.count(of(F.lit(1))).over(every)).alias("all_starts"), mean(F.col("total_pts"), every).alias("all_points"),
        (F.col("day") - F.max(of(F.col("day"))).over(every)).cast("int").alias("days_since"))


def tournament_history(spark: SparkSession, root: str) -> DataFrame:
    """The record of every dataset row's player before the event."""
    longs = feature_inputs(spark, root)
    players = reduce(DataFrame.union, [long.select(*KEYS) for long in longs]).distinct()
    return tournament_history_from(players, longs[1], event_catalog_from(read_table(spark, root, EVENT_LIST)))
