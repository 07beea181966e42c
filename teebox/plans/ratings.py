"""Player ratings that allow for how high-scoring each event was.

Points are split into a level per event and an effect per player, by least squares with
a penalty on the effects.  Given the levels, each player's effect follows directly; what
is left is one linear equation per event.  Conjugate gradients solve them: every step
passes values from events to their players and back, which is two joins over the results,
and the number of steps depends on how evenly players meet, not on how many there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teebox.plans.feeds import dfs_long_from
from teebox.sources.stages import run_table
from teebox.sources.tables import FEED_RESPONSES, read_table

EVENT = ("event_id", "year")
#: Size of the equations' error at which the solver stops, relative to the start.
TOLERANCE = 1e-9


def _effects(rows: DataFrame) -> DataFrame:
    """``dg_id, effect``: each player's best effect on the ``value`` of their rows."""
    return rows.groupBy("dg_id").agg((F.sum("value") / (F.count("*") + 1)).alias("effect"))


def _left_over(rows: DataFrame) -> DataFrame:
    """``EVENT, total``: per event, the sum of ``value`` less the players' effects."""
    return rows.join(_effects(rows), "dg_id").groupBy(*EVENT).agg(F.sum(F.col("value") - F.col("effect")).alias("total"))


def event_levels(rows: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """``EVENT, level`` that solve the equations for ``rows`` (``dg_id, EVENT, y``)."""
    places = rows.select("dg_id", *EVENT)
    sizes = rows.groupBy(*EVENT).agg(F.count("*").alias("n"))
    start = sizes.join(_left_over(rows.withColumnRenamed("y", "value")), list(EVENT))
    state = run_table(start.select(*EVENT, "n", F.lit(0.0).alias("level"), F.col("total").alias("error"), (F.col("total") / F.col("n")).alias("step")), "levels")
    error = first = state.agg(F.sum(F.col("error") ** 2 / F.col("n"))).first()[0] or 0.0
    while error > tolerance**2 * first:
        moved = _left_over(places.join(state.select(*EVENT, F.col("step").alias("value")), list(EVENT)))
        state = run_table(state.join(moved, list(EVENT)), "levels")
        length = error / state.agg(F.sum(F.col("step") * F.col("total"))).first()[0]
        state = state.withColumns({"level": F.col("level") + length * F.col("step"), "error": F.col("error") - length * F.col("total")})
        before, error = error, state.agg(F.sum(F.col("error") ** 2 / F.col("n"))).first()[0]
        state = state.withColumn("step", F.col("error") / F.col("n") + error / before * F.col("step")).drop("total")
    return run_table(state.select(*EVENT, "level"), "levels")


def player_ratings_from(dfs_long: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Per player, the DraftKings points to expect at an average event, beside the plain mean."""
    scored = dfs_long.where((F.col("site") == "draftkings") & F.col("total_pts").isNotNull())
    rows = run_table(scored.select("dg_id", *EVENT, F.col("total_pts").alias("y")), "points")
    levels = event_levels(rows, tolerance)
    average = levels.agg(F.avg("level")).first()[0] or 0.0
    left = rows.join(levels, list(EVENT)).select("dg_id", "y", (F.col("y") - F.col("level")).alias("value"))
    return left.groupBy("dg_id").agg(F.count("*").alias("events"), F.avg("y").alias("mean_pts"),
                                     (F.sum("value") / (F.count("*") + 1) + average).alias("rating"))


def player_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Rate players who met at different events on one scale."""
    return player_ratings_from(dfs_long_from(read_table(spark, root, FEED_RESPONSES)))
