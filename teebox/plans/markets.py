"""Market reports over the long odds table and DFS results.

All reports group on small keys (event, market, book or player) after the
long tables are built, so each is one shuffle with partial aggregation.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from teebox.functions.finish import finish_parts
from teebox.operators.ordering import ordinal
from teebox.plans.catalog import event_catalog_from
from teebox.plans.feeds import DFS_LONG_SQL, ODDS_LONG_SQL, PREDICTIONS_LONG_SQL, dfs_long_from, odds_long_from, predictions_long_from
from teebox.sources.tables import EVENT_LIST, FEED_RESPONSES, read_table

EVENT = ("event_id", "year")
# Site whose result is preferred when a player has results on both.
RESULT_SITE_PREFERENCE = ("draftkings", "fanduel")


def _responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, FEED_RESPONSES)


def _catalog(spark: SparkSession, root: str) -> DataFrame:
    return event_catalog_from(read_table(spark, root, EVENT_LIST))


# ---------------------------------------------------------------- results

def finish_normalize_from(dfs_long: DataFrame) -> DataFrame:
    """Finish text typed into position, tie flag and status."""
    position, tied, status = finish_parts(F.col("fin_text"))
    return dfs_long.select("event_id", "year", "site", "dg_id", "fin_text",
                           position.alias("position"), tied.alias("tied"), status.alias("status"))


def results_from(finish: DataFrame) -> DataFrame:
    """One result per (event_id, year, dg_id): the preferred site's row, known status only."""
    rank = F.when(F.col("site") == RESULT_SITE_PREFERENCE[0], F.lit(0)).when(
        F.col("site") == RESULT_SITE_PREFERENCE[1], F.lit(1))
    chosen = (
        finish.where(rank.isNotNull())
        .groupBy(*EVENT, "dg_id")
        .agg(F.min_by(F.struct("position", "tied", "status"), rank).alias("r"))
    )
    return chosen.select(*EVENT, "dg_id", "r.position", "r.tied", "r.status").where(
        F.col("status").isNotNull())


def _won(results: DataFrame) -> DataFrame:
    return results.withColumn(
        "won", F.when((F.col("position") == 1) & (F.col("status") == "finished"), 1).otherwise(0))


def bet_settlement_from(odds_long: DataFrame, dfs_long: DataFrame) -> DataFrame:
    """Each book's win quote settled against the player's finish."""
    results = _won(results_from(finish_normalize_from(dfs_long)))
    quotes = odds_long.where(F.col("market") == "win")
    joined = quotes.join(results, [*EVENT, "dg_id"], "left")
    return joined.select(
        *EVENT, "book", "dg_id", "close_odds",
        F.col("won").cast("int").alias("outcome_numeric"),
        F.when(F.col("won") == 1, F.lit("paid in full")).when(F.col("won") == 0, F.lit("loss")).alias(
            "outcome_text"),
    )


def event_cut_summary_from(finish: DataFrame) -> DataFrame:
    sole_winner = (F.col("position") == 1) & (F.col("tied") == F.lit(False))
    agg = finish.groupBy(*EVENT, "site").agg(
        F.count(F.lit(1)).alias("field"),
        F.count_if(F.col("status") == "finished").alias("finished"),
        F.count_if(F.col("status") == "CUT").alias("cut"),
        F.count_if(F.col("status") == "WD").alias("wd"),
        F.count_if(F.col("status") == "DQ").alias("dq"),
        F.count_if(F.col("status").isNull()).alias("unknown"),
        F.count_if(F.col("position") == 1).alias("winners"),
        F.count_if(sole_winner).alias("_sole"),
        F.max(F.when(sole_winner, F.col("dg_id"))).alias("_sole_id"),
        F.max(F.when(F.col("status") == "finished", F.col("position"))).alias("lowest_made"),
    )
    return agg.select(
        *EVENT, "site", "field", "finished", "cut", "wd", "dq", "unknown", "winners",
        F.when(F.col("_sole") == 1, F.col("_sole_id")).alias("winner_dg_id"), "lowest_made",
    )


def player_event_summary_from(finish: DataFrame) -> DataFrame:
    results = results_from(finish)
    return results.groupBy("dg_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("status") == "finished").alias("made_cut"),
        F.count_if(F.col("position") == 1).alias("wins"),
        F.count_if(F.col("position") <= 10).alias("top_10"),
        F.min("position").alias("best_finish"),
    )


# ---------------------------------------------------------------- prices

# Reference SQL (DuckDB, tables as views) for the typed results.
FINISH_NORMALIZE_SQL = f"""
WITH d AS ({DFS_LONG_SQL}), t AS (SELECT *, upper(trim(fin_text)) AS u FROM d)
SELECT event_id, year, site, dg_id, fin_text,
       CASE WHEN regexp_full_match(u, '[0-9]+') THEN TRY_CAST(u AS BIGINT)
            WHEN regexp_full_match(u, 'T[0-9]+') THEN TRY_CAST(substr(u, 2) AS BIGINT) END AS position,
       CASE WHEN regexp_full_match(u, '[0-9]+') OR u IN ('CUT', 'WD', 'DQ') THEN false
            WHEN regexp_full_match(u, 'T[0-9]+') THEN true END AS tied,
       CASE WHEN regexp_full_match(u, 'T?[0-9]+') THEN 'finished' WHEN u IN ('CUT', 'WD', 'DQ') THEN u END AS status
FROM t
"""

_RESULT_SQL = f"""
SELECT * FROM ({FINISH_NORMALIZE_SQL}) WHERE site IN ('draftkings', 'fanduel')
QUALIFY row_number() OVER (PARTITION BY event_id, year, dg_id
                           ORDER BY CASE site WHEN 'draftkings' THEN 0 ELSE 1 END) = 1
"""

BET_SETTLEMENT_SQL = f"""
WITH o AS ({ODDS_LONG_SQL}), r AS ({_RESULT_SQL})
SELECT o.event_id, o.year, o.book, o.dg_id, o.close_odds,
       CAST(CASE WHEN r.status IS NULL THEN NULL WHEN r.position = 1 AND r.status = 'finished' THEN 1 ELSE 0 END
            AS INT) AS outcome_numeric,
       CASE WHEN r.status IS NULL THEN NULL WHEN r.position = 1 AND r.status = 'finished' THEN 'paid in full'
            ELSE 'loss' END AS outcome_text
FROM o LEFT JOIN r ON o.event_id = r.event_id AND o.year = r.year AND o.dg_id = r.dg_id
WHERE o.market = 'win'
"""

PLAYER_EVENT_SUMMARY_SQL = f"""
SELECT dg_id, count(*) AS events, count(*) FILTER (WHERE status = 'finished') AS made_cut,
       count(*) FILTER (WHERE position = 1) AS wins, count(*) FILTER (WHERE position <= 10) AS top_10,
       min(position) AS best_finish
FROM ({_RESULT_SQL}) WHERE status IS NOT NULL GROUP BY dg_id
"""

EVENT_CUT_SUMMARY_SQL = f"""
SELECT event_id, year, site, count(*) AS field,
       count(*) FILTER (WHERE status = 'finished') AS finished, count(*) FILTER (WHERE status = 'CUT') AS cut,
       count(*) FILTER (WHERE status = 'WD') AS wd, count(*) FILTER (WHERE status = 'DQ') AS dq,
       count(*) FILTER (WHERE status IS NULL) AS unknown, count(*) FILTER (WHERE position = 1) AS winners,
       CASE WHEN count(*) FILTER (WHERE position = 1 AND NOT tied) = 1
            THEN max(dg_id) FILTER (WHERE position = 1 AND NOT tied) END AS winner_dg_id,
       max(position) FILTER (WHERE status = 'finished') AS lowest_made
FROM ({FINISH_NORMALIZE_SQL}) GROUP BY event_id, year, site
"""

EXPECTED_VALUE_SQL = f"""
SELECT o.event_id, o.year, o.book, o.dg_id, p.win AS p_model, o.close_odds AS p_book,
       p.win / nullif(o.close_odds, 0) - 1 AS ev
FROM ({ODDS_LONG_SQL}) o JOIN ({PREDICTIONS_LONG_SQL}) p
  ON o.event_id = p.event_id AND o.year = p.year AND o.dg_id = p.dg_id
WHERE o.market = 'win'
"""

SALARY_VALUE_SQL = f"""
SELECT event_id, year, site, dg_id, salary, total_pts, total_pts / nullif(salary, 0) * 1000 AS value
FROM ({DFS_LONG_SQL})
"""

# Reference SQL (DuckDB, tables as views) for the price reports.
BEST_PRICE_SQL = f"""
WITH odds_long AS ({ODDS_LONG_SQL})
SELECT event_id, year, market, dg_id, min(close_odds) AS best_close_odds,
       first(book ORDER BY close_odds, book NULLS LAST) AS best_book, count(*) AS books
FROM odds_long WHERE close_odds IS NOT NULL
GROUP BY event_id, year, market, dg_id
"""

BOOK_CONSENSUS_SQL = f"""
WITH odds_long AS ({ODDS_LONG_SQL})
SELECT event_id, year, market, dg_id, count(*) AS books, avg(close_odds) AS mean_close,
       quantile_cont(close_odds, 0.5) AS median_close, max(close_odds) - min(close_odds) AS spread
FROM odds_long WHERE close_odds IS NOT NULL
GROUP BY event_id, year, market, dg_id
"""

BOOK_OVERROUND_SQL = f"""
WITH odds_long AS ({ODDS_LONG_SQL})
SELECT event_id, year, market, book, count(close_odds) AS players, sum(close_odds) AS close_sum,
       sum(open_odds) AS open_sum
FROM odds_long GROUP BY event_id, year, market, book
"""


def best_price_from(odds_long: DataFrame) -> DataFrame:
    """Lowest closing probability (longest price) per player, market and event, and its book."""
    priced = odds_long.where(F.col("close_odds").isNotNull())
    best = priced.groupBy(*EVENT, "market", "dg_id").agg(
        F.min(F.struct("close_odds", F.col("book").isNull().alias("_no_book"), "book")).alias("b"),
        F.count(F.lit(1)).alias("books"))
    return best.select(*EVENT, "market", "dg_id", F.col("b.close_odds").alias("best_close_odds"),
                       F.col("b.book").alias("best_book"), "books")


def book_consensus_from(odds_long: DataFrame) -> DataFrame:
    priced = odds_long.where(F.col("close_odds").isNotNull())
    return priced.groupBy(*EVENT, "market", "dg_id").agg(
        F.count(F.lit(1)).alias("books"),
        F.avg("close_odds").alias("mean_close"),
        F.percentile("close_odds", 0.5).alias("median_close"),
        (F.max("close_odds") - F.min("close_odds")).alias("spread"),
    )


def book_overround_from(odds_long: DataFrame) -> DataFrame:
    return odds_long.groupBy(*EVENT, "market", "book").agg(
        F.count("close_odds").alias("players"),
        F.sum("close_odds").alias("close_sum"),
        F.sum("open_odds").alias("open_sum"),
    )


def steam_moves_from(odds_long: DataFrame, top: int = 10) -> DataFrame:
    """Top ``top`` players per event by absolute average open-to-close move in the win market."""
    moved = odds_long.where(
        (F.col("market") == "win") & F.col("open_odds").isNotNull() & F.col("close_odds").isNotNull())
    per_player = moved.groupBy(*EVENT, "dg_id").agg(
        F.avg(F.col("close_odds") - F.col("open_odds")).alias("move"), F.count(F.lit(1)).alias("books"))
    w = Window.partitionBy(*EVENT).orderBy(F.abs("move").desc(), F.col("dg_id").asc())
    ranked = per_player.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= top).select(*EVENT, "rank", "dg_id", "move", "books")


def expected_value_from(odds_long: DataFrame, preds_long: DataFrame) -> DataFrame:
    quotes = odds_long.where(F.col("market") == "win").select(*EVENT, "book", "dg_id", "close_odds")
    model = preds_long.select(*EVENT, "dg_id", F.col("win").alias("p_model"))
    joined = quotes.join(model, [*EVENT, "dg_id"], "inner")
    return joined.select(
        *EVENT, "book", "dg_id", "p_model", F.col("close_odds").alias("p_book"),
        (F.try_divide(F.col("p_model"), F.col("close_odds")) - 1).alias("ev"),
    )


def value_bet_backtest_from(odds_long: DataFrame, preds_long: DataFrame, dfs_long: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per year and book, the result of staking one unit on every win price that the model thinks too long.

    Bets are settled at the price quoted.  ``drawdown`` is the largest fall of the
    running profit, which starts at 0 and takes each event's bets at once.
    """
    results = _won(results_from(finish_normalize_from(dfs_long))).select(*EVENT, "dg_id", "won")
    quotes = expected_value_from(odds_long, preds_long).join(results, [*EVENT, "dg_id"], "left")
    value = F.col("ev") > 0
    gain = F.when(F.col("won") == 1, 1 / F.col("p_book") - 1).when(F.col("won") == 0, -1.0)
    events = quotes.groupBy(*EVENT, "book").agg(
        F.count_if(value & F.col("won").isNotNull()).alias("bets"), F.count_if(value & (F.col("won") == 1)).alias("wins"),
        F.count_if(value & F.col("won").isNull()).alias("unsettled"),
        F.coalesce(F.sum(F.when(value, gain)), F.lit(0.0)).alias("gain"))
    # A book has one row per event here, so a window holds the events of a year at most.
    finished = ordinal(catalog.select(*EVENT, "event_completed"), ["event_completed"], ["event_id", "year"])
    so_far = Window.partitionBy("year", "book").orderBy("order").rowsBetween(Window.unboundedPreceding, 0)
    running = events.join(finished.select(*EVENT, "order"), list(EVENT)).withColumn("profit", F.sum("gain").over(so_far))
    peak = F.greatest(F.max("profit").over(so_far), F.lit(0.0))
    return running.withColumn("fall", peak - F.col("profit")).groupBy("year", "book").agg(
        F.sum("bets").alias("bets"), F.sum("wins").alias("wins"), F.sum("unsettled").alias("unsettled"),
        F.sum("gain").alias("profit"), F.try_divide(F.sum("gain"), F.sum("bets")).alias("roi"), F.max("fall").alias("drawdown"))


# Calibration buckets: (label, lower bound inclusive), ascending.
CALIBRATION_BUCKETS = (("a", 0.0), ("b", 0.01), ("c", 0.02), ("d", 0.05), ("e", 0.1), ("f", 0.2))


def market_calibration_from(settled: DataFrame) -> DataFrame:
    rows = settled.where(F.col("close_odds").isNotNull() & F.col("outcome_numeric").isNotNull())
    bucket = None
    for label, low in reversed(CALIBRATION_BUCKETS):
        cond = F.col("close_odds") >= F.lit(low)
        bucket = F.when(cond, F.lit(label)) if bucket is None else bucket.when(cond, F.lit(label))
    return rows.withColumn("bucket", bucket).where(F.col("bucket").isNotNull()).groupBy("bucket").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.avg("close_odds").alias("mean_prob"),
        F.avg("outcome_numeric").alias("win_rate"),
    )


def prediction_brier_from(preds_long: DataFrame, dfs_long: DataFrame) -> DataFrame:
    results = _won(results_from(finish_normalize_from(dfs_long)))
    rows = preds_long.where(F.col("win").isNotNull()).join(results, [*EVENT, "dg_id"], "inner")
    return rows.groupBy(*EVENT).agg(
        F.count(F.lit(1)).alias("players"),
        F.sum("won").cast("bigint").alias("winners"),
        F.avg(F.pow(F.col("win") - F.col("won"), 2)).alias("brier"),
    )


def distinct_players_approx_from(odds_long: DataFrame) -> DataFrame:
    """Approximate distinct players per book and market (HyperLogLog++, 1% target error)."""
    return odds_long.groupBy("book", "market").agg(
        F.approx_count_distinct("dg_id", rsd=0.01).cast("bigint").alias("players"),
        F.count(F.lit(1)).alias("exact_rows"),
    )


def salary_quantiles_approx_from(dfs_long: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile salary per year and site (rank error <= 0.01 n)."""
    rows = dfs_long.where(F.col("salary").isNotNull())
    return rows.groupBy("year", "site").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("salary", 0.5, 1000).cast("bigint").alias("p50"),
        F.percentile_approx("salary", 0.9, 1000).cast("bigint").alias("p90"),
    )


def salary_value_from(dfs_long: DataFrame) -> DataFrame:
    return dfs_long.select(
        *EVENT, "site", "dg_id", "salary", "total_pts",
        (F.try_divide(F.col("total_pts"), F.col("salary")) * 1000).alias("value"),
    )


# DraftKings finish points: (last position of the band, points).  Later positions, CUT, WD and DQ give 0.
FINISH_BANDS = (
    (1, 30), (2, 20), (3, 18), (4, 16), (5, 14), (6, 12), (7, 10), (8, 9), (9, 8), (10, 7),
    (15, 6), (20, 5), (25, 4), (30, 3), (40, 2), (50, 1),
)
SCORE_COMPONENTS = ("hole_score_pts", "finish_pts", "streak_pts", "bogey_free_pts", "hole_in_one_pts", "sub_70_pts")


def dfs_scoring_audit_from(dfs_long: DataFrame) -> DataFrame:
    """DraftKings results against the scoring rules.

    ``expected_finish`` is the value of the finish position's band (tied
    players each get it in full); ``total_diff`` is the total less the sum of
    its components.  ``verdict`` names the first rule that a row breaks.
    """
    position, _, status = finish_parts(F.col("fin_text"))
    rows = dfs_long.where(F.col("site") == "draftkings").withColumns({"_position": position, "_status": status})
    band = F.when(F.col("_status").isNull(), F.lit(None).cast("double")).when(F.col("_position") < 1, F.lit(0.0))
    for last, points in FINISH_BANDS:
        band = band.when(F.col("_position") <= last, F.lit(float(points)))
    total = reduce(add, [F.col(c) for c in SCORE_COMPONENTS])
    rows = rows.withColumns({"expected_finish": band.otherwise(F.lit(0.0)), "component_sum": total})
    rows = rows.withColumn("total_diff", F.round(F.col("total_pts") - F.col("component_sum"), 6))
    verdict = (F.when(F.col("expected_finish").isNull() | F.col("total_diff").isNull(), F.lit("unknown"))
               .when(F.col("finish_pts") != F.col("expected_finish"), F.lit("finish"))
               .when(F.col("total_diff") != 0, F.lit("total")).otherwise(F.lit("ok")))
    return rows.select(*EVENT, "dg_id", "finish_pts", "expected_finish", "total_pts", "component_sum", "total_diff",
                       verdict.alias("verdict"))


# ---------------------------------------------------------------- jobs

def dfs_scoring_audit(spark: SparkSession, root: str) -> DataFrame:
    return dfs_scoring_audit_from(dfs_long_from(_responses(spark, root)))


def finish_normalize(spark: SparkSession, root: str) -> DataFrame:
    return finish_normalize_from(dfs_long_from(_responses(spark, root)))


def event_cut_summary(spark: SparkSession, root: str) -> DataFrame:
    return event_cut_summary_from(finish_normalize(spark, root))


def player_event_summary(spark: SparkSession, root: str) -> DataFrame:
    return player_event_summary_from(finish_normalize(spark, root))


def bet_settlement(spark: SparkSession, root: str) -> DataFrame:
    r = _responses(spark, root)
    return bet_settlement_from(odds_long_from(r), dfs_long_from(r))


def best_price(spark: SparkSession, root: str) -> DataFrame:
    return best_price_from(odds_long_from(_responses(spark, root)))


def book_consensus(spark: SparkSession, root: str) -> DataFrame:
    return book_consensus_from(odds_long_from(_responses(spark, root)))


def book_overround(spark: SparkSession, root: str) -> DataFrame:
    return book_overround_from(odds_long_from(_responses(spark, root)))


def steam_moves(spark: SparkSession, root: str) -> DataFrame:
    return steam_moves_from(odds_long_from(_responses(spark, root)))


def expected_value(spark: SparkSession, root: str) -> DataFrame:
    r = _responses(spark, root)
    return expected_value_from(odds_long_from(r), predictions_long_from(r, _catalog(spark, root)))


def value_bet_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Profit, return and worst losing run of backing the model against each book."""
    r, catalog = _responses(spark, root), _catalog(spark, root)
    return value_bet_backtest_from(odds_long_from(r), predictions_long_from(r, catalog), dfs_long_from(r), catalog)


def market_calibration(spark: SparkSession, root: str) -> DataFrame:
    return market_calibration_from(bet_settlement(spark, root))


def prediction_brier(spark: SparkSession, root: str) -> DataFrame:
    r = _responses(spark, root)
    return prediction_brier_from(predictions_long_from(r, _catalog(spark, root)), dfs_long_from(r))


def distinct_players_approx(spark: SparkSession, root: str) -> DataFrame:
    return distinct_players_approx_from(odds_long_from(_responses(spark, root)))


def salary_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return salary_quantiles_approx_from(dfs_long_from(_responses(spark, root)))


def salary_value(spark: SparkSession, root: str) -> DataFrame:
    return salary_value_from(dfs_long_from(_responses(spark, root)))
