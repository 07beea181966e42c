"""Times at which backing a player both to make and to miss the cut paid either way."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from teebox.plans.catalog import event_catalog_from
from teebox.sources.payloads import explode_records, read_responses
from teebox.sources.stages import run_table
from teebox.sources.tables import EVENT_LIST, FEED_RESPONSES, read_table

SIDES = ("make_cut", "mc")
REQUEST = ("event_id", "year", "market", "book")
PLAYER = ("dg_id", "event_id", "year")
#: The price of a side that a book no longer quotes.
WITHDRAWN = float("inf")


def cut_price_changes(responses: DataFrame, catalog: DataFrame) -> DataFrame:
    """``dg_id, event_id, year, at, market, book, price``: every new and every withdrawn quote on the cut.

    A response replaces all earlier quotes of its event, market and book, so each
    of its prices ends when the next one was fetched.  Fetches after the day the
    event was completed don't count.
    """
    asked = responses.where(F.col("market").isin(*SIDES) & F.col("book").isNotNull())
    completed = catalog.select("event_id", "year", F.col("event_completed").alias("completed")).dropna()
    states = (
        read_responses(asked, "odds").where(F.col("reason").isNull())
        .join(completed, ["event_id", "year"]).where(F.col("fetched_at").cast("date") <= F.col("completed"))
        .groupBy(*REQUEST, "fetched_at").agg(F.max_by("records", "response_id").alias("records"))
        .withColumn("replaced_at", F.lead("fetched_at").over(Window.partitionBy(*REQUEST).orderBy("fetched_at")))
    )
    quotes = explode_records(states, [*REQUEST, "fetched_at", "replaced_at"]).where("close_odds > 0")
    both = F.array(F.struct(F.col("fetched_at").alias("at"), F.col("close_odds").alias("price")),
                   F.struct(F.col("replaced_at").alias("at"), F.lit(WITHDRAWN).alias("price")))
    return quotes.select(*PLAYER, "market", "book", F.inline(both)).where(F.col("at").isNotNull())


def sure_bet_windows_from(changes: DataFrame) -> DataFrame:
    """One row per unbroken time in which the best prices of both sides sum to less than 1.

    Each book's last price is carried forward in a column of its own, so a
    player's changes are sorted once and never held together.
    """
    books = sorted(r.book for r in changes.select("book").distinct().collect())
    quoted = {(side, book): f"{side}_{i}" for side in SIDES for i, book in enumerate(books)}
    if not quoted:
        books, quoted = [""], {(side, ""): side for side in SIDES}
    # A price and the withdrawal of the one before it fall on the same moment: the lower one is the price.
    moments = changes.groupBy(*PLAYER, "at").agg(*(
        F.min(F.when((F.col("market") == side) & (F.col("book") == book), F.col("price"))).alias(name)
        for (side, book), name in quoted.items()))
    so_far = Window.partitionBy(*PLAYER).orderBy("at")
    standing = moments.select(*PLAYER, "at", *(
        F.coalesce(F.last(name, ignorenulls=True).over(so_far), F.lit(WITHDRAWN)).alias(name) for name in quoted.values()))
    best = standing.select(*PLAYER, "at", *(
        F.array_min(F.array(*(F.struct(F.col(quoted[side, book]).alias("price"), F.lit(book).alias("book")) for book in books))).alias(side)
        for side in SIDES))
    total = F.round(F.col("make_cut.price") + F.col("mc.price"), 6)
    marked = best.withColumn("total", total).withColumn("sure", F.col("total") < 1)
    opens = F.col("sure") & ~F.lag("sure", 1, False).over(so_far)
    numbered = marked.withColumn("opens", opens).withColumn("window", F.count_if("opens").over(so_far)).where("window > 0")
    of_start = lambda side: F.max(F.when(F.col("opens"), F.col(f"{side}.book"))).alias(f"{side}_book")
    return numbered.groupBy(*PLAYER, "window").agg(
        F.min("at").alias("started_at"), F.min(F.when(~F.col("sure"), F.col("at"))).alias("ended_at"),
        F.min("total").alias("best_total"), *map(of_start, SIDES),
    ).drop("window")


def sure_bet_windows(spark: SparkSession, root: str) -> DataFrame:
    """Windows over all landed odds on making and missing the cut."""
    catalog = event_catalog_from(read_table(spark, root, EVENT_LIST))
    return sure_bet_windows_from(run_table(cut_price_changes(read_table(spark, root, FEED_RESPONSES), catalog), "cut-prices"))
