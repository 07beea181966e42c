"""Slate files: per-event DFS salary, projection, lineup, standings and price files.

The files carry no event column; the event is known only from the folder
in each row's ``source_file``.  Every job here runs over all folders at
once, with the folder in every key.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from teebox.functions.names import clean_name, first_last, match_key, strip, trimmed_key
from teebox.functions.prices import american_price
from teebox.functions.prices import implied_probability as american_to_probability
from teebox.plans.catalog import event_catalog_from
from teebox.plans.feeds import dfs_long_from, predictions_long_from
from teebox.sources.stages import run_table, write_stage
from teebox.sources.tables import (
    CONTEST_STANDINGS, EVENT_LIST, FEED_RESPONSES, LINEUP_UPLOADS, NAME_ALIASES, PRICE_LINES,
    SLATE_PROJECTIONS, SLATE_SALARIES, SLATE_TABLES, read_table,
)

# The lineup solver runs in Python workers; ship its code with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SLOTS = ("g1", "g2", "g3", "g4", "g5", "g6")
ROSTER_SIZE = 6
SALARY_CAP = 50000
INDEX_HEADER = ",Name,,"
# File families by file name: (family, exact name or prefix, is prefix).
FAMILIES = (
    ("salaries", "DKSalaries.csv", False),
    ("projections", "projections_", True),
    ("lineups", "entries_upload.csv", False),
    ("standings", "contest-standings-", True),
    ("prices", "odds_", True),
)


# ---------------------------------------------------------------- reference SQL
# DuckDB over the tables registered as views under their names; each
# states what its job returns.

_FOLDER_SQL = r"regexp_extract(source_file, '^(.*)/[^/]*$', 1)"
_FILE_NAME_SQL = r"regexp_extract(source_file, '[^/]*$')"


def _price_sql(text: str) -> str:
    return (rf"(CASE WHEN {text} = 'Inf' THEN CAST('inf' AS DOUBLE) "
            rf"WHEN regexp_full_match({text}, '\+?[0-9]+|-[0-9]+') AND TRY_CAST({text} AS DOUBLE) <> 0 "
            rf"THEN TRY_CAST({text} AS DOUBLE) END)")


SLATE_FILE_EVENTS_SQL = rf"""
WITH files AS (
  SELECT source_file FROM slate_salaries UNION ALL SELECT source_file FROM slate_projections
  UNION ALL SELECT source_file FROM lineup_uploads UNION ALL SELECT source_file FROM contest_standings
  UNION ALL SELECT source_file FROM price_lines
), parts AS (
  SELECT source_file, count(*) AS rows, regexp_extract(source_file, '^[^/]*/(.*)/[^/]*$', 1) AS folder,
         {_FILE_NAME_SQL} AS file_name
  FROM files GROUP BY source_file
)
SELECT source_file, folder, TRY_CAST(try_strptime(left(folder, 10), '%Y-%m-%d') AS DATE) AS folder_date,
       substr(folder, 12) AS folder_event, file_name,
       CASE WHEN file_name = 'DKSalaries.csv' THEN 'salaries'
            WHEN starts_with(file_name, 'projections_') THEN 'projections'
            WHEN file_name = 'entries_upload.csv' THEN 'lineups'
            WHEN starts_with(file_name, 'contest-standings-') THEN 'standings'
            WHEN starts_with(file_name, 'odds_') THEN 'prices' ELSE 'other' END AS family,
       rows
FROM parts
"""

# Python's str.split() white space: ASCII space and controls, the Unicode separators, NEL.
_SPACE_RUN = r"[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+"

CONTEST_STANDINGS_NORMALIZE_SQL = rf"""
SELECT row_id, source_file, trim(regexp_replace(player, '{_SPACE_RUN}', ' ', 'g')) AS player,
       TRY_CAST(trim(regexp_extract(pct_drafted, '^(.*)%\s*$', 1)) AS DOUBLE) / 100 AS drafted, fpts
FROM contest_standings
"""

BOOK_DUMP_QUOTES_SQL = rf"""
WITH lines AS (
  SELECT *,
         first(line ORDER BY line_no) OVER (PARTITION BY source_file) AS first_line,
         max(CASE WHEN contains(line, ',') THEN 1 ELSE 0 END) OVER (PARTITION BY source_file) AS any_comma,
         row_number() OVER (PARTITION BY source_file ORDER BY line_no) AS pos,
         lead(line) OVER (PARTITION BY source_file ORDER BY line_no) AS next_line,
         string_split(line, ',') AS f
  FROM price_lines
), laid AS (
  SELECT *, CASE WHEN first_line = ',Name,,' THEN 'indexed' WHEN any_comma = 0 THEN 'alternating'
                 ELSE 'delimited' END AS layout
  FROM lines
), cut AS (
  SELECT source_file, line_no,
         regexp_extract({_FILE_NAME_SQL}, 'odds_(.*)\.csv', 1) AS book,
         trim(CASE layout WHEN 'indexed' THEN f[2] WHEN 'alternating' THEN line ELSE f[1] END) AS player_name,
         CASE WHEN layout = 'indexed' THEN f[3] WHEN layout = 'delimited' AND len(f) >= 3 THEN f[2] END AS open_text,
         CASE WHEN layout = 'indexed' THEN f[4] WHEN layout = 'alternating' THEN next_line
              WHEN len(f) = 2 THEN f[2] ELSE f[3] END AS close_text
  FROM laid
  WHERE NOT (layout = 'indexed' AND pos = 1) AND NOT (layout = 'alternating' AND pos % 2 = 0)
)
SELECT source_file, line_no, book, player_name, {_price_sql('open_text')} AS open_american,
       {_price_sql('close_text')} AS close_american
FROM cut
"""

IMPLIED_PROBABILITY_SQL = rf"""
WITH quotes AS ({BOOK_DUMP_QUOTES_SQL}), snaps AS (
  SELECT source_file, line_no, book, player_name, 'open' AS snapshot, open_american AS american
  FROM quotes WHERE open_american IS NOT NULL
  UNION ALL
  SELECT source_file, line_no, book, player_name, 'close' AS snapshot, close_american AS american
  FROM quotes WHERE close_american IS NOT NULL
), probs AS (
  SELECT *, CASE WHEN isinf(american) THEN NULL
                 WHEN american > 0 THEN round_even(100.0 / (american + 100), 4)
                 WHEN american < 0 THEN round_even(-american / (100.0 - american), 4) END AS p
  FROM snaps
)
SELECT source_file, line_no, book, player_name, snapshot, american,
       CASE WHEN isinf(american) THEN min(p) OVER (PARTITION BY source_file, snapshot) ELSE p END AS implied_prob
FROM probs
"""

LINE_MOVEMENT_SQL = rf"""
WITH probs AS ({IMPLIED_PROBABILITY_SQL}),
o AS (SELECT * FROM probs WHERE snapshot = 'open'),
c AS (SELECT * FROM probs WHERE snapshot = 'close')
SELECT o.source_file, o.line_no, o.player_name, o.implied_prob AS odds_open, c.implied_prob AS odds_close,
       c.implied_prob - o.implied_prob AS odds_delta,
       round_even((c.implied_prob - o.implied_prob) / nullif(o.implied_prob, 0), 4) AS odds_delta_per
FROM o JOIN c ON o.source_file = c.source_file AND o.line_no = c.line_no
"""

ODDS_RANK_SQL = rf"""
WITH probs AS ({IMPLIED_PROBABILITY_SQL})
SELECT source_file, line_no, player_name, implied_prob,
       CAST(round_even(rank() OVER (PARTITION BY source_file ORDER BY implied_prob DESC)
            + (count(*) OVER (PARTITION BY source_file, implied_prob) - 1) / 2.0, 0) AS BIGINT) AS odds_rank
FROM probs WHERE snapshot = 'close' AND implied_prob IS NOT NULL
"""

LINEUP_EXPOSURE_SQL = rf"""
WITH players AS (SELECT DISTINCT {_FOLDER_SQL} AS folder, player_id FROM slate_salaries),
lineups AS (SELECT row_id, {_FOLDER_SQL} AS folder, [g1, g2, g3, g4, g5, g6] AS ids FROM lineup_uploads),
counts AS (SELECT folder, count(*) AS lineups FROM lineups GROUP BY folder),
held AS (
  SELECT folder, player_id, count(DISTINCT row_id) AS holding
  FROM (SELECT folder, row_id, unnest(ids) AS player_id FROM lineups)
  WHERE player_id IS NOT NULL GROUP BY folder, player_id
)
SELECT p.folder, p.player_id, coalesce(c.lineups, 0) AS lineups, coalesce(h.holding, 0) AS holding,
       CASE WHEN coalesce(c.lineups, 0) = 0 THEN 0.0 ELSE coalesce(h.holding, 0) / c.lineups END AS own
FROM players p LEFT JOIN counts c ON p.folder = c.folder
LEFT JOIN held h ON p.folder = h.folder AND p.player_id = h.player_id
"""

LINEUP_AUDIT_SQL = rf"""
WITH lineups AS (
  SELECT row_id, {_FOLDER_SQL} AS folder,
         list_filter([g1, g2, g3, g4, g5, g6], lambda x: x IS NOT NULL) AS ids FROM lineup_uploads
), salaries AS (
  SELECT {_FOLDER_SQL} AS folder, player_id, min(salary) AS salary FROM slate_salaries GROUP BY ALL
), distinct_ids AS (
  SELECT row_id, folder, unnest(list_distinct(ids)) AS player_id FROM lineups
), priced AS (
  SELECT d.row_id, count(*) FILTER (WHERE s.salary IS NULL) AS unknown, sum(s.salary) AS total
  FROM distinct_ids d LEFT JOIN salaries s ON d.folder = s.folder AND d.player_id = s.player_id
  GROUP BY d.row_id
), audited AS (
  SELECT l.row_id, l.folder, CAST(len(l.ids) AS INT) AS filled, CAST(len(list_distinct(l.ids)) AS INT) AS distinct_ids,
         CAST(coalesce(p.unknown, 0) AS INT) AS unknown, p.total,
         count(*) OVER (PARTITION BY l.folder, list_sort(list_distinct(l.ids))) AS repeats
  FROM lineups l LEFT JOIN priced p ON l.row_id = p.row_id
), flagged AS (
  SELECT *, (filled = 6 AND distinct_ids = 6 AND unknown = 0) AS complete FROM audited
)
SELECT row_id, folder, filled, distinct_ids, unknown, complete,
       CASE WHEN complete THEN CAST(total AS BIGINT) END AS total_salary,
       CASE WHEN complete THEN total > 50000 END AS over_cap, repeats
FROM flagged
"""


def folder_of(source_file: F.Column) -> F.Column:
    """The path up to its last '/'."""
    return F.regexp_extract(source_file, r"^(.*)/[^/]*$", 1)


def file_name_of(source_file: F.Column) -> F.Column:
    return F.regexp_extract(source_file, r"([^/]*)$", 1)


def _pct_number(text: F.Column) -> F.Column:
    """The number before '%' in text such as '18.64%'; null if empty or unreadable."""
    return F.trim(F.regexp_extract(text, r"^(.*)%\s*$", 1)).try_cast("double")


# ---------------------------------------------------------------- files

def event_of(source_file: F.Column) -> tuple[F.Column, F.Column, F.Column]:
    """``folder``, ``folder_date`` and ``folder_event``: what a path tells of the event."""
    folder = F.regexp_extract(source_file, r"^[^/]*/(.*)/[^/]*$", 1)
    date = F.to_date(F.try_to_timestamp(F.substring(folder, 1, 10), F.lit("yyyy-MM-dd")))
    return folder.alias("folder"), date.alias("folder_date"), F.substring(folder, 12, 1 << 20).alias("folder_event")


def family_of(file_name: F.Column) -> F.Column:
    """What a slate file holds, by its name."""
    family = F.lit("other")
    for name, pattern, prefix in reversed(FAMILIES):
        family = F.when(file_name.startswith(pattern) if prefix else (file_name == pattern), F.lit(name)).otherwise(family)
    return family


def slate_file_events_from(tables: dict[str, DataFrame]) -> DataFrame:
    files = None
    for name in SLATE_TABLES:
        part = tables[name].select("source_file")
        files = part if files is None else files.unionByName(part)
    counted = files.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
    name = file_name_of(F.col("source_file"))
    return counted.select(
        "source_file",
        *event_of(F.col("source_file")),
        name.alias("file_name"),
        family_of(name).alias("family"),
        "rows",
    )


# ---------------------------------------------------------------- price dumps

def _split_price_lines(lines: DataFrame) -> DataFrame:
    """Classify each price line by its file's layout and cut it into fields.

    The layout is a property of the whole file (its first line and whether
    any line holds a comma), found with a window over the file; files are
    bounded by a sportsbook's field of players.
    """
    per_file = Window.partitionBy("source_file")
    ordered = per_file.orderBy("line_no")
    df = lines.select(
        "row_id", "source_file", "line_no", "line",
        F.min_by("line", "line_no").over(per_file).alias("_first"),
        F.max(F.col("line").contains(",").cast("int")).over(per_file).alias("_any_comma"),
        F.row_number().over(ordered).alias("_pos"),
        F.lead("line").over(ordered).alias("_next"),
        F.lead("line_no").over(ordered).alias("_next_no"),
    )
    layout = (F.when(F.col("_first") == INDEX_HEADER, F.lit("indexed"))
              .when(F.col("_any_comma") == 0, F.lit("alternating"))
              .otherwise(F.lit("delimited")))
    return df.withColumn("layout", layout).withColumn("_f", F.split("line", ",", -1))


def _quote_rows(split: DataFrame) -> DataFrame:
    """All candidate player rows with a ``_kind`` tag: 'player', 'header', 'price_line'."""
    f = F.col("_f")
    n = F.size(f)
    is_header = (F.col("layout") == "indexed") & (F.col("_pos") == 1)
    is_price_line = (F.col("layout") == "alternating") & (F.col("_pos") % 2 == 0)
    name = (F.when(F.col("layout") == "indexed", F.get(f, 1))
            .when(F.col("layout") == "alternating", F.col("line"))
            .otherwise(F.get(f, 0)))
    open_text = (F.when(F.col("layout") == "indexed", F.get(f, 2))
                 .when((F.col("layout") == "delimited") & (n >= 3), F.get(f, 1)))
    close_text = (F.when(F.col("layout") == "indexed", F.get(f, 3))
                  .when(F.col("layout") == "alternating", F.col("_next"))
                  .when((F.col("layout") == "delimited") & (n == 2), F.get(f, 1))
                  .when(F.col("layout") == "delimited", F.get(f, 2)))
    kind = F.when(is_header, F.lit("header")).when(is_price_line, F.lit("price_line")).otherwise(F.lit("player"))
    book = F.regexp_extract(file_name_of(F.col("source_file")), r"odds_(.*)\.csv", 1)
    unpaired = (F.col("layout") == "alternating") & F.col("_next").isNull()
    return split.select(
        "row_id", "source_file", "line_no", "line", kind.alias("_kind"), unpaired.alias("_unpaired"),
        book.alias("book"), strip(name).alias("player_name"),
        american_price(open_text).alias("open_american"), american_price(close_text).alias("close_american"),
    )


def book_dump_quotes_from(price_lines: DataFrame) -> DataFrame:
    """Price dumps of four layouts as one (file, line, book, player, open, close) table."""
    rows = _quote_rows(_split_price_lines(price_lines))
    return rows.where(F.col("_kind") == "player").select(
        "source_file", "line_no", "book", "player_name", "open_american", "close_american")


def price_dump_rejects_from(price_lines: DataFrame) -> DataFrame:
    """Lines that give no player row with a usable price, with the reason."""
    rows = _quote_rows(_split_price_lines(price_lines))
    reason = (F.when(F.col("_kind") == "header", F.lit("header"))
              .when((F.col("_kind") == "player") & F.col("_unpaired"), F.lit("unpaired"))
              .when((F.col("_kind") == "player") & F.col("open_american").isNull()
                    & F.col("close_american").isNull(), F.lit("no_price")))
    return rows.select("row_id", "source_file", "line_no", "line", reason.alias("reason")).where(
        F.col("reason").isNotNull())


def implied_probability_from(quotes: DataFrame) -> DataFrame:
    """One row per quote and snapshot with a price; infinite prices take the
    smallest finite probability of the same file and snapshot."""
    snaps = quotes.select(
        "source_file", "line_no", "book", "player_name",
        F.inline(F.array(
            F.struct(F.lit("open").alias("snapshot"), F.col("open_american").alias("american")),
            F.struct(F.lit("close").alias("snapshot"), F.col("close_american").alias("american")),
        )),
    ).where(F.col("american").isNotNull())
    prob = american_to_probability(F.col("american"))
    floor = F.min(prob).over(Window.partitionBy("source_file", "snapshot"))
    return snaps.select(
        "source_file", "line_no", "book", "player_name", "snapshot", "american",
        F.when(F.col("american") == float("inf"), floor).otherwise(prob).alias("implied_prob"),
    )


def line_movement_from(probs: DataFrame) -> DataFrame:
    o = probs.where(F.col("snapshot") == "open").select(
        "source_file", "line_no", "player_name", F.col("implied_prob").alias("odds_open"))
    c = probs.where(F.col("snapshot") == "close").select(
        "source_file", "line_no", F.col("implied_prob").alias("odds_close"))
    both = o.join(c, ["source_file", "line_no"], "inner")
    delta = F.col("odds_close") - F.col("odds_open")
    return both.select(
        "source_file", "line_no", "player_name", "odds_open", "odds_close", delta.alias("odds_delta"),
        F.bround(F.try_divide(delta, F.col("odds_open")), 4).alias("odds_delta_per"),
    )


def average_rank(value: str, partition: list[str]) -> F.Column:
    """Descending position of ``value`` within ``partition``; ties take their
    average position, rounded half to even."""
    w = Window.partitionBy(*partition).orderBy(F.col(value).desc())
    ties = F.count(F.lit(1)).over(Window.partitionBy(*partition, value))
    return F.bround(F.rank().over(w) + (ties - 1) / 2.0, 0).cast("bigint")


def odds_rank_from(probs: DataFrame) -> DataFrame:
    close = probs.where((F.col("snapshot") == "close") & F.col("implied_prob").isNotNull())
    return close.select("source_file", "line_no", "player_name", "implied_prob",
                        average_rank("implied_prob", ["source_file"]).alias("odds_rank"))


# ---------------------------------------------------------------- standings

def contest_standings_normalize_from(standings: DataFrame) -> DataFrame:
    return standings.select(
        "row_id", "source_file", clean_name(F.col("player")).alias("player"),
        (_pct_number(F.col("pct_drafted")) / 100).alias("drafted"), "fpts",
    )


# ---------------------------------------------------------------- identity

def feed_names_from(dfs_long: DataFrame, preds_long: DataFrame) -> DataFrame:
    """Distinct (dg_id, 'Last, First' player_name) pairs the feeds know."""
    return (dfs_long.select("dg_id", "player_name")
            .unionByName(preds_long.select("dg_id", "player_name"))
            .where(F.col("player_name").isNotNull()).distinct())


def known_names_from(dfs_long: DataFrame, preds_long: DataFrame) -> DataFrame:
    """Distinct (dg_id, 'First Last' name) pairs the feeds know."""
    named = feed_names_from(dfs_long, preds_long)
    return named.select("dg_id", first_last(F.col("player_name")).alias("known_name"))


def player_crosswalk_from(
    slate_names: DataFrame, known: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Link each distinct slate name to a feed id: direct, alias, ambiguous or unmatched."""
    names = slate_names.where(F.col("name").isNotNull()).distinct().withColumn("_k", match_key(F.col("name"), nfc=True))
    by_known = known.groupBy(match_key(F.col("known_name"), nfc=True).alias("_k")).agg(
        F.count_distinct("dg_id").alias("_kn"), F.min("dg_id").alias("_kid"))
    by_alias = aliases.groupBy(match_key(F.col("alias"), nfc=True).alias("_k")).agg(
        F.count_distinct("dg_id").alias("_an"), F.min("dg_id").alias("_aid"))
    j = names.join(by_known, "_k", "left").join(by_alias, "_k", "left")
    status = (F.when(F.col("_kn") == 1, F.lit("direct"))
              .when(F.col("_kn") > 1, F.lit("ambiguous"))
              .when(F.col("_an") == 1, F.lit("alias"))
              .otherwise(F.lit("unmatched")))
    dg_id = F.when(F.col("_kn") == 1, F.col("_kid")).when(F.col("_kn").isNull() & (F.col("_an") == 1), F.col("_aid"))
    return j.select("name", dg_id.alias("dg_id"), status.alias("status"))


def slate_names_from(salaries, projections, standings, quotes) -> DataFrame:
    return (salaries.select("name")
            .unionByName(projections.select("name"))
            .unionByName(standings.select(F.col("player").alias("name")))
            .unionByName(quotes.select(F.col("player_name").alias("name"))))


# ---------------------------------------------------------------- pools and lineups

def _unique_by_key(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Rows whose key occurs exactly once."""
    w = Window.partitionBy(*key_cols)
    return df.withColumn("_dups", F.count(F.lit(1)).over(w)).where(F.col("_dups") == 1).drop("_dups")


def player_pool_from(salaries: DataFrame, projections: DataFrame, movement: DataFrame) -> DataFrame:
    sal = salaries.select(folder_of(F.col("source_file")).alias("folder"), "row_id", "name", "player_id",
                          "salary").withColumn("_k", match_key(F.col("name")))
    sal = sal.groupBy("folder", "_k").agg(F.min_by(F.struct("name", "player_id", "salary"), "row_id").alias("s"))
    sal = sal.select("folder", "_k", "s.name", "s.player_id", "s.salary")
    proj = projections.select(folder_of(F.col("source_file")).alias("folder"), "fpts",
                              match_key(F.col("name")).alias("_k"))
    proj = _unique_by_key(proj, ["folder", "_k"]).where(F.col("fpts").isNotNull())
    pn = movement.where(file_name_of(F.col("source_file")) == "odds_pn.csv").select(
        folder_of(F.col("source_file")).alias("folder"), match_key(F.col("player_name")).alias("_k"),
        "odds_open", "odds_close", "odds_delta", "odds_delta_per")
    pn = _unique_by_key(pn, ["folder", "_k"])
    pool = sal.join(proj, ["folder", "_k"], "inner").join(pn, ["folder", "_k"], "inner")
    return pool.select("folder", "name", "player_id", "salary", "fpts", "odds_open", "odds_close",
                       "odds_delta", "odds_delta_per",
                       average_rank("odds_close", ["folder"]).alias("odds_rank"))


def _lineup_slots(lineups: DataFrame) -> DataFrame:
    """(row_id, folder, slot, player_id) for every non-null slot."""
    return lineups.select(
        "row_id", folder_of(F.col("source_file")).alias("folder"),
        F.posexplode(F.array(*[F.col(s) for s in SLOTS])).alias("slot", "player_id"),
    ).where(F.col("player_id").isNotNull())


def _salary_by_id(salaries: DataFrame) -> DataFrame:
    return salaries.groupBy(folder_of(F.col("source_file")).alias("folder"), "player_id").agg(
        F.min("salary").alias("salary"))


def lineup_exposure_from(salaries: DataFrame, lineups: DataFrame) -> DataFrame:
    players = salaries.select(folder_of(F.col("source_file")).alias("folder"), "player_id").distinct()
    counts = lineups.groupBy(folder_of(F.col("source_file")).alias("folder")).agg(
        F.count(F.lit(1)).alias("lineups"))
    holding = _lineup_slots(lineups).select("folder", "row_id", "player_id").distinct().groupBy(
        "folder", "player_id").agg(F.count(F.lit(1)).alias("holding"))
    out = players.join(counts, "folder", "left").join(holding, ["folder", "player_id"], "left")
    lineups_n = F.coalesce(F.col("lineups"), F.lit(0))
    holding_n = F.coalesce(F.col("holding"), F.lit(0))
    return out.select(
        "folder", "player_id", lineups_n.cast("bigint").alias("lineups"), holding_n.cast("bigint").alias("holding"),
        F.coalesce(F.try_divide(holding_n, lineups_n), F.lit(0.0)).alias("own"),
    )


def lineup_audit_from(salaries: DataFrame, lineups: DataFrame, cap: int = SALARY_CAP,
                      size: int = ROSTER_SIZE) -> DataFrame:
    base = lineups.select(
        "row_id", folder_of(F.col("source_file")).alias("folder"),
        F.array_compact(F.array(*[F.col(s) for s in SLOTS])).alias("_ids"),
    )
    distinct_ids = base.select("row_id", "folder", F.explode(F.array_distinct("_ids")).alias("player_id"))
    priced = distinct_ids.join(_salary_by_id(salaries), ["folder", "player_id"], "left")
    per_row = priced.groupBy("row_id").agg(
        F.count_if(F.col("salary").isNull()).alias("_unknown"), F.sum("salary").alias("_total"))
    # Repeats are counted with a partial aggregate and joined back.  The counts
    # are written first: Spark can then split the rows of a lineup that was
    # uploaded very many times over several tasks of the join.
    with_set = base.withColumn("_set", F.array_sort(F.array_distinct("_ids")))
    repeats = run_table(with_set.groupBy("folder", "_set").agg(F.count(F.lit(1)).alias("repeats")), "lineup-repeats")
    rows = with_set.join(repeats, ["folder", "_set"], "inner")
    out = rows.join(per_row, "row_id", "left")
    filled = F.size("_ids")
    distinct = F.size(F.array_distinct("_ids"))
    unknown = F.coalesce(F.col("_unknown"), F.lit(0))
    complete = (filled == size) & (distinct == size) & (unknown == 0)
    total = F.when(complete, F.col("_total"))
    return out.select(
        "row_id", "folder", filled.cast("int").alias("filled"), distinct.cast("int").alias("distinct_ids"),
        unknown.cast("int").alias("unknown"), complete.alias("complete"), total.cast("bigint").alias("total_salary"),
        (total > cap).alias("over_cap"), F.col("repeats").cast("bigint").alias("repeats"),
    )


def lineup_results_from(
    lineups: DataFrame, salaries: DataFrame, standings: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    linked = crosswalk.where(F.col("status").isin("direct", "alias")).select("name", "dg_id")
    ids = salaries.groupBy(folder_of(F.col("source_file")).alias("folder"), "player_id").agg(
        F.count_distinct("name").alias("_names"), F.min("name").alias("name"))
    ids = ids.where(F.col("_names") == 1).join(linked, "name", "inner").select("folder", "player_id", "dg_id")
    points = standings.select(folder_of(F.col("source_file")).alias("folder"), F.col("player").alias("name"),
                              "fpts").join(linked, "name", "inner")
    points = points.groupBy("folder", "dg_id").agg(
        F.count_distinct("fpts").alias("_values"), F.count("fpts").alias("_n"), F.min("fpts").alias("fpts"))
    points = points.where((F.col("_values") == 1) & (F.col("_n") > 0)).select("folder", "dg_id", "fpts")
    slots = _lineup_slots(lineups).join(ids, ["folder", "player_id"], "left").join(
        points, ["folder", "dg_id"], "left")
    per_row = slots.groupBy("row_id").agg(
        F.count(F.lit(1)).alias("filled"), F.count("fpts").alias("scored"),
        # Decimals add up alike in any order, so equal lineups tie.
        F.sum(F.col("fpts").cast("decimal(20,6)")).cast("double").alias("_sum"))
    out = lineups.select("row_id", "source_file", "entry_index", folder_of(F.col("source_file")).alias("folder")).join(
        per_row, "row_id", "left")
    filled = F.coalesce(F.col("filled"), F.lit(0))
    scored = F.coalesce(F.col("scored"), F.lit(0))
    out = out.select("row_id", "source_file", "entry_index", "folder", filled.alias("filled"),
                     scored.alias("scored"),
                     F.when(scored == ROSTER_SIZE, F.col("_sum")).alias("total_fpts"))
    # Distinct totals are ranked, not lineups; a rank is one more than the lineups above it.
    totals = out.where(F.col("total_fpts").isNotNull()).groupBy("folder", "total_fpts").agg(
        F.count(F.lit(1)).alias("_n"))
    above = Window.partitionBy("folder").orderBy(F.col("total_fpts").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = totals.select("folder", "total_fpts", (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1).alias("rank"))
    return out.join(ranks, ["folder", "total_fpts"], "left").select(
        "row_id", "source_file", "entry_index", F.col("filled").cast("bigint"), F.col("scored").cast("bigint"),
        "total_fpts", F.col("rank").cast("bigint"))


def lineup_candidates_from(salaries: DataFrame, projections: DataFrame) -> DataFrame:
    """``folder, player_id, salary, fpts``: golfers of each slate's salary file with exactly one projection."""
    cands = salaries.groupBy(folder_of(F.col("source_file")).alias("folder"), "player_id").agg(
        F.min("salary").alias("salary"), F.min(trimmed_key(F.col("name"))).alias("_k"))
    proj = projections.where(F.col("fpts").isNotNull()).select(
        folder_of(F.col("source_file")).alias("folder"), trimmed_key(F.col("name")).alias("_k"), "fpts")
    proj = proj.groupBy("folder", "_k").agg(F.count(F.lit(1)).alias("_n"), F.first("fpts").alias("fpts")).where(
        F.col("_n") == 1).drop("_n")
    return cands.join(proj, ["folder", "_k"], "inner").select("folder", "player_id", "salary", "fpts")



def best_lineup_value_from(salaries: DataFrame, projections: DataFrame, cap: int = SALARY_CAP,
                           size: int = ROSTER_SIZE) -> DataFrame:
    """Highest projected total of ``size`` distinct golfers under the cap, per slate.

    Solved exactly per folder by a knapsack dynamic programme over (golfers
    picked, salary used) in ``applyInPandas``; a group is one slate's field.
    """
    scored = lineup_candidates_from(salaries, projections).select("folder", "salary", "fpts")
    solved = scored.groupBy("folder").applyInPandas(
        lambda pdf: _best_lineup(pdf, cap, size), "folder string, candidates bigint, best_fpts double")
    folders = salaries.select(folder_of(F.col("source_file")).alias("folder")).distinct()
    return folders.join(solved, "folder", "left").select(
        "folder", F.coalesce(F.col("candidates"), F.lit(0)).cast("bigint").alias("candidates"), "best_fpts")


def _best_lineup(pdf: pd.DataFrame, cap: int, size: int) -> pd.DataFrame:
    folder = pdf["folder"].iloc[0]
    sal = pdf["salary"].to_numpy(dtype=np.int64)
    pts = pdf["fpts"].to_numpy(dtype=np.float64)
    ok = (sal >= 0) & (sal <= cap)
    sal, pts = sal[ok], pts[ok]
    best = None
    if len(sal) >= size:
        g = int(np.gcd.reduce(np.append(sal[sal > 0], cap))) if (sal > 0).any() else cap
        units, budget = sal // g, cap // g
        dp = np.full((size + 1, budget + 1), -np.inf)
        dp[0, :] = 0.0
        for s, p in zip(units, pts):
            for k in range(size, 0, -1):
                if s == 0:
                    dp[k] = np.maximum(dp[k], dp[k - 1] + p)
                else:
                    dp[k, s:] = np.maximum(dp[k, s:], dp[k - 1, : budget + 1 - s] + p)
        if np.isfinite(dp[size, budget]):
            best = float(dp[size, budget])
    return pd.DataFrame({"folder": [folder], "candidates": [len(pdf)], "best_fpts": [best]})


def _paired(projections: DataFrame, standings: DataFrame) -> DataFrame:
    """Projection and standings rows of one folder whose names match one-to-one."""
    p = projections.select(folder_of(F.col("source_file")).alias("folder"), match_key(F.col("name")).alias("_k"),
                           F.col("fpts").alias("p_fpts"), "proj_own")
    s = standings.select(folder_of(F.col("source_file")).alias("folder"), match_key(F.col("player")).alias("_k"),
                         F.col("fpts").alias("s_fpts"), "pct_drafted")
    return _unique_by_key(p, ["folder", "_k"]).join(_unique_by_key(s, ["folder", "_k"]), ["folder", "_k"], "inner")


def projection_error_from(projections: DataFrame, standings: DataFrame) -> DataFrame:
    pairs = _paired(projections, standings).where(F.col("p_fpts").isNotNull() & F.col("s_fpts").isNotNull())
    diff = F.col("p_fpts") - F.col("s_fpts")
    return pairs.groupBy("folder").agg(F.count(F.lit(1)).alias("pairs"), F.avg(F.abs(diff)).alias("mae"),
                                       F.avg(diff).alias("bias"))


def ownership_projection_error_from(projections: DataFrame, standings: DataFrame) -> DataFrame:
    pairs = _paired(projections, standings).select(
        "folder", F.col("proj_own").alias("projected"), _pct_number(F.col("pct_drafted")).alias("actual"))
    pairs = pairs.where(F.col("projected").isNotNull() & F.col("actual").isNotNull())
    diff = F.col("projected") - F.col("actual")
    agg = pairs.groupBy("folder").agg(
        F.count(F.lit(1)).alias("pairs"), F.avg(F.abs(diff)).alias("mae"), F.avg(diff).alias("bias"),
        F.corr("projected", "actual").alias("_corr"),
        F.var_pop("projected").alias("_vp"), F.var_pop("actual").alias("_va"))
    return agg.select("folder", "pairs", "mae", "bias",
                      F.when((F.col("_vp") > 0) & (F.col("_va") > 0), F.col("_corr")).alias("corr"))


def catalog_event_match_from(files: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach each slate folder to the catalog event it names.

    A folder names its event by a short name (the catalog name without the
    year's sponsor prefix) and a date near completion.  Each catalog name is
    expanded into its word suffixes so that the short name is an equi-join
    key; among the events it matches, the one completed nearest the folder
    date wins, however far; ``days_off`` tells how far.
    """
    folders = files.select(
        F.concat_ws("/", F.regexp_extract("source_file", r"^([^/]*)/", 1), F.col("folder")).alias("folder"),
        "folder_date", "folder_event").dropDuplicates(["folder"]).withColumn("_k", match_key(F.col("folder_event")))
    words = catalog.select("event_id", "year", "event_name", "event_completed",
                           F.split(clean_name(F.col("event_name")), " ").alias("_w"))
    suffixes = words.select("event_id", "year", "event_name", "event_completed",
                            F.posexplode("_w").alias("_i", "_x"), "_w").select(
        "event_id", "year", "event_name", "event_completed",
        match_key(F.array_join(F.slice("_w", F.col("_i") + 1, F.size("_w")), " ")).alias("_k"))
    # Names recur every year, so folders and events of a name are sorted together by date
    # instead of being paired: the nearest event is the last before a folder or the first after it.
    event = F.min(F.struct("event_id", "year", "event_name", "event_completed")).alias("_event")
    dated = suffixes.where("_k is not null and event_completed is not null").groupBy("_k", F.col("event_completed").alias("_date")).agg(event)
    line = folders.withColumn("_date", F.col("folder_date")).unionByName(dated, allowMissingColumns=True)
    near = lambda date: F.last("_event", ignorenulls=True).over(
        Window.partitionBy("_k").orderBy(date).rangeBetween(Window.unboundedPreceding, Window.currentRow))
    sides = line.select("*", near(F.col("_date").asc()).alias("_before"), near(F.col("_date").desc()).alias("_after")).where("folder is not null")
    off = lambda side: F.when(F.col("folder_date").isNotNull() & F.col(side).isNotNull(), F.struct(
        F.abs(F.datediff(F.col(side)["event_completed"], "folder_date")).alias("days_off"),
        *[F.col(side)[c].alias(c) for c in ("event_id", "year", "event_name", "event_completed")]))
    best = sides.select("folder", "folder_date", "folder_event", F.least(off("_before"), off("_after")).alias("_best")).select("*", "_best.*")
    matched = F.col("days_off").isNotNull()
    return best.select(
        "folder", "folder_date", "folder_event",
        F.when(matched, F.col("event_id")).alias("event_id"), F.when(matched, F.col("year")).alias("year"),
        F.when(matched, F.col("event_name")).alias("event_name"),
        F.when(matched, F.col("event_completed")).alias("event_completed"),
        F.when(matched, F.col("days_off")).cast("int").alias("days_off"),
        F.when(matched, F.lit("matched")).otherwise(F.lit("unmatched")).alias("status"),
    )


# ---------------------------------------------------------------- jobs

def _t(spark, root, name):
    return read_table(spark, root, name)


def slate_file_events(spark: SparkSession, root: str) -> DataFrame:
    return slate_file_events_from({n: _t(spark, root, n) for n in SLATE_TABLES})


def book_dump_quotes(spark: SparkSession, root: str) -> DataFrame:
    return book_dump_quotes_from(_t(spark, root, PRICE_LINES))


def price_dump_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Write the quarantine of unusable price lines and return it."""
    return write_stage(price_dump_rejects_from(_t(spark, root, PRICE_LINES)), spark, root, "price_dump_rejects")


def implied_probability(spark: SparkSession, root: str) -> DataFrame:
    return implied_probability_from(book_dump_quotes(spark, root))


def line_movement(spark: SparkSession, root: str) -> DataFrame:
    return line_movement_from(implied_probability(spark, root))


def odds_rank(spark: SparkSession, root: str) -> DataFrame:
    return odds_rank_from(implied_probability(spark, root))


def contest_standings_normalize(spark: SparkSession, root: str) -> DataFrame:
    return contest_standings_normalize_from(_t(spark, root, CONTEST_STANDINGS))


def _crosswalk(spark: SparkSession, root: str) -> DataFrame:
    responses = _t(spark, root, FEED_RESPONSES)
    catalog = event_catalog_from(_t(spark, root, EVENT_LIST))
    known = known_names_from(dfs_long_from(responses), predictions_long_from(responses, catalog))
    names = slate_names_from(_t(spark, root, SLATE_SALARIES), _t(spark, root, SLATE_PROJECTIONS),
                             _t(spark, root, CONTEST_STANDINGS), book_dump_quotes(spark, root))
    return player_crosswalk_from(names, known, _t(spark, root, NAME_ALIASES))


def player_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    return _crosswalk(spark, root)


def player_pool(spark: SparkSession, root: str) -> DataFrame:
    return player_pool_from(_t(spark, root, SLATE_SALARIES), _t(spark, root, SLATE_PROJECTIONS),
                            line_movement(spark, root))


def lineup_exposure(spark: SparkSession, root: str) -> DataFrame:
    return lineup_exposure_from(_t(spark, root, SLATE_SALARIES), _t(spark, root, LINEUP_UPLOADS))


def lineup_audit(spark: SparkSession, root: str) -> DataFrame:
    return lineup_audit_from(_t(spark, root, SLATE_SALARIES), _t(spark, root, LINEUP_UPLOADS))


def lineup_results(spark: SparkSession, root: str) -> DataFrame:
    return lineup_results_from(_t(spark, root, LINEUP_UPLOADS), _t(spark, root, SLATE_SALARIES),
                               _t(spark, root, CONTEST_STANDINGS), _crosswalk(spark, root))


def best_lineup_value(spark: SparkSession, root: str) -> DataFrame:
    return best_lineup_value_from(_t(spark, root, SLATE_SALARIES), _t(spark, root, SLATE_PROJECTIONS))


def projection_error(spark: SparkSession, root: str) -> DataFrame:
    return projection_error_from(_t(spark, root, SLATE_PROJECTIONS), _t(spark, root, CONTEST_STANDINGS))


def ownership_projection_error(spark: SparkSession, root: str) -> DataFrame:
    return ownership_projection_error_from(_t(spark, root, SLATE_PROJECTIONS), _t(spark, root, CONTEST_STANDINGS))


def catalog_event_match(spark: SparkSession, root: str) -> DataFrame:
    return catalog_event_match_from(slate_file_events(spark, root),
                                    event_catalog_from(_t(spark, root, EVENT_LIST)))
