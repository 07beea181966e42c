"""Feed payload guard and record extraction.

A feed response is usable when its body is a JSON object whose record field
is a list: ``odds`` for odds responses, ``dfs_points`` for DFS responses and
``baseline`` for prediction responses.  Bodies are parsed once into Spark's
VARIANT type (``try_parse_json``); every later field access reads the
binary variant, so no body is parsed twice in one pass.

Record lists are typed and de-duplicated inside the row: ids are read as
whole numbers, unusable ids are dropped, and a player listed twice keeps its
first listing.  Doing this within the array needs no shuffle, and a single
huge payload stays a single row of work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from teebox.functions.keys import whole_number
from teebox.functions.names import strip
from teebox.sources.stages import run_table

# Record field of each feed.
RECORD_FIELD = {"odds": "odds", "dfs": "dfs_points", "preds": "baseline"}

# Request key of each feed: the columns that name one request.
REQUEST_KEY = {
    "odds": ("event_id", "year", "market", "book"),
    "dfs": ("event_id", "year", "site"),
    "preds": ("event_id", "year"),
}

# Typed fields of each feed's records, in output order (name, spark type).
ODDS_FIELDS = (("open_odds", "double"), ("close_odds", "double"))
DFS_FIELDS = (
    ("player_name", "string"),
    ("salary", "bigint"),
    ("ownership", "double"),
    ("fin_text", "string"),
    ("hole_score_pts", "double"),
    ("finish_pts", "double"),
    ("streak_pts", "double"),
    ("bogey_free_pts", "double"),
    ("hole_in_one_pts", "double"),
    ("sub_70_pts", "double"),
    ("total_pts", "double"),
)
PREDS_FIELDS = (
    ("player_name", "string"),
    ("win", "double"),
    ("top_5", "double"),
    ("top_10", "double"),
    ("top_20", "double"),
    ("make_cut", "double"),
)
FIELDS = {"odds": ODDS_FIELDS, "dfs": DFS_FIELDS, "preds": PREDS_FIELDS}

# What a quarantine table tells of an unusable response.
REJECT_COLUMNS = ("response_id", "feed", "event_id", "year", "status", "reason")

_STRING_FIELDS_TRIMMED = ("player_name",)


def _record_list(v: Column, feed: Column) -> Column:
    """The feed's record field as array<variant>, null unless it is a list."""
    out = None
    for name, field in RECORD_FIELD.items():
        branch = F.try_variant_get(v, f"$.{field}", "array<variant>")
        out = F.when(feed == name, branch) if out is None else out.when(feed == name, branch)
    return out


GUARD_COLUMNS = ("_v", "_records", "reason", "valid")


def parse_once(df: DataFrame, text: str, out: str) -> DataFrame:
    """Adds ``out``: column ``text`` parsed as VARIANT, computed once per row.

    The parse is the output of a generator (``inline`` over a one-element
    array).  Catalyst cannot push a filter on a generator's output below
    the generator, so a later filter on anything derived from the parsed
    value reads the column instead of inlining the parse (which would parse
    every document once in the filter and again in the projection).

    An object that repeats a key is still JSON; the last value counts.  The
    parser takes that from a session setting, which is switched on here.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df.select("*", F.inline(F.array(F.struct(F.try_parse_json(text).alias(out)))))


def guard(responses: DataFrame) -> DataFrame:
    """Adds ``_v`` (parsed body), ``_records``, ``valid`` and ``reason``.

    ``reason`` is ``not_json`` when the body is not a JSON object (arrays,
    plain text and HTML included), ``no_record_list`` when the feed's record
    field is missing or not a list, and null for a usable response.  An
    empty list is usable.
    """
    # Guard columns from an earlier guard are replaced; pass raw responses
    # where possible, since the earlier parse still runs if its rows are used.
    parsed = parse_once(responses.drop(*GUARD_COLUMNS), "body", "_v")
    is_object = F.col("_v").isNotNull() & F.col("body").rlike(r"^\s*\{")
    return (
        parsed.withColumn("_records", F.when(is_object, _record_list(F.col("_v"), F.col("feed"))))
        .withColumn(
            "reason",
            F.when(~is_object, F.lit("not_json")).when(F.col("_records").isNull(), F.lit("no_record_list")),
        )
        .withColumn("valid", F.col("reason").isNull())
    )


def read_responses(responses: DataFrame, feed: str) -> DataFrame:
    """One feed's responses with their bodies read into typed columns.

    Columns: feed, the request key, response_id, fetched_at, status, reason (null for a
    usable response), event_name and records.  ``records`` is null for an
    unusable response and empty for an empty list.
    """
    return guard(responses.where(F.col("feed") == feed)).select(
        "feed", *REQUEST_KEY[feed], "response_id", "fetched_at", "status", "reason",
        body_string("event_name").alias("event_name"),
        typed_records(F.col("_records"), FIELDS[feed]).alias("records"))


def latest_records(read: DataFrame, feed: str) -> DataFrame:
    """Per request, the usable response with the latest fetch.

    Ties on ``fetched_at`` go to the larger ``response_id``.  Each task keeps
    one typed record list per request before the shuffle, so a request polled
    thousands of times costs one list per task, and no body is shuffled.
    """
    usable = F.when(F.col("records").isNotNull(), F.struct("fetched_at", "response_id"))
    newest = F.max_by(F.struct("response_id", "fetched_at", "event_name", "records"), usable)
    found = read.groupBy(*REQUEST_KEY[feed]).agg(newest.alias("_newest")).where(F.col("_newest").isNotNull())
    return found.select(*REQUEST_KEY[feed], "_newest.*")


def stored_responses(responses: DataFrame, feed: str) -> DataFrame:
    """``read_responses`` in shared storage, with a number ``_row`` of its own for each row."""
    return run_table(read_responses(responses, feed).withColumn("_row", F.monotonically_increasing_id()), f"{feed}-read")


def latest_stored(stored: DataFrame, feed: str) -> DataFrame:
    """``latest_records`` of ``stored_responses``, for which no record list is sorted.

    Grouping rows that hold record lists makes every task sort them, in memory
    that grows with its share of the table.  Here only keys and times are
    grouped; the lists then stream past the numbers of the chosen rows.
    """
    usable = stored.where(F.col("reason").isNull())
    newest = usable.groupBy(*REQUEST_KEY[feed]).agg(F.max(F.struct("fetched_at", "response_id", "_row")).alias("_newest"))
    found = usable.join(newest.select("_newest._row").hint("shuffle_hash"), "_row", "left_semi")
    return found.select(*REQUEST_KEY[feed], "response_id", "fetched_at", "event_name", "records")


def typed_records(records: Column, fields: Sequence[tuple[str, str]]) -> Column:
    """array<struct<dg_id, _pos, fields...>> of usable, de-duplicated records.

    ``dg_id`` is the record's id as a whole number (text or JSON number);
    records without a usable id are dropped, and a repeated id keeps the
    values of its first listing.
    """
    typed = F.transform(
        records,
        lambda r, i: F.struct(
            whole_number(F.try_variant_get(r, "$.dg_id", "string")).alias("dg_id"),
            i.alias("_pos"),
            *[
                (strip(F.try_variant_get(r, f"$.{n}", t)) if n in _STRING_FIELDS_TRIMMED else
                 F.try_variant_get(r, f"$.{n}", t)).alias(n)
                for n, t in fields
            ],
        ),
    )
    return F.array_sort(F.filter(typed, lambda x: x["dg_id"].isNotNull()))


def first_listing(sorted_records: Column) -> Column:
    """Keep the first element of each run of equal ``dg_id`` in a sorted array."""
    return F.filter(
        sorted_records,
        lambda x, i: (i == 0) | (x["dg_id"] != F.get(sorted_records, i - 1)["dg_id"]),
    )


def explode_records(read: DataFrame, keep: Sequence[str]) -> DataFrame:
    """One row per usable, de-duplicated record of each response in ``read``.

    ``keep`` names response-level columns carried beside each record.
    """
    return read.select(*keep, F.inline(first_listing(F.col("records")))).drop("_pos")


def body_string(field: str) -> Column:
    """A top-level text field of the parsed body, trimmed; null when absent."""
    return strip(F.try_variant_get(F.col("_v"), f"$.{field}", "string"))
