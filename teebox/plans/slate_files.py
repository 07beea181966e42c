"""Slate files as they ship: CSV files in one folder per event.

Headers differ between files, even of one kind, and no column names the event.  All
files are read in one scan, as plain records.  Each file's first record is its header,
and values are looked up by the header's names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from teebox.plans.slates import event_of, family_of, file_name_of
from teebox.sources.stages import OPTIONS, run_table

BYTE_ORDER_MARK = "\ufeff"
#: Columns of the result and their types; ``name`` is called ``player`` in some files.
COLUMNS = {"row_id": "bigint", "name": "string", "player_id": "bigint", "salary": "bigint", "fpts": "double", "entry_index": "int"} | {
    f"g{i}": "bigint" for i in range(1, 7)}
OTHER_NAMES = {"name": "player"}
#: Kinds of file that have a header.
FAMILIES = ("salaries", "projections", "lineups", "standings")


def _records(spark: SparkSession, folder: str) -> DataFrame:
    """``source_file, at, record``: every record of every file below ``folder``, in order of ``at`` within its file."""
    # No record has more values than a line can have by its commas.
    commas = F.char_length("value") - F.char_length(F.replace("value", F.lit(","), F.lit("")))
    width = (spark.read.option("recursiveFileLookup", True).text(folder).agg(F.max(commas)).first()[0] or 0) + 1
    columns = [f"c{i}" for i in range(width)]
    files = spark.read.options(**OPTIONS["csv"] | {"header": False}, recursiveFileLookup=True).schema(", ".join(f"{c} string" for c in columns)).csv(folder)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    top = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toUri().getPath()
    # A file is never split, as its values may hold line breaks, so its records keep their order.
    at = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    source = F.substring(at, F.instr(at, top) + len(top) + 1, F.lit(1 << 20))
    return files.select(source.alias("source_file"), F.monotonically_increasing_id().alias("at"), F.array(*columns).alias("record"))


def _places(name: str) -> Column:
    """Where the header has a column's names, from 1; 0 for a name that it hasn't."""
    return F.array(*[F.array_position("header", n).cast("int") for n in (name, OTHER_NAMES.get(name)) if n])


def _value(name: str) -> Column:
    """The record's text in that column; null if the file has no such column or the text is empty."""
    names = 2 if name in OTHER_NAMES else 1
    return F.coalesce(*[F.nullif(F.get("record", F.get(f"at_{name}", F.lit(i)) - 1), F.lit("")) for i in range(names)])


def read_slate_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the salary, projection, lineup and standings files below ``folder``.

    The file's path below ``folder`` gives ``source_file``, ``family`` and the event's date and
    text.  The other columns are the file's columns of that name; null where it has none.
    """
    records = run_table(_records(spark, folder), "slate-records")
    first = records.groupBy("source_file").agg(F.min("at").alias("start"), F.min_by("record", "at").alias("header"))
    clean = F.transform("header", lambda c: F.btrim(F.replace(c, F.lit(BYTE_ORDER_MARK), F.lit("")), F.lit('"')))
    _, date, text = event_of(F.col("source_file"))
    family = family_of(file_name_of(F.col("source_file"))).alias("family")
    # Stored, so that paths and headers are read once per file.  Spark would otherwise work them out for every record.
    files = run_table(first.withColumn("header", clean).select(
        "source_file", "start", family, date, text, *[_places(c).alias(f"at_{c}") for c in COLUMNS]), "slate-headers")
    rows = records.join(files.where(F.col("family").isin(*FAMILIES)), "source_file").where("at > start")
    return rows.select("family", _value("row_id").try_cast(COLUMNS["row_id"]).alias("row_id"), "source_file", "folder_date", "folder_event",
                       *[_value(c).try_cast(kind).alias(c) for c, kind in COLUMNS.items() if c != "row_id"])
