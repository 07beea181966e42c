"""Line dedup with a log-template tree.

Digits are masked, and lines with equal words count once.  A line goes down
several paths of a tree: its number of words, then one block of its words.
Lines may differ in a tenth of their words, and in one word at least; these are
variable fields, wherever they lie.  A long line has one block more than it may
have fields, so two lines of a template meet on some path.  The blocks of a
short line are too common for that: its paths are all blocks but one.  Lines
that meet are compared word by word.  Where a template recurs in several
documents, only its first line stays.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teebox.sources.stages import run_table
from teebox.sources.tables import read_table

#: White space within a line, besides the blank.
OTHER_WHITE = "\t\v\f\r"
MIN_WORDS = 5
#: One in so many words can be a variable field.
WORDS_PER_FIELD = 10
#: Lines of fewer words can have one field only; they are cut into this many blocks.
LONG, SHORT_BLOCKS = 2 * WORDS_PER_FIELD, 5


def line_paths(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """One row per line of at least ``min_words``: its place, hashes of the line and of its words, and its paths."""
    # The words are made inside the generator: a filter on their number would otherwise split every line a second time.
    # Splitting at one plain character needs no pattern, which Java would compile again for every line.  Each word is hashed
    # once; two words with one hash only make lines equal that differ in one word, and that word could be a variable field.
    text = reduce(lambda t, white: F.replace(t, F.lit(white), F.lit(" ")), OTHER_WHITE, F.regexp_replace("text", "[0-9]+", "0"))
    in_lines = F.transform(F.split(text, "\n"), lambda line: F.transform(F.array_remove(F.split(line, " "), ""), lambda word: F.hash(word)))
    words = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(in_lines).alias("line", "w")).withColumn("n", F.size("w"))
    count = F.when(F.col("n") < LONG, SHORT_BLOCKS).otherwise(F.floor(F.col("n") / WORDS_PER_FIELD) + 1).cast("int")
    cut = lambda i: F.floor(F.col("n").cast("long") * i / F.col("count")).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), F.col("count") - 1), lambda i: F.xxhash64(F.slice("w", cut(i) + 1, cut(i + 1) - cut(i))))
    others = lambda i: F.concat(F.slice("blocks", 1, i), F.slice("blocks", i + 2, SHORT_BLOCKS))
    paths = F.when(F.col("n") < LONG, F.transform("blocks", lambda _, i: F.xxhash64("n", i, others(i)))).otherwise(
        F.transform("blocks", lambda b, i: F.xxhash64("n", i, b)))
    cut_up = words.where(F.col("n") >= min_words).withColumn("count", count).withColumn("blocks", blocks)
    return cut_up.select("doc_id", "text_hash", "line", F.xxhash64("n", "blocks").alias("id"),
                         F.transform("w", lambda x: (x % 32768).cast("smallint")).alias("words"), paths.alias("paths"))


def variable_lines(lines: DataFrame, distinct: DataFrame) -> DataFrame:
    """``id`` of the distinct lines that have the template of a line of an earlier document.

    Every line is compared with those of its paths until one fits, however many share a path.
    """
    # Only hashes are dealt out by path; documents and words are fetched for the lines that meet another.
    on_paths = distinct.select("id", F.explode("paths").alias("path"))
    # Written first, so that Spark can split the rows of a common path in the joins below.
    shared = run_table(on_paths.groupBy("path").count().where("count > 1").select("path"), "paths")
    met = run_table(on_paths.join(shared, "path", "left_semi"), "met")
    found = lines.select("id", F.struct("doc_id", "text_hash").alias("document"), "words").join(met.select("id").distinct(), "id", "left_semi")
    words = run_table(found.groupBy("id").agg(F.min("document").alias("document"), F.first("words").alias("words")), "words")
    later = run_table(met.join(words, "id"), "lines-on-paths")
    earlier = later.select("path", F.col("document").alias("other_document"), F.col("words").alias("other_words"))
    fields = F.size(F.filter(F.zip_with("words", "other_words", lambda x, y: x != y), lambda differs: differs))
    fits = fields <= F.greatest(F.lit(1), F.floor(F.size("words") / WORDS_PER_FIELD))
    same_path = later["path"] == earlier["path"]
    return later.join(earlier, same_path & (F.col("other_document") < F.col("document")) & fits, "left_semi").select("id").distinct()


def repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id, text_hash, lines``: the lines of each document that repeat a template of an earlier one."""
    place = F.struct("doc_id", "text_hash", "line")
    lines = run_table(line_paths(documents, min_words), "lines")
    found = lines.groupBy("id").agg(F.min(F.struct("doc_id", "text_hash", "line", "paths")).alias("f"), F.max(F.struct("doc_id", "text_hash")).alias("last"))
    distinct = run_table(found.select("id", F.struct("f.doc_id", "f.text_hash", "f.line").alias("first"), "last", "f.paths"), "distinct")
    variable = variable_lines(lines, distinct).withColumn("variable", F.lit(True))
    again = F.struct("first.doc_id", "first.text_hash") != F.col("last")
    known = distinct.select("id", "first", again.alias("again")).join(variable, "id", "left").where("again or variable")
    later = lines.select("doc_id", "text_hash", "line", "id").join(known, "id").where(F.col("variable").isNotNull() | (place != F.col("first")))
    return later.groupBy("doc_id", "text_hash").agg(F.collect_set("line").alias("lines"))


def drop_repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``documents`` without lines whose template an earlier document has, plus ``n_lines`` and ``n_dropped``.

    Documents are ordered by id; the first line of each template stays.  Lines
    of fewer than ``min_words`` always stay, and so do lines that recur only
    within one document.  A null text stays null.  Rows that repeat the id and
    the text of another count as the same document.
    """
    # Written first: the lines are no longer in any shuffle when the texts are.
    found = run_table(repeated_lines(documents.select("doc_id", "text"), min_words), "repeated-lines")
    found = found.select(F.col("doc_id").alias("for_id"), F.col("text_hash").alias("for_hash"), F.col("lines").alias("dropped"))
    row = documents.select(F.struct("*").alias("doc"))
    same = F.col("doc.doc_id").eqNullSafe(F.col("for_id")) & (F.xxhash64("doc.text") == F.col("for_hash"))
    joined = row.join(found, same, "left").withColumn("all_lines", F.split("doc.text", "\n"))
    left = F.array_join(F.filter("all_lines", lambda _, i: ~F.array_contains("dropped", i)), "\n")
    new = {"text": F.when(F.col("dropped").isNull(), F.col("doc.text")).otherwise(left),
           "n_lines": F.coalesce(F.size("all_lines"), F.lit(0)), "n_dropped": F.coalesce(F.size("dropped"), F.lit(0))}
    kept = [new["text"].alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in documents.columns if c not in ("n_lines", "n_dropped")]
    return joined.select(*kept, *(F.greatest(new[c], F.lit(0)).alias(c) for c in ("n_lines", "n_dropped")))


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without repeated lines."""
    return drop_repeated_lines(read_table(spark, root, "documents").select("doc_id", "text"))
