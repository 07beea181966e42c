"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept.  All but the last
return the columns of ``documents``.  Results are written between stages, so a
lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teebox.llm import certified_packing, decontamination, line_templates, near_duplicates, quality_rules
from teebox.sources.stages import run_table
from teebox.sources.tables import read_table


def reject_junk(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules and aren't anomalous."""
    judged = quality_rules.judge(docs, read_table(spark, root, "labels"))
    return judged.where("rules.kept").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without lines that an earlier one has; those left with fewer words than the quality rules ask for go."""
    cleaned = line_templates.drop_repeated_lines(docs)
    space = r"\x20\x09-\x0D"
    enough = rf"^[{space}]*+(?:[^{space}]++[{space}]++){{{quality_rules.MIN_WORDS - 1}}}[^{space}]"
    emptied = (F.col("n_dropped") > 0) & ~F.rlike("text", F.lit(enough))
    cleaned = cleaned.where(~F.coalesce(emptied, F.lit(False)))
    return cleaned.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates, and one of rows that repeat its id and text."""
    copies = near_duplicates.find_near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without a notable share of benchmark text."""
    marked = decontamination.mark_contamination(docs, read_table(spark, root, "benchmark"))
    return marked.where(~F.col("benchmark_overlap.contaminated")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return certified_packing.pack_documents(docs)


STAGES = [
    ("quality rules", reject_junk),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table; the packed sequences."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = run_table(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
