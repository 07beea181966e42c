"""Bounded samples of labelled documents, for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column | str, folds: int) -> Column:
    """The document's fold: CRC-32 of its id as text, modulo ``folds``; null ids fall in fold 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) if isinstance(doc_id, str)
                      else F.crc32(doc_id.cast("string").cast("binary")), F.lit(0)) % folds


def known_labels(labels: DataFrame, label: str) -> DataFrame:
    """``doc_id, label`` of every labelled id; where an id is labelled twice the lower label counts."""
    return (
        labels.select("doc_id", F.col(label).cast("int").alias("label")).dropna()
        .groupBy("doc_id").agg(F.min("label").alias("label"))
    )


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``doc_id, text, label`` for at most ``rows`` labelled documents.

    The rows with the lowest hash of their id are taken, so the sample is the
    same in every run and spread evenly over ids.  Rows without an id or a
    label are left out; where an id is labelled twice the lower label counts.
    """
    chosen = (
        documents.select("doc_id").join(known_labels(labels, label), "doc_id").distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )
    return (
        documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(chosen, "doc_id").dropDuplicates(["doc_id"])
    )
