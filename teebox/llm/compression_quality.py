"""Quality classifier by compression.

Two zstandard dictionaries are trained, one on good labelled text and one on
bad.  A text that resembles good text compresses better with the first.  The
size difference, per byte of text, becomes a probability through a logistic
curve fitted on labelled rows that neither dictionary has seen.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from teebox.llm.labelled import fold, labelled_sample
from teebox.sources.tables import read_table

LEVEL = 3


def blocks(text: str | None, size: int) -> list[bytes]:
    """The whole text in blocks, short enough that the dictionary matters in each."""
    data = (text or "").encode()
    return [data[i : i + size] for i in range(0, len(data), size)]


@dataclass
class CompressionClassifier:
    """Dictionaries for bad and good text, with the calibration ``slope`` and ``offset``."""

    dictionaries: tuple[bytes, bytes]
    block: int
    slope: float = 1.0
    offset: float = 0.0

    @classmethod
    def fit(cls, texts: list[str], labels: np.ndarray, dictionary_bytes: int = 65_536, block: int = 256) -> CompressionClassifier | None:
        """Train on two thirds of the rows, calibrate on the rest; None when a class has too little text."""
        train = np.arange(len(texts)) % 3 != 0
        found = []
        for label in (0, 1):
            samples = [b for t, y, use in zip(texts, labels, train) if use and y == label for b in blocks(t, block) if len(b) >= 8]
            if sum(map(len, samples)) < 4 * block or len(samples) < 16:
                return None
            size = min(dictionary_bytes, max(1024, sum(map(len, samples)) // 8))
            try:
                found.append(zstandard.train_dictionary(size, samples, level=LEVEL).as_bytes())
            except zstandard.ZstdError:  # too uniform to train on: the text itself serves as the dictionary
                found.append(b"".join(samples)[-size:])
        model = cls((found[0], found[1]), block)
        model.slope, model.offset = logistic(model.differences([t for t, use in zip(texts, train) if not use]), labels[~train])
        return model

    def differences(self, texts: list[str | None]) -> np.ndarray:
        """Bytes that the good dictionary saves over the bad one, per byte of text."""
        bad, good = (
            zstandard.ZstdCompressor(dict_data=d, level=LEVEL, write_content_size=False, write_dict_id=False)
            for d in self._prepared()
        )
        out = np.zeros(len(texts))
        for i, text in enumerate(texts):
            parts = blocks(text, self.block)
            saved = sum(len(bad.compress(p)) - len(good.compress(p)) for p in parts)
            out[i] = saved / max(1, sum(map(len, parts)))
        return out

    def _prepared(self) -> list[zstandard.ZstdCompressionDict]:
        prepared = [zstandard.ZstdCompressionDict(d) for d in self.dictionaries]
        for d in prepared:
            d.precompute_compress(level=LEVEL)
        return prepared

    def score(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.differences(texts) + self.offset, -30, 30)))


def logistic(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of a lightly regularised logistic regression, by Newton's method."""
    scale = max(float(np.std(x)), 1e-9)
    design, weights = np.column_stack([x / scale, np.ones(len(x))]), np.zeros(2)
    ridge = np.diag([1e-2, 1e-2])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        hessian = design.T @ (design * (p * (1 - p))[:, None]) + ridge
        step = np.linalg.solve(hessian, design.T @ (y - p) - ridge @ weights)
        weights += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(weights[0] / scale), float(weights[1])


def score_quality(documents: DataFrame, labels: DataFrame, sample_rows: int = 6_000) -> DataFrame:
    """``documents`` with ``quality_score``, the probability of label 1.

    The model is fitted on at most ``sample_rows`` of the given labelled rows.
    Null and empty texts get the score of a zero difference.  With too few
    labelled rows of either class every score is 0.5.
    """
    rows = sorted(labelled_sample(documents, labels, "quality", sample_rows).select("doc_id", "text", "label").collect())
    model = CompressionClassifier.fit([r.text for r in rows], np.array([r.label for r in rows], float))

    @F.arrow_udf(T.DoubleType())
    def score(text: pa.Array) -> pa.Array:
        values = [t.as_py() for t in text]
        return pa.array(model.score(values) if model else np.full(len(values), 0.5))

    return documents.withColumn("quality_score", score("text"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; a third of the ids is held out from learning."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels").where(fold("doc_id", 3) != 1)
    scored = score_quality(documents, labels).select("doc_id", F.col("quality_score").alias("score"))
    return scored.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
