"""Quality rules: text statistics, and an isolation forest that finds odd documents.

Every text gets a few rule statistics (counts of words, symbols, repeated
lines and repeated five-word windows).  Two fixed limits reject the plainest
junk.  The rest is judged by an isolation forest: trees of random splits, in
which unusual statistics end on short paths.  The forest is grown on labelled
good documents, and the path-length score above which a document is rejected
is calibrated on labelled rows.  Both use every labelled document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from teebox.llm.labelled import known_labels
from teebox.sources.stages import run_table
from teebox.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\r\x0b\x0c"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SHAPE = ("n_lines", "n_upper", "n_marks")
_MASKS = {
    "n_symbols": np.isin(np.arange(256), list(SYMBOLS)),
    "n_upper": np.isin(np.arange(256), list(range(65, 91))),
    "n_marks": np.isin(np.arange(256), list(b"!?.,;:-_=/\\\"'()[]{}~^+@")),
    # Every code point has one byte that isn't a UTF-8 continuation.
    "word_chars": ~np.isin(np.arange(256), [*SPACES, *range(0x80, 0xC0)]),
}


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a ``window``-word run found at least twice in ``words``."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    runs = hashes[:n].copy()
    for i in range(1, window):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + n]
    order = np.argsort(runs)
    same = runs[order[1:]] == runs[order[:-1]]
    if not same.any():
        return 0
    starts = np.concatenate([order[1:][same], order[:-1][same]])
    hit = np.zeros(len(words), bool)
    for i in range(window):
        hit[starts + i] = True
    return int(hit.sum())


def text_counts(text: str | None) -> tuple[int, ...]:
    """The values of ``COUNTS`` and ``SHAPE`` for one whole text; null counts as empty."""
    data = (text or "").encode()
    words = data.split()  # splits at exactly the six ASCII white-space characters
    histogram = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    of = {name: int(histogram[mask].sum()) for name, mask in _MASKS.items()}
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    return (len(words), of["word_chars"], of["n_symbols"], len(lines) - len(set(lines)), repeated_words(words),
            len(lines), of["n_upper"], of["n_marks"])


_COUNTS_TYPE = T.StructType([T.StructField(name, T.LongType()) for name in COUNTS + SHAPE])


@F.arrow_udf(_COUNTS_TYPE)
def _counts_udf(text: pa.Array) -> pa.Array:
    table = np.array([text_counts(t.as_py()) for t in text], np.int64).reshape(-1, len(COUNTS + SHAPE))
    return pa.StructArray.from_arrays([pa.array(c) for c in table.T], names=list(COUNTS + SHAPE))


def base_failed(stats: str) -> Column:
    """Too few words, or too many of them in repeated windows."""
    words, repeated = F.col(f"{stats}.n_words"), F.col(f"{stats}.n_repeat_words")
    return (words < MIN_WORDS) | (100 * repeated > MAX_REPEAT_PERCENT * words)


def features(counts: np.ndarray) -> np.ndarray:
    """Rates from rows of counts in the order of ``COUNTS + SHAPE``.

    Every rate is drawn towards a usual one as if the text were twenty words
    longer, so that a short text isn't odd by chance.  A square root spreads
    out low symbol rates.  Repetition is left to the base rules: some of it is
    usual in good text, and a forest would call it odd.
    """
    words, chars, symbols, _, _, _, upper, marks = counts.astype(np.float64).T
    some, some_chars = words + 20, chars + 100
    return np.column_stack([some_chars / some, np.sqrt(symbols / some), upper / some_chars, marks / some_chars])


def _mean_path(n: np.ndarray | float) -> np.ndarray:
    """Mean path of an unsuccessful search among ``n`` rows of a random tree."""
    n = np.asarray(n, np.float64)
    big = np.maximum(n, 3)
    return np.where(n > 2, 2 * (np.log(big - 1) + np.euler_gamma) - 2 * (big - 1) / big, np.where(n == 2, 1.0, 0.0))


@dataclass
class IsolationForest:
    """Complete binary trees in arrays: children of node ``i`` are ``2i + 1`` and ``2i + 2``.

    Splits are drawn first and don't depend on rows.  So rows can be counted at
    the leaves in any number of tasks, and the counts of all rows added up.
    """

    feature: np.ndarray
    split: np.ndarray
    path: np.ndarray
    rows: int = 0

    @classmethod
    def draw(cls, low: np.ndarray, high: np.ndarray, trees: int = 200, depth: int = 10, seed: int = 7) -> IsolationForest:
        """Trees without rows that split anywhere between ``low`` and ``high``.

        Splits are drawn from a node's whole value range, not only from where
        its rows lie.  So a statistic that is constant in usual text can still
        isolate a document in which it isn't.
        """
        rng, usable = np.random.default_rng(seed), np.flatnonzero(high > low)
        feature, split = np.zeros((trees, 2**depth - 1), np.int16), np.full((trees, 2**depth - 1), np.inf)
        least, most = (np.broadcast_to(bound, (trees, 1, len(low))).astype(np.float64) for bound in (low, high))
        for level in range(depth if len(usable) else 0):
            nodes = slice(2**level - 1, 2 ** (level + 1) - 1)
            f = rng.choice(usable, (trees, 2**level))
            of = lambda bound: np.take_along_axis(bound, f[..., None], 2)[..., 0]
            feature[:, nodes], split[:, nodes] = f, (at := rng.uniform(of(least), of(most)))
            below, above = most.copy(), least.copy()
            np.put_along_axis(below, f[..., None], at[..., None], 2)
            np.put_along_axis(above, f[..., None], at[..., None], 2)
            least, most = (np.stack(pair, 2).reshape(trees, -1, len(low)) for pair in ((least, above), (below, most)))
        return cls(feature, split, np.zeros((trees, 2**depth)))

    @classmethod
    def grow(cls, rows: np.ndarray, low: np.ndarray, high: np.ndarray) -> IsolationForest:
        """Trees over usual ``rows``."""
        drawn = cls.draw(low, high)
        return drawn.filled(drawn.counts(rows))

    def _leaves(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """For each tree, the leaf of each row."""
        index = np.arange(len(rows))
        for feature, split in zip(self.feature, self.split):
            node = np.zeros(len(rows), np.int64)
            while len(node) and node[0] < len(split):
                node = 2 * node + 1 + (rows[index, feature[node]] > split[node])
            yield node - len(split) if len(node) else node

    def counts(self, rows: np.ndarray) -> np.ndarray:
        """Number of ``rows`` at each leaf of each tree."""
        return np.stack([np.bincount(leaf, minlength=self.path.shape[1]) for leaf in self._leaves(rows)])

    def filled(self, counts: np.ndarray) -> IsolationForest:
        """These trees with the path lengths that follow from the rows at their leaves.

        A path ends at the first node with fewer than two rows.
        """
        depth = counts.shape[1].bit_length() - 1
        path = depth + _mean_path(counts)
        for level in reversed(range(depth)):
            inside = counts.reshape(len(counts), 2**level, -1).sum(2).repeat(2 ** (depth - level), 1)
            path = np.where(inside < 2, level, path)
        return IsolationForest(self.feature, self.split, path, int(counts[0].sum()))

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly score in 0..1 for each row, to four digits; short mean paths score high."""
        total = np.zeros(len(rows))
        for path, leaf in zip(self.path, self._leaves(rows)):
            total += path[leaf]
        return np.round(2.0 ** (-total / len(self.path) / max(float(_mean_path(self.rows)), 1.0)), 4)


def calibrate(scores: np.ndarray, good: np.ndarray, max_good_loss: float, times: np.ndarray | None = None) -> float:
    """The score above which rows are rejected.

    Among thresholds that reject at most ``max_good_loss`` of the good rows,
    the one with the largest gain of junk share over good share; infinity
    when no threshold gains anything.  A score counts ``times`` times.
    """
    if not good.any() or good.all():
        return float("inf")
    times = np.ones(len(scores)) if times is None else times
    steps, at = np.unique(scores, return_inverse=True)
    above = lambda side: 1 - np.bincount(at[side], times[side], len(steps)).cumsum() / times[side].sum()
    lost, caught = above(good), above(~good)
    gain = np.where(lost <= max_good_loss, caught - lost, 0)
    return float(steps[gain.argmax()]) if gain.max() > 0 else float("inf")


def _rates(batch: pa.RecordBatch) -> np.ndarray:
    return features(np.column_stack([batch[c].to_numpy(zero_copy_only=False) for c in COUNTS + SHAPE]))


def _usual_range(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The range of each rate over all ``rows`` without the outermost thousandths.

    Rates are rounded to ten binary digits, so that few different ones are counted.
    """
    def rounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digits, power = np.frexp(_rates(batch))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.ldexp(np.round(digits * 1024) / 1024, power).T], names=list("abcd"))

    found = rows.mapInArrow(rounded, "a double, b double, c double, d double")
    low_high = found.agg(*[F.percentile(c, [0.001, 0.999]).alias(c) for c in found.columns]).first()
    return tuple(np.array(low_high, np.float64).T)


def fit(documents: DataFrame, labels: DataFrame, max_good_loss: float = 0.005) -> tuple[IsolationForest | None, float]:
    """Forest and threshold from all labelled documents that pass the base rules.

    Half of the good rows grow the forest and the other rows calibrate the
    threshold.  With fewer than ten rows on either side there is no forest.
    Only counts leave the tasks: of rows at each leaf, and of rows with each score.
    """
    counted = documents.select("doc_id", _counts_udf("text").alias("s")).join(known_labels(labels, "quality"), "doc_id")
    counted = counted.groupBy("doc_id", "label").agg(F.min("s").alias("s")).where(~base_failed("s"))
    good = F.col("label") == 1
    rows = run_table(counted.select(good.alias("good"), (good & (F.xxhash64("doc_id") % 2 == 0)).alias("grows"), "s.*"), "rule-counts")
    grows, others = rows.where("grows"), rows.where("not grows")
    if min(grows.count(), others.count()) < 10:
        return None, float("inf")
    drawn = IsolationForest.draw(*_usual_range(rows))

    def at_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(drawn.path.size, np.int64)
        for batch in batches:
            total += drawn.counts(_rates(batch)).ravel()
        leaf = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(leaf), pa.array(total[leaf])], names=["leaf", "n"])

    leaves = grows.mapInArrow(at_leaves, "leaf long, n long").groupBy("leaf").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(drawn.path.size, np.int64)
    counts[leaves["leaf"].to_numpy()] = leaves["n"].to_numpy()
    forest = drawn.filled(counts.reshape(drawn.path.shape))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(forest.score(_rates(batch))), batch["good"]], names=["score", "good"])

    scores = others.mapInArrow(scored, "score double, good boolean").groupBy("score", "good").count().toArrow()
    score, is_good, times = (scores[c].to_numpy() for c in ("score", "good", "count"))
    return forest, calibrate(score, is_good.astype(bool), max_good_loss, times)


def judge(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` with a new or replaced column ``rules``: counts, ``base_failed``, ``anomaly`` and ``kept``.

    Null and empty texts have no words and fail the base rules.  Repeated rows
    are judged alike.  Without labels, only the base rules reject.
    """
    forest, threshold = fit(documents, labels)

    @F.arrow_udf(T.DoubleType())
    def anomaly(counts: pa.Array) -> pa.Array:
        if forest is None or not len(counts):
            return pa.array([0.0] * len(counts), pa.float64())
        return pa.array(forest.score(features(np.column_stack([c.to_numpy(zero_copy_only=False) for c in counts.flatten()]))))

    stats = (
        documents.select(F.struct("*").alias("doc")).withColumn("counts", _counts_udf("doc.text"))
        .withColumn("anomaly", anomaly("counts")).withColumn("base_failed", base_failed("counts"))
    )
    kept = ~F.col("base_failed") & (F.col("anomaly") <= threshold)
    return stats.select(*(F.col(f"doc.`{c}`") for c in documents.columns if c != "rules"),
                        F.struct("counts.*", "base_failed", "anomaly", kept.alias("kept")).alias("rules"))


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rule counts and the verdict for every document."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    return judge(documents, read_table(spark, root, "labels")).select("doc_id", "rules.*")
