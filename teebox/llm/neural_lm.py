"""Language-model scoring with a small log-bilinear network.

All training documents are counted for exact word frequencies.  Every word
with a large enough share of all tokens is a class of the network, and so is
the end of a text.  All other words share a fixed number of classes by their
hash, and the exact counts divide each of these.  What becomes of a word thus
depends on its share and not on the size of the corpus, and the network has a
bounded size.  The two classes before a word predict its own by an inner product.

Classes are cut into groups of about equal frequency.  A score is the
probability of the group times that of the class within it, so it is
normalised over all classes at the cost of a few hundred.  Noise-contrastive
estimation trains a copy in every partition of the training documents, and each
class gets the mean of the copies that have seen it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teebox.llm.labelled import fold
from teebox.sources.stages import run_table
from teebox.sources.tables import read_table

#: Words whose counts tasks hold in memory; counts of all others are joined.
HELD_WORDS = 200_000
#: Words with this share of all tokens are classes of their own, so there are at most 1 / CLASS_SHARE.
CLASS_SHARE = 1e-5
#: Classes that all other words share.
SHARED = 64
WIDTH, NOISE, BATCH, RATE = 8, 32, 2048, 0.1
#: Where Adagrad's sums of squares begin: low enough for words that occur a few times in a partition.
FIRST_SQUARE = 1e-4
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def text_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_LOWER).split()


@dataclass
class Vocabulary:
    """Ranks of the held words with their counts, and totals over all training tokens.

    Classes are the ranks below ``classes``, then the end of a text, then the
    shared ones.  ``shared`` has the tokens and the distinct words of each of these.
    """

    ranks: dict[bytes, int]
    counts: np.ndarray
    classes: int
    ends: int
    tokens: int
    types: int
    shared: np.ndarray

    def __post_init__(self) -> None:
        self.homes = np.fromiter(map(self.shared_class, self.ranks or [b""]), np.int64)
        self.homes[: self.classes] = np.arange(self.classes)  # the most frequent words have their own

    def shared_class(self, word: bytes) -> int:
        return self.classes + 1 + crc32(word) % self.shared.shape[1]

    def class_counts(self) -> np.ndarray:
        return np.r_[self.counts[: self.classes], self.ends, self.shared[0]] + 0.5

    def base_total(self) -> float:
        return self.tokens + 0.5 * (self.types + 1)

    def division(self) -> np.ndarray:
        """For each class, the log10 of what its words' smoothed counts are divided by; 0 where it is one word."""
        return np.r_[np.zeros(self.classes + 1), np.log10(self.shared[0] + 0.5 * (self.shared[1] + 1))]

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The rank of each word, or the number of held words where it isn't held, and the classes of the words and the end."""
        ranks = np.fromiter(map(self.ranks.get, words, repeat(len(self.ranks))), np.int64, len(words))
        classes = np.full(len(words) + 1, self.classes)
        self.homes.take(ranks, out=classes[:-1], mode="clip")
        loose = np.flatnonzero(ranks == len(self.ranks))
        classes[loose] = [self.shared_class(words[i]) for i in loose]
        return ranks, classes


@dataclass
class LogBilinear:
    """``scores = [last[c1] + before[c2], 1] @ target.T`` for the two classes before a token.

    The rows of ``target`` are the classes and then their groups; its last
    column is the bias.  Group ``g`` has the classes from ``starts[g]`` up to
    ``starts[g + 1]``.
    """

    last: np.ndarray
    before: np.ndarray
    target: np.ndarray
    starts: np.ndarray

    @classmethod
    def start(cls, class_counts: np.ndarray, seed: int = 11) -> LogBilinear:
        rng, share = np.random.default_rng(seed), class_counts / class_counts.sum()
        group = ((np.cumsum(share) - share / 2) * np.ceil(np.sqrt(len(share)))).astype(np.int64)
        starts = np.r_[np.flatnonzero(np.diff(group, prepend=-1)), len(share)]
        rows = len(share) + len(starts) - 1
        last, before, target = (rng.normal(0, 0.1, (rows, WIDTH)).astype(np.float32) for _ in range(3))
        bias = np.log(np.r_[share, np.add.reduceat(share, starts[:-1])]).astype(np.float32)
        return cls(last, before, np.c_[target, bias], starts)

    def groups(self) -> np.ndarray:
        """The group of every class."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def context(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        rows = np.ones((len(first), WIDTH + 1), np.float32)
        np.add(self.last[first], self.before[second], out=rows[:, :WIDTH])
        return rows

    def train(self, batches: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]], class_counts: np.ndarray, seed: int = 13) -> np.ndarray:
        """One pass of noise-contrastive estimation with Adagrad; returns how often each row was a target.

        Each batch shares its noise, which is drawn from the groups for groups,
        and for classes from those that share a group.
        """
        rng, classes, group = np.random.default_rng(seed), self.starts[-1], self.groups()
        shared = np.diff(self.starts)[group] > 1
        noise = np.r_[np.where(shared, class_counts, 0), np.bincount(group, class_counts)]
        noise[:classes] /= max(noise[:classes].sum(), 1e-9)
        noise[classes:] /= noise[classes:].sum()
        log_noise = np.log(NOISE * np.maximum(noise, 1e-30)).astype(np.float32)
        below = np.cumsum(noise)
        squares = [np.full_like(w, FIRST_SQUARE) for w in (self.last, self.before, self.target)]
        seen = np.zeros(len(noise), np.int64)
        logistic = lambda x: np.tanh(x * np.float32(0.5)) * np.float32(0.5) + np.float32(0.5)

        def step(weights: np.ndarray, square: np.ndarray, at: np.ndarray, gradient: np.ndarray, size: int) -> None:
            order = np.argsort(at)
            at = at[order]
            begins = np.flatnonzero(np.diff(at, prepend=-1))
            rows, summed = at[begins], np.add.reduceat(gradient[order], begins) / np.float32(np.sqrt(size))
            now = square[rows] + summed * summed
            square[rows] = now
            weights[rows] -= np.float32(RATE) * summed / np.sqrt(now)

        for first, second, word in batches:
            context = self.context(first, second)
            back = np.zeros_like(context)
            inner = np.flatnonzero(shared[word])
            for true, own, low in ((group[word] + classes, slice(None), below[classes - 1]), (word[inner], inner, 0.0)):
                if not len(true):
                    continue
                false = np.searchsorted(below, low + rng.random(NOISE) * (1 - 1e-12), side="right")
                rows, near, far = context[own], self.target[true], self.target[false]
                true_error = logistic(np.einsum("ij,ij->i", rows, near) - log_noise[true]) - 1
                false_error = logistic(rows @ far.T - log_noise[false])
                back[own] += true_error[:, None] * near + false_error @ far
                step(self.target, squares[2], np.r_[true, false], np.r_[true_error[:, None] * rows, false_error.T @ rows], len(word))
            step(self.last, squares[0], first, back[:, :WIDTH], len(word))
            step(self.before, squares[1], second, back[:, :WIDTH], len(word))
            seen += np.bincount(np.r_[word, group[word] + classes], minlength=len(seen))
        return seen

    def log10(self, first: np.ndarray, second: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Normalised log10 probabilities; each distinct context is normalised once over the groups."""
        classes, group = self.starts[-1], self.groups()[word]
        contexts, which = np.unique(first * classes + second, return_inverse=True)
        rows = self.context(contexts // classes, contexts % classes)
        found = np.einsum("ij,ij->i", rows[which], self.target[classes + group]) - _log_total(rows, self.target[classes:])[which]
        order = np.argsort(group, kind="stable")
        ends = np.searchsorted(group[order], np.arange(len(self.starts)))
        for g in np.flatnonzero((np.diff(self.starts) > 1) & (np.diff(ends) > 0)):
            own = order[ends[g] : ends[g + 1]]
            near = rows[which[own]]
            found[own] += np.einsum("ij,ij->i", near, self.target[word[own]]) - _log_total(near, self.target[self.starts[g] : self.starts[g + 1]])
        return found.astype(np.float64) / np.log(10)


def _log_total(rows: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The logarithm of the summed exponentials of each row's scores."""
    total, size = np.empty(len(rows), np.float32), max(1, 200_000 // len(target))
    for at in range(0, len(rows), size):
        scores = rows[at : at + size] @ target.T
        top = scores.max(1)
        scores -= top[:, None]
        total[at : at + size] = top + np.log(np.exp(scores, out=scores).sum(1))
    return total


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word counts of a partition, handed on whenever many words are held."""
    def rows(count: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(count), pa.binary()), pa.array(list(count.values()), pa.int64())], names=["word", "n"])

    count: Counter = Counter()
    for batch in batches:
        for text in batch.column(0):
            count.update(text_words(text.as_py()))
            if len(count) > 500_000:
                yield rows(count)
                count = Counter()
    yield rows(count)


def learn_vocabulary(training: DataFrame) -> tuple[Vocabulary, DataFrame]:
    """The vocabulary, and ``word, n`` for all words of all training texts."""
    counted = training.select("text").mapInArrow(_count_words, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    counts = run_table(counted, "counts")
    ends = training.count()
    types, tokens = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    own = F.col("n") >= CLASS_SHARE * tokens
    classes, shared = counts.where(own).count(), np.zeros((2, SHARED), np.int64)
    for r in counts.where(~own).groupBy((F.crc32("word") % SHARED).alias("at")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        shared[:, r["at"]] = r.n, r.words
    # Through a table: collecting a sorted limit would send the driver as many rows from every task.
    held = run_table(counts.orderBy(F.desc("n"), "word").limit(max(HELD_WORDS, classes)), "held").collect()
    held.sort(key=lambda r: (-r.n, r.word))
    vocabulary = Vocabulary({bytes(r.word): i for i, r in enumerate(held)}, np.array([r.n for r in held], np.int64),
                            classes, ends, tokens + ends, types + (ends > 0), shared)
    return vocabulary, counts


def train_model(training: DataFrame, vocabulary: Vocabulary) -> LogBilinear:
    """Copies trained on every partition of ``training``; each row is averaged by how often the copies have seen it.

    Sums merge the copies as they arrive, so no task holds more than one network.
    """
    columns = [f"w{i}" for i in range(3 * WIDTH + 1)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def examples():
            held, size = [], 0
            for batch in batches:
                for text in batch.column(0):
                    held.append(vocabulary.encode(text_words(text.as_py()))[1])
                    size += len(held[-1])
                    if size >= BATCH:
                        yield from cut(held)
                        held, size = [], 0
            if held:
                yield from cut(held)

        def cut(held):
            found = contexts(held, vocabulary.classes)
            yield from zip(*(np.array_split(part, max(1, len(part) // BATCH)) for part in found))

        model = LogBilinear.start(vocabulary.class_counts())
        seen = model.train(examples(), vocabulary.class_counts())
        rows = np.flatnonzero(seen)
        weights = np.c_[model.last, model.before, model.target][rows] * seen[rows, None].astype(np.float64)
        yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(seen[rows]), *map(pa.array, weights.T.copy())], names=["row", "seen", *columns])

    copies = training.select("text").mapInArrow(run, "row bigint, seen bigint, " + ", ".join(f"{c} double" for c in columns))
    means = copies.groupBy("row").agg(*((F.sum(c) / F.sum("seen")).alias(c) for c in columns)).toArrow()
    model, rows = LogBilinear.start(vocabulary.class_counts()), means["row"].to_numpy()
    weights = np.array([means[c].to_numpy() for c in columns]).T
    model.last[rows], model.before[rows], model.target[rows] = np.split(weights, [WIDTH, 2 * WIDTH], 1)
    return model


def contexts(texts: list[np.ndarray], end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every token of the encoded texts, the class before it, the one before that, and its own; texts begin after an end."""
    word = np.concatenate(texts)
    place = np.arange(len(word)) + 2 * np.repeat(np.arange(1, len(texts) + 1), [len(t) for t in texts])
    padded = np.full(len(word) + 2 * len(texts), end)
    padded[place] = word
    return padded[place - 1], padded[place - 2], word


_SCORED = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base", pa.float64()),
                     ("score", pa.float64()), ("rare", pa.list_(pa.binary()))])


def score_documents(documents: DataFrame, training: DataFrame) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``documents``.

    ``base_score`` sums smoothed log10 frequencies, ``score`` is the network's
    log10 probability of the text.  Null and empty texts consist of one end.
    Repeated rows are scored each.
    """
    vocabulary, counts = learn_vocabulary(training)
    model = train_model(training, vocabulary)
    base_total, division = vocabulary.base_total(), vocabulary.division()
    frequency = np.log10(vocabulary.counts + 0.5)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                words = [text_words(t.as_py()) for t in part.column(1)]
                ranks, encoded = zip(*map(vocabulary.encode, words))
                bounds = np.r_[0, np.cumsum([len(e) for e in encoded])[:-1]]
                first, second, word = contexts(encoded, vocabulary.classes)
                score = np.add.reduceat(model.log10(first, second, word) - division[word], bounds)
                rows = []
                for doc_id, own, rank, total in zip(part.column(0), words, ranks, score):
                    held = rank < len(vocabulary.ranks)
                    logs = frequency[rank[held]]
                    other = logs[rank[held] >= vocabulary.classes]
                    rows.append({
                        "doc_id": doc_id.as_py(), "n_tokens": len(own) + 1, "n_known": int(held.sum()) + (vocabulary.ends > 0),
                        "base": logs.sum() + np.log10(vocabulary.ends + 0.5) - (len(own) + 1) * np.log10(base_total),
                        "score": total + other.sum(),
                        "rare": [own[i] for i in np.flatnonzero(~held)],
                    })
                yield pa.RecordBatch.from_pylist(rows, _SCORED)

    schema = "doc_id bigint, n_tokens bigint, n_known bigint, base double, score double, rare array<binary>"
    scored = run_table(documents.select("doc_id", "text").mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id()), "scored")
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts, "word", "left")
    rest = rare.groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("logs"), F.count("n").alias("known"))
    logs = F.coalesce("logs", F.lit(0.0))
    return scored.join(rest, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"), F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + logs).alias("base_score"), (F.col("score") + logs).alias("score"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents; a fifth of the ids is held out from learning."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    scored = score_documents(documents, documents.where(fold("doc_id", 5) != 1))
    return scored.select("doc_id", (fold("doc_id", 5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
