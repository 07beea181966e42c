"""Hard negatives for contrastive training, mined with cover trees.

For an anchor, the best items of its own label are its positives.  Items of other
labels whose score lies in a window just below a positive's are hard to tell from
it, yet not likely to be mislabelled.  A score is the inner product.

Candidates are dealt into blocks, and each block gets a cover tree.  One more
coordinate brings all candidates of a block to the same length, so they lie on a
sphere.  A node covers its members within a radius that halves from level to
level; the angle between anchor and centre then bounds every score below the node.
The search opens nodes in order of their highest possible score, for many anchors
at once, and skips those whose scores are outside the window or too low to matter.
Scores of the leaves that remain are exact.  Where vectors have no structure to
cover, nodes can't be told apart and the tree becomes one leaf, a plain scan.
"""

from __future__ import annotations

import heapq
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from teebox.llm.vectors import pad_vectors, whole_vectors
from teebox.sources.stages import run_table

# Ship this module's code with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

POSITIVES, NEGATIVES = 5, 3
#: A negative's score, in percent of the positive's.
WINDOW = (50, 95)
#: Numbers in the vectors of one block, of candidates or of anchors; a task holds one of each.
BLOCK_NUMBERS = 2**18
LEAF = 64
#: Searches that go down a tree together, and members compared at a time when a node is covered.
TOGETHER, COMPARED = 1024, 256


class Tree:
    """A cover tree over the rows of a matrix."""

    def __init__(self, x: np.ndarray):
        """``x``: whole-number vectors, one per row."""
        self.x = x
        plain = x.astype(float)
        squares = (plain**2).sum(axis=1)
        self.length = max(np.sqrt(squares.max(initial=0)), 1.0)
        self.lifted = np.column_stack([plain, np.sqrt(np.maximum(self.length**2 - squares, 0))])
        self.slack = 1e-9 * self.length**2
        self.members: list[np.ndarray] = []
        self.children: list[np.ndarray] = []
        self.centre: list[int] = []
        self.radius: list[float] = []
        members = np.arange(len(x))
        waiting = [(self._add(members), 2 * self.length)] if len(x) else []
        while waiting:
            node, reach = waiting.pop()
            reach = min(reach, self.radius[node]) / 2
            parts = self._cover(self.members[node], reach) if len(self.members[node]) > LEAF and reach**2 > self.slack else []
            self.children[node] = np.array([self._add(part) for part in parts], int)
            waiting += [(child, reach) for child in self.children[node]]

    def _add(self, members: np.ndarray) -> int:
        """A node whose centre is its first member."""
        self.members.append(members)
        self.children.append(np.empty(0, int))
        self.centre.append(members[0])
        self.radius.append(float(np.sqrt(self._apart(members, members[:1]).max())))
        return len(self.members) - 1

    def _apart(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Squared distances, no smaller than they are."""
        return np.maximum(2 * (self.length**2 - self.lifted[one] @ self.lifted[other].T), 0) + self.slack

    def _cover(self, members: np.ndarray, reach: float) -> list[np.ndarray]:
        """``members`` by centres that are more than ``reach`` apart; none if most would be centres."""
        limit = reach**2 + 2 * self.slack
        rest, parts, centres = members, [], 0
        while len(rest):
            some = rest[:COMPARED]
            near, free, chosen = self._apart(some, some) <= limit, np.ones(len(some), bool), []
            for i in range(len(some)):
                if free[i]:
                    chosen.append(i)
                    free &= ~near[i]
            centres += len(chosen)
            if 2 * centres > len(members):
                return []
            within = self._apart(rest, some[chosen]) <= limit
            first = np.where(within.any(axis=1), within.argmax(axis=1), -1)
            first[chosen] = np.arange(len(chosen))
            parts += [np.concatenate([some[[c]], rest[(first == i) & (rest != some[c])]]) for i, c in enumerate(chosen)]
            rest = rest[first < 0]
        return parts

    def bounds(self, nodes: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lowest and highest score that each query can have with a member of each node."""
        most = np.maximum(np.sqrt((queries.astype(float) ** 2).sum(axis=1)), 1.0)[:, None] * self.length
        cosine = np.clip(queries.astype(float) @ self.x[np.array(self.centre)[nodes]].astype(float).T / most, -1, 1)
        width = np.clip(1 - np.array(self.radius)[nodes] ** 2 / (2 * self.length**2), -1, 1)
        along, across = cosine * width, np.sqrt((1 - cosine**2) * (1 - width**2))
        low = np.where(-cosine >= width, -1, along - across)
        high = np.where(cosine >= width, 1, along + across)
        return low * most - 1 - 1e-6 * most, high * most + 1 + 1e-6 * most


class Search:
    """For every query, the best ``count`` candidates in its window."""

    def __init__(self, queries: dict[str, np.ndarray], same: bool, count: int):
        """``queries``: vectors ``x``, ``id`` and ``label`` of the anchors, ``low`` and ``high``; ``same``: seek the anchor's label."""
        self.queries, self.same, self.count = queries, same, count
        self.least = queries["low"].copy()
        self.found = tuple(np.empty(0, kind) for kind in (int, queries["x"].dtype, np.int64))

    def run(self, tree: Tree, ids: np.ndarray, labels: np.ndarray) -> None:
        everyone = np.arange(len(self.least))
        ready = [(0.0, 0, everyone, np.full(len(everyone), np.inf))] if len(ids) else []
        while ready:
            _, node, asking, highest = heapq.heappop(ready)
            asking = asking[highest >= self.least[asking]]
            if not len(asking):
                continue
            children = tree.children[node]
            if not len(children):
                self._verify(asking, tree.x, tree.members[node], ids, labels)
                continue
            low, high = tree.bounds(children, self.queries["x"][asking])
            high = np.minimum(high, self.queries["high"][asking, None])
            inside = (high >= self.least[asking, None]) & (low <= self.queries["high"][asking, None])
            for i in np.flatnonzero(inside.any(axis=0)):
                own = inside[:, i]
                heapq.heappush(ready, (-high[own, i].max(), children[i], asking[own], high[own, i]))

    def _verify(self, asking: np.ndarray, x: np.ndarray, members: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
        """Score ``members`` exactly and keep the best of them and of those found before."""
        q = self.queries
        scores = q["x"][asking] @ x[members].T
        fits = (scores >= self.least[asking, None]) & (scores <= q["high"][asking, None])
        fits &= (labels[members] == q["label"][asking, None]) == self.same
        fits &= ids[members] != q["id"][asking, None]
        if len(members) > self.count:
            nothing = np.iinfo(np.int64).min if scores.dtype == np.int64 else -np.inf
            at = len(members) - self.count
            fits &= scores >= np.partition(np.where(fits, scores, nothing), at, axis=1)[:, at, None]
        row, column = np.nonzero(fits)
        new = (asking[row], scores[row, column], ids[members[column]])
        who, score, item = (np.concatenate(both) for both in zip(self.found, new))
        order = np.lexsort((item, -score, who))
        who, score, item = who[order], score[order], item[order]
        place = np.arange(len(who)) - np.searchsorted(who, who)
        best = place < self.count
        last = place == self.count - 1
        self.least[who[last]] = np.maximum(score[last], self.least[who[last]])
        self.found = who[best], score[best], item[best]


def _columns(table: pa.Table, width: int) -> dict[str, np.ndarray]:
    x = table.column("x").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(table), width)
    return {"x": x} | {c: table.column(c).to_numpy() for c in table.column_names if c != "x"}


def search_blocks(items: DataFrame, queries: DataFrame, sizes: tuple[int, int, int], exact: type, same: bool, count: int) -> DataFrame:
    """``anchor_id, target, item, score``: for each query the best candidates of every block.

    ``sizes``: length of a vector, blocks of candidates, blocks of queries.  Each
    task gets one block of either.
    """
    width, blocks, parts = sizes

    def search(candidates: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if len(candidates) and len(asked):
            c, q = _columns(candidates, width), _columns(asked, width)
            tree = Tree(c["x"].astype(exact))
            for start in range(0, len(asked), TOGETHER):
                some = {k: v[start : start + TOGETHER] for k, v in q.items()}
                job = Search({"x": some["x"].astype(exact), "id": some["anchor_id"], "label": some["label"],
                              "low": some["low"].astype(exact), "high": some["high"].astype(exact)}, same, count)
                job.run(tree, c["vec_id"], c["label"])
                who, score, item = job.found
                found.append(pa.table({"anchor_id": some["anchor_id"][who], "target": some["target"][who], "item": item,
                                       "score": score.astype(np.int64)}))
        return pa.concat_tables(found) if found else pa.table({k: pa.array([], pa.int64()) for k in ("anchor_id", "target", "item", "score")})

    of = lambda column, number: F.pmod(F.xxhash64(column), F.lit(number)).cast("int")
    every = lambda number: F.explode(F.sequence(F.lit(0), F.lit(number - 1)))
    left = items.select("vec_id", "label", "x", of("vec_id", blocks).alias("block"), every(parts).alias("part"))
    right = queries.select("anchor_id", "label", "x", "target", "low", "high", of("anchor_id", parts).alias("part"), every(blocks).alias("block"))
    pairs = left.groupBy("block", "part").cogroup(right.groupBy("block", "part"))
    return pairs.applyInArrow(search, "anchor_id bigint, target bigint, item bigint, score bigint")


def _best(found: DataFrame, keys: tuple[str, ...], count: int) -> DataFrame:
    """The first ``count`` over all blocks, with their ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), "item")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
    window: tuple[int, int] = WINDOW,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for the rows that ``is_anchor`` holds for.

    ``embeddings`` has ``vec_id``, ``embedding`` and ``label``.  An anchor's positives are
    the ``positives`` best other rows of its label; each gets the ``negatives`` best rows of
    other labels whose score is within ``window`` percent of its own.  Equal scores come in
    order of id.  An anchor without positives, or a positive without such negatives, has no rows.

    Rows without an id, a label or a usable vector take no part, nor do vectors so
    long that a score doesn't fit a long.  Of rows that share an id, the one with the
    lowest label and vector counts.  Shorter vectors are filled up with zeros.
    """
    usable = whole_vectors(embeddings.where("vec_id is not null and label is not null"), "vec_id", "label")
    length = F.aggregate("x", F.lit(0.0), lambda total, v: total + v.cast("double") * v.cast("double"))
    usable = usable.withColumn("squared", length).where(F.col("squared") < float(2**62))
    once = usable.groupBy("vec_id").agg(F.min(F.struct("label", "x", "squared")).alias("r"))
    items = run_table(once.select("vec_id", F.col("r.label").cast("bigint").alias("label"), "r.x", "r.squared"), "candidates")
    count, anchors, largest = items.agg(F.count("*"), F.count_if(is_anchor), F.max("squared")).first()
    items, width = pad_vectors(items)
    number = lambda rows: max(1, -(-rows * max(width, 1) // BLOCK_NUMBERS))
    # Doubles multiply whole numbers much faster, and exactly as long as no sum of products needs more than 53 bits.
    exact = float if (largest or 0) < 2**52 else np.int64

    limit = 2**62
    asked = run_table(items.where(is_anchor).select(F.col("vec_id").alias("anchor_id"), "label", "x"), "anchors")
    first = asked.withColumns({"target": F.lit(0).cast("bigint"), "low": F.lit(-limit), "high": F.lit(limit)})
    near = search_blocks(items, first, (width, number(count), number(anchors)), exact, True, positives)
    near = run_table(_best(near, ("anchor_id",), positives).select("anchor_id", F.col("item").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    # The same score asks for the same negatives, whichever positive has it.
    low, high = window
    windows = near.select("anchor_id", F.col("positive_score").alias("target")).distinct()
    # A percentage of a whole number, rounded down; multiplying first could leave 64 bits.
    part = lambda c, percent: F.expr(f"({c} - pmod({c}, 100)) div 100 * {percent} + (pmod({c}, 100) * {percent}) div 100")
    windows = windows.withColumns({"low": -part("(-target)", low), "high": part("target", high)}).where("low <= high")
    second = asked.join(windows, "anchor_id")
    hard = search_blocks(items, second, (width, number(count), number(anchors * positives)), exact, False, negatives)
    hard = _best(hard, ("anchor_id", "target"), negatives).withColumnRenamed("target", "positive_score")
    return near.join(hard, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("item").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
