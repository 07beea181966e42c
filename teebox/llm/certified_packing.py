"""Best-fit packing of documents into sequences, with certified partitions.

Documents longer than a sequence are cut so that all pieces but the first
fill one exactly.  The rest are packed by best-fit decreasing, one partition
at a time.  Dual feasible functions give a lower bound on the sequences that
any packing needs.  While the packing is above the bound of all documents,
partitions exchange their part-filled sequences and pack these again; a
partition whose own count meets its own bound tells that only an exchange can help.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from teebox.llm.tokens import token_ids, vocabulary
from teebox.sources.stages import run_table
from teebox.sources.tables import read_table

CAPACITY = 1024
_PIECE = pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])
_PIECE_TYPE = T.ArrayType(T.StructType([
    T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
    T.StructField("length", T.LongType()), T.StructField("ids_crc32", T.LongType()),
]))


def cut(n: int, capacity: int) -> list[tuple[int, int]]:
    """``(start, length)`` of a document's pieces; only the first can be shorter than ``capacity``."""
    first = n if n <= capacity else n % capacity or capacity
    return [(0, first), *((start, capacity) for start in range(first, n, capacity))]


def lower_bound(count: np.ndarray) -> int:
    """Sequences that any packing needs, given the ``count`` of items of each size from 0 to the capacity.

    A dual feasible function changes sizes so that whatever fits in a sequence
    still does; the changed total then bounds the number.  Tried are: rounding
    sizes above ``capacity - t`` up to a whole sequence and those below ``t`` down to
    nothing, for every ``t``, and rounding to ``k``-ths.
    """
    capacity, count = len(count) - 1, count.astype(np.int64)
    size = np.arange(capacity + 1)
    many, total = np.cumsum(count), np.cumsum(count * size)
    t = np.arange(1, capacity // 2 + 1)
    rounded = capacity * (many[-1] - many[capacity - t]) + total[capacity - t] - total[t - 1]
    best = -(-max(int(total[-1]), int(rounded.max())) // capacity)
    for k in range(2, 21):
        whole = (k + 1) * size % capacity == 0
        # In units of 1 / (k * capacity), so that sums are exact.
        value = np.where(whole, k * size, (k + 1) * size // capacity * capacity)
        best = max(best, -(-int((count * value).sum()) // (k * capacity)))
    return best


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The sequence number of each item: largest first, each into the fullest sequence with room."""
    free: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms = 0  # bit r: some sequence has room r
    place, used = np.empty(len(sizes), np.int64), 0
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fitting = open_rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = free[room].pop()
            if not free[room]:
                open_rooms ^= 1 << room
        else:
            room, at, used = capacity, used, used + 1
        place[i] = at
        if room > size:
            free[room - size].append(at)
            open_rooms |= 1 << (room - size)
    return place


def _pack_partition(capacity: int, turn: int):
    """A function for ``mapInPandas`` that packs the rows of one partition.

    Rows arrive with the sequence they were in before, or -1.  The earlier
    packing stays if the new one doesn't need fewer sequences.
    """
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([*batches, pd.DataFrame()], ignore_index=True)
        if not len(rows):
            return
        sizes = rows["length"].to_numpy(np.int64)
        place = best_fit_decreasing(sizes, capacity)
        before, known = np.unique(rows["sequence_id"], return_inverse=True)
        if turn and len(before) <= place.max() + 1:
            place = known
        order = np.argsort(place, kind="stable")
        ends = np.cumsum(sizes[order])
        starts, first = ends - sizes[order], np.r_[True, np.diff(place[order]) > 0]
        rows = rows.iloc[order].copy()
        rows["offset"] = starts - np.maximum.accumulate(np.where(first, starts, 0))
        rows["fill"] = np.bincount(place, sizes).astype(np.int64)[place[order]]
        rows["gap"] = int(place.max()) + 1 - lower_bound(np.bincount(sizes, minlength=capacity + 1))
        # Turn, partition and number within it: unique without any exchange between tasks.
        rows["sequence_id"] = (((turn << 24) + TaskContext.get().partitionId()) << 32) + place[order]
        yield rows
    return pack


def pack_lengths(items: DataFrame, capacity: int = CAPACITY, partition_rows: int = 200_000, turns: int = 5) -> DataFrame:
    """``items`` (with ``length`` of at most ``capacity``) plus ``sequence_id``, ``offset`` and ``gap``.

    ``partition_rows`` bounds what one task packs at once.  ``turns`` bounds the
    exchanges, which also end when one saves nothing; every row is placed in
    any case.  ``gap`` is the distance of a row's partition from its own bound
    when the row was last packed; 0 certifies that partition.
    """
    columns = items.columns
    schema = T.StructType([*items.schema.fields, *(T.StructField(n, T.LongType()) for n in ("sequence_id", "offset", "fill", "gap"))])
    count = np.zeros(capacity + 1, np.int64)
    for length, n in items.groupBy("length").count().collect():  # one row for each size
        count[length] = n
    fewest, parts = lower_bound(count), max(1, -(-int(count.sum()) // partition_rows))
    waiting, done, settled, used = items.withColumn("sequence_id", F.lit(-1).cast("long")), None, 0, None
    for turn in range(turns):
        spread = waiting.repartition(parts, "sequence_id") if turn else waiting.repartition(parts)
        packed = run_table(spread.mapInPandas(_pack_partition(capacity, turn), schema), f"packed-{turn}")
        part_filled = F.col("fill") < capacity
        starts, open_starts, rows = packed.agg(
            F.count_if(F.col("offset") == 0), F.count_if((F.col("offset") == 0) & part_filled), F.count_if(part_filled)).first()
        last = parts == 1 or turn == turns - 1 or settled + starts in (fewest, used)
        finished = packed if last else packed.where(~part_filled)
        done = finished if done is None else done.unionByName(finished)
        if last:
            break
        used, settled = settled + starts, settled + starts - open_starts
        waiting, parts = packed.where(part_filled).select(*columns, "sequence_id"), max(1, -(-rows // partition_rows))
    return done.select(*columns, "sequence_id", "offset", "gap")


def pack_documents(documents: DataFrame, capacity: int = CAPACITY, vocabulary_path: str | None = None) -> DataFrame:
    """One row per piece of each document: where it starts, its length and its place in a sequence.

    Null and empty texts are documents of one token, the end id.  Repeated
    rows are packed as often as they occur.
    """
    contents = vocabulary(vocabulary_path)

    @F.arrow_udf(_PIECE_TYPE)
    def pieces(text: pa.Array) -> pa.Array:
        found = []
        for value in text:
            ids = token_ids(contents, value.as_py())
            found.append([
                {"piece": i, "start": start, "length": n, "ids_crc32": zlib.crc32(ids[start : start + n])}
                for i, (start, n) in enumerate(cut(len(ids), capacity))
            ])
        return pa.array(found, pa.list_(_PIECE))

    cut_up = run_table(documents.select("doc_id", F.inline(pieces("text"))), "pieces")
    full = cut_up.where(F.col("length") == capacity).select("*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"), F.lit(0).cast("long").alias("gap"))
    return full.unionByName(pack_lengths(cut_up.where(F.col("length") < capacity), capacity))


def document_packing(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces, packed into sequences of at most 1024 tokens."""
    return pack_documents(read_table(spark, root, "documents"))
