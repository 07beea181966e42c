"""Packed token-id matrices, ready for a training loop.

Documents are tokenised and packed block by block inside each task, so ids
never cross the network.  Packing is best-fit decreasing; a segment tree over
room sizes finds the fullest sequence that still has room.  Documents longer
than a sequence are split without loss.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from teebox.llm.certified_packing import CAPACITY, cut
from teebox.llm.tokens import encoding, token_ids, vocabulary
from teebox.sources.tables import read_table

PAD_ID = 0
SCHEMA = (
    "matrix_id long, n_rows int, n_columns int, dtype string, input_ids binary, cu_seqlens array<int>, "
    "position_ids binary, segments array<struct<doc_id:long,start:long,length:int,row:int,column:int>>"
)
_ARROW = pa.schema([
    ("matrix_id", pa.int64()), ("n_rows", pa.int32()), ("n_columns", pa.int32()), ("dtype", pa.string()), ("input_ids", pa.binary()),
    ("cu_seqlens", pa.list_(pa.int32())), ("position_ids", pa.binary()),
    ("segments", pa.list_(pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int32()), ("row", pa.int32()), ("column", pa.int32())]))),
])


class RoomTree:
    """Segment tree over room sizes 0..capacity that counts the sequences with each."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)

    def add(self, room: int, change: int) -> None:
        node = self.leaves + room
        while node:
            self.count[node] += change
            node >>= 1

    def least_room(self, size: int) -> int | None:
        """The smallest room of at least ``size`` that some sequence has."""
        node = self.leaves + size
        if self.count[node]:
            return size
        while node > 1:
            if not node & 1 and self.count[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node if self.count[2 * node] else 2 * node + 1
                return node - self.leaves
            node >>= 1
        return None


def pack(sizes: list[int], capacity: int) -> list[tuple[int, int]]:
    """``(sequence, offset)`` of each size, by best-fit decreasing."""
    tree, having, places = RoomTree(capacity), [[] for _ in range(capacity + 1)], [(0, 0)] * len(sizes)
    used = 0
    for i in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        room = tree.least_room(sizes[i])
        if room is None:
            room, row, used = capacity, used, used + 1
        else:
            row = having[room].pop()
            tree.add(room, -1)
        places[i] = (row, capacity - room)
        if room > sizes[i]:
            having[room - sizes[i]].append(row)
            tree.add(room - sizes[i], 1)
    return places


def matrices(block: list[tuple[int | None, np.ndarray]], capacity: int, rows: int, dtype: str) -> Iterator[dict]:
    """The documents of one block as matrices of up to ``rows`` sequences, padded at row ends."""
    pieces = [(doc_id, start, ids[start : start + n]) for doc_id, ids in block for start, n in cut(len(ids), capacity)]
    places = pack([len(p[2]) for p in pieces], capacity)
    by_row = sorted(range(len(pieces)), key=places.__getitem__)
    at = 0
    for top in range(0, max(r for r, _ in places) + 1, rows):
        own = []
        while at < len(by_row) and places[by_row[at]][0] < top + rows:
            own.append(by_row[at])
            at += 1
        n = places[own[-1]][0] - top + 1
        ids, positions = np.full(n * capacity, PAD_ID, dtype), np.zeros(n * capacity, "<u2" if capacity <= 65_536 else "<u4")
        bounds, segments = [0], []
        for i in own:
            (row, column), (doc_id, start, values) = places[i], pieces[i]
            begin = (row - top) * capacity + column
            if begin > bounds[-1]:  # padding at the end of the row above is a segment too
                bounds.append(begin)
            ids[begin : begin + len(values)] = values
            positions[begin : begin + len(values)] = np.arange(len(values))
            bounds.append(begin + len(values))
            segments.append({"doc_id": doc_id, "start": start, "length": len(values), "row": row - top, "column": column})
        if bounds[-1] < len(ids):
            bounds.append(len(ids))
        yield {"n_rows": n, "n_columns": capacity, "dtype": dtype, "input_ids": ids.tobytes(), "cu_seqlens": bounds,
               "position_ids": positions.tobytes(), "segments": segments}


def packed_matrices(documents: DataFrame, capacity: int = CAPACITY, rows: int = 256, block_tokens: int = 4_000_000, vocabulary_path: str | None = None) -> DataFrame:
    """One row per id matrix, with all ids of all documents.

    ``input_ids`` is a row-major matrix of ``dtype``; ``cu_seqlens`` holds the
    bounds of its segments in the flattened matrix, padding included; and
    ``position_ids`` restart at 0 in every segment.  ``segments`` tells which
    document each comes from.  ``block_tokens`` bounds a task's memory.  Null
    and empty texts hold just the end id; repeated rows are kept.
    """
    contents = vocabulary(vocabulary_path)
    dtype = "<u2" if encoding(contents).n_vocab <= 65_536 else "<u4"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = iter(range(1 << 40))
        first = TaskContext.get().partitionId() << 40

        def written(block):
            for matrix in matrices(block, capacity, rows, dtype):
                yield pa.RecordBatch.from_pylist([matrix | {"matrix_id": first + next(numbers)}], _ARROW)

        block, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = token_ids(contents, text.as_py()).astype(dtype)
                block.append((doc_id.as_py(), ids))
                held += len(ids)
                if held >= block_tokens:
                    yield from written(block)
                    block, held = [], 0
        if block:
            yield from written(block)

    return documents.select("doc_id", "text").mapInArrow(run, SCHEMA)


def document_matrices(spark: SparkSession, root: str) -> DataFrame:
    """All documents as packed matrices of 1024-token sequences."""
    return packed_matrices(read_table(spark, root, "documents"))
