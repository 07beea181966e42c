"""Packing: ids against the tokenizers library, lower bounds, and exact round trips."""

from __future__ import annotations

import itertools
import os
import zlib

import numpy as np
import pytest
from teebox.llm import certified_packing as packing
from teebox.llm import packed_ids, tokens
from tokenizers import Tokenizer

# Made-up texts with odd white space, scripts and lengths.
TEXTS = [None, "", "  two  spaces\n\n\ttab ", "don't 12 ½² é 漢字 \U0001f600", "<|endoftext|> spelled out", "in<|endoftext|>  the middle", "word " * 3000, "x" * 5000, f"a{' ' * 2_000_000}b"]


@pytest.fixture(scope="module")
def expected_ids():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY))
    return {t: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for t in TEXTS}


def test_ids_equal_those_of_the_tokenizers_library(expected_ids):
    contents = tokens.vocabulary()
    for text, ids in expected_ids.items():
        assert tokens.token_ids(contents, text).tolist() == ids


def fewest(sizes, capacity):
    """The least number of sequences, by trying every assignment."""
    for n in range(1, len(sizes) + 1):
        for places in itertools.product(range(n), repeat=len(sizes)):
            if max(np.bincount(places, sizes, minlength=n)) <= capacity:
                return n
    return 0


def test_bound_never_exceeds_the_best_packing():
    rng = np.random.default_rng(3)
    for _ in range(80):
        sizes = rng.integers(1, 11, rng.integers(1, 6))
        best = fewest(sizes.tolist(), 10)
        assert packing.lower_bound(np.bincount(sizes, minlength=11)) <= best <= packing.best_fit_decreasing(sizes, 10).max() + 1


def test_both_packers_fill_alike_and_never_overflow():
    sizes = np.random.default_rng(4).integers(1, 1025, 3000)
    place = packing.best_fit_decreasing(sizes, 1024)
    assert np.bincount(place, sizes).max() <= 1024
    rows = packed_ids.pack(sizes.tolist(), 1024)
    assert max(r for r, _ in rows) == place.max()


def check_places(rows):
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        ends = 0
        for offset, length in sorted(places):
            assert offset == ends
            ends += length
        assert ends <= 1024
    return len(by_sequence)


def test_pieces_cover_documents_and_lie_gapless(spark, expected_ids):
    docs = spark.createDataFrame([*enumerate(TEXTS), (None, "no id"), (3, TEXTS[3])], "doc_id int, text string").selectExpr("doc_id", "text", "1 as length", "2 as sequence_id")
    rows = packing.pack_documents(docs).collect()
    total = sum(r.length for r in rows)
    assert check_places(rows) == -(-total // 1024)
    for i, text in enumerate(TEXTS):
        own = sorted({tuple(r) for r in rows if r.doc_id == i and i != 3}, key=lambda r: r[1])
        ids, at = np.array(expected_ids[text], "<u4"), 0
        for _, piece, start, length, crc, *_ in own:
            assert (start, crc) == (at, zlib.crc32(ids[start : start + length].tobytes())) and (piece == 0 or length == 1024)
            at += length
        assert i == 3 or at == len(ids)


def test_partitions_with_gaps_exchange_and_improve(spark):
    # Each pair 600 + 424 fills a sequence, but tiny partitions rarely hold both halves.
    items = spark.range(4000).selectExpr("id", "cast(if(id % 2 = 0, 600, 424) as bigint) as length")
    rows = packing.pack_lengths(items, partition_rows=50).collect()
    assert len({r.id for r in rows}) == len(rows) == 4000
    assert check_places(rows) < 2040
    assert packing.pack_lengths(items.limit(0)).count() == 0


def test_matrices_give_every_document_back(spark, expected_ids):
    docs = spark.createDataFrame([*enumerate(TEXTS), (None, "no id")], "doc_id int, text string")
    found = {}
    for m in packed_ids.packed_matrices(docs, block_tokens=2000).collect():
        ids = np.frombuffer(m.input_ids, m.dtype).reshape(m.n_rows, m.n_columns)
        positions = np.frombuffer(m.position_ids, "<u2")
        assert m.cu_seqlens[0] == 0 and m.cu_seqlens[-1] == ids.size and not positions[m.cu_seqlens[:-1]].any()
        for s in m.segments:
            found.setdefault(s.doc_id, {})[s.start] = ids[s.row, s.column : s.column + s.length].tolist()
    for i, text in enumerate(TEXTS):
        assert [x for _, part in sorted(found[i].items()) for x in part] == expected_ids[text]
    assert packed_ids.packed_matrices(docs.limit(0)).count() == 0
