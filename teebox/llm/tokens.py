"""Token ids of whole texts, from a byte-level BPE vocabulary file.

The ids are those of the ``tokenizers`` library for the same file.  The merges
run in ``tiktoken``, which is several times faster on one core, but gives up on
texts with about a million white-space characters in a row; these go to
``tokenizers``.  A string that spells an added token gets that token's id.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

VOCABULARY = "byte_bpe_50k.json"
END_ID = 2
#: How byte-level BPE splits a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary(path: str | None = None) -> bytes:
    """Contents of the vocabulary file; by default the byte-level one in the folder ``TOKENIZER_DIR``.

    Tasks get the contents, not the path, so executors don't need the file.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


def _printable_bytes() -> dict[str, int]:
    """Byte-level vocabularies spell printable bytes as themselves and the others from code point 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def encoding(contents: bytes) -> tiktoken.Encoding:
    model = json.loads(contents)
    special = {t["content"]: t["id"] for t in model.get("added_tokens", ())}
    spelled = _printable_bytes()
    ranks = {bytes(spelled[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def _slower(contents: bytes) -> Tokenizer:
    return Tokenizer.from_buffer(contents)


def token_ids(contents: bytes, text: str | None) -> np.ndarray:
    """The ids of ``text`` (null: empty) and the end id, as little-endian unsigned 32-bit numbers."""
    try:
        ids = encoding(contents).encode(text or "", allowed_special="all")
    except ValueError:  # its pattern has run out of stack
        ids = _slower(contents).encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, END_ID], "<u4")
