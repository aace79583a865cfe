"""Fast encoders for vocabulary files of byte-level tokenizers."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import tiktoken

#: How byte-level vocabularies cut a text into pieces that are encoded by themselves.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer texts are encoded in blocks of about this many characters, to bound memory.
BLOCK_CHARS = 1 << 20


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(other)}


@lru_cache(maxsize=2)
def byte_level_encoding(path: str) -> tiktoken.Encoding:
    """An encoder with the ids of a byte-level BPE file in the JSON format of the tokenizers library."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    to_byte = {c: b for b, c in byte_letters().items()}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(map(to_byte.__getitem__, token)): k for token, k in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)


def blocks(text: str, size: int = BLOCK_CHARS):
    """Cut a text where pieces end in any case: before a single space between two other characters."""
    at = 0
    while len(text) - at > size:
        cut = text.find(" ", at + size)
        while cut > 0 and (text[cut - 1].isspace() or text[cut + 1:cut + 2].isspace()):
            cut = text.find(" ", cut + 1)
        if cut <= 0:
            break
        yield text[at:cut]
        at = cut
    yield text[at:]


def encode(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Token ids of a whole text; the names of special tokens inside it count as those tokens."""
    found = [np.array(encoding.encode(block, allowed_special="all"), dtype=np.uint32) for block in blocks(text)]
    return found[0] if len(found) == 1 else np.concatenate(found)
