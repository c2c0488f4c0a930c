"""Byte-level BPE token ids of whole texts, as a tokenizer file defines them."""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import tiktoken

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Runs of white space that are too long for the tokenizer's pattern.
LONG_GAP = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]{10000,}")


class TokenEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids."""

    def __init__(self, vocabulary: dict[str, int], special: dict[str, int]) -> None:
        letters = _byte_letters()
        ranks = {bytes(letters[c] for c in word): i for word, i in vocabulary.items()}
        self._bpe = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self._gaps = tiktoken.Encoding("gaps", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        """The text's ids; a long gap is one piece, but for its last character when text follows."""
        out, at = [], 0
        for gap in LONG_GAP.finditer(text):
            end = gap.end() - (gap.end() < len(text))
            out += [_packed(self._bpe, text[at:gap.start()]), _packed(self._gaps, text[gap.start():end])]
            at = end
        return b"".join([*out, _packed(self._bpe, text[at:])])


def _packed(encoding: tiktoken.Encoding, text: str) -> bytes:
    if not encoding.special_tokens_set:
        return np.array(encoding.encode_ordinary(text), "<u4").tobytes()
    return encoding.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False).tobytes()


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable bytes stand for themselves; the others follow, in order, from code point 256.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=1)
def load_encoder(tokenizer_json: str, plain: bool = False) -> TokenEncoder:
    """The encoder for the content of a tokenizer file, kept for the life of the process.

    With `plain`, the strings of special tokens are text like any other.
    """
    spec = json.loads(tokenizer_json)
    special = {token["content"]: token["id"] for token in spec["added_tokens"] if token["special"]}
    words = {word: i for word, i in spec["model"]["vocab"].items() if word not in special}
    return TokenEncoder(words, {} if plain else special)


def token_bytes(tokenizer_json: str) -> list[bytes]:
    """The bytes of every id of a byte-level vocabulary; ids without text, as of special tokens, have none."""
    vocabulary, letters = json.loads(tokenizer_json)["model"]["vocab"], _byte_letters()
    out = [b""] * (max(vocabulary.values()) + 1)
    for word, i in vocabulary.items():
        if all(c in letters for c in word):
            out[i] = bytes(letters[c] for c in word)
    return out
