"""Byte-level BPE tokenizer files, encoded in bulk, and the bytes behind their tokens."""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Iterable
from itertools import chain

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from netsift.llm.byte_bpe import PATTERN

#: White space that one pattern match can't span in the fast encoder; texts that hold it take the slow one.
LONG_BLANK = 50_000
_has_long_blank = re.compile(rf"(?<!\s)\s{{{LONG_BLANK}}}").search


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for themselves, all other bytes follow from U+0100 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)).difference(visible))
    return {chr(byte): byte for byte in visible} | {chr(0x100 + n): byte for n, byte in enumerate(hidden)}


class ByteLevelTokenizer:
    """Encodes texts as a byte-level BPE definition says; control strings in texts are plain text.

    The definition has to use the usual split pattern and to number merged tokens in the order
    of their merges, so that ids serve as ranks.
    """

    def __init__(self, definition: str):
        model, letters = json.loads(definition)["model"], byte_letters()
        vocabulary = model["vocab"]
        merges = (pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"])
        merged = np.array([vocabulary[first + second] for first, second in merges])
        if (np.diff(merged) <= 0).any():
            raise ValueError("merged tokens are not numbered in the order of their merges")
        ranks = {bytes(map(letters.__getitem__, token)): number for token, number in vocabulary.items()}
        self.fast = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.definition = definition
        self.token_bytes = [b""] * (max(ranks.values()) + 1)
        for token, number in ranks.items():
            self.token_bytes[number] = token

    @functools.cached_property
    def slow(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def encode(self, text: str) -> list[int]:
        if len(text) >= LONG_BLANK and _has_long_blank(text):
            return self.slow.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


def flatten(ids: Iterable[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids in a row, and how many each text has."""
    ids = list(ids)
    counts = np.fromiter(map(len, ids), np.int64, len(ids))
    return np.fromiter(chain.from_iterable(ids), np.int32, int(counts.sum())), counts


@functools.lru_cache(maxsize=1)
def load_tokenizer(definition: str) -> ByteLevelTokenizer:
    """The tokenizer of a definition; a Python worker builds it once."""
    return ByteLevelTokenizer(definition)
