"""Reading texts inside tasks: bounded slices of a batch, and words numbered by their distinct forms."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Between words: anything but letters.
BETWEEN_WORDS = r"[^\pL]+"


class Words(NamedTuple):
    """The words of some texts: distinct forms, the form of each word, and the words of each text."""

    forms: pa.StringArray
    codes: np.ndarray
    counts: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.counts) - self.counts


def fold(key: Column, folds: int) -> Column:
    """Fold number of a row, from the CRC-32 of its key written as text."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def slices(texts: pa.Array, max_bytes: int = 4_000_000) -> Iterator[slice]:
    """Consecutive row ranges holding about ``max_bytes`` of text; a longer text stands alone.

    Work arrays then follow the size of a slice, not of the Arrow batch it came in. Memory that
    they leave behind goes back to the system before the next slice.
    """
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes.astype(np.int64))
    start = 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield slice(start, stop)
        pa.default_memory_pool().release_unused()
        start = stop


def release_memory() -> None:
    """Give all memory that this process no longer uses back to the system.

    Spark goes on to use a Python process for other work, which then adds to what is kept. Models
    of finished tasks are part of reference cycles, which Python collects late when most of the
    work is done in arrays. Steps with large work arrays should end with this call.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    c_library = ctypes.CDLL(None)
    if hasattr(c_library, "malloc_trim"):
        c_library.malloc_trim(0)


def letter_words(texts: pa.StringArray) -> Words:
    """Lower-case runs of letters; a null text has none."""
    return words_of(texts, BETWEEN_WORDS)


def words_of(texts: pa.StringArray, between: str) -> Words:
    """Lower-case words of each text, given a pattern for what lies between them."""
    spaced = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), between, " ")
    split = pc.split_pattern(spaced, " ")
    words = split.flatten().dictionary_encode()
    codes, counts = words.indices.to_numpy(), pc.list_value_length(split).to_numpy().astype(np.int64)
    blank = pc.index(words.dictionary, "").as_py()
    if blank >= 0:
        counts -= sum_by_text((codes == blank).astype(np.int64), counts)
        codes = codes[codes != blank]
        codes = codes - (codes > blank)
        words = pa.concat_arrays([words.dictionary[:blank], words.dictionary[blank + 1:]])
        return Words(words, codes, counts)
    return Words(words.dictionary, codes, counts)


def sum_by_text(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum the rows of ``values`` that belong to each text; texts without any get zero."""
    total = np.zeros((len(counts), *values.shape[1:]), values.dtype)
    full = counts > 0
    if full.any():
        total[full] = np.add.reduceat(values, (np.cumsum(counts) - counts)[full], axis=0)
    return total
