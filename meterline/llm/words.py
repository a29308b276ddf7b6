"""Word tokenisation on ASCII whitespace, and hashing of words and n-grams."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count
from xxhash import xxh3_64_intdigest

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The multipliers of the SplitMix64 generator.
_FIRST_MIXER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MIXER = np.uint64(0x94D049BB133111EB)


def word_count(text: Column) -> Column:
    """Count the words in `text`, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def encode_utf8(text: Column) -> Column:
    """Encode `text` as UTF-8 bytes, treating null as empty.

    On bytes, Python's `split` finds the same words as `WORD_PATTERN`, and `lower` affects only A-Z.
    """
    return coalesce(text, lit("")).cast("binary")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _FIRST_MIXER
    values = (values ^ (values >> 27)) * _SECOND_MIXER
    return values ^ (values >> 31)


def word_hashes(text: bytes) -> np.ndarray:
    """Return a 64-bit hash of each word after lowercasing A-Z."""
    words = text.lower().split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` hashes. Windows grow by doubling, so this takes O(log(width)) passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        # Each pass uses its own odd multiplier, so every position in a window gets a different weight.
        hashes = (
            hashes[:-step] * (xxh3_64_intdigest(b"", current_width) | 1) + hashes[step:]
        )
        current_width += step
    return mix64(hashes)


def coverage_mask(starts: np.ndarray, width: int, length: int) -> np.ndarray:
    """Return a mask of size `length` marking the windows of `width` that begin at `starts`, which must be distinct."""
    deltas = np.zeros(length + width, np.int32)
    deltas[starts] += 1
    deltas[starts + width] -= 1
    return deltas.cumsum()[:length] > 0


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return a [start, end) row for each run of true values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)
