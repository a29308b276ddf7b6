"""Suffix arrays over token sequences, sorted only to the depth needed for duplicate detection."""

import numpy as np


def suffix_array(tokens: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix start positions in `tokens`, sorted by at least the first `depth` tokens of each suffix.

    Uses a variant of prefix doubling in which each pass packs as many ranks as fit into a 63-bit sort key.
    """
    keys, sorted_depth = tokens, 1
    while True:
        order = np.argsort(keys)
        if sorted_depth >= depth or not len(tokens):
            return order
        sorted_keys = keys[order]
        ranks = np.empty(len(tokens), np.int64)
        ranks[order] = np.concatenate(
            [[True], sorted_keys[1:] != sorted_keys[:-1]]
        ).cumsum()
        rank_bits = int(ranks[order[-1]]).bit_length()
        ranks_per_key = min(63 // rank_bits, -(-depth // sorted_depth))
        keys = np.zeros(len(tokens), np.int64)
        for shifted_ranks in (ranks[i * sorted_depth :] for i in range(ranks_per_key)):
            keys <<= rank_bits
            keys[: len(shifted_ranks)] |= shifted_ranks
        sorted_depth *= ranks_per_key


def common_prefix_lengths(
    tokens: np.ndarray, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    """Return the LCP array: each sorted suffix's common prefix length with its predecessor, capped at `depth`."""
    lengths = np.zeros(len(suffixes), np.int32)
    active = np.arange(1, len(suffixes))
    for offset in range(depth):
        current = suffixes[active] + offset
        previous = suffixes[active - 1] + offset
        in_bounds = np.maximum(current, previous) < len(tokens)
        active = active[
            in_bounds
            & (tokens.take(current, mode="clip") == tokens.take(previous, mode="clip"))
        ]
        lengths[active] += 1
    return lengths
