"""Two MinHash schemes, bottom-k and LSH banding, for generating and filtering candidate pairs of similar sets.

A set is a sorted array of distinct 64-bit hashes. Each sketch is added to an inverted index under several keys. Sets
that share a posting list are candidates, and they pass the `close` filter if their estimated Jaccard similarity is at
least half the threshold. The filter drops chance collisions, while rejecting a pair at the threshold with probability
below 1e-9.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from math import ceil, log

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    least,
    length,
    lit,
    sequence,
    substring,
    xxhash64,
)

from meterline.llm.linking import Matcher
from meterline.llm.words import mix64

_VALUE_BYTES = 8
_MAX_RUN_LENGTH = 3


def exact_threshold(threshold: float) -> Fraction:
    """Convert a Jaccard threshold to an exact fraction, so that float error cannot put 4/5 below 0.8."""
    if not 0 < threshold < 1:
        raise ValueError("a similarity threshold lies between 0 and 1")
    return Fraction(threshold).limit_denominator(10_000)


@dataclass(frozen=True)
class BottomKSketch:
    """Bottom-k MinHash scheme that retains the `size` smallest values of a single hash function.

    Each retained value has a posting list. A common shingle's list would cover much of the corpus, so it is split by
    keying on a run of consecutive retained values. Sets at the threshold share many such runs. This is guaranteed
    when the sets fit entirely in their sketches, and otherwise fails with probability at most `miss`.
    """

    threshold: Fraction
    size: int = 96
    miss: float = 1e-7

    @property
    def run(self) -> int:
        return min(_MAX_RUN_LENGTH, ceil(1 / (1 - self.threshold)) - 1)

    def sketch(self, values: np.ndarray) -> bytes:
        return values[: self.size].tobytes()

    def postings(self, sketches: DataFrame) -> DataFrame:
        """Return an (`id`, `key`) row for the run starting at each retained value. Runs wrap around."""
        n_retained = (length("sketch") / _VALUE_BYTES).cast("int")
        starts = [
            (col("rank") + step) % n_retained * _VALUE_BYTES + 1
            for step in range(self.run)
        ]
        key = xxhash64(*(substring("sketch", start, _VALUE_BYTES) for start in starts))
        return sketches.withColumn(
            "rank", explode(sequence(lit(0), n_retained - 1))
        ).select("id", key.alias("key"))

    def spare_keys(self, set_size: Column) -> Column:
        """Return how many posting lists a set can skip while still sharing a run with every set it matches."""
        # For unsampled sets, a value present in only one of them breaks at most `run` of the runs in their union.
        min_shared_fraction = 1 - self.run * (1 - self.threshold)
        exact_bound = (
            F.ceil(
                set_size
                * min_shared_fraction.numerator
                / min_shared_fraction.denominator
            )
            - 1
        )
        sampled_bound = (
            int(
                np.searchsorted(
                    self._shared_run_chances().cumsum(), self.miss, side="right"
                )
            )
            - 1
        )
        return least(exact_bound, lit(max(sampled_bound, 0))).cast("int")

    def _shared_run_chances(self) -> np.ndarray:
        """Return the distribution of the shared run count in the union's sketch for two sets at the threshold."""
        p_shared = float(self.threshold)
        streak_probs = np.zeros((self.run, self.size + 1))
        streak_probs[0, 0] = 1
        for _ in range(self.size):
            completed = p_shared * np.roll(streak_probs[-1], 1)
            streak_probs = np.vstack(
                [
                    (1 - p_shared) * streak_probs.sum(axis=0),
                    p_shared * streak_probs[:-1],
                ]
            )
            streak_probs[-1] += completed
        return streak_probs.sum(axis=0)

    def close(self, sketches: Sequence[bytes]) -> Matcher:
        """Build a filter that estimates similarity as the shared fraction of the union's `size` smallest values."""
        lengths = np.array([len(sketch) // _VALUE_BYTES for sketch in sketches])
        padded = b"".join(
            sketch.ljust(self.size * _VALUE_BYTES, b"\xff") for sketch in sketches
        )
        values = np.frombuffer(padded, np.uint64).reshape(-1, self.size)

        def matches(query: int, candidates: np.ndarray) -> np.ndarray:
            query_values = values[query, : lengths[query]]
            candidate_values = values[candidates]
            rank_in_query = query_values.searchsorted(candidate_values)
            shared = query_values.take(rank_in_query, mode="clip") == candidate_values
            union_rank = (
                np.arange(self.size) + rank_in_query - (shared.cumsum(axis=1) - shared)
            )
            union_size = np.minimum(
                len(query_values) + lengths[candidates] - shared.sum(axis=1), self.size
            )
            return (shared & (union_rank < self.size)).sum(
                axis=1
            ) >= union_size * float(self.threshold) / 2

        return matches


@dataclass(frozen=True)
class Bands:
    """MinHash LSH with `bands` * `rows` 16-bit values per signature. Sets are candidates if any whole band matches."""

    threshold: Fraction
    bands: int
    rows: int
    multipliers: np.ndarray

    @classmethod
    def tuned(cls, threshold: Fraction, recall: float, max_hashes: int) -> "Bands":
        """Return the most selective banding that achieves `recall` for pairs exactly at the threshold."""
        for rows in range(max_hashes, 0, -1):
            p_band_match = float(threshold) ** rows
            if 1 - (1 - p_band_match) ** (max_hashes // rows) >= recall:
                bands = ceil(log(1 - recall) / log(1 - p_band_match))
                multipliers = (
                    mix64(np.arange(1, bands * rows + 1, dtype=np.uint64)).astype(
                        np.uint32
                    )
                    | 1
                )
                return cls(threshold, bands, rows, multipliers)
        raise ValueError(f"{max_hashes} hashes cannot reach a recall of {recall}")

    def sketch(self, values: np.ndarray) -> bytes:
        return (
            np.multiply.outer(values.astype(np.uint32), self.multipliers)
            .min(axis=0)
            .astype(np.uint16)
            .tobytes()
        )

    def postings(self, sketches: DataFrame) -> DataFrame:
        width = 2 * self.rows
        keys = [
            xxhash64(lit(band), substring("sketch", band * width + 1, width))
            for band in range(self.bands)
        ]
        return sketches.select("id", explode(array(*keys)).alias("key"))

    def spare_keys(self, set_size: Column) -> Column:
        return lit(0)

    def close(self, sketches: Sequence[bytes]) -> Matcher:
        """Build a filter that estimates similarity as the fraction of matching MinHash values."""
        signatures = np.frombuffer(b"".join(sketches), np.uint16).reshape(
            len(sketches), -1
        )
        min_matches = signatures.shape[1] * float(self.threshold) / 2
        return (
            lambda query, candidates: (signatures[candidates] == signatures[query]).sum(
                axis=1
            )
            >= min_matches
        )
