"""Join and union helpers that the DataFrame API does not provide."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from meterline.functions.rules import all_of
from meterline.sources.scratch import materialise

# Maximum number of 64-bit hashes to broadcast: 16 MB before hash table overhead.
_BROADCAST_HASHES = 2_000_000
# Up to this many hashes are broadcast directly, as pruning them first is not worth a shuffle.
_FEW_HASHES = 500_000
# Approximate cost of materialising and shuffling a full row, relative to a single hash.
_HASHES_PER_ROW = 8
# Target number of input rows, counted before filtering, per output partition.
_ROWS_PER_TASK = 500_000


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join with null-safe equality. Join keys appear once in the result."""
    right_keys = {name: f"_right_{name}" for name in on}
    condition = all_of(
        col(left_key).eqNullSafe(col(right_key))
        for left_key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def prefilter_by_hash(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the `rows` that match a row of `keys` on all its columns (null-safe), possibly with false positives.

    A broadcast semi join on the key hashes avoids shuffling full rows. If there are many hashes, a hash-only shuffle
    first prunes them to those on both sides; if there are still too many to broadcast, all rows are returned.
    The caller must do the exact comparison.
    """
    key_hash = xxhash64(
        *(col(name).cast(rows.schema[name].dataType) for name in keys.columns)
    )
    hashes, count = _materialise_with_count(
        keys.select(key_hash.alias("_hash")).distinct()
    )
    if count > _FEW_HASHES:
        hashes, count = _materialise_with_count(
            rows.select(key_hash.alias("_hash"))
            .distinct()
            .join(hashes, "_hash", "left_semi")
        )
    if count > _BROADCAST_HASHES:
        return rows
    return materialise(
        rows.join(broadcast(hashes), key_hash == col("_hash"), "left_semi")
    )


def _materialise_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialise `df` as a temporary table and return it with the row count observed during the write."""
    observation = Observation()
    return (
        materialise(df.observe(observation, F.count("*").alias("rows"))),
        observation.get["rows"],
    )


def prefilter_by_slot(
    rows: DataFrame,
    keys: DataFrame,
    slot: Column,
    key_counts: DataFrame,
    stored_by: str,
) -> DataFrame:
    """Like `prefilter_by_hash`, for rows that can only match within the same non-null time `slot`.

    If a slot has few `rows` and many `keys`, passing its rows through unfiltered is cheaper than filtering by hash.
    Only per-slot statistics, for the slots present on both sides, are collected to the driver.
    The `count` column of `key_counts` must sum to the number of `keys` rows in each slot.

    `stored_by` is the partition column of `rows`. It must have one non-null value per slot and is dropped from the
    result. Both the passthrough and the hash-filtered scan use it for partition pruning.
    """
    row_slots = rows.select(slot.alias("slot"), lit(1).alias("held"), stored_by)
    key_slots = key_counts.select(slot.alias("slot"), col("count").alias("sought"))
    combined = row_slots.unionByName(key_slots, allowMissingColumns=True)
    slot_counts = combined.groupBy("slot").agg(
        F.sum("held").alias("held"),
        F.sum("sought").alias("sought"),
        F.max(stored_by).cast("string").alias("folder"),
    )
    shared_slots = slot_counts.filter("held > 0 AND sought > 0").collect()
    if not shared_slots:
        return rows.drop(stored_by).limit(0)
    passthrough_slots = [
        stats for stats in shared_slots if stats.held * _HASHES_PER_ROW <= stats.sought
    ]
    hash_slots = [
        stats for stats in shared_slots if stats.held * _HASHES_PER_ROW > stats.sought
    ]

    def filter_to_slots(df: DataFrame, slots: list[Row]) -> DataFrame:
        # A SQL string passes thousands of literals to the JVM in a single call.
        slot_ids = ", ".join(str(stats.slot) for stats in slots)
        return (
            df.withColumn("_slot", slot).filter(f"_slot IN ({slot_ids})").drop("_slot")
        )

    def scan_slots(slots: list[Row]) -> DataFrame:
        partition_filter = (
            col(stored_by).cast("string").isin({stats.folder for stats in slots})
        )
        return filter_to_slots(rows.filter(partition_filter).drop(stored_by), slots)

    candidates = (
        [materialise(scan_slots(passthrough_slots))] if passthrough_slots else []
    )
    if hash_slots:
        candidates.append(
            prefilter_by_hash(scan_slots(hash_slots), filter_to_slots(keys, hash_slots))
        )
    # The candidates span as many files as the input did. Many tiny partitions make a range shuffle sample twice.
    return union_all(candidates).coalesce(
        math.ceil(sum(stats.held for stats in shared_slots) / _ROWS_PER_TASK)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)
