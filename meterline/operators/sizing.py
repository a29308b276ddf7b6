"""Choose the partition count for a shuffle by time slot, based on row counts."""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, lit, when

# Minimum row count that justifies a separate task and output file.
_MIN_ROWS = 20_000


class SlotLoad(NamedTuple):
    """A predicate for rows in skewed slots, and the number of `tasks` needed for the remaining rows."""

    tasks: int
    has_crowds: bool
    is_crowded: Column


def measure_slot_load(
    df: DataFrame,
    slot: Column,
    rows_per_task: int,
    rows_per_slot: int,
    *,
    repeats: str | None = None,
) -> SlotLoad:
    """Count rows per non-null `slot`, treating slots with more than `rows_per_slot` rows as skewed.

    Only the skewed slot IDs and the total count of the remaining rows are collected to the driver.
    For pre-aggregated input, `repeats` names the column that holds the row counts.
    """
    count = col("count")
    slot_counts = df.groupBy(slot.alias("slot")).agg(
        (F.sum(repeats) if repeats else F.count("*")).alias("count")
    )
    skewed_slots, unskewed_rows = slot_counts.agg(
        collect_list(when(count > rows_per_slot, col("slot"))),
        coalesce(F.sum(when(count <= rows_per_slot, count)), lit(0)),
    ).first()
    min_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism, unskewed_rows // _MIN_ROWS
    )
    return SlotLoad(
        max(1, min_tasks, math.ceil(unskewed_rows / rows_per_task)),
        bool(skewed_slots),
        slot.isin(skewed_slots),
    )
