"""As-of matching: match each row to the candidate row in its group that is closest in time.

Rows are never joined pairwise. Time is bucketed into slices of an hour or twice the tolerance, whichever is longer,
with one window partition per group and slice. Candidates near a slice boundary are replicated to the adjacent slice.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    desc_nulls_last,
    explode,
    last,
    least,
    sequence,
    struct,
    when,
)

from meterline.functions.clock import HOUR, seconds, time_bucket_index


def match_nearest(
    df: DataFrame,
    *,
    by: Sequence[str],
    time: str,
    is_candidate: Column,
    value: str,
    within_secs: int,
) -> DataFrame:
    """Match each non-candidate row to its group's nearest candidate in time, preferring the earlier one on a tie.

    Adds `match_time` and `match_value`, which are null if no candidate is within `within_secs`. Among candidates
    with the same timestamp, the smallest `value` is used.
    """

    def time_diff(candidate_col: str) -> Column:
        return F.abs(col(candidate_col)["time"] - col(time))

    with_candidates = _offer(
        df, time, is_candidate, value, back_secs=within_secs, ahead_secs=within_secs
    ).withColumns(
        {
            "_before": _last_seen_candidate(by, asc(time)),
            "_after": _last_seen_candidate(by, desc(time)),
        }
    )
    use_before = time_diff("_before") <= least(
        time_diff("_after"), seconds(within_secs)
    )
    match = when(use_before, col("_before")).when(
        time_diff("_after") <= seconds(within_secs), col("_after")
    )
    return _select_matches(with_candidates, df.columns, match)


def match_next(
    df: DataFrame,
    *,
    by: Sequence[str],
    time: str,
    is_candidate: Column,
    value: str,
    within_secs: int,
) -> DataFrame:
    """Like `match_nearest`, but only consider candidates at or after the row's time."""
    bucketed = _offer(
        df, time, is_candidate, value, back_secs=within_secs, ahead_secs=0
    )
    with_candidates = bucketed.withColumn(
        "_after", _last_seen_candidate(by, desc(time))
    )
    within_tolerance = col("_after.time") <= col(time) + seconds(within_secs)
    return _select_matches(
        with_candidates, df.columns, when(within_tolerance, col("_after"))
    )


def _offer(
    df: DataFrame,
    time: str,
    is_candidate: Column,
    value: str,
    back_secs: int,
    ahead_secs: int,
) -> DataFrame:
    """Assign each row a `_slice`, and replicate candidates, with an `_offer` struct, to every slice they can match."""
    slice_secs = max(HOUR, 2 * back_secs, 2 * ahead_secs)

    def slice_index(offset_secs: int) -> Column:
        return time_bucket_index(
            col(time) + seconds(when(is_candidate, offset_secs).otherwise(0)),
            slice_secs,
        )

    candidate = when(
        is_candidate, struct(col(time).alias("time"), col(value).alias("value"))
    )
    slices = sequence(slice_index(-back_secs), slice_index(ahead_secs))
    return df.withColumn("_offer", candidate).withColumn("_slice", explode(slices))


def _last_seen_candidate(by: Sequence[str], sort_order: Column) -> Column:
    """Return the last non-null `_offer` up to the current row, with the slice ordered by `sort_order`."""
    window = Window.partitionBy(*by, "_slice").orderBy(
        sort_order, desc_nulls_last("_offer")
    )
    return last("_offer", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _select_matches(df: DataFrame, columns: Sequence[str], match: Column) -> DataFrame:
    match_cols = (match[field].alias(f"match_{field}") for field in ("time", "value"))
    return df.filter(col("_offer").isNull()).select(*columns, *match_cols)
