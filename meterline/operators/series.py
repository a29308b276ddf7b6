"""Time series operators.

Inputs are already aggregated to one row per group and date or hour, so the time range bounds each window's size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    sequence,
    when,
)

from meterline.functions.clock import HOUR, time_bucket_index, time_bucket_start

# Gaps are exploded into chunks and then into hours, so arrays stay small even for a gap of thousands of years.
_HOURS_PER_CHUNK = 8192


def previous_value(value_col: str, *, by: Sequence[str] = (), order: str) -> Column:
    """Return the value from the group's previous row, regardless of any time gap, or null for the first row."""
    return lag(value_col).over(Window.partitionBy(*by).orderBy(order))


def moving_average(
    value_col: str, window_size: int, *, by: Sequence[str] = (), order: str
) -> Column:
    """Return the trailing mean over `window_size` rows including the current one (fewer at the start of a series)."""
    return avg(value_col).over(
        Window.partitionBy(*by)
        .orderBy(order)
        .rowsBetween(1 - window_size, Window.currentRow)
    )


def fill_missing_hours(
    df: DataFrame, count_col: str, *, by: Sequence[str] = (), hour: str
) -> DataFrame:
    """Add a row with `count_col` set to 0 for each missing hour between a group's first and last hour."""
    hour_index = time_bucket_index(col(hour), HOUR)
    next_hour_index = lead(hour_index).over(Window.partitionBy(*by).orderBy(hour))
    return (
        df.withColumn("_span", coalesce(next_hour_index - hour_index, lit(1)))
        .withColumn(
            "_from", explode(sequence(lit(0), col("_span") - 1, lit(_HOURS_PER_CHUNK)))
        )
        .withColumn(
            "_step",
            explode(
                sequence("_from", least(col("_from") + _HOURS_PER_CHUNK, "_span") - 1)
            ),
        )
        .select(
            *by,
            time_bucket_start(hour_index + col("_step"), HOUR).alias(hour),
            when(col("_step") == 0, col(count_col)).otherwise(0).alias(count_col),
        )
    )


def find_increasing_runs(
    df: DataFrame,
    value_col: str,
    *,
    by: Sequence[str],
    date: str,
    margin: float,
    step_over_gaps: bool
) -> DataFrame:
    """Split each daily series into maximal runs where each value exceeds the previous one by more than `margin`.

    A missing date ends a run unless `step_over_gaps` is set. Returns one row per run, with start_date, end_date,
    days, first_value and last_value.
    """
    window = Window.partitionBy(*by).orderBy(date)
    continues_run = col(value_col) > lag(value_col).over(window) + margin
    if not step_over_gaps:
        continues_run &= datediff(date, lag(date).over(window)) == 1
    return (
        df.withColumn("_starts", when(continues_run, 0).otherwise(1))
        .withColumn("_run", F.sum("_starts").over(window))
        .groupBy(*by, "_run")
        .agg(
            F.min(date).alias("start_date"),
            F.max(date).alias("end_date"),
            count("*").cast("int").alias("days"),
            F.min(value_col).alias("first_value"),
            F.max(value_col).alias("last_value"),
        )
        .drop("_run")
    )
