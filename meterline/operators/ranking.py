"""Top-n selections, dense ranks and medians."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    dense_rank,
    desc,
    isnan,
    lit,
    nanvl,
    row_number,
    when,
)

from meterline.functions.numbers import magnitude_bucket
from meterline.operators.joins import join_null_safe
from meterline.operators.running import add_running_totals

_RANK_RESOLUTION = 1024
_MEDIAN_RESOLUTION = 64


def filter_top_distinct(
    df: DataFrame, value_col: str, n: int, *, by: str | None = None
) -> DataFrame:
    """Keep the rows with one of the `n` highest distinct values, overall or in each of a few large groups.

    All ties are kept and their count is unbounded, so the rows are never ranked. The n-th distinct value is
    used as a filter instead, which Spark pushes below joins and shuffles. One cutoff per group is broadcast,
    so `by` must have known, low cardinality. Null values are excluded.
    """
    group_cols = [by] if by else []
    value = col(value_col)
    distinct_values = (
        df.select(*group_cols, value.alias("_value"))
        .filter(col("_value").isNotNull())
        .distinct()
    )
    # NaN sorts highest, but Parquet statistics ignore it, so no file may be skipped when NaN could be present.
    if not by:
        cutoff = distinct_values.orderBy(desc("_value")).limit(n).agg(F.min("_value"))
        return df.filter((value >= cutoff.scalar()) | isnan(value))

    top_values = top_n_per_group(
        distinct_values, n, by=group_cols, order=[desc("_value")]
    )
    min_cutoff = top_values.agg(
        when(isnan(F.max("_value")), -math.inf).otherwise(F.min("_value"))
    )
    cutoffs = top_values.groupBy(by).agg(F.min("_value").alias("_cutoff"))
    candidates = join_null_safe(
        df.filter(value >= min_cutoff.scalar()), broadcast(cutoffs), group_cols
    )
    return candidates.filter(value >= col("_cutoff")).drop("_cutoff")


def filter_top_distinct_in_small_groups(
    df: DataFrame, value: Column, n: int, *, by: Sequence[str]
) -> DataFrame:
    """Like `filter_top_distinct`, for any number of groups that each fit in one task. Nulls rank last."""
    rank = dense_rank().over(Window.partitionBy(*by).orderBy(value.desc()))
    return df.withColumn("_rank", rank).filter(col("_rank") <= n).drop("_rank")


def top_n_per_group(
    df: DataFrame, n: int, *, by: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first `n` rows of each group, with the row number in `position`.

    For `n` up to 1000, Spark limits each group to `n` rows per task before the shuffle.
    """
    position = row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("position", position).filter(col("position") <= n)


def add_dense_rank(
    df: DataFrame, value_col: str, *, by: Sequence[str], name: str = "rank"
) -> DataFrame:
    """Add each row's dense rank within its group, by `value_col` descending. Null values get a null rank.

    The rank is a running count of the distinct values, computed in narrow value buckets, so neither a large
    group nor a large set of ties is sorted in a single task.
    """
    ranks = add_running_totals(
        df.select(*by, value_col).filter(col(value_col).isNotNull()).distinct(),
        {name: lit(1)},
        by=by,
        order=[desc(value_col)],
        slice_by=nanvl(-magnitude_bucket(col(value_col), _RANK_RESOLUTION), lit(None)),
    )
    return join_null_safe(
        df, ranks.withColumn(name, col(name).cast("int")), [*by, value_col], "left"
    )


def exact_median(
    df: DataFrame,
    value_col: str,
    *,
    by: Sequence[str],
    name: str = "median",
    repeats: str | None = None
) -> DataFrame:
    """Compute the exact median of each group's non-null values, averaging the middle two for an even count.

    A histogram locates the bucket that contains the median, and only that bucket's distinct values are sorted.
    For pre-aggregated input, `repeats` names the column that holds each row's frequency.
    """
    contains_median = (col("_through") - col("_rows") <= col("_half")) & (
        col("_half") <= col("_through")
    )
    value_counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*by, value_col)
        .agg((F.sum(repeats) if repeats else count("*")).alias("_rows"))
        .withColumn("_band", magnitude_bucket(col(value_col), _MEDIAN_RESOLUTION))
    )
    window = Window.partitionBy(*by)
    median_buckets = (
        value_counts.groupBy(*by, "_band")
        .agg(F.sum("_rows").alias("_rows"))
        .withColumns(
            {
                "_through": F.sum("_rows").over(window.orderBy("_band")),
                "_half": F.sum("_rows").over(window) / 2,
            }
        )
        .filter(contains_median)
        .select(
            *by, "_band", "_half", (col("_through") - col("_rows")).alias("_before")
        )
    )
    bucket_window = Window.partitionBy(*by, "_band").orderBy(value_col)
    return (
        join_null_safe(value_counts, median_buckets, [*by, "_band"])
        .withColumn("_through", col("_before") + F.sum("_rows").over(bucket_window))
        .filter(contains_median)
        .groupBy(*by)
        .agg(avg(value_col).alias(name))
    )
