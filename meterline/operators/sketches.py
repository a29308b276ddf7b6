"""Approximate aggregations that merge sketches in two stages.

Each task builds one sketch per group. A single-stage aggregation shuffles all of a group's sketches to one task,
which can mean hundreds of thousands of sketches on a large input.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    floor,
    percentile_approx,
    spark_partition_id,
    struct,
    when,
)

FAN_IN = 1000


def partial_group_by(
    df: DataFrame, *by: Column | str, fan_in: int = FAN_IN
) -> GroupedData:
    """Group for partial aggregation, producing one row per group for every `fan_in` input partitions."""
    return df.withColumn("_part", floor(spark_partition_id() / fan_in)).groupBy(
        *by, "_part"
    )


def approx_quantiles(
    df: DataFrame,
    measures: Sequence[str],
    probabilities: Sequence[float],
    *,
    by: Sequence[str],
    rank_error: float,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Return the non-null count (`rows`) and an array of `quantiles` at `probabilities` per group and `measure`.

    Each partial group is summarised as evenly spaced quantiles weighted by its row count, and the final quantiles
    are computed from these summaries. The sketch and the spacing each account for half of `rank_error`.
    """
    num_points = math.ceil(1 / rank_error)
    grid_sql = ", ".join(f"{(i + 0.5) / num_points}D" for i in range(num_points))

    def summarise_measure(name: str) -> Column:
        values = percentile_approx(
            col(name).cast("double"), expr(f"array({grid_sql})"), 2 * num_points
        )
        return struct(count(name).alias("weight"), values.alias("values")).alias(name)

    window = Window.partitionBy(*by, "measure")
    cumulative_fraction = F.sum("_weight").over(window.orderBy("_value")) / F.sum(
        "_weight"
    ).over(window)
    quantiles = (
        F.min(when(col("_reached") >= p, col("_value"))) for p in probabilities
    )
    return (
        partial_group_by(df, *by, fan_in=fan_in)
        .agg(*map(summarise_measure, measures))
        .unpivot(list(by), list(measures), "measure", "_found")
        .select(
            *by,
            "measure",
            col("_found.weight").alias("_weight"),
            explode("_found.values").alias("_value"),
        )
        .withColumn("_reached", cumulative_fraction)
        .groupBy(*by, "measure")
        .agg(
            expr(f"sum(_weight) div {num_points}").alias("rows"),
            array(*quantiles).alias("quantiles"),
        )
    )
