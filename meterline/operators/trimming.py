"""Iterative outlier removal (sigma clipping), exact for groups of any size."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, when
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructType

from meterline.functions.numbers import bucket_midpoint, magnitude_bucket
from meterline.operators.joins import join_null_safe, union_all
from meterline.schemas import schema_of
from meterline.sources.scratch import materialise

_TRIM_STATE_SCHEMA = schema_of(
    removed=LongType(),
    kept=LongType(),
    mean=DoubleType(),
    low=DoubleType(),
    high=DoubleType(),
    settled=BooleanType(),
)


def trim_outliers(
    df: DataFrame,
    value_col: str,
    *,
    by: Sequence[str],
    deviations: float = 3.0,
    tolerance: float = 1e-9,
    resolution: int = 16_384,
) -> DataFrame:
    """Remove values more than `deviations` standard deviations plus `tolerance` from their group's mean,
    repeating until convergence. Returns each group's non-null count (`rows`), its retained count (`kept`), and
    the `mean`, `low` and `high` of the retained values.

    Each pass over the distinct values builds one histogram per group, with a size bounded by `resolution`.
    Clipping iterates on the histogram while the bounds fall between buckets. Another pass is needed only when a
    bound falls inside a bucket, so the result is exact and takes far fewer passes than iterations.
    """
    value_counts = materialise(
        df.filter(col(value_col).isNotNull())
        .groupBy(*by, col(value_col).alias("_value"))
        .agg(count("*").alias("_rows"))
    )
    schema = StructType([*df.select(*by).schema, *_TRIM_STATE_SCHEMA])
    trim_histogram = _make_histogram_trimmer(list(by), deviations, tolerance)
    remaining = value_counts.withColumn("_inside", lit(True))
    results = []
    while True:
        state = materialise(
            _build_histogram(remaining, by, resolution)
            .groupBy(*by)
            .applyInArrow(trim_histogram, schema)
        )
        results.append(state.filter("settled"))
        unconverged = state.filter(~col("settled")).select(*by, "low", "high")
        if unconverged.isEmpty():
            break
        remaining = join_null_safe(value_counts, unconverged, by).withColumn(
            "_inside", col("_value").between(col("low"), col("high"))
        )
    total_rows = col("removed") + col("kept")
    return union_all(results).select(
        *by, total_rows.alias("rows"), "kept", "mean", "low", "high"
    )


def _build_histogram(
    value_counts: DataFrame, by: Sequence[str], resolution: int
) -> DataFrame:
    """Compute each bucket's count, range, mean and sum of squared deviations.

    Sums are centred on the bucket midpoint for numerical stability.
    """
    midpoint = bucket_midpoint(col("_band"), resolution)
    offset = col("_value") - midpoint
    row_count = F.sum("_rows")
    first_moment = F.sum(col("_rows") * offset)
    is_constant = F.min("_value") == F.max("_value")
    sum_sq_dev = (
        F.sum(col("_rows") * offset * offset) - first_moment * first_moment / row_count
    )
    return (
        value_counts.withColumn(
            "_band", when(col("_inside"), magnitude_bucket(col("_value"), resolution))
        )
        .groupBy(*by, "_inside", "_band")
        .agg(
            row_count.alias("_rows"),
            F.min("_value").alias("_low"),
            F.max("_value").alias("_high"),
            when(is_constant, F.min("_value"))
            .otherwise(midpoint + first_moment / row_count)
            .alias("_mean"),
            when(is_constant, 0.0)
            .otherwise(greatest(sum_sq_dev, lit(0.0)))
            .alias("_scatter"),
        )
    )


def _make_histogram_trimmer(
    by: list[str], deviations: float, tolerance: float
) -> Callable[[pa.Table], pa.Table]:
    """Return a function that trims one group's histogram.

    The closure is serialised by value, so executors do not need this package installed.
    """

    def trim_histogram(histogram: pa.Table) -> pa.Table:
        retained, counts, low, high, bucket_means, sum_sq_dev = (
            histogram[name].to_numpy()
            for name in ("_inside", "_rows", "_low", "_high", "_mean", "_scatter")
        )
        with np.errstate(invalid="ignore", over="ignore"):
            while True:
                retained_count = int(counts[retained].sum())
                mean = np.sum((counts * bucket_means)[retained]) / retained_count
                variance = (
                    np.sum((sum_sq_dev + counts * (bucket_means - mean) ** 2)[retained])
                    / retained_count
                )
                threshold = deviations * np.sqrt(variance) + tolerance
                lower_bound, upper_bound = mean - threshold, mean + threshold
                has_outliers = retained & ((low < lower_bound) | (high > upper_bound))
                fully_outside = retained & ((high < lower_bound) | (low > upper_bound))
                if not has_outliers.any() or (has_outliers != fully_outside).any():
                    break
                retained = retained & ~fully_outside
        min_value = np.fmin.reduce(low[retained])
        max_value = high[retained].max()
        state = {
            "removed": int(counts.sum()) - retained_count,
            "kept": retained_count,
            "mean": float(mean),
            "low": float(
                np.fmax(min_value, lower_bound) if has_outliers.any() else min_value
            ),
            "high": float(
                np.fmin(max_value, upper_bound) if has_outliers.any() else max_value
            ),
            "settled": not has_outliers.any(),
        }
        return pa.table(
            {
                **{name: histogram[name][:1] for name in by},
                **{name: [x] for name, x in state.items()},
            }
        )

    return trim_histogram
