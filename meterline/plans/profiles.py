"""Column profiling of the inputs, and drift detection between a delivery and the stored data.

Both start by computing value counts for all columns in one pass, so a very common value shuffles as one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    inline,
    isnan,
    lit,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import NumericType, StructField, TimestampNTZType

from meterline.functions.numbers import is_finite, magnitude_bucket
from meterline.functions.rules import all_not_null
from meterline.operators.joins import join_null_safe, union_all
from meterline.operators.ranking import exact_median
from meterline.operators.running import add_running_totals
from meterline.plans.rides import clean_fares, clean_trips
from meterline.sources.scratch import materialise

MONITORED_TRIP_COLUMNS = (
    "passenger_count",
    "trip_time_in_secs",
    "trip_distance",
    "rate_code",
)
MONITORED_FARE_COLUMNS = (
    "fare_amount",
    "surcharge",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "total_amount",
    "payment_type",
)

# Monitored columns whose values are unordered.
_CATEGORICAL_COLUMNS = ("rate_code", "payment_type")
_VALUE_TYPES = {"number": "double", "time": "timestamp_ntz", "text": "string"}
_BAND_RESOLUTION = 64

TripsAndFares = tuple[DataFrame, DataFrame]


def _column_value_struct(name: str, kind: str) -> Column:
    """Build a struct of a column's name and value, with the value in the `kind` field (`number`, `time` or `text`)."""
    fields = (
        (col(name) if key == kind else lit(None)).cast(dtype).alias(key)
        for key, dtype in _VALUE_TYPES.items()
    )
    return struct(lit(name).alias("column_name"), *fields)


def _get_value_kind(field: StructField) -> str:
    if isinstance(field.dataType, NumericType):
        return "number"
    return "time" if isinstance(field.dataType, TimestampNTZType) else "text"


def column_profile(**datasets: DataFrame) -> DataFrame:
    """Profile each column of each dataset: row count, null count, exact distinct count and top value frequency.

    Numeric columns also get the min, max and exact median of their finite values; timestamps get their min and max.
    """
    group_cols = ["dataset", "column_name"]
    row_count = col("rows")

    def unpivot_columns(dataset: str, df: DataFrame) -> DataFrame:
        values = df.select(
            inline(
                array(
                    *(
                        _column_value_struct(field.name, _get_value_kind(field))
                        for field in df.schema
                    )
                )
            )
        )
        # Zero-weight placeholder rows keep the columns of an empty table in the profile.
        placeholders = df.sparkSession.range(1, numPartitions=1).select(
            explode(lit(df.columns)).alias("column_name"), lit(0).alias("rows")
        )
        weighted = values.withColumn("rows", lit(1)).unionByName(
            placeholders, allowMissingColumns=True
        )
        return weighted.withColumn("dataset", lit(dataset))

    unpivoted = union_all(
        unpivot_columns(dataset, df) for dataset, df in datasets.items()
    )
    counts = materialise(
        unpivoted.groupBy(*group_cols, *_VALUE_TYPES).agg(
            F.sum(row_count).alias("rows")
        )
    )
    counts = counts.withColumn("finite", when(is_finite(col("number")), col("number")))
    has_value = all_not_null("number") | all_not_null("time") | all_not_null("text")
    profile = counts.groupBy(*group_cols).agg(
        F.sum(row_count).alias("row_count"),
        F.sum(when(has_value, 0).otherwise(row_count)).alias("nulls"),
        count_if(has_value).alias("distinct_values"),
        F.max(when(has_value, row_count).otherwise(0)).alias("top_count"),
        F.min("finite").alias("min_value"),
        F.max("finite").alias("max_value"),
        F.min("time").alias("earliest"),
        F.max("time").alias("latest"),
    )
    medians = exact_median(
        counts, "finite", by=group_cols, name="median_value", repeats="rows"
    )
    return profile.join(medians, group_cols, "left").select(
        *profile.columns[:-3], "median_value", *profile.columns[-3:]
    )


def delivery_drift(stored: TripsAndFares, delivered: TripsAndFares) -> DataFrame:
    """Measure drift between cleaned delivered and stored values, from 0 to 1, per vendor and monitored column.

    Both inputs are raw trips and fares. For numeric columns, `drift` is the Kolmogorov-Smirnov statistic (the largest
    gap between the two CDFs). For categorical columns, it is the total variation distance (the share of values that
    would have to change). Nulls and NaN are ignored, and drift is null if either side has no values. The result is
    exact. Cumulative counts are computed in narrow value buckets, so no task sorts a vendor's entire column.
    """
    group_cols = ["vendor_id", "column_name"]
    sides = {"stored": stored, "delivered": delivered}
    feed_specs = [
        (clean_trips, MONITORED_TRIP_COLUMNS),
        (clean_fares, MONITORED_FARE_COLUMNS),
    ]

    def unpivot_columns(side: str, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        values = array(
            *(
                _column_value_struct(
                    name, "text" if name in _CATEGORICAL_COLUMNS else "number"
                )
                for name in columns
            )
        )
        return df.select(lit(side).alias("side"), "vendor_id", inline(values))

    counts = materialise(
        union_all(
            unpivot_columns(side, clean_fn(df), columns)
            for side, datasets in sides.items()
            for df, (clean_fn, columns) in zip(datasets, feed_specs)
        )
        .filter(all_not_null("text") | (all_not_null("number") & ~isnan("number")))
        .groupBy(*group_cols, "number", "text")
        .agg(*(count_if(col("side") == side).alias(side) for side in sides))
    )
    totals = materialise(
        counts.groupBy(*group_cols).agg(
            *(F.sum(side).alias(f"{side}_values") for side in sides)
        )
    )
    cumulative = add_running_totals(
        counts.filter(all_not_null("number")),
        {side: col(side) for side in sides},
        by=group_cols,
        order=["number"],
        slice_by=magnitude_bucket(col("number"), _BAND_RESOLUTION),
    )
    abs_diff = F.abs(
        try_divide("stored", "stored_values")
        - try_divide("delivered", "delivered_values")
    )
    return (
        join_null_safe(
            cumulative.unionByName(counts.filter(all_not_null("text"))),
            totals,
            group_cols,
        )
        .groupBy(*totals.columns)
        .agg(
            when(col("column_name").isin(*_CATEGORICAL_COLUMNS), F.sum(abs_diff) / 2)
            .otherwise(F.max(abs_diff))
            .alias("drift")
        )
    )
