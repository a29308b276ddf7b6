"""Single-pass pre-aggregation of rides, for reports that only need counts and means over a few groups.

Reports that aggregate with `ride_count` and `ride_mean` return the same rows from individual or pre-aggregated rides.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, grouping, mean, try_divide, when

from meterline.functions import measures
from meterline.functions.clock import truncate_to_hour

_RIDE_COUNT_COLUMN = "_count_rides"


def ride_totals(rides: DataFrame) -> DataFrame:
    """Aggregate counts and sums per vendor and payment type, by hour (`is_hourly`) and separately by ride category.

    Each grouping set covers all rides. Rides in a category have the same passenger count and toll flag and fall on the
    same side of the reports' default distance thresholds, so the minimum toll and distance can represent the group.
    """
    category_columns = {
        "has_tolls": measures.has_tolls(),
        "dist_cat": measures.distance_band(),
        "is_longer": col("trip_distance") > measures.LONGER_RIDE_MILES,
    }
    hourly_keys = ["vendor_id", "payment_type", "pickup_datetime"]
    category_keys = ["vendor_id", "payment_type", "passenger_count", *category_columns]
    categorised = rides.withColumns(
        {
            "pickup_datetime": truncate_to_hour(col("pickup_datetime")),
            **category_columns,
        }
    )
    return categorised.groupingSets(
        [hourly_keys, category_keys], *category_keys, "pickup_datetime"
    ).agg(
        (grouping("pickup_datetime") == 0).alias("is_hourly"),
        count("*").alias(_RIDE_COUNT_COLUMN),
        *(F.sum(amount).alias(name) for name, amount in _amount_columns().items()),
        *(
            count(amount).alias(f"_count_{name}")
            for name, amount in _amount_columns().items()
        ),
        *(F.min(name).alias(name) for name in ("tolls_amount", "trip_distance")),
    )


def ride_count(rides: DataFrame, condition: Column | None = None) -> Column:
    """Build a ride count aggregate, optionally filtered by `condition`, for rides or `ride_totals` output."""
    if _RIDE_COUNT_COLUMN in rides.columns:
        return F.sum(
            _RIDE_COUNT_COLUMN
            if condition is None
            else when(condition, col(_RIDE_COUNT_COLUMN)).otherwise(0)
        )
    return count("*") if condition is None else count_if(condition)


def ride_mean(rides: DataFrame, amount_name: str) -> Column:
    """Build an aggregate for the mean of `amount_name`, ignoring nulls, for rides or `ride_totals` output."""
    if _RIDE_COUNT_COLUMN in rides.columns:
        return try_divide(F.sum(amount_name), F.sum(f"_count_{amount_name}"))
    return mean(_amount_columns()[amount_name])


def _amount_columns() -> dict[str, Column]:
    return {
        "total_amount": col("total_amount"),
        "tip_amount": col("tip_amount"),
        "cost_per_mile": measures.cost_per_mile(),
    }
