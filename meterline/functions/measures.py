"""Row-level derived columns for trips, fares and rides."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, dayofweek, expr, hour, to_date, try_divide, when

from meterline.functions.clock import HOUR, seconds

# Spark `dayofweek` values: 1 is Sunday, 7 is Saturday.
WEEKEND_DAYS = (1, 7)
# The `payment_type` code for card payments.
CARD_PAYMENT_TYPE = "CRD"
# Cost-per-mile comparisons only include rides longer than this distance.
LONGER_RIDE_MILES = 5


def pickup_date() -> Column:
    """Return the pickup date."""
    return to_date("pickup_datetime")


def pickup_hour() -> Column:
    """Return the pickup hour of day (0-23)."""
    return hour("pickup_datetime")


def ride_end() -> Column:
    """Compute the ride end time from the metered duration, which is more reliable than the drop-off timestamp."""
    return col("pickup_datetime") + seconds(col("trip_time_in_secs"))


def is_weekend(
    timestamp: Column | str = "pickup_datetime", days: Sequence[int] = WEEKEND_DAYS
) -> Column:
    """Return whether `timestamp` falls on one of the weekend `days`."""
    return dayofweek(timestamp).isin(*days)


def paid_by_card(card_code: str = CARD_PAYMENT_TYPE) -> Column:
    """Return whether the payment type exactly matches `card_code`."""
    return col("payment_type") == card_code


def untipped() -> Column:
    """Return whether the tip is exactly zero, or null if `tip_amount` is null."""
    return col("tip_amount") == 0


def has_tolls() -> Column:
    """Return whether tolls were charged, or null if `tolls_amount` is null."""
    return col("tolls_amount") > 0


def speed_mph() -> Column:
    """Compute the average speed in miles per hour."""
    return try_divide(col("trip_distance"), col("trip_time_in_secs") / HOUR)


def cost_per_mile() -> Column:
    """Compute the total amount charged per mile."""
    return try_divide("total_amount", "trip_distance")


def itemised_total() -> Column:
    """Sum the five fare components that should add up to `total_amount`."""
    return expr("fare_amount + surcharge + mta_tax + tip_amount + tolls_amount")


def distance_band(short_threshold: float = 2, long_threshold: float = 10) -> Column:
    """Classify distance as 'Short', 'Medium' or 'Long'. 'Medium' includes both thresholds; null maps to 'Long'."""
    miles = col("trip_distance")
    return (
        when(miles < short_threshold, "Short")
        .when(miles <= long_threshold, "Medium")
        .otherwise("Long")
    )


def rate_class() -> Column:
    """Return the rate code if it is valid (1-5), or 0 if it is invalid or null."""
    return when(col("rate_code").between(1, 5), col("rate_code")).otherwise(0)
