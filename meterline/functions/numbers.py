"""Helpers for ordering and comparing floating-point values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expm1, greatest, least, lit, log1p, rint, signum


def round_for_comparison(amount: Column | str) -> Column:
    """Round a sum to six decimal places so that Spark's summation order does not affect ties."""
    return F.round(amount, 6)


def is_finite(value: Column) -> Column:
    """Return whether `value` is finite: false for NaN and infinities, null for null input."""
    return F.abs(value) < float("inf")


def magnitude_bucket(value: Column, resolution: int) -> Column:
    """Return a log-scale bucket index, non-decreasing in `value`. Relative bucket width is about 1/`resolution`.

    Buckets allow range partitioning without scanning the data, and the bucket count is bounded by the
    range of a double.
    """
    return signum(value) * rint(log1p(F.abs(value)) * resolution)


def bucket_midpoint(bucket: Column, resolution: int) -> Column:
    """Return the value at the log-scale midpoint of a `magnitude_bucket`."""
    return signum(bucket) * expm1(F.abs(bucket) / resolution)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp `value` to [`low`, `high`]. NaN becomes `high` and null becomes `low`."""
    return least(greatest(value, lit(low)), lit(high))
