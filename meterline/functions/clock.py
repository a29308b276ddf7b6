"""Wall-clock arithmetic that is independent of the session time zone.

`date_trunc`, `unix_timestamp` and `timestampdiff` first convert a TIMESTAMP_NTZ to an instant, which shifts
timestamps in the daylight saving time gap. These helpers treat every day as 24 hours in any session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor, lit

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def _calendar_origin() -> Column:
    return expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")


def seconds(num_seconds: Column | int) -> Column:
    """Convert a whole number of seconds to an interval that can be added to a timestamp."""
    return lit(num_seconds).cast("long").cast("interval second")


def seconds_since_origin(timestamp: Column) -> Column:
    """Return the number of whole seconds from 0001-01-01 00:00:00 to `timestamp`."""
    return (timestamp.cast("timestamp_ntz") - _calendar_origin()).cast("long")


def time_bucket_index(timestamp: Column, bucket_secs: int) -> Column:
    """Return the index of the fixed-width time bucket containing `timestamp`."""
    return floor(seconds_since_origin(timestamp) / bucket_secs)


def time_bucket_start(bucket_index: Column, bucket_secs: int) -> Column:
    """Return the start timestamp of the given time bucket."""
    return _calendar_origin() + seconds(bucket_index * bucket_secs)


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate `timestamp` to the start of the hour."""
    return time_bucket_start(time_bucket_index(timestamp, HOUR), HOUR)
