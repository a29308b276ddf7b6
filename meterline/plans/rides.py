"""Clean and join raw trip and fare records into rides, the wide table that the reports read."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from meterline.functions.rules import (
    MAX_TRIP_SECS,
    Rules,
    all_of,
    fare_rules,
    trip_rules,
)
from meterline.schemas import ID_COLUMNS, RIDE_KEY, UNUSED_TRIP_COLUMNS
from meterline.sources.tables import trim_column_names


def clean(df: DataFrame, rules: Rules, drop: Sequence[str] = ()) -> DataFrame:
    """Drop the `drop` columns if present, keep the records that pass all `rules`, and deduplicate.

    Columns are dropped first, so records that differ only in a dropped column count as duplicates. Each task
    deduplicates locally before the shuffle, so even a heavily duplicated record shuffles as one row per task.
    """
    return trim_column_names(df).drop(*drop).filter(all_of(rules.values())).distinct()


def clean_trips(trips: DataFrame, max_secs: int = MAX_TRIP_SECS) -> DataFrame:
    """Return deduplicated trips with a distance, a passenger and a plausible duration, minus flag and coordinates."""
    return clean(trips, trip_rules(max_secs), drop=UNUSED_TRIP_COLUMNS)


def valid_trips(trips: DataFrame) -> DataFrame:
    """Apply the `clean_trips` rules without deduplicating, which avoids a shuffle where duplicates do not matter."""
    return trim_column_names(trips).filter(all_of(trip_rules().values()))


def clean_fares(fares: DataFrame) -> DataFrame:
    """Return deduplicated fares with a positive total."""
    return clean(fares, fare_rules())


def join_halves(trips: DataFrame, fares: DataFrame) -> DataFrame:
    """Inner-join clean trips and fares on the ride key (many-to-many). Keys containing a null never match.

    The join uses a separate shuffle from deduplication so that adaptive query execution can split a hot key.
    """
    # Put the timestamp first because a sort-merge join resolves most comparisons on its first key.
    joined = trips.join(fares, ["pickup_datetime", *ID_COLUMNS])
    return joined.select(*RIDE_KEY, *joined.columns[len(RIDE_KEY) :])


def make_rides(trips: DataFrame, fares: DataFrame) -> DataFrame:
    """Clean raw trips and fares and join them."""
    return join_halves(clean_trips(trips), clean_fares(fares))
