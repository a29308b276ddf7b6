"""Clean, join and cluster by date in a single shuffle, for jobs that write trips and fares as well as the joined rides.

Records are range-partitioned by pickup time, which co-locates duplicates, the trip and fare of a ride, and the rows of
a date. Heavy duplication or a hot key would skew one partition, so the records are counted first, and those in hot
minutes use a separate shuffle for each step, as in `make_rides`.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    explode,
    inline,
    lit,
    struct,
    when,
)

from meterline.functions.clock import MINUTE, time_bucket_index, time_bucket_start
from meterline.functions.measures import pickup_date
from meterline.functions.rules import all_of, fare_rules, all_not_null
from meterline.operators.sizing import measure_slot_load
from meterline.plans.rides import join_halves, valid_trips
from meterline.schemas import CLEAN_TRIP_SCHEMA, FARE_SCHEMA, RIDE_KEY, RIDE_SCHEMA
from meterline.sources.scratch import materialise
from meterline.sources.tables import trim_column_names

_RECORDS_PER_TASK = 500_000
_CROWDED_MINUTE = 50_000
_TRIP_DETAILS = [name for name in CLEAN_TRIP_SCHEMA.names if name not in RIDE_KEY]
_FARE_DETAILS = [name for name in FARE_SCHEMA.names if name not in RIDE_KEY]


class PairingResult(NamedTuple):
    """Deduplicated trips and fares and their rides, clustered by date. A ride `is_known` if its trip and fare are."""

    trips: DataFrame
    fares: DataFrame
    rides: DataFrame


def union_trips_and_fares(
    trips: DataFrame, fares: DataFrame, *, known: bool = False, keep: Sequence[str] = ()
) -> DataFrame:
    """Union valid trips and fares without deduplicating. Rows with a null in the join key never match and are dropped.

    Input columns outside the ride schema are dropped unless listed in `keep`.
    """
    trips = valid_trips(trips).select(
        *CLEAN_TRIP_SCHEMA.names, *keep, lit(True).alias("is_trip")
    )
    fares = trim_column_names(fares).filter(all_of(fare_rules().values()))
    fares = fares.select(*FARE_SCHEMA.names, *keep, lit(False).alias("is_trip"))
    combined = trips.unionByName(fares, allowMissingColumns=True)
    return combined.filter(all_not_null(*RIDE_KEY)).withColumn("is_known", lit(known))


def count_by_minute(halves: DataFrame) -> DataFrame:
    """Return the record `count` for each non-empty minute, with the start of the minute as `pickup_datetime`."""
    counts = halves.groupBy(_pickup_minute_slot().alias("minute")).count()
    return counts.select(
        time_bucket_start(col("minute"), MINUTE).alias("pickup_datetime"), "count"
    )


def pair_trips_and_fares(
    halves: DataFrame, counts: DataFrame | None = None
) -> PairingResult:
    """Deduplicate the unioned trips and fares in `halves` and pair every trip with every fare that shares its key.

    A record `is_known` if any of its duplicates is. Keys with only known records may be omitted.
    Pass precomputed `counts`, with the schema of `count_by_minute`, to avoid an extra scan of the input.
    """
    sizing_df, weight_col = (halves, None) if counts is None else (counts, "count")
    load = measure_slot_load(
        sizing_df,
        _pickup_minute_slot(),
        _RECORDS_PER_TASK,
        _CROWDED_MINUTE,
        repeats=weight_col,
    )
    paired = _pair_within_groups(
        halves.filter(~load.is_crowded).repartitionByRange(
            load.tasks, "pickup_datetime"
        )
    )
    if not load.has_crowds:
        return paired
    joined = _pair_by_join(halves.filter(load.is_crowded))
    return PairingResult(
        *(
            regular.unionByName(_rebalance_by_date(skewed))
            for regular, skewed in zip(paired, joined)
        )
    )


def _pickup_minute_slot() -> Column:
    return time_bucket_index(col("pickup_datetime"), MINUTE)


def _deduplicate_records(halves: DataFrame) -> DataFrame:
    is_known = col("is_known")
    return halves.groupBy(*RIDE_SCHEMA.names, "is_trip").agg(
        bool_or(is_known).alias("is_known"), bool_or(~is_known).alias("is_delivered")
    )


def _pair_within_groups(halves: DataFrame) -> PairingResult:
    def collect_records(condition: Column, columns: list[str]) -> Column:
        return collect_list(when(condition, struct(*columns, "is_known")))

    list_aggs = [
        collect_records(col("is_trip"), _TRIP_DETAILS).alias("trips"),
        collect_records(~col("is_trip"), _FARE_DETAILS).alias("fares"),
    ]
    grouped = (
        _deduplicate_records(halves)
        .groupBy(*RIDE_KEY)
        .agg(*list_aggs, bool_or("is_delivered").alias("is_delivered"))
    )
    grouped = materialise(grouped.filter("is_delivered"), compact=True)
    pairs = grouped.withColumn("trip", explode("trips")).withColumn(
        "fare", explode("fares")
    )
    rides = pairs.select(
        *RIDE_KEY,
        *(f"trip.{name}" for name in _TRIP_DETAILS),
        *(f"fare.{name}" for name in _FARE_DETAILS),
        (col("trip.is_known") & col("fare.is_known")).alias("is_known"),
    )
    return PairingResult(
        grouped.select(*RIDE_KEY, inline("trips")),
        grouped.select(*RIDE_KEY, inline("fares")),
        rides,
    )


def _pair_by_join(halves: DataFrame) -> PairingResult:
    halves = materialise(_deduplicate_records(halves))
    trips = halves.filter("is_trip").select(*CLEAN_TRIP_SCHEMA.names, "is_known")
    fares = halves.filter(~col("is_trip")).select(*FARE_SCHEMA.names, "is_known")
    rides = join_halves(trips, fares.withColumnRenamed("is_known", "fare_is_known"))
    is_known = (col("is_known") & col("fare_is_known")).alias("is_known")
    return PairingResult(trips, fares, rides.select(*RIDE_SCHEMA.names, is_known))


def _rebalance_by_date(rows: DataFrame) -> DataFrame:
    return rows.withColumn("date", pickup_date()).hint("rebalance", "date").drop("date")
