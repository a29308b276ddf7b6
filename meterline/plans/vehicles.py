"""Vehicle utilisation, peak demand and empty legs between trips."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    hour,
    inline,
    lit,
    mean,
    struct,
    when,
)

from meterline.functions.clock import DAY, HOUR, MINUTE, seconds_since_origin
from meterline.functions.geo import (
    CELLS_PER_DEGREE,
    SERVICE_AREA,
    BoundingBox,
    grid_cell_index,
    haversine_miles,
)
from meterline.functions.measures import ride_end
from meterline.functions.rules import MAX_TRIP_SECS, all_not_null
from meterline.operators.intervals import daily_coverage, hourly_load
from meterline.operators.nearest import match_next
from meterline.plans.rides import valid_trips


def vehicle_daily_utilisation(clean_trips: DataFrame) -> DataFrame:
    """Compute occupied time per vehicle and date. Overlaps count once, and trips are split at midnight."""
    trips = clean_trips.filter(all_not_null("medallion", "pickup_datetime"))
    return (
        daily_coverage(
            trips,
            by=["medallion"],
            start="pickup_datetime",
            length_secs="trip_time_in_secs",
        )
        .withColumnsRenamed({"intervals": "trips", "covered_secs": "occupied_secs"})
        .withColumn("occupied_percent", 100 * col("occupied_secs") / DAY)
    )


def hourly_peak_load(clean_trips: DataFrame) -> DataFrame:
    """Count the `trips` active during each clock hour, with their average and peak concurrency.

    The peak is the minimum number of vehicles needed in that hour, which a pickup count does not show.
    """
    trips = clean_trips.filter(all_not_null("pickup_datetime"))
    load = hourly_load(trips, start="pickup_datetime", length_secs="trip_time_in_secs")
    return load.withColumnsRenamed({"hour": "time_hr", "intervals": "trips"})


def empty_legs(
    trips: DataFrame,
    max_wait_secs: int = HOUR,
    area: BoundingBox = SERVICE_AREA,
    tolerance_secs: int = MINUTE,
) -> DataFrame:
    """Compute `wait_secs` and `empty_miles` from each valid raw trip's drop-off in `area` to the next pickup.

    The next pickup is the vehicle's first after the trip's own pickup, so it may precede the drop-off. An overlap of up
    to `tolerance_secs` gives a wait of 0, to allow for terminals that report whole minutes; a larger overlap gives a
    negative wait. Both values are null if there is no pickup within `max_wait_secs`, e.g. at the end of a shift.
    `empty_miles` is the straight-line distance, and is null if the pickup has no valid position.
    """
    pickup_time = col("pickup_datetime")

    def build_stop(end: str, time: Column, free_at: Column) -> Column:
        return struct(
            time.alias("time"), free_at.alias("free_at"), area.place(end).alias("place")
        )

    pickup = build_stop("pickup", pickup_time, lit(None).cast("timestamp_ntz"))
    dropoff = build_stop(
        "dropoff", pickup_time + expr("INTERVAL 1 MICROSECOND"), ride_end()
    )
    # A vehicle makes one stop at a time, so deduplicate stops. This also merges duplicate trips whose positions differ.
    stops = (
        valid_trips(trips)
        .filter(all_not_null("medallion", "pickup_datetime"))
        .select("medallion", inline(array(pickup, dropoff)))
        .groupBy("medallion", "time", "free_at")
        .agg(F.min("place").alias("place"))
    )
    lookahead_secs = MAX_TRIP_SECS + max_wait_secs
    legs = match_next(
        stops,
        by=["medallion"],
        time="time",
        is_candidate=~all_not_null("free_at"),
        value="place",
        within_secs=lookahead_secs,
    )
    gap = seconds_since_origin(col("match_time")) - seconds_since_origin(col("free_at"))
    return legs.filter(all_not_null("place")).select(
        "medallion",
        "free_at",
        "place.*",
        when(gap.between(-tolerance_secs, 0), 0)
        .when(gap <= max_wait_secs, gap)
        .alias("wait_secs"),
        when(
            gap <= max_wait_secs, haversine_miles(col("place"), col("match_value"))
        ).alias("empty_miles"),
    )


def wait_for_next_trip(
    legs: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Aggregate `empty_legs` by starting hour of day and grid cell: drop-offs, next pickups, and mean wait and miles.

    Pickups with a negative wait are not counted, because a vehicle still on a trip cannot have made them.
    """
    coordinates = {"x": col("longitude"), "y": col("latitude")}
    cell_indices = (
        grid_cell_index(degrees, cells_per_degree).alias(axis)
        for axis, degrees in coordinates.items()
    )
    has_next_pickup = col("wait_secs") >= 0
    return legs.groupBy(hour("free_at").alias("hour"), *cell_indices).agg(
        count("*").alias("dropoffs"),
        count_if(has_next_pickup).alias("hired_again"),
        *(
            mean(when(has_next_pickup, col(name))).alias(f"avg_{name}")
            for name in ("wait_secs", "empty_miles")
        ),
    )


def impossible_vehicle_moves(
    legs: DataFrame, max_speed_mph: float = 80, tolerance_secs: int = MINUTE
) -> DataFrame:
    """Return the `empty_legs` that have a negative wait or imply a speed above `max_speed_mph`.

    These suggest a cloned medallion or faulty GPS. `tolerance_secs` allows for terminals that report whole minutes.
    """
    wait = col("wait_secs")
    return legs.filter(
        (wait < 0)
        | (col("empty_miles") > max_speed_mph * (wait + tolerance_secs) / HOUR)
    )
