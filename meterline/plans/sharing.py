"""Find trips that could have shared a vehicle with another trip on a similar route at a similar time.

Each trip is a point in five dimensions: pickup time plus pickup and drop-off coordinates. One match is enough, so
pairs are never materialised. In dense areas, a single aggregation matches nearly all trips within their own small
grid cell. Only the remaining trips search neighbouring cells, using a semi join that stops at the first match.

Data is partitioned by time bucket, so trips are replicated to neighbouring cells after the shuffle rather than
before. Skewed buckets that are too large for one task are shuffled by cell instead.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    floor,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from meterline.functions.clock import truncate_to_hour, seconds_since_origin, seconds
from meterline.functions.geo import SERVICE_AREA, BoundingBox, haversine_miles
from meterline.functions.rules import all_of, all_not_null
from meterline.operators.sizing import measure_slot_load
from meterline.plans.rides import valid_trips
from meterline.schemas import CLEAN_TRIP_SCHEMA
from meterline.sources.scratch import materialise

_ENDS = ("pickup", "dropoff")
_EARTH_RADIUS_MILES = 3959
# Cell widths, as multiples of the match tolerance. All trips in a small cell are near each other, and a trip's search
# range overlaps few large cells.
_SMALL_CELL = 0.65
_LARGE_CELL = 4
# A vehicle with more trips than this in one large cell is treated as a hot key.
_CROWD = 16
# Time bucket width, in large cells.
_STRETCH = 3
# For these limits, a trip counts once per large cell that its search range overlaps on the time axis.
_TRIPS_PER_TASK = 200_000
_CROWDED_STRETCH = 400_000
# Number of salt values used to split the small cells of a skewed time bucket.
_PARTS = 256


def shareable_trips(
    trips: DataFrame,
    within_secs: int = 300,
    within_miles: float = 0.25,
    area: BoundingBox = SERVICE_AREA,
) -> DataFrame:
    """Return hourly counts of clean `trips` with both endpoints in `area`, plus shareable trip counts and miles.

    Two trips can share if they are in different vehicles, begin at most `within_secs` apart, and both their pickups and
    their drop-offs are at most `within_miles` apart. Deduplication keeps the minimum position for each endpoint.
    """
    trip = col("trip")
    axes = _scaled_coordinates(trip, within_secs, within_miles, area)

    def can_share(other: Column) -> Column:
        time_check = F.abs(trip["time"] - other["time"]) <= seconds(within_secs)
        # This cheap bounding-box check rejects most pairs before their haversine distances are computed.
        tolerances = _coordinate_tolerances(within_miles, area).items()
        bbox_checks = (
            F.abs(trip[end][axis] - other[end][axis]) <= tol
            for end in _ENDS
            for axis, tol in tolerances
        )
        distance_checks = (
            haversine_miles(trip[end], other[end], _EARTH_RADIUS_MILES) <= within_miles
            for end in _ENDS
        )
        return all_of(
            [
                time_check,
                *bbox_checks,
                trip["medallion"] != other["medallion"],
                *distance_checks,
            ]
        )

    raw_trips = (
        valid_trips(trips)
        .filter(all_not_null("medallion", "pickup_datetime"))
        .select(
            *CLEAN_TRIP_SCHEMA.names, *(area.place(end).alias(end) for end in _ENDS)
        )
        .withColumn("trip", _trip_struct())
    )
    load = measure_slot_load(
        _explode_neighbour_cells(raw_trips, axes, [0]),
        _time_bucket(),
        _TRIPS_PER_TASK,
        _CROWDED_STRETCH,
    )

    def apply_by_time_bucket(
        transform: Callable[..., DataFrame], *dfs: DataFrame, skew_salt: Column
    ) -> DataFrame:
        # Unlike hash partitioning, partitioning by ID can be reused by joins on `part` plus additional keys.
        partition_id = pmod(_time_bucket(), lit(load.tasks)).cast("int")
        regular_dfs = (
            df.filter(~load.is_crowded).withColumn("part", partition_id) for df in dfs
        )
        skewed_dfs = (
            df.filter(load.is_crowded).withColumn("part", skew_salt) for df in dfs
        )
        result = transform(
            *(df.repartitionById(load.tasks, "part") for df in regular_dfs)
        )
        return result.unionByName(transform(*skewed_dfs)) if load.has_crowds else result

    cell_indices = [floor(axis / _LARGE_CELL) for axis in axes]
    salt = pmod(xxhash64(*CLEAN_TRIP_SCHEMA.names), lit(_PARTS))
    raw_trips = raw_trips.withColumn("cell_0", cell_indices[0])
    flagged = apply_by_time_bucket(
        partial(_flag_same_cell_matches, axes, can_share), raw_trips, skew_salt=salt
    )
    # The medallion is the widest field and compresses well when each vehicle's trips are adjacent.
    flagged = flagged.sortWithinPartitions("trip.medallion")
    flagged = materialise(flagged.withColumn("id", monotonically_increasing_id()))

    unmatched = _explode_neighbour_cells(flagged.filter(~col("is_settled")), axes, [0])
    candidates = flagged.select(
        cell_indices[0].alias("cell_0"),
        _cell_hash(cell_indices).alias("cell"),
        trip.alias("other"),
    )
    matched = apply_by_time_bucket(
        partial(_find_sharing_partners, axes, can_share),
        unmatched,
        candidates,
        _find_dominant_vehicles(candidates),
        skew_salt=lit(0),
    )

    hour = truncate_to_hour(trip["time"]).alias("time_hr")
    is_shareable = col("shares")
    matched = matched.select("id", hour, "trip_distance").distinct().drop("id")
    return (
        flagged.select(
            hour,
            "trip_distance",
            lit(1).alias("trips"),
            col("is_settled").alias("shares"),
        )
        .unionByName(matched.withColumns({"trips": lit(0), "shares": lit(True)}))
        .groupBy("time_hr")
        .agg(
            F.sum("trips").alias("trips"),
            count_if(is_shareable).alias("shareable_trips"),
            F.sum(when(is_shareable, col("trip_distance")).otherwise(0.0)).alias(
                "shareable_miles"
            ),
        )
    )


def _flag_same_cell_matches(
    axes: Sequence[Column], can_share: Callable[[Column], Column], copies: DataFrame
) -> DataFrame:
    """Deduplicate trips, keep those with both endpoints, and set `is_settled` on those matched in their small cell.

    If a small cell contains at least two vehicles, every trip in it matches either the first or the last trip ordered
    by medallion. The same holds within any `part` of a cell.
    """
    deduplicated = (
        copies.groupBy(*CLEAN_TRIP_SCHEMA.names, "part")
        .agg(*(F.min(end).alias(end) for end in _ENDS))
        .filter(all_not_null(*_ENDS))
        .select("part", _trip_struct().alias("trip"), "trip_distance")
        .withColumn("cell", _cell_hash([floor(axis / _SMALL_CELL) for axis in axes]))
    )
    cell_window = Window.partitionBy("cell", "part")
    with_min_max = deduplicated.withColumns(
        {
            "first": F.min("trip").over(cell_window),
            "last": F.max("trip").over(cell_window),
        }
    )
    has_match = (can_share(col("first")) | can_share(col("last"))).eqNullSafe(True)
    return with_min_max.select("trip", "trip_distance", has_match.alias("is_settled"))


def _find_dominant_vehicles(others: DataFrame) -> DataFrame:
    """Return each cell's most frequent vehicle as `crowd`, if it exceeds the hot key threshold.

    Hot keys are rare, so rows are prefiltered by counting hashes of (cell, medallion).
    """
    others = others.withColumn("visit", xxhash64("cell", "other.medallion"))
    is_hot_key = col("count") > _CROWD
    hot_hashes = materialise(others.groupBy("visit").count().filter(is_hot_key))
    trip_counts = (
        others.join(hot_hashes, "visit", "left_semi")
        .groupBy("cell_0", "cell", "other.medallion")
        .count()
    )
    dominant_vehicle = max_by("medallion", "count").alias("crowd")
    return materialise(
        trip_counts.filter(is_hot_key).groupBy("cell_0", "cell").agg(dominant_vehicle)
    )


def _find_sharing_partners(
    axes: Sequence[Column],
    can_share: Callable[[Column], Column],
    searching: DataFrame,
    others: DataFrame,
    crowds: DataFrame,
) -> DataFrame:
    """Return each trip in `searching` once per join key on which it matches a trip in `others`.

    The join key is the hash of a large cell. If one vehicle dominates a cell (e.g. due to a stuck clock), its trips
    there get a separate key so that they are not compared with each other.
    """
    cell = col("cell")
    dominant_vehicle = col("crowd")
    isolated_key = xxhash64("cell")
    probe_keys = when(
        col("trip.medallion") != dominant_vehicle, array(cell, isolated_key)
    ).otherwise(array(cell))
    candidate_key = when(
        col("other.medallion") == dominant_vehicle, isolated_key
    ).otherwise(cell)
    crowds = crowds.drop("cell_0")
    searching = (
        _explode_neighbour_cells(searching, axes, range(1, len(axes)))
        .withColumn(
            "cell",
            _cell_hash([f"cell_{axis_index}" for axis_index in range(len(axes))]),
        )
        .join(crowds, ["cell", "part"], "left")
        .withColumn("sought", explode(probe_keys))
    )
    others = others.join(crowds, ["cell", "part"], "left")
    others = others.select(
        candidate_key.alias("place"), col("part").alias("other_part"), "other"
    )
    keys_match = (col("sought") == col("place")) & (col("part") == col("other_part"))
    return searching.join(
        others, keys_match & can_share(col("other")), "left_semi"
    ).select("id", "trip", "trip_distance")


def _explode_neighbour_cells(
    trips: DataFrame, axes: Sequence[Column], axis_indices: Sequence[int]
) -> DataFrame:
    """Explode each trip into one row per large cell within tolerance on the given axes, as `cell_<axis_index>`."""
    for axis_index in axis_indices:
        first, last = (
            floor((axes[axis_index] + offset) / _LARGE_CELL) for offset in (-1, 1)
        )
        trips = trips.withColumn(f"cell_{axis_index}", explode(sequence(first, last)))
    return trips


def _time_bucket() -> Column:
    return floor(col("cell_0") / _STRETCH)


def _trip_struct() -> Column:
    return struct("medallion", col("pickup_datetime").alias("time"), *_ENDS)


def _coordinate_tolerances(within_miles: float, area: BoundingBox) -> dict[str, float]:
    """Return the maximum coordinate differences between matching trips in degrees, with a rounding margin."""
    latitude_tolerance = 1.01 * math.degrees(within_miles / _EARTH_RADIUS_MILES) + 1e-9
    longitude_tolerance = latitude_tolerance / math.cos(
        math.radians(max(abs(area.south), abs(area.north)))
    )
    return {"longitude": longitude_tolerance, "latitude": latitude_tolerance}


def _scaled_coordinates(
    trip: Column, within_secs: int, within_miles: float, area: BoundingBox
) -> list[Column]:
    """Scale the trip's five coordinates so that matching trips differ by at most 1 per axis, with a rounding margin."""
    positions = (
        trip[end][axis] / tol
        for end in _ENDS
        for axis, tol in _coordinate_tolerances(within_miles, area).items()
    )
    return [seconds_since_origin(trip["time"]) / (within_secs + 1), *positions]


def _cell_hash(cell_indices: Sequence[Column | str]) -> Column:
    """Hash a cell's indices into a single key. Collisions are harmless because every match is verified."""
    return xxhash64(*cell_indices)
