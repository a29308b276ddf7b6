"""Tests for peak vehicle load and idle time between trips, using handcrafted records."""

from meterline.plans import vehicles
from meterline.plans.rides import clean_trips
from tests.support import assert_same_rows, at, make_record, rows, make_trips_df

# Distance in miles spanned by 0.1 degrees of latitude.
MILES = 6.9094094428


def trip(
    minute: float,
    from_latitude: float | None = 40.7,
    to_latitude: float = 40.7,
    **overrides
) -> dict:
    """Build a record for a ten-minute trip at a fixed longitude."""
    latitudes = {"pickup_latitude": from_latitude, "dropoff_latitude": to_latitude}
    return make_record(
        pickup_datetime=at(0, 0, minute),
        pickup_longitude=-74.0,
        dropoff_longitude=-74.0,
        **latitudes,
        **overrides
    )


def test_peak_load_treats_adjacent_trips_as_non_overlapping_and_splits_by_hour(spark):
    trips_df = clean_trips(
        make_trips_df(
            spark,
            trip(0),
            trip(10),
            trip(50),
            trip(55),
            trip(55),
            make_record(pickup_datetime=None),
        )
    )
    expected = [
        (at(0), 4, 35 / 60, 2, at(0, 0, 55)),
        (at(0, 1), 1, 5 / 60, 1, at(0, 1)),
    ]
    assert_same_rows(vehicles.hourly_peak_load(trips_df).collect(), expected)


def test_empty_leg_ends_at_next_pickup_only_within_one_hour(spark):
    trips_df = make_trips_df(
        spark,
        trip(0),
        trip(0),
        trip(70, 40.8),
        trip(80, None),
        trip(151),
        trip(15, medallion="b", to_latitude=0.0),
    )
    legs_df = vehicles.empty_legs(trips_df)
    expected = [(10, 3600, MILES), (80, 0, None), (90, None, None), (161, None, None)]
    assert_same_rows(
        rows(legs_df, "free_at", "wait_secs", "empty_miles"),
        [(at(0, 0, minute), *rest) for minute, *rest in expected],
    )
    assert_same_rows(
        vehicles.wait_for_next_trip(legs_df, cells_per_degree=1).collect(),
        [
            (0, -74, 40, 1, 1, 3600.0, MILES),
            (1, -74, 40, 2, 1, 0.0, None),
            (2, -74, 40, 1, 0, None, None),
        ],
    )


def test_seven_miles_in_four_minutes_is_flagged_as_impossible(spark):
    legs_df = vehicles.empty_legs(
        make_trips_df(spark, trip(0), trip(14, 40.8), trip(29, 40.8))
    )
    assert rows(vehicles.impossible_vehicle_moves(legs_df), "free_at", "wait_secs") == [
        (at(0, 0, 10), 240)
    ]


def test_distant_pickup_or_long_overlap_is_flagged_as_impossible(spark):
    distant_pickup = [trip(0), trip(9, 41.1)]
    long_overlap = [trip(0, medallion="b"), trip(5, medallion="b")]
    moves_df = vehicles.impossible_vehicle_moves(
        vehicles.empty_legs(make_trips_df(spark, *distant_pickup, *long_overlap))
    )
    assert_same_rows(
        rows(moves_df, "medallion", "wait_secs", "empty_miles"),
        [("b", -300, 0.0), ("car", 0, 4 * MILES)],
    )


def test_pickup_seconds_before_dropoff_counts_as_zero_wait(spark):
    legs_df = vehicles.empty_legs(make_trips_df(spark, trip(1 / 6), trip(10)))
    waits_df = vehicles.wait_for_next_trip(legs_df, cells_per_degree=1)
    assert rows(waits_df, "dropoffs", "hired_again", "avg_wait_secs") == [(2, 1, 0.0)]
    assert rows(vehicles.impossible_vehicle_moves(legs_df)) == []
