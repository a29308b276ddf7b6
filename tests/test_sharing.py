"""Tests for shareable trips: boundary conditions and agreement with an all-pairs reference query."""

import random

import pytest

from meterline.plans import queries, sharing, sql
from meterline.plans.sharing import shareable_trips
from meterline.sources.scratch import materialise
from tests.support import (
    assert_matches_sql,
    at,
    make_record,
    rows,
    shuffles_of,
    make_trips_df,
    write_data_folder,
)


def test_matches_across_hours_but_not_same_vehicle_or_outside_time_window(spark):
    across_midnight = [
        make_record(pickup_datetime=at(0, 23, 58)),
        make_record(medallion="van", pickup_datetime=at(1, 0, 3)),
    ]
    outside_window = [
        make_record(pickup_datetime=at(2)),
        make_record(medallion="van", pickup_datetime=at(2, seconds=301)),
    ]
    same_vehicle = [
        make_record(pickup_datetime=at(3)),
        make_record(pickup_datetime=at(3, seconds=1)),
    ]
    invalid_coordinates = [
        make_record(medallion="van", pickup_datetime=at(3), pickup_latitude=0.0),
        across_midnight[0] | {"pickup_latitude": 0.0},
    ]
    trips_df = make_trips_df(
        spark,
        *across_midnight,
        *across_midnight,
        *outside_window,
        *same_vehicle,
        *invalid_coordinates,
    )
    assert rows(shareable_trips(trips_df)) == [
        (at(0, 23), 1, 1, 3.0),
        (at(1), 1, 1, 3.0),
        (at(2), 2, 0, 0.0),
        (at(3), 2, 0, 0.0),
    ]
    assert rows(
        shareable_trips(trips_df, within_secs=301, within_miles=0), "shareable_trips"
    ) == [(0,), (1,), (1,), (2,)]


@pytest.mark.parametrize("spread", [0.004, 0.012])
def test_dense_trips_match_all_pairs_reference(spark, tmp_path, spread):
    rng, base_record = random.Random(1), make_record()
    coordinate_columns = [
        f"{endpoint}_{axis}"
        for endpoint in ("pickup", "dropoff")
        for axis in ("longitude", "latitude")
    ]
    trips = [
        make_record(
            medallion=rng.choice("aaabc"),
            pickup_datetime=at(seconds=rng.randrange(4000)),
            **{
                column: rng.gauss(base_record[column], spread)
                for column in coordinate_columns
            },
        )
        for _ in range(3000)
    ]
    folder = write_data_folder(tmp_path, trips=trips)
    assert_matches_sql(
        queries.shareable_trips(spark, folder), sql.SHAREABLE_TRIPS, folder
    )


def test_same_vehicle_trips_with_identical_timestamps_are_not_compared_pairwise(spark):
    same_time_trips = [
        make_record(trip_distance=1.0 + n, pickup_latitude=40.75 + n * 1e-9)
        for n in range(100_000)
    ]
    trips_df = make_trips_df(
        spark,
        *same_time_trips,
        make_record(medallion="van", pickup_datetime=at(0, 12, 5)),
    )
    assert rows(shareable_trips(trips_df), "trips", "shareable_trips") == [
        (100_001, 100_001)
    ]


def test_trips_are_replicated_to_nearby_cells_only_after_shuffle(spark):
    trips_df = make_trips_df(
        spark, make_record(), make_record(medallion="van", pickup_datetime=at(0, 12, 5))
    )
    with shuffles_of(spark, "trip") as shuffles:
        result_df = materialise(shareable_trips(trips_df))
    assert rows(result_df, "trips", "shareable_trips") == [(2, 2)]
    assert shuffles and not any(columns & {"cell", "sought"} for columns in shuffles)


def test_matches_within_and_across_skewed_time_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sharing, "_CROWDED_STRETCH", 1000)
    monkeypatch.setattr(sharing, "_TRIPS_PER_TASK", 300)
    rng, base_record = random.Random(2), make_record()
    coordinate_columns = [
        f"{endpoint}_{axis}"
        for endpoint in ("pickup", "dropoff")
        for axis in ("longitude", "latitude")
    ]
    trips = [
        make_record(
            medallion=rng.choice("aaabc"),
            pickup_datetime=at(seconds=round(rng.gauss(0, 4000))),
            **{
                column: rng.gauss(base_record[column], 0.005)
                for column in coordinate_columns
            },
        )
        for _ in range(3000)
    ]
    folder = write_data_folder(tmp_path, trips=trips + trips[:500])
    assert_matches_sql(
        queries.shareable_trips(spark, folder), sql.SHAREABLE_TRIPS, folder
    )
