"""Query tests on small edge-case datasets with hand-calculated expected results."""

from datetime import date

from meterline.plans import queries
from tests.support import assert_same_rows, at, make_record, write_data_folder


def assert_query_result(spark, base_dir, query, expected, trips, fares=None) -> None:
    """Assert that the query returns the expected rows. If `fares` is omitted, the trip records are used for both."""
    data_dir = write_data_folder(
        base_dir, trips=trips, fares=trips if fares is None else fares
    )
    assert_same_rows(query(spark, data_dir).collect(), expected)


def make_ride_at(minute: int, **overrides) -> dict:
    return (
        make_record(
            pickup_datetime=at(0, 12, minute), dropoff_datetime=at(0, 12, minute + 10)
        )
        | overrides
    )


def test_cleaning_report_counts_distinct_rows_per_failed_rule(spark, tmp_path):
    invalid_trip = make_record(trip_distance=None, passenger_count=0)
    trips = [
        make_record(),
        make_record(pickup_latitude=0.0),
        invalid_trip,
        invalid_trip,
        make_record(trip_time_in_secs=18000),
        make_record(trip_time_in_secs=17999),
    ]
    fares = [make_record(tip_amount=None)] * 2 + [
        make_record(total_amount=0.0),
        make_record(total_amount=None),
    ]
    counts = {
        "trips": {
            "raw": 6,
            "duplicate": 2,
            "distance": 1,
            "duration": 1,
            "passengers": 1,
            "rejected": 2,
            "clean": 2,
        },
        "fares": {"raw": 4, "duplicate": 1, "total": 2, "rejected": 2, "clean": 1},
    }
    expected = [
        (dataset, *count)
        for dataset, metrics in counts.items()
        for count in metrics.items()
    ]
    assert_query_result(
        spark, tmp_path, queries.cleaning_report, expected, trips, fares
    )


def test_reconciliation_leaves_null_keys_unmatched_and_groups_null_pickups_separately(
    spark, tmp_path
):
    shared_records = [
        make_ride_at(0),
        make_ride_at(1, medallion=None),
        make_record(pickup_datetime=None),
    ]
    trips = [*shared_records, make_ride_at(2), make_record(pickup_datetime=at(1))]
    fares = [
        *shared_records,
        make_ride_at(0, total_amount=15.0),
        make_ride_at(3, total_amount=7.0),
    ]
    expected = [
        (date(2013, 1, 7), 3, 4, 2, 2, 2, 20.0),
        (date(2013, 1, 8), 1, 0, 0, 1, 0, 0.0),
        (None, 1, 1, 0, 1, 1, 13.0),
    ]
    assert_query_result(
        spark, tmp_path, queries.join_reconciliation, expected, trips, fares
    )


def test_join_key_conflict_requires_non_null_key_on_both_sides_and_distinct_rows(
    spark, tmp_path
):
    rides = [make_ride_at(0), make_ride_at(1), make_ride_at(2, vendor_id=None)]
    trips = [
        ride | {"trip_distance": miles} for ride in rides for miles in (1.0, 2.0, 3.0)
    ] + [make_ride_at(3)] * 2
    fares = [
        make_ride_at(0),
        make_ride_at(0),
        make_ride_at(0, total_amount=7.0),
        rides[2],
        make_ride_at(3),
        make_ride_at(3),
    ]
    assert_query_result(
        spark,
        tmp_path,
        queries.join_key_conflicts,
        [("car", "ann", "AXM", at(0, 12), 3, 2, 6, 20.0, 60.0)],
        trips,
        fares,
    )


def test_meter_audit_applies_amount_and_duration_tolerances_and_ignores_nulls(
    spark, tmp_path
):
    rides = [
        make_ride_at(0, total_amount=13.004, trip_time_in_secs=660),
        make_ride_at(1, total_amount=13.01, trip_time_in_secs=661),
        make_ride_at(2, surcharge=None, dropoff_datetime=at(0, 11, 52)),
        make_ride_at(3, dropoff_datetime=None),
    ]
    assert_query_result(
        spark, tmp_path, queries.meter_consistency_audit, [("car", 4, 1, 2, 2)], rides
    )


def test_ride_with_multiple_anomalies_is_flagged_once(spark, tmp_path):
    ann_rides = [
        make_ride_at(0, tip_amount=40.0, trip_distance=0.9, total_amount=51.0),
        make_ride_at(1, surcharge=2.6),
    ]
    boundary_ride = make_ride_at(
        2,
        tip_amount=10.0,
        trip_distance=1.0,
        total_amount=60.0,
        trip_time_in_secs=5400,
        surcharge=2.5,
    )
    bob_rides = [
        boundary_ride,
        make_ride_at(3, fare_amount=None),
        make_ride_at(4),
        make_ride_at(5, trip_time_in_secs=5401, trip_distance=1.9),
    ]
    expected = [("ann", 2, 1, 1, 0, 1, 2, 2.0), ("bob", 4, 0, 0, 1, 0, 1, 0.5)]
    assert_query_result(
        spark,
        tmp_path,
        queries.driver_anomaly_rates,
        expected,
        ann_rides + [ride | {"hack_license": "bob"} for ride in bob_rides],
    )


def test_grouping_level_distinguishes_null_payment_type_from_subtotal(spark, tmp_path):
    rides = [
        make_ride_at(0, trip_distance=2.0),
        make_ride_at(
            1, trip_distance=10.0, payment_type=None, tip_amount=None, total_amount=7.0
        ),
    ]
    payments = [
        (0, "CRD", 1, 13.0, 2.0),
        (0, None, 1, 7.0, None),
        (2, None, 2, 20.0, 2.0),
    ]
    expected = [
        (level + 4 * (vendor is None) + (band is None), vendor, payment, band, *metrics)
        for vendor in ("AXM", None)
        for level, payment, *metrics in payments
        for band in ("Medium", None)
    ]
    assert_query_result(spark, tmp_path, queries.revenue_subtotals, expected, rides)


def test_top_routes_breaks_ties_by_grid_cell_and_keeps_top_ten(spark, tmp_path):
    coordinates = {
        "pickup_longitude": -73.985,
        "pickup_latitude": 40.755,
        "dropoff_longitude": -73.5,
    }
    routes = [
        make_record(**coordinates, dropoff_latitude=40.505 + n / 100) for n in range(12)
    ]
    trips = [
        *routes,
        routes[0],
        routes[11] | {"trip_time_in_secs": 1200},
        routes[5] | {"pickup_datetime": None},
    ]
    tied_rows = [(12, n + 2, -7399, 4075, -7350, 4050 + n, 1, 18.0) for n in range(9)]
    assert_query_result(
        spark,
        tmp_path,
        queries.top_routes_by_hour,
        [(12, 1, -7399, 4075, -7350, 4061, 2, 12.0), *tied_rows],
        trips,
    )


def test_earning_streak_ends_on_date_gap_or_equal_revenue(spark, tmp_path):
    revenue_by_day = {
        0: 1.0,
        1: 2.0,
        3: 3.0,
        4: 4.0,
        5: 5.0,
        6: 5.0,
        7: 6.0,
        8: 7.0,
        9: 8.0,
    }
    rides = [
        make_record(pickup_datetime=at(day), total_amount=total)
        for day, total in revenue_by_day.items()
    ]
    expected = [
        ("ann", at(3).date(), at(5).date(), 3, 3.0, 5.0),
        ("ann", at(6).date(), at(9).date(), 4, 5.0, 8.0),
    ]
    assert_query_result(
        spark, tmp_path, queries.rising_earning_streaks, expected, rides
    )


def test_avg_tip_treats_null_and_negative_tolls_as_no_toll_and_ignores_null_tips(
    spark, tmp_path
):
    amounts = [(0.01, 5.0), (3.0, None), (0.0, 1.0), (None, 2.0), (-1.0, 6.0)]
    rides = [
        make_ride_at(n, tolls_amount=tolls, tip_amount=tip)
        for n, (tolls, tip) in enumerate(amounts)
    ]
    assert_query_result(
        spark, tmp_path, queries.avg_tip_by_toll, [("No", 3.0), ("Yes", 5.0)], rides
    )


def test_distinct_vehicle_count_is_per_calendar_day_and_case_sensitive(spark, tmp_path):
    ann_rides = [make_ride_at(0), make_ride_at(1), make_ride_at(719, medallion="CAR")]
    bob_rides = [
        make_ride_at(719, hack_license="bob"),
        make_ride_at(720, hack_license="bob", medallion="van"),
    ]
    assert_query_result(
        spark,
        tmp_path,
        queries.multi_vehicle_driver_days,
        [("ann", date(2013, 1, 7), 2)],
        ann_rides + bob_rides,
    )


def test_top_untipped_drivers_keeps_ties_for_tenth_place_and_ignores_null_tips(
    spark, tmp_path
):
    counts = {f"driver {n}": n for n in range(1, 12)} | {"tied": 2}
    rides = [
        make_ride_at(n, hack_license=name, tip_amount=0.0)
        for name, count in counts.items()
        for n in range(count)
    ]
    rides.append(make_ride_at(30, hack_license="driver 1", tip_amount=None))
    assert_query_result(
        spark,
        tmp_path,
        queries.top_untipped_drivers,
        [entry for entry in counts.items() if entry[1] > 1],
        rides,
    )


def test_slow_short_trips_uses_exclusive_duration_and_distance_thresholds(
    spark, tmp_path
):
    boundary_cases = [(5401, 1.99), (5400, 1.99), (5401, 2.0), (18000, 1.0)]
    rides = [
        make_ride_at(n, trip_time_in_secs=secs, trip_distance=miles)
        for n, (secs, miles) in enumerate(boundary_cases)
    ]

    def select_duration_and_distance(*args):
        return queries.slow_short_trips(*args).select(
            "trip_time_in_secs", "trip_distance"
        )

    assert_query_result(
        spark, tmp_path, select_duration_and_distance, boundary_cases[:1], rides
    )
