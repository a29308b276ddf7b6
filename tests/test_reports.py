"""Tests for the standard reports and charts on handcrafted rides: ties, gaps, ordering and parameters."""

import math
from datetime import date, datetime

from meterline.plans import queries, reports
from meterline.plans.charts import BarChart, LineChart
from tests.support import at, make_record, make_rides_df, rows, write_data_folder


def test_weekend_hours_are_sorted_by_count_descending(spark):
    pickups = [
        at(5, 9),
        at(6, 22),
        at(5, 22),
        at(6, 22),
        at(6, 3),
        at(6, 3),
        at(4, 23),
        at(7, 0),
    ]
    rides_df = make_rides_df(
        spark, *(make_record(pickup_datetime=time) for time in pickups)
    )
    assert [tuple(row) for row in reports.weekend_hour_counts(rides_df).collect()] == [
        (22, 3),
        (3, 2),
        (9, 1),
    ]
    assert rows(reports.weekend_hour_counts(rides_df, days=[6])) == [(23, 1)]


def test_passenger_counts_are_sorted_ascending(spark):
    rides_df = make_rides_df(
        spark, *(make_record(passenger_count=count) for count in (200, 2, 10, 1))
    ).repartition(4)
    assert [
        row.passenger_count
        for row in reports.avg_total_by_passengers(rides_df).collect()
    ] == [1, 2, 10, 200]


def test_cost_per_mile_is_mean_of_ratios(spark):
    prices = [(10.0, 10.0), (100.0, 300.0), (5.0, 999.0)]
    rides_df = make_rides_df(
        spark,
        *(
            make_record(trip_distance=miles, total_amount=total)
            for miles, total in prices
        )
    )
    assert rows(reports.avg_cost_per_mile(rides_df)) == [("AXM", 2.0)]


def test_medium_distance_band_bounds_are_inclusive(spark):
    rides_df = make_rides_df(
        spark,
        *(make_record(trip_distance=miles) for miles in (1.99, 2.0, 10.0, 10.01, None))
    )
    assert rows(reports.distance_band_counts(rides_df)) == [
        ("Long", 2),
        ("Medium", 2),
        ("Short", 1),
    ]


def test_only_days_above_threshold_count_as_busy(spark):
    rides_per_day = {0: 30, 1: 31, 2: 33}
    rides_df = make_rides_df(
        spark,
        *(
            make_record(pickup_datetime=at(day))
            for day, count in rides_per_day.items()
            for _ in range(count)
        )
    )
    assert rows(reports.busy_vehicle_daily_means(rides_df)) == [
        ("car", 32 * 3.0, 32 * 13.0)
    ]


def test_top_distance_by_weekday_keeps_ties(spark):
    monday_rides = [
        make_record(trip_distance=miles)
        for miles in (9.0, 9.0, 8.0, 7.0, 7.0, 7.0, 6.0)
    ]
    rides_df = make_rides_df(
        spark, *monday_rides, make_record(pickup_datetime=at(6), trip_distance=0.1)
    )
    expected = [(1, 0.1), (2, 7.0), (2, 7.0), (2, 7.0), (2, 8.0), (2, 9.0), (2, 9.0)]
    assert (
        rows(reports.top_distance_by_weekday(rides_df), "day", "trip_distance")
        == expected
    )


def test_best_hour_keeps_ties_despite_floating_point_error(spark):
    fares = [(8, 0.1), (8, 0.2), (9, 0.3), (10, 0.29)]
    rides_df = make_rides_df(
        spark,
        *(
            make_record(pickup_datetime=at(0, hour), total_amount=total)
            for hour, total in fares
        )
    )
    assert rows(reports.best_hour_by_vendor(rides_df), "hour") == [(8,), (9,)]


def test_top_driver_ties_are_broken_by_lowest_license(spark):
    fares = [
        ("b", 0.1),
        ("b", 0.2),
        ("a", 0.3),
        *(("z", total) for total in (4.0, 3.0, 2.0, 2.0, 1.0)),
    ]
    rides_df = make_rides_df(
        spark,
        *(
            make_record(hack_license=driver, total_amount=total)
            for driver, total in fares
        )
    )
    top_trips_df = reports.top_trips_of_top_drivers(rides_df, drivers=2)
    assert rows(top_trips_df, "hack_license", "total_amount") == [
        ("a", 0.3),
        ("z", 2.0),
        ("z", 2.0),
        ("z", 3.0),
        ("z", 4.0),
    ]


def test_nan_ranks_highest_in_stored_tables(spark, tmp_path):
    records = [
        make_record(medallion="a", total_amount=math.nan),
        make_record(medallion="b"),
    ]
    data_dir = write_data_folder(tmp_path, trips=records, fares=records)
    assert rows(queries.max_total_by_band(spark, data_dir), "medallion") == [("a",)]


def test_running_total_resets_daily_and_accumulates_ties_row_by_row(spark):
    pickups = [(at(0, 23), 1.0), (at(0, 23), 1.0), (at(0, 8), 5.0), (at(1, 0), 7.0)]
    driver_rides = [
        make_record(pickup_datetime=time, total_amount=total) for time, total in pickups
    ]
    rides_df = make_rides_df(
        spark, *driver_rides, make_record(hack_license="bob", total_amount=2.0)
    )
    assert rows(
        reports.driver_running_total(rides_df), "pickup_datetime", "running_total"
    ) == [
        (at(0, 8), 5.0),
        (at(0, 23), 6.0),
        (at(0, 23), 7.0),
        (at(1, 0), 7.0),
    ]
    assert rows(reports.driver_running_total(rides_df, "bob"), "running_total") == [
        (2.0,)
    ]


def test_daily_change_skips_missing_dates(spark):
    rides_df = make_rides_df(
        spark,
        make_record(pickup_datetime=at(0), total_amount=10.0),
        make_record(pickup_datetime=at(3)),
    )
    assert rows(reports.daily_avg_change(rides_df), "prev_day_avg", "diff") == [
        (None, None),
        (10.0, 3.0),
    ]


def test_dates_without_card_payments_are_not_ranked(spark):
    payments = [(0, "CRD"), (1, "CRD"), (1, None), (2, "crd"), (3, "CRD")]
    rides_df = make_rides_df(
        spark,
        *(
            make_record(pickup_datetime=at(day), payment_type=payment_type)
            for day, payment_type in payments
        )
    )
    assert rows(reports.card_share_by_day(rides_df), "date", "crd_percent", "rank") == [
        (date(2013, 1, 7), 100.0, 1),
        (date(2013, 1, 8), 50.0, 2),
        (date(2013, 1, 10), 100.0, 1),
    ]


def test_moving_average_keeps_hour_in_dst_gap(spark):
    rides_df = make_rides_df(
        spark,
        *(
            make_record(pickup_datetime=datetime(2013, 3, 10, hour, 30))
            for hour in (2, 3, 3, 9)
        )
    )
    moving_averages = rows(
        reports.hourly_moving_average(rides_df, hours=2), "time_hr", "moving_avg_2h"
    )
    assert moving_averages == [
        (datetime(2013, 3, 10, hour), mean)
        for hour, mean in ((2, 1.0), (3, 1.5), (9, 1.5))
    ]


def test_rising_earners_skips_inactive_days_and_compares_daily_means(spark):
    fares_by_driver = {
        "rises": [(0, 1.0), (4, 2.0), (9, 3.0)],
        "stalls": [(0, 0.1), (1, 0.3), (2, 0.1 + 0.2)],
        "works more": [(0, 5.0), (1, 4.0), (1, 4.0), (2, 3.0), (2, 3.0), (2, 3.0)],
    }
    fares = [
        (driver, at(day), total)
        for driver in fares_by_driver
        for day, total in fares_by_driver[driver]
    ]
    rides_df = make_rides_df(
        spark,
        *(
            make_record(hack_license=driver, pickup_datetime=time, total_amount=total)
            for driver, time, total in fares
        )
    )
    assert rows(reports.rising_earners(rides_df)) == [("rises",)]
    assert rows(reports.rising_earners(rides_df, days=4)) == []


def test_bar_chart_applies_limit_before_dropping_nulls_and_averaging_duplicates(spark):
    bars = [(None, 9.0), (10, 5.0), (9, 5.0), (10, 3.0), (1, 2.0), (2, None)]
    report_df = spark.createDataFrame(bars, "k int, v double")
    assert rows(BarChart("k", "v").points(report_df, limit=4)) == [
        ("10", 4.0, 2),
        ("9", 5.0, 1),
    ]
    assert rows(BarChart("k", "v", along_x=True).points(report_df, limit=3)) == [
        ("1", 2.0, 1),
        ("9", 5.0, 2),
    ]


def test_line_chart_has_one_point_per_timestamp(spark):
    values = [(at(1), 1.0), (at(0, 5), 2.0), (at(0, 5), 4.0), (at(0), 7.0)]
    report_df = spark.createDataFrame(values, "t timestamp_ntz, v double")
    assert rows(LineChart("t", "v").points(report_df)) == [
        (at(0), 7.0, 1),
        (at(0, 5), 3.0, 2),
        (at(1), 1.0, 3),
    ]
