"""Tests for per-driver running totals and shift sessionization."""

import pytest

from meterline.plans import drivers, queries, sql
from tests.support import (
    assert_matches_sql,
    at,
    run_sql,
    make_record,
    make_rides_df,
    rows,
)


@pytest.mark.parametrize("busy_over", [0, 50])
def test_running_totals_are_independent_of_skew_threshold(
    spark, awkward_dir, busy_over
):
    ride_counts = [
        count
        for (count,) in run_sql(
            awkward_dir, f"SELECT count(*) FROM {sql.RIDES} GROUP BY hack_license"
        )
    ]
    assert min(ride_counts) < 50 < max(ride_counts)
    totals_df = drivers.all_drivers_running_total(
        queries.trip_fares(spark, awkward_dir), busy_over
    )
    assert_matches_sql(totals_df, sql.ALL_DRIVERS_RUNNING_TOTAL, awkward_dir)


def test_shift_spans_midnight_and_splits_on_four_hour_gap_after_latest_ride_end(spark):
    rides = make_rides_df(
        spark,
        make_record(pickup_datetime=at(0, 22), trip_time_in_secs=3 * 3600),
        make_record(pickup_datetime=at(0, 23)),
        make_record(pickup_datetime=at(1, 4, 50), medallion="spare"),
        make_record(pickup_datetime=at(1, 9)),
    )
    assert rows(drivers.driver_shifts(rides)) == [
        ("ann", at(0, 22), at(1, 5), 3, 2, 39.0),
        ("ann", at(1, 9), at(1, 9, 10), 1, 1, 13.0),
    ]
