"""Check that reports sharing an extract use a single scan of the rides and match their standalone results."""

from dataclasses import replace
from functools import partial
from itertools import cycle, islice

import pytest

from meterline.jobs.extracts import prepare_report_inputs
from meterline.jobs.report_run import run_reports
from meterline.plans import reports
from meterline.plans.catalogue import REPORTS
from meterline.session import run_concurrently
from tests.support import (
    assert_same_rows,
    at,
    make_fares_df,
    make_record,
    make_rides_df,
    rows,
    count_rows_read,
    make_trips_df,
)

NAN = float("nan")
EDGE_CASE_VALUES = {
    "vendor_id": ["AXM", None],
    "payment_type": ["CRD", "", None],
    "passenger_count": [1, 1, 1, 2, None],
    "pickup_datetime": [
        at(5),
        at(5, seconds=-0.5),
        at(5, minutes=59),
        at(6, 23),
        at(7),
        at(-20_000),
        None,
    ],
    "trip_distance": [
        0.0,
        0.5,
        1.99,
        2.0,
        2.01,
        4.99,
        5.0,
        5.01,
        9.99,
        10.0,
        10.01,
        NAN,
        None,
    ],
    "tolls_amount": [0.0, 4.8, -1.0, None, NAN, -0.0, 0.0, 0.0, 0.01, 0.0, 0.0],
    "tip_amount": [None, 0.0, 11.0, 2.5],
    "total_amount": [None, *map(float, range(5, 85, 5))],
    "trip_time_in_secs": [600, 5400, 5401],
    "surcharge": [0.5, 2.5, 3.0, None, NAN],
}
EDGE_CASE_RIDES = [
    make_record(**dict(zip(EDGE_CASE_VALUES, values)))
    for values in islice(zip(*map(cycle, EDGE_CASE_VALUES.values())), 900)
]


@pytest.mark.parametrize(
    "records", [EDGE_CASE_RIDES + EDGE_CASE_RIDES[:50], []], ids=["odd", "empty"]
)
def test_report_from_extract_matches_report_from_rides(spark, records):
    def assert_same_result(report, extract) -> None:
        actual_df = report.build(extract)
        expected_df = report.build(rides)
        assert actual_df.dtypes == expected_df.dtypes
        assert_same_rows(actual_df.collect(), expected := expected_df.collect())
        assert bool(expected) == bool(records)

    rides = make_rides_df(spark, *records)
    all_reports = list(REPORTS.values())
    report_extracts = [
        pair
        for pair in zip(all_reports, prepare_report_inputs(all_reports, rides))
        if pair[1] is not rides
    ]
    assert len(report_extracts) == 14
    run_concurrently(
        spark, [partial(assert_same_result, *pair) for pair in report_extracts]
    )


def test_report_reads_rides_directly_with_custom_threshold_or_unshared_extract(spark):
    rides = make_rides_df(spark, make_record())
    custom_report = replace(
        REPORTS["avg_cost_per_mile"],
        build=partial(reports.avg_cost_per_mile, over_miles=3),
    )
    assert all(
        df is rides
        for df in prepare_report_inputs(
            [custom_report, REPORTS["revenue_by_payment"]], rides
        )
    )


def test_run_scans_each_clean_input_once_and_rides_once_per_extract(spark, tmp_path):
    records = [make_record(medallion=f"car {n}") for n in range(1000)]
    names = (
        "revenue_by_payment",
        "weekend_hour_counts",
        "avg_cost_per_mile",
        "tip_exceeds_fare",
        "slow_short_trips",
    )
    inputs = (make_trips_df(spark, *records), make_fares_df(spark, *records))
    selected = [REPORTS[name] for name in names]
    assert (
        count_rows_read(
            spark, partial(run_reports, *inputs, str(tmp_path), reports=selected)
        )
        // len(records)
        == 4
    )


def test_clean_records_are_counted_when_join_is_empty(spark, tmp_path):
    trips = make_trips_df(
        spark,
        make_record(),
        make_record(),
        make_record(medallion=None),
        make_record(trip_distance=None),
    )
    summary = run_reports(
        trips,
        make_fares_df(spark),
        str(tmp_path),
        reports=[REPORTS["tip_exceeds_fare"]],
    )
    assert rows(summary, "clean_trips", "clean_fares", "row_count") == [(2, 0, 0)]
