"""Tests for refunds, misspelt IDs, unmatched fares, feed outages and vehicle flows, using handcrafted records."""

from meterline.plans import feeds, fleet, quality
from meterline.plans.rides import clean_trips
from tests.support import MONDAY, at, make_fares_df, make_record, rows, make_trips_df


def test_refund_is_deducted_once_and_only_from_a_matching_charge(spark):
    refund = make_record(total_amount=-5.0)
    unknown_vehicle = [
        make_record(medallion=None),
        make_record(medallion=None, total_amount=-13.0),
    ]
    never_charged = [
        make_record(medallion="other", total_amount=-7.0),
        make_record(medallion="other", total_amount=0.0),
    ]
    fares = make_fares_df(
        spark,
        make_record(),
        make_record(),
        refund,
        refund,
        *unknown_vehicle,
        *never_charged
    )
    assert rows(feeds.daily_net_revenue(fares)) == [
        (MONDAY.date(), 2, 26.0, 1, 5.0, 2, 21.0)
    ]


def test_id_spelling_variants_map_to_canonical_id(spark):
    def make_vendor_records(*vendors):
        return [
            make_record(medallion="CAR", hack_license=None, vendor_id=vendor)
            for vendor in vendors
        ]

    # Deliberately misspelt codes, made up for this test.
    trips = make_trips_df(
        spark, *make_vendor_records("AXM", "axm", "ＡXM\N{NO-BREAK SPACE}", "")
    )
    fares = make_fares_df(spark, *make_vendor_records("AXM", "axm", " qlt"))
    assert rows(feeds.id_spelling_variants(trips, fares)) == [
        ("vendor_id", " qlt", "QLT", 1, 0),
        ("vendor_id", "axm", "AXM", 2, 2),
        ("vendor_id", "ＡXM\N{NO-BREAK SPACE}", "AXM", 1, 2),
    ]


def test_unmatched_fare_gets_first_applicable_cause(spark):
    def make_keyed_record(medallion, offset_secs=0, **overrides):
        return make_record(
            medallion=medallion, pickup_datetime=at(seconds=offset_secs), **overrides
        )

    trips = [
        make_keyed_record("OK"),
        make_keyed_record("BAD", passenger_count=0),
        make_keyed_record("BAD", 1),
        make_keyed_record("typo "),
        make_keyed_record("LATE", -120),
        make_keyed_record("FAR"),
    ]
    unmatched = [
        make_keyed_record(None),
        make_keyed_record("BAD"),
        make_keyed_record("TYPO", vendor_id="axm"),
        make_keyed_record("LATE"),
        make_keyed_record("FAR", 121),
        make_keyed_record("OK", 1),
    ]
    causes = quality.unmatched_fare_causes(
        make_trips_df(spark, *trips),
        make_fares_df(spark, make_keyed_record("OK"), *unmatched, *unmatched),
    )
    assert rows(causes) == [
        ("AXM", "clock_offset", 1, 13.0),
        ("AXM", "incomplete_key", 1, 13.0),
        ("AXM", "missing_trip", 2, 26.0),
        ("AXM", "misspelt_id", 1, 13.0),
        ("AXM", "rejected_trip", 1, 13.0),
    ]


def test_feed_gaps_report_missing_day_but_not_normally_empty_hours(spark):
    noon_trips = [
        make_record(pickup_datetime=at(day, 12, minute))
        for day in (0, 1, 3)
        for minute in range(20)
    ]
    gaps = feeds.vendor_feed_gaps(clean_trips(make_trips_df(spark, *noon_trips)))
    assert rows(gaps) == [("AXM", at(1, 13), at(3, 11), 47, 20.0)]


def test_feed_gaps_report_ongoing_outage_and_exclude_outages_from_baseline(spark):
    steady_feed = [
        make_record(vendor_id="BRV", pickup_datetime=at(0, hour)) for hour in range(240)
    ]
    failing_feed = [
        make_record(pickup_datetime=at(0, hour, minute))
        for hour in [*range(24), *range(72, 120)]
        for minute in range(20)
    ]
    assert rows(
        feeds.vendor_feed_gaps(
            clean_trips(make_trips_df(spark, *steady_feed, *failing_feed))
        )
    ) == [
        ("AXM", at(1), at(2, 23), 48, 960.0),
        ("AXM", at(5), at(9, 23), 120, 2400.0),
    ]


def test_cell_flow_counts_departure_at_pickup_and_arrival_at_trip_end(spark):
    trips = make_trips_df(
        spark,
        make_record(pickup_datetime=at(0, 23, 55)),
        make_record(dropoff_latitude=0.0),
    )
    assert rows(
        fleet.cell_flow_balance(fleet.map_trips_to_cells(trips, cells_per_degree=1))
    ) == [
        (0, -74, 40, 0, 1, -1),
        (23, -74, 40, 1, 0, 1),
    ]
