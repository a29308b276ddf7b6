"""Tests for the ride, fare and quarantine tables: idempotency, out-of-order deliveries and partial failures."""

import shutil
from pathlib import Path

import pytest

from meterline.jobs.fare_table import FareTable
from meterline.jobs.quarantine import audit_files, quarantine_rejects
from meterline.jobs.ride_store import RideStore
from meterline.schemas import FARE_SCHEMA, LINE_SCHEMA, TRIP_SCHEMA
from meterline.sources.line_archive import parse_lines
from tests.support import (
    at,
    csv_line,
    csv_text,
    fail_once,
    make_fares_df,
    make_df,
    make_line_records,
    make_record,
    rows,
    make_trips_df,
)

COMPLETE_RIDE = make_record(medallion="whole")
TRIP_WITHOUT_FARE = make_record(medallion="awaits fare", pickup_datetime=at(8))
FARE_WITHOUT_TRIP = make_record(medallion="awaits trip", pickup_datetime=at(16))
NEW_RIDE = make_record(medallion="new", pickup_datetime=at(90), tip_amount=None)
UNTOUCHED_RIDE = make_record(medallion="untouched", pickup_datetime=at(40))


class TestRideStore:
    MERGED = [
        ("awaits fare", 2.0, "april"),
        ("awaits trip", 2.0, "april"),
        ("new", None, "april"),
        ("untouched", 2.0, None),
        ("whole", 2.0, None),
        ("whole", 9.0, "april"),
    ]

    @pytest.fixture
    def store(self, spark, tmp_path):
        store = RideStore(spark, str(tmp_path))
        store.load(
            make_trips_df(spark, COMPLETE_RIDE, UNTOUCHED_RIDE, TRIP_WITHOUT_FARE),
            make_fares_df(spark, COMPLETE_RIDE, UNTOUCHED_RIDE, FARE_WITHOUT_TRIP),
        )
        return store

    def merge(self, store, delivery="april"):
        trips_df = make_trips_df(
            store.spark, COMPLETE_RIDE, FARE_WITHOUT_TRIP, NEW_RIDE, NEW_RIDE
        )
        store.merge(
            trips_df,
            make_fares_df(
                store.spark,
                COMPLETE_RIDE,
                {**COMPLETE_RIDE, "tip_amount": 9.0},
                TRIP_WITHOUT_FARE,
                NEW_RIDE,
            ),
            delivery,
        )
        return rows(store.read(), "medallion", "tip_amount", "delivery")

    def test_load_overwrites_all_data_and_partitions_by_date(self, spark, store):
        store.load(make_trips_df(spark, NEW_RIDE), make_fares_df(spark, NEW_RIDE))
        assert [path.name for path in Path(store.rides.path).glob("pickup*")] == [
            "pickup_date=2013-04-07"
        ]
        assert rows(store.halves.trips.read(), "medallion") == [("new",)]

    def test_lookup_includes_latest_stored_timestamp_and_ignores_later_writes(
        self, spark, store
    ):
        table = store.halves.trips
        later_trip = make_record(medallion="later", pickup_datetime=at(40, seconds=1))
        keys_df = make_trips_df(
            spark, UNTOUCHED_RIDE, later_trip, make_record(medallion="other")
        ).select("medallion", "pickup_datetime")
        matched_df = table.look_up(keys_df, table.periods(keys_df))
        table.append(make_trips_df(spark, later_trip))
        assert rows(matched_df, "medallion") == [("untouched",)]

    def test_merge_appends_completed_amended_and_new_rides_idempotently(self, store):
        files_before = set(store.read().inputFiles())
        assert self.merge(store) == self.MERGED
        assert files_before < set(store.read().inputFiles())
        assert self.merge(store, "sent again") == self.MERGED

    @pytest.mark.parametrize("step", ["fares", "rides"])
    def test_interrupted_merge_can_be_retried(self, store, monkeypatch, step):
        table = store.rides if step == "rides" else store.halves.fares
        fail_once(
            monkeypatch,
            table,
            "append",
            after=lambda append, df: append(df.filter("medallion = 'new'")),
        )
        with pytest.raises(InterruptedError):
            self.merge(store)
        assert self.merge(store) == self.MERGED


class TestFareTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        table = FareTable(spark, str(tmp_path))
        table.load(
            make_fares_df(
                spark,
                COMPLETE_RIDE,
                {**COMPLETE_RIDE, "total_amount": 14.0},
                make_record(medallion=None),
                UNTOUCHED_RIDE,
            )
        )
        return table

    def upsert(self, table, files):
        lines = make_line_records(
            {
                name: csv_text(fares, FARE_SCHEMA).splitlines()
                for name, fares in files.items()
            }
        )
        table.upsert(parse_lines(make_df(table.spark, lines, LINE_SCHEMA), FARE_SCHEMA))
        return rows(table.read(), "medallion", "total_amount", "source_file")

    def test_upsert_replaces_matching_rows_with_latest_valid_record(self, table):
        files = {
            "day 1": [{**COMPLETE_RIDE, "total_amount": 99.0}, NEW_RIDE],
            "day 2": [
                {**COMPLETE_RIDE, "total_amount": total} for total in (30.0, 20.0, 0.0)
            ]
            + [make_record(medallion=None)],
        }
        expected = [
            (None, 13.0, None),
            ("new", 13.0, "day 1"),
            ("untouched", 13.0, None),
            ("whole", 20.0, "day 2"),
        ]
        assert self.upsert(table, files) == expected
        assert self.upsert(table, files) == expected
        assert self.upsert(table, {"day 1": files["day 1"]}) == expected

    def test_upsert_rewrites_only_changed_partitions(self, table):
        files = {
            "day 1": [COMPLETE_RIDE, make_record(pickup_datetime=at(1)), UNTOUCHED_RIDE]
        }
        self.upsert(table, files)
        files_before = set(table.read().inputFiles())
        self.upsert(table, files)
        assert set(table.read().inputFiles()) == files_before
        self.upsert(table, {**files, "day 2": [{**COMPLETE_RIDE, "tip_amount": None}]})
        assert [
            Path(path).parent.name
            for path in files_before - set(table.read().inputFiles())
        ] == ["pickup_date=2013-01-07"]

    def test_upsert_recovers_partition_lost_during_overwrite(self, table, monkeypatch):
        partition_path = Path(table.current.path, "pickup_date=2013-01-07")
        fail_once(
            monkeypatch,
            table.current,
            "replace_periods",
            after=lambda *_: shutil.rmtree(partition_path),
        )
        with pytest.raises(InterruptedError):
            self.upsert(table, {"day 1": [COMPLETE_RIDE]})
        assert self.upsert(table, {}) == [
            (None, 13.0, None),
            ("untouched", 13.0, None),
            ("whole", 13.0, "day 1"),
        ]


def test_quarantine_stores_full_records_and_overwrites_on_rerun(spark, tmp_path):
    invalid_record = make_record(
        trip_distance=None, passenger_count=0, total_amount=-1.0
    )
    quarantine_rejects(
        make_trips_df(spark, make_record(trip_time_in_secs=0)),
        make_fares_df(spark),
        str(tmp_path),
    )
    rejects_df = quarantine_rejects(
        make_trips_df(spark, invalid_record, invalid_record, make_record()),
        make_fares_df(spark, invalid_record),
        str(tmp_path),
    )
    assert rows(rejects_df, "dataset", "reasons") == [
        ("fares", "total"),
        *[("trips", "distance,passengers")] * 2,
    ]
    assert spark.read.parquet(str(tmp_path / "trips")).columns == [
        *TRIP_SCHEMA.names,
        "reasons",
    ]


@pytest.mark.parametrize("no_number", ["$10", "NaN", "Infinity", "12F", "0x1p3"])
def test_malformed_lines_are_stored_with_file_and_line_number(
    spark, tmp_path, no_number
):
    valid_line = csv_line(make_record(), FARE_SCHEMA)
    # Synthetic test data, deliberately malformed.
    short_line = "car,ann"
    long_line = valid_line + ","
    bad_value_line = valid_line.replace("10.0", no_number)
    lines = [
        "",
        ", ".join(FARE_SCHEMA.names),
        valid_line,
        short_line,
        long_line,
        bad_value_line,
        valid_line.replace("CRD", '"C,""D"'),
    ]
    fare_lines_df = make_df(spark, make_line_records({"f.csv": lines}), LINE_SCHEMA)
    assert rows(audit_files(fare_lines_df.limit(0), fare_lines_df, str(tmp_path))) == [
        ("fares", "f.csv", True, 1, 5, 1, 1, 1)
    ]
    assert rows(spark.read.parquet(str(tmp_path / "fares"))) == [
        ("f.csv", 4, short_line, "short"),
        ("f.csv", 5, long_line, "long"),
        ("f.csv", 6, bad_value_line, "bad_value"),
    ]
