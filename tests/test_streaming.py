"""The streaming jobs end with the same tables however their input is ordered, cut into batches and interrupted."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from meterline.schemas import FARE_SCHEMA, TRIP_SCHEMA
from meterline.sources.csv_files import read_csv_stream
from meterline.sources.scratch import get_checkpoint_folder
from meterline.streaming import jobs, sql
from tests import awkward
from tests.support import (
    assert_matches_sql,
    at,
    checks_in_advance,
    csv_text,
    fail_once,
    make_fares_df,
    make_df,
    make_record,
    rows,
    write_data_folder,
)

SCHEMAS = {"trips": TRIP_SCHEMA, "fares": FARE_SCHEMA}


class Feeds:
    """CSV folders that a job watches. Every run makes a new job, which knows only what is stored."""

    def __init__(self, spark, kind, folder):
        self.spark = spark
        self.kind = kind
        self.folder = folder
        self.files = 0
        for feed in SCHEMAS:
            (folder / feed).mkdir()

    def deliver(self, **records):
        self.files += 1
        for feed, delivered in records.items():
            (self.folder / feed / f"{self.files}.csv").write_text(
                csv_text(delivered, SCHEMAS[feed])
            )

    def job(self):
        return self.kind(self.spark, str(self.folder / "job"))

    def run(self, job=None):
        job = job or self.job()
        streams = [
            read_csv_stream(self.spark, str(self.folder / feed), SCHEMAS[feed], 1)
            for feed in job.feeds
        ]
        job.start(*streams).awaitTermination()
        return job.result()


def interrupt_and_compare(spark, parent: Path, kind, expected: str) -> None:
    # In a CSV file, empty text is null.
    trips, fares = (
        [
            {name: None if value == "" else value for name, value in fields.items()}
            for fields in half
        ]
        for half in awkward.halves(250, 5)
    )
    folder = parent / kind.__name__
    folder.mkdir()
    feeds = Feeds(spark, kind, folder)
    feeds.deliver(trips=trips[:150], fares=fares[120:])
    doomed = feeds.job()
    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        fail_once(
            monkeypatch, doomed, "absorb", after=lambda absorb, *batch: absorb(*batch)
        )
        feeds.run(doomed)
    feeds.deliver(trips=trips[100:], fares=fares[:160])
    assert_matches_sql(
        feeds.run(), expected, write_data_folder(folder, trips=trips, fares=fares)
    )


@pytest.fixture(scope="module")
def interrupted_runs(request, spark, tmp_path_factory):
    check = partial(interrupt_and_compare, spark, tmp_path_factory.mktemp("streams"))
    with checks_in_advance(
        request, test_a_batch_that_is_absorbed_but_not_acknowledged_counts_once, check
    ) as outcome:
        yield outcome


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        (jobs.TripIngest, sql.TRIPS_CLEAN),
        (jobs.RideJoin, sql.STREAM_TRIP_FARES),
        (jobs.AnomalyAlerts, sql.STREAM_ANOMALY_ALERTS),
        (jobs.HourlyTripCounts, sql.STREAM_HOURLY_MOVING_AVERAGE),
        (jobs.PaymentTotals, sql.STREAM_DAILY_PAYMENT_TOTALS),
        (jobs.TopEarners, sql.STREAM_DAILY_TOP_DRIVERS),
        (jobs.MultiVehicleAlerts, sql.STREAM_MULTI_VEHICLE_ALERTS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_a_batch_that_is_absorbed_but_not_acknowledged_counts_once(
    interrupted_runs, kind, expected
):
    interrupted_runs(kind=kind, expected=expected)


def test_a_ride_appears_as_soon_as_its_second_half_does(spark, tmp_path):
    feeds = Feeds(spark, jobs.RideJoin, tmp_path)
    feeds.deliver(fares=[make_record()])
    assert rows(feeds.run()) == []
    feeds.deliver(trips=[make_record()])
    assert rows(feeds.run(), "medallion", "total_amount") == [("car", 13.0)]


def test_a_trip_that_is_weeks_late_corrects_the_averages_after_it(spark, tmp_path):
    feeds = Feeds(spark, jobs.HourlyTripCounts, tmp_path)
    feeds.deliver(
        trips=[make_record(pickup_datetime=at(0)), make_record(pickup_datetime=at(60))]
    )
    assert rows(feeds.run(), "time_hr", "moving_avg_3h") == [
        (at(0), 1.0),
        (at(60), 1.0),
    ]
    feeds.deliver(
        trips=[
            make_record(pickup_datetime=at(0)),
            make_record(pickup_datetime=at(0, minutes=5)),
        ]
    )
    assert rows(feeds.run(), "time_hr", "moving_avg_3h") == [
        (at(0), 2.0),
        (at(60), 1.5),
    ]


def test_a_batch_leaves_the_weeks_that_it_does_not_mention_alone(spark, tmp_path):
    feeds = Feeds(spark, jobs.PaymentTotals, tmp_path)
    feeds.deliver(fares=[make_record(pickup_datetime=at(0))])
    before = set(feeds.run().inputFiles())
    feeds.deliver(fares=[make_record(pickup_datetime=at(7))])
    assert before < set(feeds.run().inputFiles())


@pytest.mark.parametrize(
    "kind", jobs.StreamJob.__subclasses__(), ids=lambda kind: kind.__name__
)
def test_a_late_record_reads_no_other_dates_records(spark, tmp_path, kind):
    job = kind(spark, str(tmp_path))

    def absorb(batch_id: int, *records: dict) -> None:
        job.absorb(
            batch_id, *(make_df(spark, records, SCHEMAS[feed]) for feed in job.feeds)
        )

    absorb(0, make_record(pickup_datetime=at(0)), make_record(pickup_datetime=at(1)))
    next_day = list(tmp_path.glob("*/pickup_date=2013-01-08/*.parquet"))
    assert next_day
    for path in next_day:
        path.write_text(
            "deliberately corrupted for this test, so that reading it fails"
        )
    absorb(1, make_record(pickup_datetime=at(0, 1)))


@pytest.mark.parametrize("step", ["append", "replace_periods"])
def test_totals_count_once_if_a_batch_is_cut_off_while_it_writes(
    spark, tmp_path, monkeypatch, step
):
    job = jobs.PaymentTotals(spark, str(tmp_path))
    job.absorb(0, make_fares_df(spark, make_record()))
    batch = make_fares_df(
        spark,
        make_record(),
        make_record(tip_amount=4.0),
        make_record(pickup_datetime=at(7), tip_amount=None),
    )
    table = job.fares.table if step == "append" else job.totals.table
    fail_once(monkeypatch, table, step, after=lambda write, new: write(new.limit(1)))
    with pytest.raises(InterruptedError):
        job.absorb(1, batch)
    job.absorb(1, batch)
    assert rows(job.result(), "fares", "total_revenue", "avg_tip") == [
        (1, 13.0, None),
        (2, 26.0, 3.0),
    ]


def test_a_batch_leaves_no_temporary_table_behind(spark, tmp_path):
    before = set(Path(get_checkpoint_folder(spark)).iterdir())
    feeds = Feeds(spark, jobs.RideJoin, tmp_path)
    feeds.deliver(trips=[make_record()], fares=[make_record()])
    assert feeds.run().count() == 1
    assert set(Path(get_checkpoint_folder(spark)).iterdir()) == before
