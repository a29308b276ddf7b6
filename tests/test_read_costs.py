"""Test that the jobs joining trips to fares scan their input only a few times, without dropping edge-case records."""

import pytest
from pyspark.sql.functions import upper

from meterline.plans import pairing
from meterline.plans.quality import anomaly_alerts
from meterline.plans.rides import make_rides
from meterline.sources.period_table import PeriodTable
from meterline.sources.scratch import materialise
from meterline.sources.tables import read_trips_and_fares
from meterline.streaming import jobs
from meterline.streaming.replay import replay_tables
from tests.support import (
    TABLE_SCHEMAS,
    assert_same_rows,
    at,
    make_fares_df,
    make_df,
    make_record,
    rows,
    count_rows_read,
    make_trips_df,
    write_data_folder,
)

PAIRING_JOBS = [jobs.RideJoin, jobs.AnomalyAlerts]


def make_hourly_records(hour: int, rides: int = 50) -> list[dict]:
    return [
        make_record(medallion=f"car {n}", pickup_datetime=at(0, hour, seconds=n))
        for n in range(rides)
    ]


@pytest.mark.parametrize("kind", PAIRING_JOBS)
def test_micro_batch_is_read_at_most_four_times(spark, tmp_path, kind):
    job = kind(spark, str(tmp_path / "job"))
    job.absorb(
        -1,
        make_trips_df(spark, *make_hourly_records(8)),
        make_fares_df(spark, *make_hourly_records(8)),
    )
    batch = [
        *make_hourly_records(9),
        make_record(pickup_datetime=at(0, 8), tip_amount=11.0),
    ]
    for feed in job.feeds:
        make_df(spark, batch, TABLE_SCHEMAS[feed]).coalesce(1).write.parquet(
            str(tmp_path / feed)
        )
    query = job.start(
        *(
            spark.readStream.schema(TABLE_SCHEMAS[feed]).parquet(str(tmp_path / feed))
            for feed in job.feeds
        )
    )
    query.awaitTermination()
    assert ("car",) in rows(job.result(), "medallion")
    assert (
        0
        < sum(progress.numInputRows for progress in query.recentProgress)
        <= 4 * len(job.feeds) * len(batch)
    )


@pytest.mark.parametrize("kind", PAIRING_JOBS)
def test_streaming_join_matches_batch_join_on_edge_cases(spark, tmp_path, kind):
    edge_cases = [
        make_record(
            medallion="no number",
            trip_distance=float("nan"),
            total_amount=float("nan"),
            tip_amount=11.0,
        ),
        make_record(medallion="invalid", trip_distance=0.0, total_amount=0.0),
        make_record(medallion="unknown", trip_distance=None, total_amount=None),
        make_record(medallion=None, tip_amount=11.0),
        make_record(pickup_datetime=None, tip_amount=11.0),
        *[make_record(medallion="", payment_type=None, rate_code=None, tip_amount=11.0)]
        * 3,
        make_record(
            medallion="", trip_distance=0.5, total_amount=60.0, tip_amount=None
        ),
    ]
    tables = read_trips_and_fares(
        spark, write_data_folder(tmp_path, trips=edge_cases, fares=edge_cases)
    )
    result = replay_tables(kind(spark, str(tmp_path / "job")), *tables)
    rides = make_rides(
        make_trips_df(spark, *edge_cases), make_fares_df(spark, *edge_cases)
    )
    assert_same_rows(
        rows(result),
        rows(
            rides if kind is jobs.RideJoin else anomaly_alerts(rides), *result.columns
        ),
    )


def test_stored_records_count_towards_per_minute_skew_threshold(
    spark, tmp_path, monkeypatch
):
    skewed_row_counts = []
    pair_by_join = pairing._pair_by_join
    monkeypatch.setattr(pairing, "_CROWDED_MINUTE", 5)
    monkeypatch.setattr(
        pairing,
        "_pair_by_join",
        lambda df: skewed_row_counts.append(df.count()) or pair_by_join(df),
    )
    job = jobs.AnomalyAlerts(spark, str(tmp_path))
    job.absorb(
        0,
        make_trips_df(spark, *(make_record(rate_code=n) for n in range(3))),
        make_fares_df(spark),
    )
    job.absorb(
        1,
        make_trips_df(spark),
        make_fares_df(spark, *[make_record(tip_amount=11.0)] * 3),
    )
    assert (skewed_row_counts, job.result().count()) == ([6], 3)


def test_batch_with_late_and_early_records_reads_stored_records_twice(spark, tmp_path):
    history = make_hourly_records(8, rides=1000)
    late = history[0]
    early = make_record(medallion="early", pickup_datetime=at(1))
    job = jobs.RideJoin(spark, str(tmp_path))
    job.absorb(0, make_trips_df(spark, *history, early), make_fares_df(spark))
    rows_read = count_rows_read(
        spark,
        lambda: job.absorb(
            1,
            make_trips_df(spark),
            make_fares_df(spark, *make_hourly_records(24), late, early),
        ),
    )
    assert rows(job.result(), "medallion") == [("car 0",), ("early",)]
    assert rows_read // len(history) == 2


def test_append_missing_reads_known_new_rows_twice(spark, tmp_path):
    new_records = make_hourly_records(9, rides=1000)
    possible_duplicates = [
        make_record(tip_amount=None),
        make_record(pickup_datetime=None),
        make_record(),
    ]
    table = PeriodTable(spark, str(tmp_path), TABLE_SCHEMAS["fares"], period="date")
    table.append(make_fares_df(spark, *possible_duplicates[:2]))
    fares = materialise(make_fares_df(spark, *new_records, *possible_duplicates))
    rows_read = count_rows_read(
        spark, lambda: table.append_missing(fares, suspects=upper("medallion") == "CAR")
    )
    assert rows(table.read()) == rows(fares)
    assert rows_read // len(new_records) == 2
