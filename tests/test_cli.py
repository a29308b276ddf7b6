"""End-to-end tests for each CLI command, using input and output files on disk."""

import pytest
from pyspark.errors import AnalysisException

from meterline.cli import main
from meterline.jobs.fare_table import FareTable
from meterline.jobs.ride_store import RideStore
from meterline.plans.catalogue import REPORTS
from meterline.schemas import FARE_SCHEMA, TRIP_SCHEMA
from meterline.streaming.jobs import PaymentTotals
from tests.support import at, csv_text, make_record, rows


@pytest.fixture
def cli(spark, tmp_path, monkeypatch):
    """Return a CLI runner that expands @name to a temp path. `trips` and `fares` hold a ride and an invalid trip."""
    inputs = {
        "trips": ([make_record(), make_record(passenger_count=0)], TRIP_SCHEMA),
        "fares": ([make_record()], FARE_SCHEMA),
        "later": (
            [make_record(total_amount=20.0), make_record(pickup_datetime=at(9))],
            FARE_SCHEMA,
        ),
    }
    for name, (records, schema) in inputs.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / f"{name}.csv").write_text(
            csv_text(records, schema) + "junk\n"
        )
    monkeypatch.setattr("meterline.cli.build_session", lambda **_: spark)
    return lambda command: main(
        [
            str(tmp_path / arg[1:]) if arg.startswith("@") else arg
            for arg in command.split()
        ]
    )


def test_report(cli, tmp_path, capsys):
    cli("report --trips @trips --fares @fares --output @out --single-file")
    assert {
        path.parent.name for path in (tmp_path / "out").glob("*/_result.json")
    } == set(REPORTS)
    cli("report --trips @trips --fares @later --output @out --only revenue_by_payment")
    assert "20.0" in capsys.readouterr().out


def test_ride_table(spark, cli, tmp_path):
    cli("load-rides --trips @trips --fares @fares --store @store")
    cli("merge-rides --trips @trips --fares @later --store @store --delivery may")
    rides_df = RideStore(spark, str(tmp_path / "store")).read()
    assert rows(rides_df, "total_amount", "delivery") == [(13.0, None), (20.0, "may")]
    cli(
        "report-stored --store @store --output @out --only distance_band_counts --single-file"
    )
    assert (
        next((tmp_path / "out" / "distance_band_counts").glob("*.csv")).read_text()
        == "dist_cat,count\nMedium,2\n"
    )
    cli("summarise --store @store --output @out")
    assert rows(
        spark.read.parquet(str(tmp_path / "out" / "daily_vendor_summary")),
        "rides",
        "revenue",
    ) == [(2, 33.0)]


def test_fare_table(spark, cli, tmp_path):
    cli("load-fares --fares @fares --store @store")
    cli("correct-fares --fares @later --store @store")
    fares_df = FareTable(spark, str(tmp_path / "store")).read()
    assert rows(fares_df, "total_amount", "source_file") == [
        (13.0, "later.csv"),
        (20.0, "later.csv"),
    ]


def test_audit_and_quarantine(spark, cli, tmp_path):
    cli("audit --trips @trips --fares @fares --output @lines")
    cli("quarantine --trips @trips --fares @fares --output @rejects")
    assert rows(spark.read.parquet(str(tmp_path / "lines" / "trips"))) == [
        ("trips.csv", 4, "junk", "short")
    ]
    assert spark.read.parquet(str(tmp_path / "rejects" / "trips")).count() == 2


def test_audit_writes_one_row_per_file_including_subdirectories(spark, cli, tmp_path):
    names = [f"month {month}/{day}.csv" for month in range(6) for day in range(10)]
    for name in names:
        (tmp_path / "fares" / name).parent.mkdir(exist_ok=True)
        (tmp_path / "fares" / name).write_text("wrong,header\n")
    cli("audit --trips @trips --fares @fares --output @out")
    audit = rows(
        spark.read.parquet(str(tmp_path / "out" / "audit")), "file_name", "header_ok"
    )
    assert audit == [
        ("fares.csv", True),
        *((name, False) for name in names),
        ("trips.csv", True),
    ]


def test_stream(spark, cli, tmp_path):
    cli("stream payment-totals --fares @later --store @store")
    assert rows(
        PaymentTotals(spark, str(tmp_path / "store")).result(), "total_revenue"
    ) == [(13.0,), (20.0,)]
    with pytest.raises(SystemExit, match="--trips"):
        cli("stream rides --fares @later --store @other")


def test_query(spark, cli, tmp_path, sample_dir, capsys):
    cli(f"query distance_band_counts --data {sample_dir} --output @out")
    assert spark.read.parquet(str(tmp_path / "out")).count() == 3
    cli(f"query distance_band_counts --data {sample_dir} --explain")
    assert "Physical Plan" in capsys.readouterr().out


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_query_does_not_overwrite_existing_directory(
    cli, tmp_path, sample_dir, file_format
):
    with pytest.raises(AnalysisException, match="already exists"):
        cli(
            f"query distance_band_counts --data {sample_dir} --output @trips --format {file_format}"
        )
    assert (tmp_path / "trips" / "trips.csv").exists()


@pytest.mark.parametrize(
    ("command", "listed"),
    [("query", "surcharge_share_over"), ("stream", "top-earners")],
)
def test_help_lists_available_queries_and_streams(cli, capsys, command, listed):
    with pytest.raises(SystemExit):
        cli(f"{command} --help")
    assert listed in capsys.readouterr().out
