"""Tests for the report job's output files, including resuming after an interruption."""

import csv
import logging
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest

from meterline.jobs.queries import report_manifest
from meterline.jobs.report_run import (
    read_manifest,
    run_reports,
    run_single_report,
    write_report,
)
from meterline.plans.catalogue import REPORTS
from meterline.plans.queries import bar_chart_points, line_chart_points
from meterline.schemas import FARE_SCHEMA, TRIP_SCHEMA
from tests.support import (
    at,
    csv_text,
    make_fares_df,
    make_record,
    make_rides_df,
    rows,
    make_trips_df,
)

RIDES = [
    make_record(pickup_datetime=at(5, 9)),
    make_record(pickup_datetime=at(5, 22), tip_amount=11.0),
    make_record(pickup_datetime=at(6, 22), payment_type="CSH"),
]
SELECTED_REPORTS = [
    REPORTS[name]
    for name in (
        "weekend_hour_counts",
        "tip_exceeds_fare",
        "revenue_by_payment",
        "avg_cost_per_mile",
    )
]


def read_csv_rows(folder: Path) -> list[dict]:
    return [
        row
        for path in sorted(folder.glob("*.csv"))
        for row in csv.DictReader(path.read_text().splitlines())
    ]


def snapshot_mtimes(folder: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def run(spark, output: Path, rides=RIDES, reports=SELECTED_REPORTS, **options):
    return run_reports(
        make_trips_df(spark, *rides),
        make_fares_df(spark, *rides),
        str(output),
        reports=reports,
        **options,
    )


def with_failing_chart(report):
    """Return a copy of the report that fails after writing its rows but before writing its chart."""

    class FailingChart:
        def points(self, _):
            raise InterruptedError

    return replace(report, chart=FailingChart())


def test_run_writes_rows_plans_charts_and_timings(spark, tmp_path, caplog):
    with caplog.at_level(logging.INFO, "meterline"):
        summary_df = run(
            spark,
            tmp_path,
            rides=[*RIDES, RIDES[0], make_record(trip_distance=0.0)],
            single_file=True,
        )
    assert rows(
        summary_df, "position", "row_count", "charted", "clean_trips", "clean_fares"
    ) == [
        (1, 2, True, 3, 4),
        (2, 1, False, 3, 4),
        (3, 2, True, 3, 4),
        (4, 0, False, 3, 4),
    ]
    assert read_csv_rows(tmp_path / "weekend_hour_counts") == [
        {"hour": "22", "count": "2"},
        {"hour": "9", "count": "1"},
    ]
    assert (
        read_csv_rows(tmp_path / "tip_exceeds_fare")[0]["pickup_datetime"]
        == "2013-01-12 22:00:00"
    )
    assert read_csv_rows(tmp_path / "revenue_by_payment.chart") == [
        {"x": "CRD", "y": "26.0", "position": "1"},
        {"x": "CSH", "y": "13.0", "position": "2"},
    ]
    assert {path.stem for path in tmp_path.glob("*.chart")} == {
        "weekend_hour_counts",
        "revenue_by_payment",
    }
    for report in SELECTED_REPORTS:
        assert (
            "== Physical Plan ==" in (tmp_path / f"{report.name}.plan.txt").read_text()
        )
        assert any(
            message.startswith(report.name) and message.endswith(" s")
            for message in caplog.messages
        )
    assert "3 clean trips and 4 clean fares" in caplog.messages


def test_empty_result_clears_previous_rows_and_chart(spark, tmp_path):
    report = REPORTS["daily_avg_change"]
    write_report(report, make_rides_df(spark, *RIDES), str(tmp_path))
    assert len(read_csv_rows(tmp_path / "daily_avg_change.chart")) == 2
    assert not write_report(report, make_rides_df(spark), str(tmp_path)).charted
    assert (
        read_csv_rows(tmp_path / "daily_avg_change")
        == read_csv_rows(tmp_path / "daily_avg_change.chart")
        == []
    )


def test_resume_skips_completed_reports_and_overwrites_partial_output(spark, tmp_path):
    with pytest.raises(InterruptedError):
        run(
            spark,
            tmp_path,
            reports=[*SELECTED_REPORTS[:2], with_failing_chart(SELECTED_REPORTS[2])],
        )
    (tmp_path / "revenue_by_payment" / "part-half.csv").write_text(
        "payment_type,total_revenue,avg_tip\nCRD,2"
    )
    completed_mtimes = {
        path: mtime
        for report in SELECTED_REPORTS[:2]
        for path, mtime in snapshot_mtimes(tmp_path / report.name).items()
    }

    # The resumed run receives different input but must reuse the interrupted run's rides.
    summary_df = run(spark, tmp_path, rides=[], resume=True)
    assert rows(summary_df, "position", "row_count", "attempt") == [
        (1, 2, 1),
        (2, 1, 1),
        (3, 2, 2),
        (4, 0, 2),
    ]
    assert len(read_csv_rows(tmp_path / "revenue_by_payment")) == 2
    final_mtimes = snapshot_mtimes(tmp_path)
    assert completed_mtimes.items() <= final_mtimes.items()

    assert rows(run(spark, tmp_path, resume=True)) == rows(summary_df)
    assert snapshot_mtimes(tmp_path) == final_mtimes


def test_resume_ignores_stale_output_from_earlier_run(spark, tmp_path):
    run(spark, tmp_path)
    with pytest.raises(InterruptedError):
        run(
            spark,
            tmp_path,
            rides=RIDES[:1],
            reports=[SELECTED_REPORTS[1], with_failing_chart(SELECTED_REPORTS[2])],
        )
    assert rows(run(spark, tmp_path, resume=True), "position", "row_count") == [
        (1, 1),
        (2, 0),
        (3, 1),
        (4, 0),
    ]


def test_resume_in_empty_folder_starts_new_run(spark, tmp_path):
    assert rows(
        run(spark, tmp_path, reports=SELECTED_REPORTS[1:2], resume=True),
        "row_count",
        "attempt",
    ) == [(1, 1)]


def test_single_report_reads_and_writes_csv(spark, tmp_path):
    for name, schema in (("trips", TRIP_SCHEMA), ("fares", FARE_SCHEMA)):
        (tmp_path / name).mkdir()
        (tmp_path / name / "day.csv").write_text(csv_text(RIDES, schema))
    folders = [str(tmp_path / name) for name in ("trips", "fares", "out")]
    result_df = run_single_report(
        spark, *folders, "driver_running_total", single_file=True
    )
    assert rows(result_df, "running_total") == [(13.0,), (13.0,), (26.0,)]
    assert [
        row["position"]
        for row in read_csv_rows(tmp_path / "out" / "driver_running_total.chart")
    ] == ["1", "2", "3"]
    with pytest.raises(ValueError, match="unknown report"):
        run_single_report(spark, *folders, "no_such_report")


def test_manifest_describes_every_report_and_labels_every_chart(spark, data_dir):
    manifest = report_manifest(spark, data_dir).collect()
    assert [entry.report for entry in manifest] == list(REPORTS)
    assert len({entry.description for entry in manifest}) == len(REPORTS)
    charts = [entry for entry in manifest if entry.kind]
    chart_queries = {"bar": bar_chart_points, "line": line_chart_points}
    point_counts = Counter(
        (point.chart, kind)
        for kind, query in chart_queries.items()
        for point in query(spark, data_dir).collect()
    )
    assert (
        Counter({(entry.report, entry.kind): entry.points for entry in charts})
        == point_counts
    )
    assert len({entry.title for entry in charts if entry.title}) == len(charts)


def test_run_logs_descriptions_and_rerun_clears_empty_chart_metadata(
    spark, tmp_path, caplog
):
    weekend_reports = SELECTED_REPORTS[:1]
    with caplog.at_level(logging.INFO, "meterline"):
        run(spark, tmp_path, reports=weekend_reports)
    assert weekend_reports[0].description in caplog.text
    assert rows(read_manifest(spark, str(tmp_path), weekend_reports))[0][2:] == (
        "bar",
        weekend_reports[0].chart.title,
        "hour",
        "count",
        2,
    )
    run(spark, tmp_path, rides=[make_record()], reports=weekend_reports)
    assert (
        rows(read_manifest(spark, str(tmp_path), weekend_reports))[0][2:] == (None,) * 5
    )
