"""Batch job that generates reports from raw trips and fares. Output layout:

    run.json                run ID and row counts of the cleaned inputs
    rides.parquet/          rides used as the input for all reports in the run
    <report>/               report as CSV with a header, plus the _result.json completion marker
    <report>.plan.txt       physical plan of the report
    <report>.chart/         chart points as CSV, with title, kind and axis labels in _chart.json

Writing a report first overwrites its directory, removing `_result.json`, and writes a new marker as the last step.
A report is incomplete if its marker is missing or belongs to a different run.
"""

import logging
import time
import uuid
from collections.abc import Iterable
from dataclasses import asdict, dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc

from meterline.jobs.extracts import prepare_report_inputs
from meterline.plans.catalogue import REPORTS, Report
from meterline.plans.rides import clean_fares, clean_trips, join_halves, make_rides
from meterline.schemas import FARE_SCHEMA, RIDE_SCHEMA, TRIP_SCHEMA
from meterline.session import run_concurrently
from meterline.sources.csv_files import read_csv_folder, read_result, write_result
from meterline.sources.files import HadoopFileSystem, join_path
from meterline.sources.scratch import materialise_with_counts, scratch_scope

log = logging.getLogger(__name__)

MAX_CONCURRENT_REPORTS = 6

_SUMMARY_SCHEMA = (
    "report string, position int, row_count bigint, charted boolean, clean_trips bigint, clean_fares bigint, "
    "seconds double, attempt int"
)
_MANIFEST_SCHEMA = "report string, description string, kind string, title string, x_axis string, y_axis string, points bigint"


@dataclass(frozen=True)
class ReportResult:
    """Metadata for a written report. `attempt` is the 1-based attempt number of the run `run_id`."""

    report: str
    row_count: int
    charted: bool
    seconds: float
    run_id: str | None
    attempt: int


def plan_text(df: DataFrame) -> str:
    """Return the physical plan as printed by `explain("formatted")`."""
    return df.sparkSession.sql("EXPLAIN FORMATTED SELECT * FROM {df}", df=df).first()[0]


def write_report(
    report: Report,
    rides: DataFrame,
    output: str,
    *,
    single_file: bool = False,
    run_id: str | None = None,
    attempt: int = 1,
) -> ReportResult:
    """Write a report with its physical plan and chart points to `output`, overwriting any previous version."""
    start_time = time.monotonic()
    spark = rides.sparkSession
    report_dir = join_path(output, report.name)
    fs = HadoopFileSystem(spark)
    report_df = report.build(rides)

    row_count = write_result(
        report_df, report_dir, single_file=single_file, order=report.order()
    )
    fs.write_text(f"{report_dir}.plan.txt", plan_text(report_df))

    chart_dir = f"{report_dir}.chart"
    has_chart = report.chart is not None and row_count > 0
    # An empty report has no chart, but stale points from a previous run must still be cleared.
    if has_chart or (report.chart is not None and fs.exists(chart_dir)):
        points = report.chart.points(read_result(spark, report_dir, report_df.schema))
        point_count = write_result(
            points, chart_dir, single_file=single_file, order=[asc("position")]
        )
    if has_chart:
        chart = report.chart
        chart_metadata = {
            "kind": chart.kind,
            "title": chart.title,
            "x_axis": chart.x,
            "y_axis": chart.y,
        }
        fs.write_json(
            join_path(chart_dir, "_chart.json"),
            {**chart_metadata, "points": point_count},
        )

    result = ReportResult(
        report.name,
        row_count,
        has_chart,
        time.monotonic() - start_time,
        run_id,
        attempt,
    )
    fs.write_json(join_path(report_dir, "_result.json"), asdict(result))
    log.info(
        "%s (%s): %d rows in %.2f s",
        report.name,
        report.description,
        row_count,
        result.seconds,
    )
    return result


def run_reports(
    trips: DataFrame,
    fares: DataFrame,
    output: str,
    *,
    reports: Iterable[Report] = REPORTS.values(),
    single_file: bool = False,
    resume: bool = False,
    at_once: int = MAX_CONCURRENT_REPORTS,
) -> DataFrame:
    """Clean and join raw trips and fares once, write the `reports` and return one summary row per report.

    With `resume`, continue an interrupted run in `output` from its stored rides, skipping reports that are
    already complete.
    """
    spark, reports = trips.sparkSession, list(reports)
    fs = HadoopFileSystem(spark)
    run_info = (resume and fs.read_json(join_path(output, "run.json"))) or _begin_run(
        trips, fares, output
    )
    log.info(
        "%d clean trips and %d clean fares",
        run_info["clean_trips"],
        run_info["clean_fares"],
    )

    markers = (
        fs.read_json(join_path(output, name, "_result.json")) for name in REPORTS
    )
    results = {
        m["report"]: ReportResult(**m)
        for m in markers
        if m and m["run_id"] == run_info["run_id"]
    }
    attempt = 1 + max((result.attempt for result in results.values()), default=0)

    rides = spark.read.schema(RIDE_SCHEMA).parquet(join_path(output, "rides.parquet"))
    write = partial(
        write_report,
        single_file=single_file,
        run_id=run_info["run_id"],
        attempt=attempt,
    )
    pending_reports = [report for report in reports if report.name not in results]
    with scratch_scope():
        inputs = prepare_report_inputs(pending_reports, rides)
        jobs = [
            partial(write, report, input_df, output)
            for report, input_df in zip(pending_reports, inputs)
        ]
        results.update(
            (result.report, result) for result in run_concurrently(spark, jobs, at_once)
        )

    summary = [
        {**asdict(results[report.name]), **run_info, "position": n}
        for n, report in enumerate(reports, 1)
    ]
    return _entries_to_df(spark, summary, _SUMMARY_SCHEMA)


def read_manifest(
    spark: SparkSession, output: str, reports: Iterable[Report] = REPORTS.values()
) -> DataFrame:
    """Return each report's description and its chart metadata from `output` (null if no chart was written)."""
    fs, entries = HadoopFileSystem(spark), []
    for report in reports:
        chart_metadata = (
            fs.read_json(join_path(output, f"{report.name}.chart", "_chart.json")) or {}
        )
        entries.append(
            {"report": report.name, "description": report.description, **chart_metadata}
        )
    return _entries_to_df(spark, entries, _MANIFEST_SCHEMA)


def _entries_to_df(spark: SparkSession, entries: list[dict], schema: str) -> DataFrame:
    names = [column.split()[0] for column in schema.split(",")]
    return spark.createDataFrame(
        pa.table({name: [entry.get(name) for entry in entries] for name in names}),
        schema,
    )


def _begin_run(trips: DataFrame, fares: DataFrame, output: str) -> dict:
    """Start a new run, committing its metadata to run.json only after its rides are written."""
    spark = trips.sparkSession
    fs = HadoopFileSystem(spark)
    run_info_path = join_path(output, "run.json")
    fs.write_json(run_info_path, {})
    with scratch_scope():
        (trips, trip_count), (fares, fare_count) = materialise_with_counts(
            clean_trips(trips), clean_fares(fares)
        )
        join_halves(trips, fares).write.parquet(
            join_path(output, "rides.parquet"), mode="overwrite"
        )
    run_info = {
        "run_id": uuid.uuid4().hex,
        "clean_trips": trip_count,
        "clean_fares": fare_count,
    }
    fs.write_json(run_info_path, run_info)
    return run_info


def read_deliveries(
    spark: SparkSession, trips_dir: str, fares_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read raw trips and fares from their CSV directories."""
    return read_csv_folder(spark, trips_dir, TRIP_SCHEMA), read_csv_folder(
        spark, fares_dir, FARE_SCHEMA
    )


def run_report_job(
    spark: SparkSession, trips_dir: str, fares_dir: str, output: str, **options
) -> DataFrame:
    """Read trip and fare CSV files and write the reports to `output`. `options` are passed to `run_reports`."""
    return run_reports(*read_deliveries(spark, trips_dir, fares_dir), output, **options)


def run_single_report(
    spark: SparkSession,
    trips_dir: str,
    fares_dir: str,
    output: str,
    name: str,
    *,
    single_file: bool = False,
) -> DataFrame:
    """Write the report `name` directly from trip and fare CSV files, then read back and return its output."""
    if name not in REPORTS:
        raise ValueError(f"unknown report {name!r}; choose from {', '.join(REPORTS)}")
    report = REPORTS[name]
    rides = make_rides(*read_deliveries(spark, trips_dir, fares_dir))
    write_report(report, rides, output, single_file=single_file)
    return read_result(spark, join_path(output, name), report.build(rides).schema)
