"""Command-line interface. Each command is a thin wrapper around the library; see `--help` for usage."""

import argparse
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from meterline.jobs.fare_table import FareTable
from meterline.jobs.quarantine import audit_files, quarantine_rejects
from meterline.jobs.report_run import (
    MAX_CONCURRENT_REPORTS,
    read_deliveries,
    run_report_job,
    run_single_report,
    write_report,
)
from meterline.jobs.ride_store import RideStore, materialize_inputs
from meterline.plans.catalogue import REPORTS
from meterline.plans.fleet import daily_vendor_summary
from meterline.registry import named_queries
from meterline.schemas import FARE_SCHEMA, RIDE_SCHEMA, TRIP_SCHEMA
from meterline.session import build_session, run_concurrently
from meterline.sources.csv_files import read_csv_folder, read_csv_stream, write_result
from meterline.sources.files import join_path
from meterline.sources.line_archive import parse_lines, read_lines
from meterline.sources.tables import replace_table
from meterline.streaming import jobs as streams

Arguments = argparse.Namespace

_MAX_DISPLAY_ROWS = 60
_STREAM_JOBS = {
    "trips": streams.TripIngest,
    "rides": streams.RideJoin,
    "anomaly-alerts": streams.AnomalyAlerts,
    "hourly-counts": streams.HourlyTripCounts,
    "payment-totals": streams.PaymentTotals,
    "top-earners": streams.TopEarners,
    "vehicle-alerts": streams.MultiVehicleAlerts,
}
_FOLDER_ARG_HELP = {
    "trips": "folder of trip CSV files",
    "fares": "folder of fare CSV files",
    "output": "folder to write to",
    "store": "folder of the stored table",
    "data": "folder with the Parquet tables trips, fares, trip_lines and fare_lines",
}


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=40)


def _run_report(spark: SparkSession, args: Arguments) -> None:
    """Write one or all of the 24 standard reports from trip and fare CSV files."""
    paths = args.trips, args.fares, args.output
    if args.only:
        _show(run_single_report(spark, *paths, args.only, single_file=args.single_file))
    else:
        _show(
            run_report_job(
                spark, *paths, single_file=args.single_file, resume=args.resume
            )
        )


def _run_report_from_table(spark: SparkSession, args: Arguments) -> None:
    """Write one or all of the standard reports from a ride table."""
    rides = RideStore(spark, args.store).read().select(*RIDE_SCHEMA.names)
    write = partial(
        write_report, rides=rides, output=args.output, single_file=args.single_file
    )
    selected_reports = [REPORTS[args.only]] if args.only else REPORTS.values()
    run_concurrently(
        spark,
        [partial(write, report) for report in selected_reports],
        MAX_CONCURRENT_REPORTS,
    )


def _write_daily_summary(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the dashboard's daily vendor summary table from a ride table."""
    summary = daily_vendor_summary(RideStore(spark, args.store).read())
    _show(
        replace_table(summary, join_path(args.output, "daily_vendor_summary")).sort(
            desc("date"), "vendor_id"
        )
    )


def _load_rides(spark: SparkSession, args: Arguments) -> None:
    """Overwrite a ride table with rides built from trip and fare CSV files."""
    RideStore(spark, args.store).load(
        *materialize_inputs(*read_deliveries(spark, args.trips, args.fares))
    )


def _merge_rides(spark: SparkSession, args: Arguments) -> None:
    """Merge a delivery into a ride table. Idempotent."""
    trips, fares = materialize_inputs(*read_deliveries(spark, args.trips, args.fares))
    RideStore(spark, args.store).merge(trips, fares, delivery=args.delivery)


def _load_fares(spark: SparkSession, args: Arguments) -> None:
    """Overwrite the current fares table from a directory of CSV files."""
    FareTable(spark, args.store).load(read_csv_folder(spark, args.fares, FARE_SCHEMA))


def _correct_fares(spark: SparkSession, args: Arguments) -> None:
    """Upsert fare corrections into the current fares table. Idempotent."""
    FareTable(spark, args.store).upsert(
        parse_lines(read_lines(spark, args.fares), FARE_SCHEMA)
    )


def _audit(spark: SparkSession, args: Arguments) -> None:
    """Validate each CSV file against its schema, write the audit results and quarantine malformed lines."""
    audit = audit_files(
        read_lines(spark, args.trips), read_lines(spark, args.fares), args.output
    )
    malformed_count = col("short_lines") + col("long_lines") + col("bad_value_lines")
    _show(audit.sort("header_ok", malformed_count.desc(), "dataset", "file_name"))


def _quarantine(spark: SparkSession, args: Arguments) -> None:
    """Quarantine records that fail validation."""
    rejects = quarantine_rejects(
        *read_deliveries(spark, args.trips, args.fares), args.output
    )
    _show(rejects.groupBy("dataset", "reasons").count().sort("dataset", "reasons"))


def _run_stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on the CSV files that have arrived since the last run."""
    job = _STREAM_JOBS[args.job](spark, args.store)
    sources = {"trips": (args.trips, TRIP_SCHEMA), "fares": (args.fares, FARE_SCHEMA)}
    if missing_options := [
        f"--{feed}" for feed in job.feeds if sources[feed][0] is None
    ]:
        raise SystemExit(f"the job {args.job} needs {' and '.join(missing_options)}")
    input_streams = [
        read_csv_stream(spark, *sources[feed], max_files=args.max_files)
        for feed in job.feeds
    ]
    job.start(*input_streams, every=args.every).awaitTermination()


def _run_query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query over a directory of Parquet tables."""
    result = named_queries()[args.name](spark, args.data)
    if args.explain:
        result.explain("formatted")
    elif args.output is None:
        _show(result)
    elif args.format == "csv":
        write_result(result, args.output, mode="errorifexists")
    else:
        result.write.parquet(args.output, mode="errorifexists")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand stores its handler in `run`."""
    parser = argparse.ArgumentParser(
        prog="meterline",
        description="Analytics for a cab fleet's trip and fare records.",
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as local[*]; by default that of spark-submit",
    )
    parser.add_argument(
        "--shuffle-partitions",
        type=int,
        help="upper bound for the partitions of a shuffle",
    )
    parser.add_argument(
        "--split-bytes", type=int, help="amount of input that one task reads"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *path_args: str, epilog: str | None = None
    ) -> argparse.ArgumentParser:
        help_kwargs = {
            "help": handler.__doc__,
            "description": handler.__doc__,
            "epilog": epilog,
        }
        subparser = subparsers.add_parser(
            name, formatter_class=argparse.RawDescriptionHelpFormatter, **help_kwargs
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(
                f"--{path_arg}", required=True, help=_FOLDER_ARG_HELP[path_arg]
            )
        return subparser

    report_parser = add_command("report", _run_report, "trips", "fares", "output")
    report_stored_parser = add_command(
        "report-stored", _run_report_from_table, "store", "output"
    )
    exclusive_group = report_parser.add_mutually_exclusive_group()
    exclusive_group.add_argument(
        "--resume",
        action="store_true",
        help="finish the run that stopped in the output folder",
    )
    for subparser, group in (
        (report_parser, exclusive_group),
        (report_stored_parser, report_stored_parser),
    ):
        group.add_argument(
            "--only",
            choices=REPORTS,
            metavar="REPORT",
            help=f"one of {', '.join(REPORTS)}",
        )
        subparser.add_argument(
            "--single-file", action="store_true", help="write each report as one file"
        )

    add_command("summarise", _write_daily_summary, "store", "output")
    add_command("load-rides", _load_rides, "trips", "fares", "store")
    merge_parser = add_command("merge-rides", _merge_rides, "trips", "fares", "store")
    merge_parser.add_argument(
        "--delivery", required=True, help="label for the rides that this merge adds"
    )
    add_command("load-fares", _load_fares, "fares", "store")
    add_command("correct-fares", _correct_fares, "fares", "store")
    add_command("audit", _audit, "trips", "fares", "output")
    add_command("quarantine", _quarantine, "trips", "fares", "output")

    stream_parser = add_command(
        "stream",
        _run_stream,
        "store",
        epilog=_format_help_section("jobs", _STREAM_JOBS),
    )
    stream_parser.add_argument("job", choices=_STREAM_JOBS, metavar="JOB")
    stream_parser.add_argument("--trips", help=_FOLDER_ARG_HELP["trips"])
    stream_parser.add_argument("--fares", help=_FOLDER_ARG_HELP["fares"])
    stream_parser.add_argument(
        "--every", help='keep running and look this often, as in "1 minute"'
    )
    stream_parser.add_argument(
        "--max-files", type=int, help="most files of a feed in one batch"
    )

    query_parser = add_command(
        "query",
        _run_query,
        "data",
        epilog=_format_help_section("queries", named_queries()),
    )
    query_parser.add_argument("name", choices=named_queries(), metavar="NAME")
    query_parser.add_argument(
        "--output",
        help="new folder for the result; by default its first rows are shown",
    )
    query_parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    query_parser.add_argument(
        "--explain", action="store_true", help="print the plan of the result instead"
    )
    return parser


def _format_help_section(title: str, entries: dict) -> str:
    return "\n".join(
        [
            f"{title}:",
            *(f"  {name:34}{entry.__doc__}" for name, entry in entries.items()),
        ]
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, reusing the active Spark session or creating a new one."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("meterline").setLevel(logging.INFO)
    spark = build_session(
        master=args.master,
        shuffle_partitions=args.shuffle_partitions,
        split_bytes=args.split_bytes,
    )
    args.run(spark, args)
