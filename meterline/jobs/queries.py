"""The batch jobs as queries over a data folder. Each writes to a new folder below `spark.checkpoint.dir` and
returns what it reads back from there.

The delivered CSV files come from the line archives `trip_lines` and `fare_lines`.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from meterline.jobs.fare_table import FareTable
from meterline.jobs.quarantine import audit_files, quarantine_rejects
from meterline.jobs.report_run import (
    read_deliveries,
    read_manifest,
    run_report_job,
    run_reports,
    run_single_report,
)
from meterline.jobs.ride_store import RideStore, materialize_inputs
from meterline.plans import fleet, profiles
from meterline.plans.rides import make_rides
from meterline.schemas import FARE_SCHEMA, RIDE_SCHEMA, TRIP_SCHEMA
from meterline.session import run_concurrently
from meterline.sources.csv_files import read_csv_folder
from meterline.sources.files import join_path
from meterline.sources.line_archive import parse_lines, restore_folder
from meterline.sources.scratch import new_scratch_path, create_temp_folder
from meterline.sources.tables import read_trips_and_fares, read_table, replace_table


def _prepare_csv_folder(spark: SparkSession, data_dir: str, archive: str) -> str:
    csv_dir = join_path(create_temp_folder(spark, archive), "files")
    restore_folder(read_table(spark, data_dir, archive), csv_dir)
    return csv_dir


def _prepare_csv_folders(spark: SparkSession, data_dir: str) -> list[str]:
    return run_concurrently(
        spark,
        [
            partial(_prepare_csv_folder, spark, data_dir, name)
            for name in ("trip_lines", "fare_lines")
        ],
    )


def _read_delivered_records(
    spark: SparkSession, data_dir: str, archive: str, schema: StructType
) -> DataFrame:
    return parse_lines(read_table(spark, data_dir, archive), schema)


def _read_delivered_trips_and_fares(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    trips = _read_delivered_records(spark, data_dir, "trip_lines", TRIP_SCHEMA).select(
        *TRIP_SCHEMA.names
    )
    return trips, _read_delivered_records(
        spark, data_dir, "fare_lines", FARE_SCHEMA
    ).select(*FARE_SCHEMA.names)


def read_trip_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered trip CSV files, including malformed records."""
    return read_csv_folder(
        spark, _prepare_csv_folder(spark, data_dir, "trip_lines"), TRIP_SCHEMA
    )


def read_fare_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered fare CSV files, including malformed records."""
    return read_csv_folder(
        spark, _prepare_csv_folder(spark, data_dir, "fare_lines"), FARE_SCHEMA
    )


def trip_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all 24 reports from the delivered files and return the run summary."""
    summary = run_report_job(
        spark,
        *_prepare_csv_folders(spark, data_dir),
        new_scratch_path(spark, "reports")
    )
    return summary.drop("seconds", "attempt")


def report_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all 24 reports from the stored records and return their descriptions and chart metadata."""
    output = new_scratch_path(spark, "reports")
    run_reports(*read_trips_and_fares(spark, data_dir), output)
    return read_manifest(spark, output)


def single_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the largest report from the delivered files and compute daily control totals from its output."""
    output = new_scratch_path(spark, "report")
    report_df = run_single_report(
        spark,
        *_prepare_csv_folders(spark, data_dir),
        output,
        "trip_time_deviation_by_day"
    )
    return report_df.groupBy("date").agg(
        count("*").alias("row_count"),
        F.sum("trip_time_in_secs").alias("total_secs"),
        F.max("daily_avg_time").alias("daily_avg_time"),
        F.max("deviation").alias("max_deviation"),
    )


def rides_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered files into a ride table partitioned by date."""
    store = RideStore(spark, new_scratch_path(spark, "rides"))
    store.load(
        *materialize_inputs(
            *read_deliveries(spark, *_prepare_csv_folders(spark, data_dir))
        )
    )
    return store.read().drop("delivery")


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure data drift per vendor and column between the stored records and the delivered files."""
    return profiles.delivery_drift(
        read_trips_and_fares(spark, data_dir),
        _read_delivered_trips_and_fares(spark, data_dir),
    )


def rides_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored records into a ride table, merge the delivered files into it and flag the new rides."""
    store = RideStore(spark, new_scratch_path(spark, "rides"))
    store.load(*read_trips_and_fares(spark, data_dir))
    store.merge(
        *materialize_inputs(*_read_delivered_trips_and_fares(spark, data_dir)),
        delivery="line archive"
    )
    return store.read().select(
        *RIDE_SCHEMA.names, col("delivery").isNotNull().alias("is_new")
    )


def fare_corrections_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored fares into a table and upsert corrections from the delivered files."""
    table = FareTable(spark, new_scratch_path(spark, "fares"))
    table.load(read_table(spark, data_dir, "fares"))
    table.upsert(_read_delivered_records(spark, data_dir, "fare_lines", FARE_SCHEMA))
    return table.read()


def rejected_rows_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid stored records along with the validation rules they fail."""
    return quarantine_rejects(
        *read_trips_and_fares(spark, data_dir), new_scratch_path(spark, "rejects")
    )


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered file against its schema and quarantine malformed lines."""
    trip_lines = read_table(spark, data_dir, "trip_lines")
    fare_lines = read_table(spark, data_dir, "fare_lines")
    return audit_files(trip_lines, fare_lines, new_scratch_path(spark, "malformed"))


def daily_vendor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard's daily vendor summary table."""
    rides = make_rides(*read_trips_and_fares(spark, data_dir))
    return replace_table(
        fleet.daily_vendor_summary(rides), new_scratch_path(spark, "vendor-summary")
    )
