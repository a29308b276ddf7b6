"""The streaming jobs as queries over a data folder. Each replays the folder's records through a job whose tables
lie in a new folder below `spark.checkpoint.dir`, and returns the job's stored result.
"""

from pyspark.sql import DataFrame, SparkSession

from meterline.schemas import TRIP_SCHEMA
from meterline.sources.scratch import new_scratch_path
from meterline.sources.tables import read_table
from meterline.streaming import jobs
from meterline.streaming.replay import replay_files, replay_tables


def _replay(
    spark: SparkSession, data_dir: str, kind: type[jobs.StreamJob]
) -> DataFrame:
    job = kind(spark, new_scratch_path(spark, "stream"))
    return replay_tables(
        job, *(read_table(spark, data_dir, feed) for feed in job.feeds)
    )


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV files as they arrive and return the cleaned, deduplicated trips."""
    job = jobs.TripIngest(spark, new_scratch_path(spark, "stream"))
    return replay_files(job, read_table(spark, data_dir, "trip_lines"), TRIP_SCHEMA)


def stream_trip_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join trips to fares, writing each ride once both records have arrived."""
    return _replay(spark, data_dir, jobs.RideJoin)


def stream_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per ride and matching anomaly rule."""
    return _replay(spark, data_dir, jobs.AnomalyAlerts)


def stream_hourly_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly trip counts and their moving average per vendor, updated for late-arriving trips."""
    return _replay(spark, data_dir, jobs.HourlyTripCounts)


def stream_daily_payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue and average tip per payment type."""
    return _replay(spark, data_dir, jobs.PaymentTotals)


def stream_daily_top_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five drivers by revenue for each date."""
    return _replay(spark, data_dir, jobs.TopEarners)


def stream_multi_vehicle_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each licence and date with more than one vehicle."""
    return _replay(spark, data_dir, jobs.MultiVehicleAlerts)
