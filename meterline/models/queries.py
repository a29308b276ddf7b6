"""Query entry points that run the models on a data directory containing the `trips` and `fares` Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from meterline.models import anomalies, clusters, predictions, tariffs
from meterline.plans.queries import trip_fares, trips_clean
from meterline.sources.tables import read_table


def fare_tariff_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the base fare, price per mile and price per minute for each rate code."""
    return tariffs.fare_tariff_fit(trip_fares(spark, data_dir))


def vehicle_tariff_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each vehicle's metered fares with those expected from the fitted tariffs."""
    return tariffs.vehicle_tariff_deviation(trip_fares(spark, data_dir))


def pickup_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pickup locations into twenty hotspots."""
    return clusters.pickup_hotspots(read_table(spark, data_dir, "trips"))


def driver_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster licences into five segments by workload, ride length, card share and night work."""
    return clusters.driver_segments(trip_fares(spark, data_dir))


def trip_time_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict trip durations for the last two weeks, training on earlier weeks."""
    return predictions.trip_time_prediction(trips_clean(spark, data_dir))


def untipped_ride_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each ride in the last two weeks is untipped, training on earlier weeks."""
    return predictions.untipped_ride_prediction(trip_fares(spark, data_dir))


def untipped_excess_by_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and expected untipped ride counts per licence over the last two weeks."""
    return predictions.untipped_excess_by_driver(
        untipped_ride_prediction(spark, data_dir)
    )


def hourly_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the last week's hourly trip counts with a week-ahead forecast."""
    return predictions.hourly_demand_forecast(trips_clean(spark, data_dir))


def ride_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each ride relative to similar rides."""
    return anomalies.ride_anomaly_scores(trip_fares(spark, data_dir))
