"""Query entry points that apply the plans to a data directory containing the `trips` and `fares` Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from meterline.plans import (
    catalogue,
    drivers,
    estimates,
    feeds,
    fleet,
    profiles,
    quality,
    reports,
    sharing,
    vehicles,
)
from meterline.plans.rides import clean_fares, clean_trips, make_rides
from meterline.sources.tables import read_trips_and_fares, read_table


def trips_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated valid trips, without the flag and coordinate columns."""
    return clean_trips(read_table(spark, data_dir, "trips"))


def fares_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated fares with a positive total."""
    return clean_fares(read_table(spark, data_dir, "fares"))


def trip_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build rides by inner-joining clean trips and fares on the ride key."""
    return make_rides(*read_trips_and_fares(spark, data_dir))


def weekend_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekend rides per pickup hour, busiest first."""
    return reports.weekend_hour_counts(trip_fares(spark, data_dir))


def avg_total_by_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean total amount per passenger count."""
    return reports.avg_total_by_passengers(trip_fares(spark, data_dir))


def revenue_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue and mean tip per payment type."""
    return reports.revenue_by_payment(trip_fares(spark, data_dir))


def avg_cost_per_mile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vendor's mean cost per mile for rides over five miles."""
    return reports.avg_cost_per_mile(trip_fares(spark, data_dir))


def avg_tip_by_toll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean tip for rides with and without tolls."""
    return reports.avg_tip_by_toll(trip_fares(spark, data_dir))


def distance_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count short, medium and long rides."""
    return reports.distance_band_counts(trip_fares(spark, data_dir))


def busy_vehicle_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's mean daily miles and revenue on dates with over 30 rides."""
    return reports.busy_vehicle_daily_means(trip_fares(spark, data_dir))


def multi_vehicle_driver_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates on which a licence was used in multiple vehicles."""
    return reports.multi_vehicle_driver_days(trip_fares(spark, data_dir))


def top_distance_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rides with the top three distinct distances per day of the week."""
    return reports.top_distance_by_weekday(trip_fares(spark, data_dir))


def best_hour_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vendor's highest-revenue hour of day."""
    return reports.best_hour_by_vendor(trip_fares(spark, data_dir))


def top_untipped_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drivers with the top ten untipped ride counts, including ties."""
    return reports.top_untipped_drivers(trip_fares(spark, data_dir))


def fastest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rides with the top ten distinct speeds among those over 15 minutes."""
    return reports.fastest_trips(trip_fares(spark, data_dir))


def max_total_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most expensive rides in each distance band."""
    return reports.max_total_by_band(trip_fares(spark, data_dir))


def top_trips_of_top_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most expensive rides of the top five drivers by revenue."""
    return reports.top_trips_of_top_drivers(trip_fares(spark, data_dir))


def tip_exceeds_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rides whose tip exceeds the fare."""
    return reports.tip_exceeds_fare(trip_fares(spark, data_dir))


def short_expensive_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rides under one mile that cost more than 50."""
    return reports.short_expensive_trips(trip_fares(spark, data_dir))


def slow_short_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rides under two miles that took over 90 minutes."""
    return reports.slow_short_trips(trip_fares(spark, data_dir))


def surcharge_share_over(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rides whose surcharge plus tax exceeds 30% of the fare."""
    return reports.surcharge_share_over(trip_fares(spark, data_dir))


def trip_time_deviation_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ride's deviation from the daily mean duration."""
    return reports.trip_time_deviation_by_day(trip_fares(spark, data_dir))


def driver_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running revenue within each date for the driver with the most rides."""
    return reports.driver_running_total(trip_fares(spark, data_dir))


def daily_avg_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily mean total amount and its change from the previous date with rides."""
    return reports.daily_avg_change(trip_fares(spark, data_dir))


def card_share_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank dates by their share of card payments."""
    return reports.card_share_by_day(trip_fares(spark, data_dir))


def hourly_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rides per vendor and hour, with a moving average over the last three non-empty hours."""
    return reports.hourly_moving_average(trip_fares(spark, data_dir))


def rising_earners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the drivers whose mean revenue per ride rose across three consecutive working days."""
    return reports.rising_earners(trip_fares(spark, data_dir))


def bar_chart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data points for the nine bar charts, at most 20 per chart."""
    return catalogue.bar_chart_points(trip_fares(spark, data_dir))


def line_chart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data points for the four line charts."""
    return catalogue.line_chart_points(trip_fares(spark, data_dir))


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each input's raw records, those dropped by each cleaning step, and those remaining."""
    return quality.cleaning_report(*read_trips_and_fares(spark, data_dir))


def join_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the trips, fares and revenue dropped by the join, per date."""
    return quality.join_reconciliation(*read_trips_and_fares(spark, data_dir))


def join_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the non-unique ride keys that cause join fan-out, inflating row counts and revenue."""
    return quality.join_key_conflicts(*read_trips_and_fares(spark, data_dir))


def near_time_fare_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match trips without a fare to the nearest unmatched fare within one minute."""
    return quality.near_time_fare_match(*read_trips_and_fares(spark, data_dir))


def unmatched_fare_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down unmatched fares and their revenue by vendor and cause."""
    return quality.unmatched_fare_causes(*read_trips_and_fares(spark, data_dir))


def meter_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rides per vehicle whose total or duration is inconsistent with the rest of the record."""
    return quality.meter_consistency_audit(trip_fares(spark, data_dir))


def daily_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue net of the refunds that cleaning drops."""
    return feeds.daily_net_revenue(read_table(spark, data_dir, "fares"))


def id_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the IDs that differ from their normalized form in case, padding or character width."""
    return feeds.id_spelling_variants(*read_trips_and_fares(spark, data_dir))


def vendor_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps in each vendor's feed and estimate the number of missing trips."""
    return feeds.vendor_feed_gaps(trips_clean(spark, data_dir))


def all_drivers_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running revenue per driver and date."""
    return drivers.all_drivers_running_total(trip_fares(spark, data_dir))


def rising_earning_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more calendar days with rising daily revenue."""
    return drivers.rising_earning_streaks(trip_fares(spark, data_dir))


def driver_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per driver: activity, revenue, tips, vehicles and best date."""
    return drivers.driver_scorecard(trip_fares(spark, data_dir))


def driver_anomaly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each driver's rate of anomalous rides with the fleet-wide rate."""
    return drivers.driver_anomaly_rates(trip_fares(spark, data_dir))


def monthly_driver_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all drivers by monthly revenue, with their change in rank."""
    return drivers.monthly_driver_ranking(trip_fares(spark, data_dir))


def driver_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each driver's rides into shifts."""
    return drivers.driver_shifts(trip_fares(spark, data_dir))


def overlapping_driver_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates on which a driver had overlapping trips in different vehicles."""
    return drivers.overlapping_driver_trips(trips_clean(spark, data_dir))


def hourly_moving_average_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled hourly ride counts per vendor, with a three-hour moving average."""
    return fleet.hourly_moving_average_filled(trip_fares(spark, data_dir))


def revenue_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by vendor, payment type and distance band, with all subtotals."""
    return fleet.revenue_subtotals(trip_fares(spark, data_dir))


def trimmed_cost_per_mile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cost per mile by vendor and distance band, excluding outliers."""
    return fleet.trimmed_cost_per_mile(trip_fares(spark, data_dir))


def vehicle_daily_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each day that each vehicle spent carrying passengers."""
    return vehicles.vehicle_daily_utilisation(trips_clean(spark, data_dir))


def hourly_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and peak number of concurrent trips per hour."""
    return vehicles.hourly_peak_load(trips_clean(spark, data_dir))


def wait_for_next_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure vehicle idle time between a drop-off and the next pickup, per grid cell and hour."""
    return vehicles.wait_for_next_trip(
        vehicles.empty_legs(read_table(spark, data_dir, "trips"))
    )


def impossible_vehicle_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the drop-offs from which a vehicle could not have reached its next pickup in time."""
    return vehicles.impossible_vehicle_moves(
        vehicles.empty_legs(read_table(spark, data_dir, "trips"))
    )


def shareable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips per hour that could have shared a vehicle with another trip."""
    return sharing.shareable_trips(read_table(spark, data_dir, "trips"))


def input_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column: null count, distinct count, top value frequency, range and median."""
    trips, fares = read_trips_and_fares(spark, data_dir)
    return profiles.column_profile(trips=trips, fares=fares)


def top_routes_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest routes for each hour of day."""
    return fleet.top_routes_by_hour(
        fleet.map_trips_to_cells(read_table(spark, data_dir, "trips"))
    )


def cell_flow_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pickups with drop-offs per grid cell and hour to show vehicle shortages and surpluses."""
    return fleet.cell_flow_balance(
        fleet.map_trips_to_cells(read_table(spark, data_dir, "trips"))
    )


def driver_vehicle_fleets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the driver-vehicle graph."""
    return fleet.driver_vehicle_fleets(trip_fares(spark, data_dir))


def approx_active_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active drivers and vehicles per date and trailing week."""
    return estimates.approx_active_fleet(trip_fares(spark, data_dir))


def approx_ride_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of total amount, duration and speed."""
    return estimates.approx_ride_quantiles(trip_fares(spark, data_dir))


def approx_frequent_untipped_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the drivers who account for about 0.1% or more of all untipped rides."""
    return estimates.approx_frequent_untipped_drivers(trip_fares(spark, data_dir))


def sampled_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily ride counts and revenue from a 10% sample of ride keys."""
    return estimates.sampled_daily_revenue(*read_trips_and_fares(spark, data_dir))
