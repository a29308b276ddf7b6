"""The 24 standard reports. Each takes rides and returns a lazy DataFrame; thresholds are keyword arguments."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    dayofweek,
    dense_rank,
    desc,
    lit,
    map_contains_key,
    map_from_entries,
    map_values,
    mean,
    row_number,
    struct,
    try_element_at,
    when,
)

from meterline.functions import measures, rules
from meterline.functions.clock import MINUTE, truncate_to_hour, time_bucket_index
from meterline.functions.measures import distance_band, pickup_date, pickup_hour
from meterline.functions.numbers import round_for_comparison
from meterline.operators.joins import join_null_safe
from meterline.operators.ranking import (
    filter_top_distinct,
    filter_top_distinct_in_small_groups,
)
from meterline.operators.running import add_running_totals
from meterline.operators.series import (
    moving_average,
    previous_value,
    find_increasing_runs,
)
from meterline.plans.totals import ride_count, ride_mean

# Volumes and averages


def weekend_hour_counts(
    rides: DataFrame, days: Sequence[int] = measures.WEEKEND_DAYS
) -> DataFrame:
    """Count weekend rides per hour of day, busiest first."""
    by_hour = rides.filter(measures.is_weekend(days=days)).groupBy(
        pickup_hour().alias("hour")
    )
    return by_hour.agg(ride_count(rides).alias("count")).orderBy(desc("count"), "hour")


def avg_total_by_passengers(rides: DataFrame) -> DataFrame:
    """Compute the mean total amount per passenger count, sorted by passenger count."""
    means = rides.groupBy("passenger_count").agg(
        ride_mean(rides, "total_amount").alias("avg_total")
    )
    return means.sort("passenger_count")


def revenue_by_payment(rides: DataFrame) -> DataFrame:
    """Compute revenue and mean tip per payment type; an unknown type forms its own group."""
    return rides.groupBy("payment_type").agg(
        F.sum("total_amount").alias("total_revenue"),
        ride_mean(rides, "tip_amount").alias("avg_tip"),
    )


def avg_cost_per_mile(
    rides: DataFrame, over_miles: float = measures.LONGER_RIDE_MILES
) -> DataFrame:
    """Compute each vendor's mean cost per mile for rides longer than `over_miles`, not weighted by distance."""
    long_rides = rides.filter(col("trip_distance") > over_miles)
    return long_rides.groupBy("vendor_id").agg(
        ride_mean(rides, "cost_per_mile").alias("avg_cost_per_mile")
    )


def avg_tip_by_toll(rides: DataFrame) -> DataFrame:
    """Compute the mean tip for rides with tolls ('Yes') and for all others ('No')."""
    has_tolls = when(measures.has_tolls(), "Yes").otherwise("No")
    return rides.groupBy(has_tolls.alias("has_tolls")).agg(
        ride_mean(rides, "tip_amount").alias("avg_tip")
    )


def distance_band_counts(
    rides: DataFrame, short_below: float = 2, long_above: float = 10
) -> DataFrame:
    """Count short, medium and long rides."""
    by_band = rides.groupBy(distance_band(short_below, long_above).alias("dist_cat"))
    return by_band.agg(ride_count(rides).alias("count"))


def busy_vehicle_daily_means(rides: DataFrame, over_rides: int = 30) -> DataFrame:
    """Compute each vehicle's mean daily miles and revenue on dates when it had more than `over_rides` rides."""
    daily_totals = rides.groupBy("medallion", pickup_date()).agg(
        count("*").alias("rides"),
        F.sum("trip_distance").alias("miles"),
        F.sum("total_amount").alias("revenue"),
    )
    return (
        daily_totals.filter(col("rides") > over_rides)
        .groupBy("medallion")
        .agg(
            mean("miles").alias("avg_daily_dist"),
            mean("revenue").alias("avg_daily_rev"),
        )
    )


def multi_vehicle_driver_days(rides: DataFrame, over_vehicles: int = 1) -> DataFrame:
    """Find the dates on which a licence was used in more than `over_vehicles` vehicles, with the exact count."""
    grouped = rides.groupBy("hack_license", pickup_date().alias("date"))
    return grouped.agg(count_distinct("medallion").alias("unique_cars")).filter(
        col("unique_cars") > over_vehicles
    )


# Top-N rankings, including ties


def top_distance_by_weekday(rides: DataFrame, n: int = 3) -> DataFrame:
    """Return the rides with the top `n` distinct distances per `day` of the week (1 is Sunday)."""
    return filter_top_distinct(
        rides.withColumn("day", dayofweek("pickup_datetime")),
        "trip_distance",
        n,
        by="day",
    )


def best_hour_by_vendor(rides: DataFrame) -> DataFrame:
    """Find each vendor's highest-revenue hour of day."""
    hourly_revenue = rides.groupBy("vendor_id", pickup_hour().alias("hour")).agg(
        F.sum("total_amount").alias("total_revenue")
    )
    return filter_top_distinct_in_small_groups(
        hourly_revenue, round_for_comparison("total_revenue"), 1, by=["vendor_id"]
    )


def top_untipped_drivers(rides: DataFrame, n: int = 10) -> DataFrame:
    """Return the drivers with the top `n` untipped ride counts, including ties."""
    return filter_top_distinct(
        rides.filter(measures.untipped()).groupBy("hack_license").count(), "count", n
    )


def fastest_trips(rides: DataFrame, n: int = 10, over_secs: int = 900) -> DataFrame:
    """Return the rides with the top `n` distinct speeds, among those lasting long enough for a meaningful speed."""
    eligible_rides = rides.filter(col("trip_time_in_secs") > over_secs)
    return filter_top_distinct(
        eligible_rides.withColumn("speed_mph", measures.speed_mph()), "speed_mph", n
    )


def max_total_by_band(
    rides: DataFrame, short_below: float = 2, long_above: float = 10
) -> DataFrame:
    """Return the most expensive rides in each distance band."""
    banded = rides.withColumn("dist_cat", distance_band(short_below, long_above))
    return filter_top_distinct(banded, "total_amount", 1, by="dist_cat")


def top_trips_of_top_drivers(
    rides: DataFrame, drivers: int = 5, n: int = 3
) -> DataFrame:
    """Return the rides with the top `n` distinct totals for each of the top `drivers` drivers by revenue.

    A single count by licence and total yields both the top drivers and their cutoffs, which then filter the rides.
    """
    licence = col("hack_license")
    total = col("total_amount")
    cutoffs = (
        rides.groupBy(licence, total)
        .count()
        .withColumn(
            "place",
            row_number().over(Window.partitionBy(licence).orderBy(total.desc())),
        )
        .groupBy(licence)
        .agg(
            F.sum(total * col("count")).alias("revenue"),
            F.min(when(col("place") <= n, total)).alias("cutoff"),
        )
        .orderBy(round_for_comparison("revenue").desc(), licence)
        .limit(drivers)
        .agg(map_from_entries(collect_list(struct(licence, "cutoff"))))
        .scalar()
    )
    # The first two predicates are implied by the third, but each can be pushed down to one side of the trip-fare join.
    return rides.filter(
        map_contains_key(cutoffs, licence)
        & (total >= array_min(map_values(cutoffs)))
        & (total >= try_element_at(cutoffs, licence))
    )


def _busiest_licence(rides: DataFrame) -> Column:
    """Return a scalar subquery for the licence with the most rides, breaking ties by lowest licence."""
    counts = rides.groupBy("hack_license").count()
    return (
        counts.orderBy(desc("count"), "hack_license")
        .limit(1)
        .select("hack_license")
        .scalar()
    )


# Anomalous rides


def tip_exceeds_fare(rides: DataFrame) -> DataFrame:
    """Return the rides whose tip exceeds the fare."""
    return rides.filter(rules.tip_exceeds_fare())


def short_expensive_trips(
    rides: DataFrame, under_miles: float = 1, over_total: float = 50
) -> DataFrame:
    """Return the rides shorter than `under_miles` that cost more than `over_total`."""
    return rides.filter(rules.short_expensive(under_miles, over_total))


def slow_short_trips(
    rides: DataFrame, over_secs: int = 5400, under_miles: float = 2
) -> DataFrame:
    """Return the rides shorter than `under_miles` that took more than `over_secs`, as in a traffic jam."""
    return rides.filter(rules.slow_short(over_secs, under_miles))


def surcharge_share_over(rides: DataFrame, over_share: float = 0.3) -> DataFrame:
    """Return the rides whose surcharge plus tax exceeds `over_share` of the fare."""
    return rides.filter(rules.surcharge_share(over_share))


# Trends over time


def trip_time_deviation_by_day(rides: DataFrame) -> DataFrame:
    """Compute the daily mean duration and each ride's signed deviation from it."""
    durations = rides.select(
        "medallion", pickup_date().alias("date"), "trip_time_in_secs"
    )
    daily_means = durations.groupBy("date").agg(
        mean("trip_time_in_secs").alias("daily_avg_time")
    )
    deviation = col("trip_time_in_secs") - col("daily_avg_time")
    # One row per calendar date is safe to broadcast, which avoids shuffling the rides on a low-cardinality key.
    return join_null_safe(durations, broadcast(daily_means), ["date"]).withColumn(
        "deviation", deviation
    )


def daily_running_totals(rides: DataFrame, is_busy: Column | bool = True) -> DataFrame:
    """Compute running revenue per driver and date; `ride_no` is the ride's sequence number within that group.

    Where `is_busy` is true, each date is summed in one-minute buckets to spread the work across tasks.
    """
    return add_running_totals(
        rides.withColumn("date", pickup_date()),
        {"ride_no": lit(1), "running_total": col("total_amount")},
        by=["hack_license", "date"],
        order=["pickup_datetime", "medallion", "vendor_id", "total_amount"],
        slice_by=time_bucket_index(col("pickup_datetime"), MINUTE),
        is_large=is_busy,
    ).select(
        "hack_license",
        "date",
        "ride_no",
        "pickup_datetime",
        "total_amount",
        "running_total",
    )


def driver_running_total(
    rides: DataFrame, hack_license: str | None = None
) -> DataFrame:
    """Compute one driver's running revenue within each date. Defaults to the driver with the most rides."""
    licence = _busiest_licence(rides) if hack_license is None else hack_license
    totals = daily_running_totals(rides.filter(col("hack_license") == licence))
    return totals.select("pickup_datetime", "total_amount", "running_total")


def daily_avg_change(rides: DataFrame) -> DataFrame:
    """Compute the daily mean total amount and its change from the previous date with rides."""
    daily_means = rides.groupBy(pickup_date().alias("date")).agg(
        ride_mean(rides, "total_amount").alias("avg_daily")
    )
    previous_mean = previous_value("avg_daily", order="date")
    return daily_means.withColumns(
        {"prev_day_avg": previous_mean, "diff": col("avg_daily") - previous_mean}
    )


def card_share_by_day(
    rides: DataFrame, card_code: str = measures.CARD_PAYMENT_TYPE
) -> DataFrame:
    """Rank dates by the percentage of rides paid by card, omitting dates without card payments."""
    daily_counts = rides.groupBy(pickup_date().alias("date")).agg(
        ride_count(rides).alias("total_count"),
        ride_count(rides, measures.paid_by_card(card_code)).alias("crd_count"),
    )
    percent = col("crd_count") / col("total_count") * 100
    # The unpartitioned window is safe because there is only one row per calendar date.
    rank = dense_rank().over(Window.orderBy(percent.desc()))
    return daily_counts.filter(col("crd_count") > 0).withColumns(
        {"crd_percent": percent, "rank": rank}
    )


def hourly_counts(df: DataFrame) -> DataFrame:
    """Return the `count` of trips or rides per vendor and hour (`time_hr`), omitting empty hours."""
    by_vendor_hour = df.groupBy(
        "vendor_id", truncate_to_hour(col("pickup_datetime")).alias("time_hr")
    )
    return by_vendor_hour.agg(ride_count(df).alias("count"))


def smooth_hourly_counts(counts: DataFrame, hours: int = 3) -> DataFrame:
    """Add a moving average over each vendor's last `hours` rows to the output of `hourly_counts`."""
    return counts.withColumn(
        f"moving_avg_{hours}h",
        moving_average("count", hours, by=["vendor_id"], order="time_hr"),
    )


def hourly_moving_average(rides: DataFrame, hours: int = 3) -> DataFrame:
    """Count rides per vendor and hour, with a moving average over the last `hours` non-empty hours."""
    return smooth_hourly_counts(hourly_counts(rides), hours)


def rising_earners(rides: DataFrame, days: int = 3) -> DataFrame:
    """Find the drivers whose mean revenue per ride rose across `days` consecutive working days, skipping days off."""
    daily_means = rides.groupBy("hack_license", pickup_date().alias("date")).agg(
        mean("total_amount").alias("mean")
    )
    runs = find_increasing_runs(
        daily_means,
        "mean",
        by=["hack_license"],
        date="date",
        margin=1e-9,
        step_over_gaps=True,
    )
    return runs.filter(col("days") >= days).select("hack_license").distinct()
