"""Driver-level analytics.

Drivers who did not sign on share a placeholder licence, a hot key that accounts for a large share of all rides.
It is reported like any other licence, so no step here shuffles all of its rides to a single task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    max_by,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
)

from meterline.functions.clock import HOUR, time_bucket_index
from meterline.functions.measures import pickup_date, ride_end, untipped
from meterline.functions.numbers import round_for_comparison
from meterline.functions.rules import anomaly_rules, any_of, all_not_null
from meterline.operators.intervals import flag_overlaps, label_sessions
from meterline.operators.joins import join_null_safe
from meterline.operators.ranking import add_dense_rank, exact_median, top_n_per_group
from meterline.operators.series import find_increasing_runs
from meterline.plans.reports import daily_running_totals
from meterline.schemas import RIDE_KEY
from meterline.sources.scratch import materialise


def driver_scorecard(rides: DataFrame) -> DataFrame:
    """Summarise each licence's activity, revenue, untipped rides, vehicles, median total and highest-revenue date."""
    rides = rides.withColumns({"date": pickup_date(), "untipped": untipped()})
    rides = materialise(
        rides.select("hack_license", "medallion", "date", "total_amount", "untipped")
    )
    daily_stats = rides.groupBy("hack_license", "date").agg(
        count("*").alias("rides"),
        F.sum("total_amount").alias("revenue"),
        count_if("untipped").alias("untipped_rides"),
        (F.min("medallion") != F.max("medallion")).alias("changed_vehicle"),
    )
    # Negate the day number to break revenue ties by earliest date.
    best_date = max_by(
        "date", struct(round_for_comparison("revenue"), -unix_date("date"))
    )
    totals = daily_stats.groupBy("hack_license").agg(
        F.sum("rides").alias("rides"),
        count("*").alias("working_days"),
        F.sum("revenue").alias("revenue"),
        F.sum("untipped_rides").alias("untipped_rides"),
        count_if("changed_vehicle").alias("multi_vehicle_days"),
        best_date.alias("best_date"),
    )
    vehicle_counts = rides.groupBy("hack_license").agg(
        count_distinct("medallion").alias("vehicles")
    )
    medians = exact_median(
        rides, "total_amount", by=["hack_license"], name="median_total"
    )
    # A null-safe join pushes no filter down into `medians`, so both of its passes reuse one shuffle.
    return join_null_safe(
        totals.join(vehicle_counts, "hack_license"), medians, ["hack_license"]
    ).select(
        "hack_license",
        "rides",
        "working_days",
        "vehicles",
        "revenue",
        "untipped_rides",
        "multi_vehicle_days",
        "median_total",
        "best_date",
    )


def driver_anomaly_rates(rides: DataFrame) -> DataFrame:
    """Count the rides per licence that match each anomaly rule, and those that match any rule.

    `lift` is the licence's overall anomaly rate divided by the fleet-wide rate.
    """
    rules = anomaly_rules()
    counts = materialise(
        rides.groupBy("hack_license").agg(
            count("*").alias("rides"),
            *(count_if(rule).alias(name) for name, rule in rules.items()),
            count_if(any_of(rules.values())).alias("flagged"),
        )
    )
    fleet_rate = counts.agg(F.sum("flagged") / F.sum("rides")).scalar()
    return counts.withColumn(
        "lift", try_divide(col("flagged") / col("rides"), fleet_rate)
    )


def monthly_driver_ranking(rides: DataFrame) -> DataFrame:
    """Rank all licences by monthly revenue and compute the rank change from the previous calendar month."""
    monthly_revenue = materialise(
        rides.groupBy(trunc(pickup_date(), "month").alias("month"), "hack_license")
        .agg(F.sum("total_amount").alias("revenue"))
        .withColumn("score", round_for_comparison("revenue"))
    )
    driver_window = Window.partitionBy("hack_license").orderBy("month")
    has_previous_month = lag("month").over(driver_window) == add_months("month", -1)
    return (
        add_dense_rank(monthly_revenue, "score", by=["month"])
        .drop("score")
        .withColumn(
            "prev_rank", when(has_previous_month, lag("rank").over(driver_window))
        )
        .withColumn("places_gained", col("prev_rank") - col("rank"))
    )


def all_drivers_running_total(
    rides: DataFrame, skew_threshold: int = 10_000
) -> DataFrame:
    """Compute `daily_running_totals` per licence, splitting only those above `skew_threshold` rides across tasks."""
    rides = materialise(rides.select(*RIDE_KEY, "total_amount"))
    hot_keys = materialise(
        rides.groupBy("hack_license").count().filter(col("count") > skew_threshold)
    )
    return daily_running_totals(
        rides.join(hot_keys, "hack_license", "left"), is_busy=all_not_null("count")
    )


def rising_earning_streaks(rides: DataFrame, min_days: int = 3) -> DataFrame:
    """Find each licence's runs of increasing daily revenue that span at least `min_days` consecutive calendar days."""
    streaks = find_increasing_runs(
        daily_earnings(rides),
        "revenue",
        by=["hack_license"],
        date="date",
        margin=1e-6,
        step_over_gaps=False,
    )
    column_mapping = {"first_value": "first_revenue", "last_value": "last_revenue"}
    return streaks.filter(col("days") >= min_days).withColumnsRenamed(column_mapping)


def daily_earnings(fares: DataFrame) -> DataFrame:
    """Aggregate rides or clean fares to a `fares` count and total `revenue` per date and licence."""
    return (
        fares.filter(all_not_null("hack_license", "pickup_datetime"))
        .groupBy(pickup_date().alias("date"), "hack_license")
        .agg(count("*").alias("fares"), F.sum("total_amount").alias("revenue"))
    )


def daily_top_earners(earnings: DataFrame, n: int = 5) -> DataFrame:
    """Return each date's top `n` rows of `daily_earnings` by revenue, breaking ties by ascending licence."""
    top_n = top_n_per_group(
        earnings,
        n,
        by=["date"],
        order=[round_for_comparison("revenue").desc(), "hack_license"],
    )
    return top_n.select("date", "position", "hack_license", "fares", "revenue")


def driver_shifts(rides: DataFrame, gap_secs: int = 4 * HOUR) -> DataFrame:
    """Sessionise each licence's rides into shifts separated by at least `gap_secs` of inactivity."""
    # Rides that start in the same `gap_secs`-wide time bucket share a shift, so they can be pre-aggregated.
    slot_totals = materialise(
        rides.groupBy(
            "hack_license",
            "medallion",
            time_bucket_index(col("pickup_datetime"), gap_secs).alias("slot"),
        ).agg(
            F.min("pickup_datetime").alias("start"),
            F.max(ride_end()).alias("end"),
            count("*").alias("rides"),
            F.sum("total_amount").alias("revenue"),
        )
    )
    sessionised = label_sessions(
        slot_totals, by=["hack_license"], start="start", end="end", gap_secs=gap_secs
    )
    return sessionised.groupBy(
        "hack_license", col("session_start").alias("shift_start")
    ).agg(
        F.max("end").alias("shift_end"),
        F.sum("rides").alias("rides"),
        count_distinct("medallion").alias("vehicles"),
        F.sum("revenue").alias("revenue"),
    )


def overlapping_driver_trips(clean_trips: DataFrame) -> DataFrame:
    """Find dates on which a licence has overlapping trips in different vehicles.

    Overlaps suggest a shared licence or a faulty sign-on.
    """
    trips = clean_trips.filter(
        all_not_null("hack_license", "medallion", "pickup_datetime")
    ).withColumn("end", ride_end())
    flagged = flag_overlaps(
        trips,
        by=["hack_license"],
        label="medallion",
        start="pickup_datetime",
        end="end",
    )
    has_overlap = col("overlaps")
    return (
        flagged.groupBy("hack_license", pickup_date().alias("date"))
        .agg(
            F.sum("copies").alias("trips"),
            F.sum(when(has_overlap, col("copies"))).alias("clashing_trips"),
            F.min(when(has_overlap, col("pickup_datetime"))).alias("first_clash"),
        )
        .filter(col("clashing_trips") > 0)
    )


def first_pickups(trips: DataFrame) -> DataFrame:
    """Return the earliest `pickup_datetime` per licence, date and vehicle. This transformation is idempotent."""
    return (
        trips.filter(all_not_null("hack_license", "medallion", "pickup_datetime"))
        .groupBy("hack_license", pickup_date().alias("date"), "medallion")
        .agg(F.min("pickup_datetime").alias("pickup_datetime"))
    )


def vehicle_changes(trips: DataFrame) -> DataFrame:
    """Find each licence's multi-vehicle dates, with the vehicle count and the second vehicle's first pickup time."""
    # Pre-aggregating by timestamp bounds the window to one day's timestamps, even for the placeholder licence.
    pickup_counts = (
        first_pickups(trips).groupBy("hack_license", "date", "pickup_datetime").count()
    )
    running_window = Window.partitionBy("hack_license", "date").orderBy(
        "pickup_datetime"
    )
    return (
        pickup_counts.withColumn(
            "with_second",
            when(F.sum("count").over(running_window) > 1, col("pickup_datetime")),
        )
        .groupBy("hack_license", "date")
        .agg(
            F.sum("count").alias("unique_cars"),
            F.min("with_second").alias("second_car_at"),
        )
        .filter(col("unique_cars") > 1)
    )
