"""Data quality checks for feed issues that cleaning misses and that distort reports: refunds, ID variants, outages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    lead,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from meterline.functions.clock import HOUR, time_bucket_index, time_bucket_start
from meterline.functions.measures import pickup_date
from meterline.functions.numbers import round_for_comparison
from meterline.functions.rules import all_not_null
from meterline.functions.text import normalize_code
from meterline.operators.joins import union_all
from meterline.plans.reports import hourly_counts
from meterline.plans.rides import clean
from meterline.schemas import ID_COLUMNS, RIDE_KEY
from meterline.sources.scratch import materialise
from meterline.sources.tables import trim_column_names


def daily_net_revenue(fares: DataFrame) -> DataFrame:
    """Compute the `charged`, `refunded` and `net_revenue` amounts per pickup date from raw fares.

    A vendor refunds a fare by resending its key with a negative total. Cleaning drops that record and keeps
    the charge, so the reports show gross revenue. A refund with no matching charge, or with a null key column, is
    counted in `stray_refunds` and not deducted.
    """
    total = col("total_amount")
    totals_by_key = (
        clean(fares, {"moves money": total != 0})
        .groupBy(*RIDE_KEY)
        .agg(
            count_if(total > 0).alias("charges"),
            F.sum(when(total > 0, total).otherwise(0)).alias("charged"),
            count_if(total < 0).alias("refunds"),
            F.sum(when(total < 0, -total).otherwise(0)).alias("refunded"),
        )
    )
    was_charged = all_not_null(*RIDE_KEY) & (col("charges") > 0)
    daily_totals = totals_by_key.groupBy(pickup_date().alias("date")).agg(
        *(F.sum(name).alias(name) for name in ("charges", "charged")),
        *(
            F.sum(when(was_charged, col(name)).otherwise(0)).alias(name)
            for name in ("refunds", "refunded")
        ),
        F.sum(when(was_charged, 0).otherwise(col("refunds"))).alias("stray_refunds"),
    )
    return daily_totals.withColumn("net_revenue", col("charged") - col("refunded"))


def id_spelling_variants(
    *feeds: DataFrame, columns: Sequence[str] = ID_COLUMNS
) -> DataFrame:
    """List the IDs in raw `feeds` that differ from their normalised (`standard`) form, for vendors to correct.

    Reports match IDs exactly, so each variant `spelling` counts as a separate vehicle, licence or vendor. `records`
    counts occurrences of the variant, and `standard_records` those of the normalised ID that was probably intended.
    """
    ids = union_all(trim_column_names(feed).select(*columns) for feed in feeds)
    spelling_counts = (
        ids.unpivot([], list(columns), "field", "spelling")
        .filter(all_not_null("spelling"))
        .groupBy("field", "spelling")
        .agg(count("*").alias("records"))
    )
    standard_counts = spelling_counts.withColumnsRenamed(
        {"spelling": "standard", "records": "standard_records"}
    )
    return (
        spelling_counts.withColumn("standard", normalize_code(col("spelling")))
        .filter(col("spelling") != col("standard"))
        .join(standard_counts, ["field", "standard"], "left")
        .fillna({"standard_records": 0})
        .select("field", "spelling", "standard", "records", "standard_records")
    )


def vendor_feed_gaps(clean_trips: DataFrame, min_missing: float = 10) -> DataFrame:
    """Find outages: consecutive hours in which a vendor reported no trips but at least `min_missing` were expected.

    The baseline for each empty hour is the vendor's mean for that hour of day, excluding outages, so a small
    vendor's low-volume nights are not flagged. If a vendor never resumes, its gap extends to the last hour of the
    whole feed. Each hour with trips adds at most 24 gap rows to the windows, regardless of gap length.
    """
    counts = materialise(
        hourly_counts(clean_trips.filter(all_not_null("vendor_id", "pickup_datetime")))
    )
    hour = time_bucket_index(col("time_hr"), HOUR)
    step = col("step")
    next_active_hour = lead(hour).over(
        Window.partitionBy("vendor_id").orderBy("time_hr")
    )
    feed_end = counts.agg(F.max(hour) + 1).scalar()
    # Step 0 is an hour with trips. Each later step represents one hour of day in the gap that follows it.
    expanded_hours = (
        counts.withColumn("hours", coalesce(next_active_hour, feed_end) - hour - 1)
        .withColumn("step", explode(sequence(lit(0), least("hours", lit(24)))))
        .select(
            "vendor_id",
            hour.alias("last_heard"),
            "hours",
            ((hour + step) % 24).alias("hour_of_day"),
            when(step == 0, col("count")).alias("trips"),
            when(step > 0, floor((col("hours") - step) / 24) + 1)
            .otherwise(0)
            .alias("silent"),
        )
    )
    hour_window = Window.partitionBy("vendor_id", "hour_of_day")
    gap_hours = col("silent")

    def estimate_missing_trips(idle_hours: Column) -> Column:
        baseline = try_divide(
            F.sum("trips").over(hour_window),
            count("trips").over(hour_window) + idle_hours,
        )
        return gap_hours * coalesce(baseline, lit(0.0))

    # Classify each gap against a baseline of all other hours, then re-estimate missing trips from non-outage hours.
    is_outage = (
        round_for_comparison(
            F.sum("expected").over(Window.partitionBy("vendor_id", "last_heard"))
        )
        >= min_missing
    )
    return (
        expanded_hours.withColumn(
            "expected",
            estimate_missing_trips(F.sum(gap_hours).over(hour_window) - gap_hours),
        )
        .withColumn("is_outage", is_outage & (gap_hours > 0))
        .withColumn(
            "expected",
            estimate_missing_trips(
                F.sum(when(col("is_outage"), 0).otherwise(gap_hours)).over(hour_window)
            ),
        )
        .filter("is_outage")
        .groupBy(
            "vendor_id",
            time_bucket_start(col("last_heard") + 1, HOUR).alias("first_hour"),
            time_bucket_start(col("last_heard") + col("hours"), HOUR).alias(
                "last_hour"
            ),
            "hours",
        )
        .agg(F.sum("expected").alias("missing_trips"))
    )
