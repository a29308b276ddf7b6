"""Fast approximate queries with documented error, based on sketches and sampling."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from meterline.functions.measures import (
    distance_band,
    pickup_date,
    pickup_hour,
    speed_mph,
    untipped,
)
from meterline.operators.sketches import approx_quantiles, partial_group_by
from meterline.plans.rides import make_rides
from meterline.schemas import RIDE_KEY
from meterline.sources.tables import trim_column_names

_DAYS_PER_WEEK = 7
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_active_fleet(rides: DataFrame, lg_buckets: int = 15) -> DataFrame:
    """Estimate daily and trailing 7-day distinct licence and vehicle counts, with a standard error near 0.6%.

    Builds a HyperLogLog sketch per date and unions them for each 7-day window, so the rides are scanned once.
    """
    id_cols = {"drivers": "hack_license", "vehicles": "medallion"}
    # Hash the IDs first: the sketch ignores empty strings, which are valid IDs here.
    partial_sketches = partial_group_by(rides, pickup_date().alias("day")).agg(
        count("*").alias("rides"),
        *(
            hll_sketch_agg(xxhash64(column), lg_buckets).alias(name)
            for name, column in id_cols.items()
        ),
    )
    daily_sketches = partial_sketches.groupBy("day").agg(
        F.sum("rides").alias("rides"),
        *(hll_union_agg(name).alias(name) for name in id_cols),
    )
    is_same_day = col("age") == 0
    return (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(_DAYS_PER_WEEK - 1)))
        )
        .groupBy(date_add("day", "age").alias("date"))
        .agg(
            F.max(when(is_same_day, col("rides"))).alias("rides"),
            *(
                F.max(when(is_same_day, hll_sketch_estimate(name))).alias(name)
                for name in id_cols
            ),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(f"{name}_7d")
                for name in id_cols
            ),
        )
        .filter(col("rides").isNotNull())
    )


def approx_ride_quantiles(rides: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate p50, p90 and p99 of total amount, duration and speed per distance band and hour of day.

    Each estimate's rank error is at most `rank_error`, as a fraction of the group's ride count.
    """
    enriched = rides.withColumns(
        {"dist_cat": distance_band(), "hour": pickup_hour(), "speed_mph": speed_mph()}
    )
    measures = ["total_amount", "trip_time_in_secs", "speed_mph"]
    probabilities = list(_QUANTILES.values())
    estimates = approx_quantiles(
        enriched,
        measures,
        probabilities,
        by=["dist_cat", "hour"],
        rank_error=rank_error,
    )
    quantile_cols = (
        col("quantiles")[i].alias(name) for i, name in enumerate(_QUANTILES)
    )
    return estimates.select(
        "dist_cat", "hour", "measure", col("rows").alias("rides"), *quantile_cols
    )


def approx_frequent_untipped_drivers(
    rides: DataFrame, min_share: float = 0.001, max_error: float = 0.0002
) -> DataFrame:
    """Estimate which licences account for at least `min_share` of all untipped rides.

    Counts are overestimated by at most `max_error`, as a fraction of all untipped rides. Each task shuffles a
    fixed-size frequent-items sketch instead of a count for every licence.
    """
    # The sketch overestimates by at most 3.5 / capacity of all rows.
    capacity = lit(math.ceil(3.5 / max_error))
    max_items = lit(math.ceil(1 / (min_share - max_error)))
    merged = (
        partial_group_by(rides.filter(untipped()))
        .agg(
            count("*").alias("rides"),
            call_function(
                "approx_top_k_accumulate", col("hack_license"), capacity
            ).alias("sketch"),
        )
        # Group by a constant: on empty input, a global aggregation fails because Spark cannot combine zero sketches.
        .groupBy(lit(True))
        .agg(
            F.sum("rides").alias("untipped_total"),
            call_function("approx_top_k_combine", col("sketch"), capacity).alias(
                "sketch"
            ),
        )
    )
    frequent_items = call_function("approx_top_k_estimate", col("sketch"), max_items)
    return (
        merged.select(inline(frequent_items), "untipped_total")
        .filter(col("count") / col("untipped_total") >= min_share)
        .select(col("item").alias("hack_license"), "count", "untipped_total")
    )


def sampled_daily_revenue(
    trips: DataFrame, fares: DataFrame, sampling_factor: int = 10, seed: int = 0
) -> DataFrame:
    """Estimate daily rides and revenue from raw trips and fares by sampling 1 in `sampling_factor` ride keys.

    Sampling on a hash of the join key keeps matching trips and fares together, is deterministic, and happens
    before the first shuffle.
    """
    is_sampled = pmod(xxhash64(lit(seed), *RIDE_KEY), lit(sampling_factor)) == 0
    rides = make_rides(
        trim_column_names(trips).filter(is_sampled),
        trim_column_names(fares).filter(is_sampled),
    )
    return rides.groupBy(pickup_date().alias("date")).agg(
        (count("*") * sampling_factor).alias("est_rides"),
        (F.sum("total_amount") * sampling_factor).alias("est_revenue"),
    )
