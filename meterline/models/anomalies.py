"""Anomaly scoring for rides relative to their peer group."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    first,
    floor,
    greatest,
    lit,
    log,
    log2,
    map_from_entries,
    sqrt,
    struct,
    try_divide,
    when,
)

from meterline.functions.clock import MINUTE
from meterline.functions.measures import itemised_total, rate_class, speed_mph
from meterline.functions.numbers import clamp, is_finite
from meterline.functions.rules import anomaly_rules, any_of
from meterline.operators.sketches import approx_quantiles
from meterline.schemas import RIDE_KEY
from meterline.sources.scratch import materialise

# In a normal distribution, the tail quantiles lie `_TAIL_Z_SCORE` standard deviations from the median.
_TAIL_QUANTILES = (0.05, 0.95)
_TAIL_Z_SCORE = 1.645
_MAX_DEVIATION = 1e6
_RANK_ERROR = 0.005
_PEER_GROUP_COLUMNS = ("length_class", "rate_class")
_OUTPUT_COLUMNS = (*RIDE_KEY, "trip_time_in_secs", "trip_distance", "total_amount")


def _feature_specs() -> dict[str, tuple[Column, float]]:
    """Map each feature name to its expression and a minimum spread, used when the feature is nearly constant."""
    fare = col("fare_amount")
    miles = col("trip_distance")
    elapsed_secs = (col("dropoff_datetime") - col("pickup_datetime")).cast("long")
    # asinh grows like a logarithm but also handles zero and negative amounts.
    return {
        "distance": (log(miles), 0.2),
        "speed": (log(speed_mph()), 0.1),
        "fare": (asinh(fare), 0.1),
        "fare_per_mile": (asinh(try_divide(fare, miles)), 0.1),
        "tip": (asinh(col("tip_amount") / greatest(F.abs(fare), lit(1.0))), 0.1),
        "extras": (asinh(col("surcharge") + col("mta_tax")), 0.3),
        "tolls": (asinh("tolls_amount"), 1.0),
        "unexplained_total": (asinh(col("total_amount") - itemised_total()), 0.2),
        "clock_gap": (asinh((elapsed_secs - col("trip_time_in_secs")) / MINUTE), 0.5),
        "passengers": (log("passenger_count"), 0.5),
    }


def extract_ride_features(rides: DataFrame) -> DataFrame:
    """Select each ride's identifying columns, rule flag, length and rate classes, and scoring features."""
    return rides.select(
        *_OUTPUT_COLUMNS,
        any_of(anomaly_rules().values()).eqNullSafe(True).alias("flagged_by_rules"),
        floor(clamp(log2("trip_distance"), -1.0, 4.0)).alias("length_class"),
        rate_class().alias("rate_class"),
        *(expr.alias(name) for name, (expr, _) in _feature_specs().items()),
    )


def fit_baselines(features: DataFrame, min_peers: int = 30) -> DataFrame:
    """Compute each feature's median and lower and upper spread per peer group in `extract_ride_features` output.

    Quantiles are used because they are robust to outliers. A group with fewer than `min_peers` rides falls back to
    the largest group in its length class, then to the largest group overall. With six length classes and six rate
    classes, the result has at most 36 rows.
    """
    specs = _feature_specs()
    finite = features.withColumns(
        {name: when(is_finite(col(name)), col(name)) for name in specs}
    )
    quantiles = approx_quantiles(
        finite,
        list(specs),
        [_TAIL_QUANTILES[0], 0.5, _TAIL_QUANTILES[1]],
        by=_PEER_GROUP_COLUMNS,
        rank_error=_RANK_ERROR,
    )
    quantile_map = map_from_entries(collect_list(struct("measure", "quantiles")))
    group_stats = quantiles.groupBy(*_PEER_GROUP_COLUMNS).agg(
        F.max("rows").alias("peers"), quantile_map.alias("norm")
    )
    largest_first = [desc("peers"), *_PEER_GROUP_COLUMNS]
    eligible_baseline = when(col("peers") >= min_peers, col("norm"))
    baseline = coalesce(
        eligible_baseline,
        first(eligible_baseline).over(
            Window.partitionBy("length_class").orderBy(*largest_first)
        ),
        first("norm").over(Window.orderBy(*largest_first)),
    )
    columns = {}
    for name, (_, min_spread) in specs.items():
        low, median, high = (col("norm")[name][i] for i in range(3))
        columns[f"{name}_median"] = median
        columns[f"{name}_below"] = greatest(
            (median - low) / _TAIL_Z_SCORE, lit(min_spread)
        )
        columns[f"{name}_above"] = greatest(
            (high - median) / _TAIL_Z_SCORE, lit(min_spread)
        )
    return (
        group_stats.withColumn("norm", baseline)
        .withColumns(columns)
        .select(*_PEER_GROUP_COLUMNS, *columns)
    )


def score_rides(features: DataFrame, baselines: DataFrame) -> DataFrame:
    """Compute each ride's anomaly `score` and top contributing feature, `main_trait`.

    `features` is the output of `extract_ride_features`. Each feature is converted to a robust z-score around the
    peer group median, and the score is the Euclidean norm of these z-scores. Typical rides score below 4.
    """
    names = list(_feature_specs())

    def abs_z_score(name: str) -> Column:
        delta = col(name) - col(f"{name}_median")
        # Nulls count as zero deviation, while NaN and infinity get the maximum.
        return clamp(
            greatest(delta / col(f"{name}_above"), -delta / col(f"{name}_below")),
            0.0,
            _MAX_DEVIATION,
        )

    return (
        features.join(broadcast(baselines), list(_PEER_GROUP_COLUMNS), "left")
        .withColumns({name: abs_z_score(name) for name in names})
        .withColumn("largest", greatest(*names))
        .select(
            *_OUTPUT_COLUMNS,
            sqrt(sum(col(name) * col(name) for name in names)).alias("score"),
            coalesce(
                *(when(col(name) == col("largest"), name) for name in names)
            ).alias("main_trait"),
            "flagged_by_rules",
        )
    )


def ride_anomaly_scores(rides: DataFrame) -> DataFrame:
    """Fit baselines on `rides` and score every ride, to catch anomalies that the fixed rules miss."""
    features = materialise(extract_ride_features(rides))
    return score_rides(features, fit_baselines(features))
