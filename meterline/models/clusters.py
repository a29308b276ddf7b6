"""K-means clustering for pickup hotspots and driver segmentation."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    stddev_pop,
    struct,
    when,
)

from meterline.functions.geo import SERVICE_AREA, BoundingBox
from meterline.functions.measures import paid_by_card, pickup_date, pickup_hour
from meterline.functions.numbers import is_finite
from meterline.functions.rules import trip_rules
from meterline.operators.kmeans import kmeans, nearest_centre
from meterline.plans.rides import clean
from meterline.sources.scratch import materialise

# About 50 metres, in degrees.
_HOTSPOT_TOLERANCE = 0.0005
# In standard deviations.
_SEGMENT_TOLERANCE = 0.005
# The hours of day that count as night.
_NIGHT_HOURS = (20, 21, 22, 23, 0, 1, 2, 3, 4, 5)
_PROFILE_FEATURES = ("rides_per_day", "avg_distance", "card_share", "night_share")


def pickup_hotspots(
    trips: DataFrame, k: int = 20, area: BoundingBox = SERVICE_AREA
) -> DataFrame:
    """Cluster the pickups in raw `trips` into `k` hotspots where drivers can wait. Hotspot 1 is the busiest."""
    pickups = clean(trips, trip_rules()).filter(area.holds("pickup"))
    clusters = kmeans(
        pickups,
        ["pickup_longitude", "pickup_latitude"],
        k,
        tolerance=_HOTSPOT_TOLERANCE,
    )
    hotspots = {
        "hotspot": pa.array(range(1, len(clusters) + 1), pa.int32()),
        "longitude": pa.array(
            [cluster.centre[0] for cluster in clusters], pa.float64()
        ),
        "latitude": pa.array([cluster.centre[1] for cluster in clusters], pa.float64()),
        "pickups": pa.array([cluster.size for cluster in clusters], pa.int64()),
    }
    return trips.sparkSession.createDataFrame(pa.table(hotspots))


def driver_profiles(rides: DataFrame) -> DataFrame:
    """Compute rides per working day, mean distance, and the shares of card and night rides for each licence."""
    ride_count = count("*")
    return rides.groupBy("hack_license").agg(
        (ride_count / count_distinct(pickup_date())).alias("rides_per_day"),
        F.mean("trip_distance").alias("avg_distance"),
        (count_if(paid_by_card()) / ride_count).alias("card_share"),
        (count_if(pickup_hour().isin(*_NIGHT_HOURS)) / ride_count).alias("night_share"),
    )


def driver_segments(rides: DataFrame, k: int = 5) -> DataFrame:
    """Assign each row of `driver_profiles` to one of `k` segments using k-means. Segment 1 is the largest.

    Features are standardised to z-scores so that none dominates because of its scale.
    """
    profiles = materialise(driver_profiles(rides))
    finite = {name: when(is_finite(col(name)), col(name)) for name in _PROFILE_FEATURES}
    stats = profiles.agg(
        *(struct(F.mean(x), stddev_pop(x)).alias(name) for name, x in finite.items())
    ).first()

    z_scores = {}
    for name, (mean, stddev) in zip(_PROFILE_FEATURES, stats):
        has_variance = mean is not None and stddev > 1e-12 * abs(mean)
        z_scores[f"{name}_score"] = (
            coalesce((finite[name] - mean) / stddev, lit(0.0))
            if has_variance
            else lit(0.0)
        )
    scaled = profiles.withColumns(z_scores)

    centres = [
        cluster.centre
        for cluster in kmeans(scaled, list(z_scores), k, tolerance=_SEGMENT_TOLERANCE)
    ]
    segment = (
        nearest_centre(list(z_scores), centres) if centres else lit(None).cast("int")
    )
    return scaled.select(*profiles.columns, segment.alias("segment"))
