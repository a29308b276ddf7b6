"""Estimate each rate code's tariff from charged fares and measure how far each vehicle deviates from it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, covar_pop, mean, sqrt, when

from meterline.functions.clock import MINUTE
from meterline.functions.rules import all_of, all_not_null
from meterline.sources.scratch import materialise

# Rate codes with metered fares; the others are flat or negotiated.
METERED_RATE_CODES = (1, 3, 4)

# If 1 - r^2 is below this, distance and duration are collinear up to rounding and their prices are not identifiable.
_COLLINEARITY_TOLERANCE = 1e-12
# A tenth of a cent.
_ZERO_TOLERANCE = 0.001


def fare_tariff_fit(
    rides: DataFrame, min_rides: int = 30, max_miles: float = 30
) -> DataFrame:
    """Fit `base_fare`, `per_mile` and `per_minute` by least squares for each rate code, and report the `rmse`.

    A single aggregation computes the means and covariances, from which the coefficients follow in closed form.
    All four values are null if there is no unique solution, for example when all rides have the same distance.
    """
    terms = {
        "m": col("trip_distance"),
        "t": col("trip_time_in_secs") / MINUTE,
        "f": col("fare_amount"),
    }
    moments = (
        rides.filter(_is_valid_for_tariff_fit(max_miles))
        .groupBy("rate_code")
        .agg(
            count("*").alias("rides"),
            *(mean(value).alias(name) for name, value in terms.items()),
            *(
                covar_pop(terms[a], terms[b]).alias(a + b)
                for a, b in ("mm", "tt", "ff", "mt", "mf", "tf")
            ),
            # Merging partial aggregates can leave a constant column with non-zero variance, so compare min and max.
            all_of(F.min(terms[name]) < F.max(terms[name]) for name in "mt").alias(
                "both_vary"
            ),
        )
        .filter(col("rides") >= min_rides)
    )
    m, t, f, mm, tt, ff, mt, mf, tf = map(
        col, ("m", "t", "f", "mm", "tt", "ff", "mt", "mf", "tf")
    )
    determinant = when(
        col("both_vary") & (mm * tt - mt * mt > _COLLINEARITY_TOLERANCE * mm * tt),
        mm * tt - mt * mt,
    )
    per_mile = (mf * tt - tf * mt) / determinant
    per_minute = (tf * mm - mf * mt) / determinant
    fit = {
        "base_fare": f - per_mile * m - per_minute * t,
        "per_mile": per_mile,
        "per_minute": per_minute,
        "rmse": sqrt(F.abs(ff - per_mile * mf - per_minute * tf)),
    }
    return moments.select(
        "rate_code",
        "rides",
        *(_zero_if_negligible(value).alias(name) for name, value in fit.items()),
    )


def vehicle_tariff_deviation(
    rides: DataFrame,
    rate_codes: Sequence[int] = METERED_RATE_CODES,
    min_rides: int = 30,
    max_miles: float = 30,
) -> DataFrame:
    """Compare the metered fares each vehicle `charged` with those `expected` from the fleet-wide fitted tariffs.

    An overcharging meter shows as a high `excess_per_ride`. Rides whose rate code has no fitted tariff are excluded.
    """
    metered = rides.filter(
        _is_valid_for_tariff_fit(max_miles) & col("rate_code").isin(*rate_codes)
    )
    metered = materialise(
        metered.select(
            "medallion",
            "rate_code",
            "trip_distance",
            "trip_time_in_secs",
            "fare_amount",
        )
    )
    tariffs = fare_tariff_fit(metered, min_rides, max_miles).filter(
        all_not_null("base_fare")
    )
    minutes = col("trip_time_in_secs") / MINUTE
    expected_fare = (
        col("base_fare")
        + col("per_mile") * col("trip_distance")
        + col("per_minute") * minutes
    )
    # Safe to broadcast: there is at most one tariff per requested rate code.
    return (
        metered.join(broadcast(tariffs), "rate_code")
        .groupBy("medallion")
        .agg(
            count("*").alias("rides"),
            F.sum("fare_amount").alias("charged"),
            F.sum(expected_fare).alias("expected"),
            mean(col("fare_amount") - expected_fare).alias("excess_per_ride"),
        )
    )


def _is_valid_for_tariff_fit(max_miles: float) -> Column:
    return all_not_null("rate_code", "fare_amount") & (col("trip_distance") < max_miles)


def _zero_if_negligible(value: Column) -> Column:
    return when(F.abs(value) < _ZERO_TOLERANCE, 0.0).otherwise(value)
