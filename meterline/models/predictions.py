"""Models trained on earlier weeks and evaluated on the most recent ones.

All features are categorical with bounded cardinality. The training data is losslessly pre-aggregated to one weighted
row per feature combination, so the cost of MLlib's passes does not grow with the length of the history.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import RFormula
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    date_sub,
    datediff,
    dayofweek,
    exp,
    explode,
    floor,
    hour,
    lit,
    log,
    log2,
    mean,
    pmod,
    sqrt,
    to_date,
    trim,
    try_divide,
    upper,
    when,
    xxhash64,
)

from meterline.functions.clock import DAY, HOUR, truncate_to_hour, seconds
from meterline.functions.measures import (
    distance_band,
    is_weekend,
    pickup_date,
    pickup_hour,
    rate_class,
    untipped,
)
from meterline.functions.numbers import clamp
from meterline.functions.rules import MAX_TRIP_SECS, all_not_null
from meterline.operators.series import fill_missing_hours
from meterline.schemas import RIDE_KEY
from meterline.sources.scratch import materialise

_DAYS_PER_WEEK = 7


def split_by_date(df: DataFrame, holdout_days: int) -> tuple[DataFrame, DataFrame]:
    """Split into training and holdout sets, holding out the last `holdout_days` days through the latest pickup date."""
    # A literal date is pushed down to the scans, so each split reads and shuffles only its own rows.
    (latest_date,) = df.agg(F.max(pickup_date()).cast("string")).first()
    train_end_date = date_sub(lit(latest_date).cast("date"), holdout_days)
    return df.filter(pickup_date() <= train_end_date), df.filter(
        pickup_date() > train_end_date
    )


@dataclass(frozen=True)
class AdditiveModel:
    """A ridge regression that predicts the target as the sum of one effect per categorical feature.

    Null or unseen feature values contribute nothing. `pipeline` is None if the training set was empty.
    """

    categories: Mapping[str, Column]
    pipeline: PipelineModel | None

    @classmethod
    def fit(
        cls, train_df: DataFrame, target: Column, categories: Mapping[str, Column]
    ) -> "AdditiveModel":
        aggregated = materialise(
            _with_categories(train_df, categories)
            .groupBy(*categories)
            .agg(mean(target).alias("target"), count("*").alias("weight"))
        )
        if aggregated.isEmpty():
            return cls(categories, None)
        encoder = RFormula(
            formula=f"target ~ {' + '.join(categories)}", handleInvalid="keep"
        )
        regressor = LinearRegression(
            weightCol="weight", regParam=1e-4, standardization=False
        )
        return cls(categories, Pipeline(stages=[encoder, regressor]).fit(aggregated))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a `prediction` column. Returns no rows if the training set was empty."""
        if self.pipeline is None:
            return df.limit(0).withColumn("prediction", lit(None).cast("double"))
        predictions = self.pipeline.transform(_with_categories(df, self.categories))
        return predictions.select(*df.columns, "prediction")


def _with_categories(df: DataFrame, categories: Mapping[str, Column]) -> DataFrame:
    return df.withColumns(
        {name: value.cast("string") for name, value in categories.items()}
    )


def trip_time_prediction(
    clean_trips: DataFrame,
    holdout_days: int = 14,
    miles_range: tuple[float, float] = (0.01, 200.0),
) -> DataFrame:
    """Return the holdout trips with `predicted_secs`, the duration predicted by a model trained on earlier trips.

    The model predicts pace from distance, time of week and rate code. The target is log seconds per mile, which
    makes the effects multiplicative and limits the influence of outliers. Distances are clamped to
    `miles_range`.
    """
    miles = clamp(col("trip_distance"), *miles_range)
    categories = {
        "length": floor(log2(miles) * 2),
        "time_of_week": pickup_hour() + when(is_weekend(), 24).otherwise(0),
        "rate": rate_class(),
    }
    train_df, holdout_df = split_by_date(clean_trips, holdout_days)
    model = AdditiveModel.fit(
        train_df, log(col("trip_time_in_secs") / miles), categories
    )
    predicted_secs = clamp(miles * exp("prediction"), 1.0, float(MAX_TRIP_SECS))
    return model.predict(holdout_df).select(
        *holdout_df.columns, predicted_secs.alias("predicted_secs")
    )


def untipped_ride_prediction(
    rides: DataFrame, holdout_days: int = 14, num_hash_buckets: int = 251
) -> DataFrame:
    """Return each holdout ride's `untipped` label and its `probability` under a model trained on earlier rides.

    Cash tips are rarely recorded, so vendor, distance and time of day are each crossed with payment type. The
    licence is deliberately excluded so that the prediction is a driver-independent baseline.
    Faulty terminals emit arbitrary codes, so codes are hashed into `num_hash_buckets`; collisions share an effect.
    """
    payment = _hashed_code("payment_type", num_hash_buckets)
    base_features = {
        "vendor": _hashed_code("vendor_id", num_hash_buckets),
        "length": distance_band(),
        "time_of_day": floor(pickup_hour() / 6),
    }
    categories = {
        "payment": payment,
        **{name: concat_ws(":", payment, x) for name, x in base_features.items()},
    }
    labelled = rides.filter(all_not_null("tip_amount")).select(
        *RIDE_KEY, "payment_type", "trip_distance", "tip_amount"
    )
    train_df, holdout_df = split_by_date(materialise(labelled), holdout_days)
    model = AdditiveModel.fit(train_df, untipped().cast("double"), categories)
    probability = clamp(col("prediction"), 0.0, 1.0)
    return model.predict(holdout_df).select(
        *RIDE_KEY,
        "payment_type",
        untipped().alias("untipped"),
        probability.alias("probability"),
    )


def untipped_excess_by_driver(predictions: DataFrame) -> DataFrame:
    """Aggregate `untipped_ride_prediction` output into actual (`untipped`) and `expected` counts per licence.

    The raw count mostly reflects cash payments. `surprise` is the z-score of the excess; above 3 it is unlikely
    to be chance. The variance is smoothed by adding one, so a single unlikely ride cannot make a driver an outlier.
    """
    probability = col("probability")
    actual = count_if("untipped")
    expected = F.sum(probability)
    return predictions.groupBy("hack_license").agg(
        count("*").alias("rides"),
        actual.alias("untipped"),
        expected.alias("expected"),
        ((actual - expected) / sqrt(F.sum(probability * (1 - probability)) + 1)).alias(
            "surprise"
        ),
    )


def _hashed_code(column: str, num_buckets: int) -> Column:
    return pmod(xxhash64(upper(trim(column))), lit(num_buckets))


def hourly_demand_forecast(
    clean_trips: DataFrame, half_life_weeks: float = 8, pooling_weeks: float = 2
) -> DataFrame:
    """Return the `actual` trip count for each hour of the last week, with a `forecast` based on earlier weeks.

    The forecast is the exponentially weighted mean for the same hour and day of week. It is shrunk towards
    that hour's mean over all weekdays or weekend days, a prior weighted as `pooling_weeks` extra weeks.
    """
    hourly_counts = materialise(
        clean_trips.filter(all_not_null("pickup_datetime"))
        .groupBy(truncate_to_hour(col("pickup_datetime")).alias("time_hr"))
        .agg(count("*").alias("actual"))
    )
    day = to_date("time_hr")
    bounds = array(
        F.min(day).cast("timestamp_ntz"),
        F.max(day).cast("timestamp_ntz") + seconds(DAY - HOUR),
    )
    padded_counts = (
        hourly_counts.agg(bounds.alias("edges"))
        .select(
            explode(array_compact("edges")).alias("time_hr"), lit(0).alias("actual")
        )
        .unionByName(hourly_counts)
        .groupBy("time_hr")
        .agg(F.sum("actual").alias("actual"))
    )
    days_back = datediff(hourly_counts.agg(F.max(day)).scalar(), day)
    hours = fill_missing_hours(padded_counts, "actual", hour="time_hr").withColumn(
        "days_back", days_back
    )
    is_holdout = col("days_back") < _DAYS_PER_WEEK
    weight = when(
        ~is_holdout,
        F.pow(
            0.5,
            (col("days_back") - _DAYS_PER_WEEK) / (_DAYS_PER_WEEK * half_life_weeks),
        ),
    )

    def weighted_mean(*partition_cols: Column, prior: Column | None = None) -> Column:
        window = Window.partitionBy(hour("time_hr"), *partition_cols)
        weighted_sum = F.sum(weight * col("actual")).over(window)
        total_weight = F.sum(weight).over(window)
        if prior is None:
            return try_divide(weighted_sum, total_weight)
        return coalesce(
            try_divide(
                weighted_sum + prior * pooling_weeks, total_weight + pooling_weeks
            ),
            prior,
        )

    day_type_mean = coalesce(weighted_mean(is_weekend("time_hr")), weighted_mean())
    return (
        hours.withColumn(
            "forecast", weighted_mean(dayofweek("time_hr"), prior=day_type_mean)
        )
        .filter(is_holdout & all_not_null("forecast"))
        .select("time_hr", "actual", "forecast")
    )
