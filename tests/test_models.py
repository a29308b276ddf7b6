"""Tests for the models: holdout accuracy, clustering invariants and edge-case input."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, when

from meterline.models import anomalies, clusters, predictions, queries, tariffs
from meterline.plans.queries import trip_fares, trips_clean
from meterline.plans.rides import clean_trips
from meterline.plans.sql import DATE, RIDES, TRIPS_CLEAN, VALID_TRIP
from meterline.session import using_setting
from tests.support import (
    assert_same_rows,
    at,
    run_sql,
    make_record,
    make_rides_df,
    rows,
    make_trips_df,
)

TIMED_TRIPS = f"(SELECT * FROM ({TRIPS_CLEAN}) WHERE pickup_datetime IS NOT NULL)"


@pytest.fixture(params=["large", "awkward"])
def folder(request):
    return request.getfixturevalue(f"{request.param}_dir")


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)


def test_tariff_fit_recovers_coefficients_unless_features_are_collinear(spark):
    def make_ride(rate_code, miles, minutes, fare):
        return make_record(
            rate_code=rate_code,
            trip_distance=miles,
            trip_time_in_secs=60 * minutes,
            fare_amount=fare,
        )

    steps = range(1, 31)
    rides = make_rides_df(
        spark,
        *(
            make_ride(1, n / 10, n % 7 + 1, 2.5 + 2 * n / 10 + 0.4 * (n % 7 + 1))
            for n in steps
        ),
        *(make_ride(2, n / 10, n % 7 + 1, 52.0) for n in steps),
        *(make_ride(3, n * 0.3, 2 * n, float(n % 5)) for n in steps),
        *(make_ride(4, 1.1, n, float(n)) for n in steps),
        *(make_ride(5, n / 10, n % 7 + 1, 9.0) for n in steps[1:]),
    )
    null_fit = (30, None, None, None, None)
    expected = [
        (1, 30, 2.5, 2.0, 0.4, 0.0),
        (2, 30, 52.0, 0.0, 0.0, 0.0),
        (3, *null_fit),
        (4, *null_fit),
    ]
    assert_same_rows(tariffs.fare_tariff_fit(rides).collect(), expected)


def test_tariff_deviation_detects_overcharging_and_ignores_negotiated_fares(spark):
    def make_ride(medallion, n, overcharge, rate_code=1):
        trip = {"trip_distance": n / 10, "trip_time_in_secs": 60 * (n % 7 + 1)}
        return make_record(
            medallion=medallion,
            rate_code=rate_code,
            fare_amount=2.5 + n / 5 + overcharge,
            **trip,
        )

    meters = [("a", 0), ("b", 0), ("c", 0), ("fast", 1)]
    metered = [
        make_ride(medallion, n, overcharge)
        for medallion, overcharge in meters
        for n in range(1, 31)
    ]
    rides = make_rides_df(
        spark, *metered, *(make_ride("a", n, 90, rate_code=5) for n in range(1, 31))
    )
    deviations = rows(
        tariffs.vehicle_tariff_deviation(rides), "medallion", "rides", "excess_per_ride"
    )
    assert_same_rows(
        deviations,
        [(medallion, 30, overcharge - 0.25) for medallion, overcharge in meters],
    )


def test_hotspots_are_centroids_of_their_nearest_pickups(spark, folder):
    in_area = "pickup_longitude BETWEEN -74.5 AND -73.5 AND pickup_latitude BETWEEN 40.3 AND 41.2"
    trips_sql = f"SELECT DISTINCT * FROM trips WHERE {VALID_TRIP} AND {in_area}"
    points = np.array(
        run_sql(folder, f"SELECT pickup_longitude, pickup_latitude FROM ({trips_sql})")
    )
    hotspots = rows(queries.pickup_hotspots(spark, folder))
    centroids = np.array([row[1:3] for row in hotspots])
    sizes = [row[3] for row in hotspots]
    distances = squared_distances(points, centroids)
    nearest = distances.argmin(axis=1)

    assert [row[0] for row in hotspots] == list(
        range(1, min(20, len(np.unique(points, axis=0))) + 1)
    )
    assert (
        sizes == np.bincount(nearest).tolist() == sorted(sizes, reverse=True)
        and min(sizes) > 0
    )
    assert all(
        np.linalg.norm(points[nearest == n].mean(axis=0) - centroid) <= 0.0005
        for n, centroid in enumerate(centroids)
    )
    assert distances.min(axis=1).sum() <= 0.1 * points.var(axis=0).sum() * len(points)
    assert rows(queries.pickup_hotspots(spark, folder)) == hotspots


def test_driver_segments_group_similar_profiles(spark, folder):
    segmented = rows(queries.driver_segments(spark, folder))
    profiles_sql = f"""
        SELECT hack_license, count(*) / count(DISTINCT {DATE}), avg(trip_distance),
               count(*) FILTER (payment_type = 'CRD') / count(*),
               count(*) FILTER (hour(pickup_datetime) NOT BETWEEN 6 AND 19) / count(*)
        FROM {RIDES} GROUP BY 1"""
    assert_same_rows([row[:5] for row in segmented], run_sql(folder, profiles_sql))
    features, segments = (
        np.array([row[1:5] for row in segmented]),
        np.array([row[5] for row in segmented]) - 1,
    )
    features /= features.std(axis=0)
    assert set(segments) == set(range(5))
    distances = squared_distances(
        features, np.array([features[segments == n].mean(axis=0) for n in range(5)])
    )
    assert (distances.argmin(axis=1) == segments).mean() >= 0.99
    assert distances[np.arange(len(segments)), segments].sum() <= 0.75 * features.size


def test_driver_segments_handle_few_profiles_constant_features_and_nan_distance(spark):
    miles_by_driver = {"a": 1.0, "b": 1.0, "c": 9.0, "d": math.nan}
    rides = make_rides_df(
        spark,
        *(
            make_record(hack_license=driver, trip_distance=miles)
            for driver, miles in miles_by_driver.items()
        ),
    )
    assert rows(clusters.driver_segments(rides), "hack_license", "segment") == [
        ("a", 1),
        ("b", 1),
        ("c", 3),
        ("d", 2),
    ]


def test_trip_time_prediction_beats_median_baseline(spark, sample_dir):
    split_sql = (
        f"(SELECT *, {DATE} > max({DATE}) OVER () - 14 AS held_out FROM {TIMED_TRIPS})"
    )
    ((median,),) = run_sql(
        sample_dir,
        f"SELECT median(trip_time_in_secs) FROM {split_sql} WHERE NOT held_out",
    )
    predicted = queries.trip_time_prediction(spark, sample_dir).collect()
    holdout = run_sql(
        sample_dir, f"SELECT * EXCLUDE (held_out) FROM {split_sql} WHERE held_out"
    )
    assert_same_rows([row[:-1] for row in predicted], holdout)
    actual_secs, predicted_secs = np.array(
        [(row.trip_time_in_secs, row.predicted_secs) for row in predicted]
    ).T
    assert (
        np.abs(actual_secs - predicted_secs).mean()
        <= 0.6 * np.abs(actual_secs - median).mean()
    )


def test_holdout_durations_do_not_leak_into_predictions(spark, awkward_dir):
    trips = trips_clean(spark, awkward_dir)
    is_holdout = col("pickup_datetime") >= "2013-03-19"
    altered = trips.withColumns(
        {
            "trip_time_in_secs": when(is_holdout, 77).otherwise(
                col("trip_time_in_secs")
            ),
            "dropoff_datetime": when(~is_holdout, col("dropoff_datetime")),
        }
    )
    before, after = (
        rows(predictions.trip_time_prediction(df), "pickup_datetime", "predicted_secs")
        for df in (trips, altered)
    )
    assert before
    assert_same_rows(after, before)


def test_single_training_trip_gives_valid_predictions_for_edge_cases(spark):
    edge_cases = [
        {"trip_distance": math.nan},
        {"trip_distance": math.inf},
        {"trip_distance": 1e-9},
        {"rate_code": None},
    ]
    holdout = [make_record(pickup_datetime=at(14), **fields) for fields in edge_cases]
    predicted = predictions.trip_time_prediction(
        clean_trips(make_trips_df(spark, make_record(), *holdout))
    ).collect()
    assert len(predicted) == len(edge_cases) and all(
        0 < row.predicted_secs <= 18_000 for row in predicted
    )
    holdout_only = make_trips_df(spark, make_record(pickup_datetime=at(1)), *holdout)
    assert predictions.trip_time_prediction(clean_trips(holdout_only)).isEmpty()


def test_untipped_ride_prediction_beats_base_rate(spark, sample_dir):
    split_sql = f"(SELECT *, {DATE} > max({DATE}) OVER () - 14 AS held_out FROM {RIDES} WHERE tip_amount IS NOT NULL)"
    base_rate_sql = "avg((tip_amount = 0)::INT) FILTER (NOT held_out)"
    ((base_rate, holdout_count),) = run_sql(
        sample_dir, f"SELECT {base_rate_sql}, count_if(held_out) FROM {split_sql}"
    )
    actual, probability = np.array(
        rows(
            queries.untipped_ride_prediction(spark, sample_dir),
            "untipped",
            "probability",
        )
    ).T
    assert (
        len(actual) == holdout_count
        and 0 <= probability.min() <= probability.max() <= 1
    )
    assert ((actual - probability) ** 2).mean() <= 0.25 * (
        (actual - base_rate) ** 2
    ).mean()
    assert probability.mean() == pytest.approx(actual.mean(), abs=0.02)


def test_holdout_tips_do_not_leak_into_probabilities(spark, awkward_dir):
    rides = trip_fares(spark, awkward_dir)
    is_holdout = col("pickup_datetime") >= "2013-03-19"
    altered = rides.withColumns(
        {
            name: when(is_holdout, col(name) * 0).otherwise(col(name))
            for name in ("tip_amount", "total_amount")
        }
    )
    before, after = (
        rows(predictions.untipped_ride_prediction(df), "pickup_datetime", "probability")
        for df in (rides, altered)
    )
    assert before
    assert_same_rows(after, before)


@pytest.mark.parametrize("tip", [0.0, 2.0])
def test_single_class_training_data_predicts_that_class(spark, tip):
    rides = make_rides_df(
        spark,
        make_record(tip_amount=tip),
        make_record(pickup_datetime=at(20), payment_type=None, vendor_id="new"),
    )
    assert rows(predictions.untipped_ride_prediction(rides), "probability") == [
        (float(tip == 0),)
    ]


def test_untipped_excess_is_high_for_card_rides_but_not_cash_rides(spark):
    def make_records(count, day, licence, payment_type, tip):
        return [
            make_record(
                pickup_datetime=at(day),
                hack_license=licence,
                payment_type=payment_type,
                tip_amount=tip,
            )
        ] * count

    training = (
        make_records(45, 0, "ann", "CRD", 2.0)
        + make_records(5, 0, "ann", "CRD", 0.0)
        + make_records(50, 0, "ann", "CSH", 0.0)
    )
    holdout = (
        make_records(10, 30, "card", "CRD", 0.0)
        + make_records(40, 30, "cash", "CSH", 0.0)
        + make_records(1, 30, "cash", "CSH", None)
    )
    predicted = predictions.untipped_ride_prediction(
        make_rides_df(spark, *training, *holdout)
    )
    card, cash = rows(predictions.untipped_excess_by_driver(predicted))
    assert card[1:] == pytest.approx((10, 10, 1, 9 / math.sqrt(1.9)), abs=0.05)
    assert cash[1:] == pytest.approx((40, 40, 40, 0), abs=0.05)


def test_demand_forecast_beats_mean_baseline(spark, large_dir):
    hourly_sql = f"SELECT date_trunc('hour', pickup_datetime), count(*) FROM {TIMED_TRIPS} GROUP BY 1"
    hourly_counts = dict(run_sql(large_dir, hourly_sql))
    week = rows(queries.hourly_demand_forecast(spark, large_dir))
    assert len(week) == 168 and week[-1][0] == max(hourly_counts).replace(hour=23)
    assert [actual for _, actual, _ in week] == [
        hourly_counts.get(hour, 0) for hour, _, _ in week
    ]
    history_hours = (
        week[0][0] - min(hourly_counts).replace(hour=0)
    ).total_seconds() / 3600
    mean = (
        sum(count for hour, count in hourly_counts.items() if hour < week[0][0])
        / history_hours
    )
    actual, forecast = np.array([row[1:] for row in week]).T
    assert np.abs(actual - forecast).mean() <= 0.6 * np.abs(actual - mean).mean()


def test_demand_forecast_requires_one_day_of_history(spark):
    def run_forecast(*pickups):
        return rows(
            predictions.hourly_demand_forecast(
                make_trips_df(spark, *(make_record(pickup_datetime=t) for t in pickups))
            )
        )

    week = run_forecast(at(0, 9), at(0, 9, 30), at(7, 15), None)
    assert week == [
        (at(1, n), int(n == 6 * 24 + 15), 2.0 if n % 24 == 9 else 0.0)
        for n in range(168)
    ]
    assert run_forecast(at(1, 9), at(7, 15)) == []


def test_injected_anomalies_score_highest_without_triggering_rules(spark):
    rng = random.Random(6)

    def make_ride(medallion="car", **overrides):
        miles = rng.uniform(2, 3.9)
        secs = int(miles * rng.uniform(240, 360))
        fare = 3 + 3 * miles
        defaults = {
            "trip_distance": miles,
            "trip_time_in_secs": secs,
            "fare_amount": fare,
            "tip_amount": 0.2 * fare,
        }
        fields = {**defaults, **overrides}
        total = fields["fare_amount"] + 1 + (fields["tip_amount"] or 0)
        dropoff = at(0, 12, seconds=fields["trip_time_in_secs"])
        return make_record(
            **{
                "medallion": medallion,
                "total_amount": total,
                "dropoff_datetime": dropoff,
                **fields,
            }
        )

    injected = {
        "speed": {"trip_time_in_secs": 20},
        "passengers": {"passenger_count": 200},
        "unexplained_total": {"total_amount": 45.0},
        "clock_gap": {"dropoff_datetime": at(0, 9)},
    }
    rides = [
        *(make_ride() for _ in range(300)),
        make_ride(tip_amount=None, rate_code=None),
    ]
    rides += [make_ride(trait, **overrides) for trait, overrides in injected.items()]
    scored = (
        anomalies.ride_anomaly_scores(make_rides_df(spark, *rides))
        .orderBy(desc("score"))
        .collect()
    )
    assert len(scored) == len(rides)
    top_anomalies = {
        (row.medallion, row.main_trait, row.flagged_by_rules) for row in scored[:4]
    }
    assert top_anomalies == {(trait, trait, False) for trait in injected}
    assert scored[3].score > 6 and scored[4].score < 4


def test_anomaly_scores_are_finite_for_all_rides_and_high_for_flagged_rides(
    spark, sample_dir
):
    scores, flagged = np.array(
        rows(
            queries.ride_anomaly_scores(spark, sample_dir), "score", "flagged_by_rules"
        )
    ).T
    assert len(scores) == run_sql(sample_dir, f"SELECT count(*) FROM {RIDES}")[0][0]
    assert np.isfinite(scores).all() and (scores < 4).mean() > 0.85
    assert np.median(scores[flagged == 1]) > np.quantile(scores[flagged == 0], 0.75)


@pytest.mark.parametrize("partitions", [1, 8, 64])
def test_tariff_fit_is_null_for_constant_distance_or_duration_regardless_of_partitioning(
    spark, partitions
):
    constant_distance = [
        make_record(
            trip_distance=12.7, trip_time_in_secs=300 + 7 * n, fare_amount=30 + n / 9
        )
        for n in range(203)
    ]
    constant_duration = [
        make_record(
            rate_code=3,
            trip_distance=1 + n / 10,
            trip_time_in_secs=700,
            fare_amount=n / 3,
        )
        for n in range(203)
    ]
    rides = make_rides_df(spark, *constant_distance, *constant_duration).repartition(
        partitions, "fare_amount"
    )
    with using_setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        assert rows(tariffs.fare_tariff_fit(rides)) == [
            (rate_code, 203, None, None, None, None) for rate_code in (1, 3)
        ]
        assert rows(tariffs.vehicle_tariff_deviation(rides)) == []


def test_hotspots_and_segments_are_independent_of_partitioning(spark, sample_dir):
    for query in (queries.pickup_hotspots, queries.driver_segments):
        expected = query(spark, sample_dir).collect()
        with using_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ):
            assert_same_rows(query(spark, sample_dir).collect(), expected)
