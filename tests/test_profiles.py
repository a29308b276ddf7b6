"""Tests for column profiles and delivery drift, using handcrafted records."""

import math

from meterline.plans.profiles import column_profile, delivery_drift
from tests.support import (
    assert_same_rows,
    at,
    make_fares_df,
    make_record,
    rows,
    make_trips_df,
)


def test_column_profile_counts_all_values_but_summarises_only_finite_values(spark):
    numbers = [0.0, -0.0, 1.0, 4.0, math.nan, math.nan, math.nan, math.inf, None]
    strings = ["", "", "a", "A", "a ", *[None] * 4]
    timestamps = [at(2), at(1), *[None] * 7]
    df = spark.createDataFrame(
        list(zip(numbers, strings, timestamps)),
        "x double, name string, at timestamp_ntz",
    )
    assert rows(column_profile(full=df, empty=df.select("x").limit(0))) == [
        ("empty", "x", 0, 0, 0, 0, None, None, None, None, None),
        ("full", "at", 9, 7, 2, 1, None, None, None, at(1), at(2)),
        ("full", "name", 9, 4, 4, 2, None, None, None, None, None),
        ("full", "x", 9, 1, 5, 3, 0.0, 0.5, 4.0, None, None),
    ]


def test_drift_uses_ks_statistic_for_numeric_and_total_variation_for_categorical_columns(
    spark,
):
    def make_trips_and_fares(tips: list, payment_types: str, *extra_fares: dict):
        fares = (
            make_record(
                pickup_datetime=at(n), tip_amount=tip, payment_type=payment_types[n]
            )
            for n, tip in enumerate(tips)
        )
        return make_trips_df(spark), make_fares_df(spark, *fares, *extra_fares)

    stored = make_trips_and_fares([-0.0, 1.0, 2.0, 3.0], "aabb")
    delivered = make_trips_and_fares(
        [0.0, 3.0, math.nan, None],
        "abcc",
        make_record(vendor_id=None),
        make_record(vendor_id=None),
    )
    assert_same_rows(
        delivery_drift(stored, delivered)
        .filter("column_name IN ('tip_amount', 'payment_type')")
        .collect(),
        [
            ("AXM", "tip_amount", 4, 2, 0.25),
            ("AXM", "payment_type", 4, 4, 0.5),
            (None, "tip_amount", 0, 1, None),
            (None, "payment_type", 0, 1, None),
        ],
    )
