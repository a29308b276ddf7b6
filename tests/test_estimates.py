"""Check that approximate queries match exact results within their documented error bounds."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, concat, lit, make_dt_interval, when

from meterline.plans import estimates, queries
from meterline.plans.sql import BAND, DATE, KEY, RIDES
from tests.support import at, run_sql, rows


@pytest.fixture(params=["large", "awkward"])
def folder(request):
    return request.getfixturevalue(f"{request.param}_dir")


def test_active_fleet(spark, folder):
    distinct_aggs = "list(DISTINCT hack_license), list(DISTINCT medallion)"
    daily_rows = run_sql(
        folder, f"SELECT {DATE}, count(*), {distinct_aggs} FROM {RIDES} GROUP BY 1"
    )
    estimated = {
        row.date: row for row in queries.approx_active_fleet(spark, folder).collect()
    }
    assert estimated.keys() == {day for day, *_ in daily_rows}
    for day, ride_count, licences, vehicles in daily_rows:
        week_rows = [row for row in daily_rows if day - timedelta(6) <= row[0] <= day]
        exact_ids = [
            licences,
            vehicles,
            *({value for row in week_rows for value in row[index]} for index in (2, 3)),
        ]
        assert estimated[day].rides == ride_count
        assert list(estimated[day][2:]) == pytest.approx(
            [len(ids) for ids in exact_ids], rel=0.03, abs=1
        )


def test_active_fleet_when_cardinality_exceeds_sketch_exact_range(spark):
    day_offset = make_dt_interval((col("id") % 2).cast("int"))
    rides = spark.range(400_000).select(
        (lit(at(0)).cast("timestamp_ntz") + day_offset).alias("pickup_datetime"),
        col("id").cast("string").alias("hack_license"),
        lit("").alias("medallion"),
    )
    first, second = rows(
        estimates.approx_active_fleet(rides),
        "date",
        "drivers",
        "drivers_7d",
        "vehicles_7d",
    )
    assert first[1:] == pytest.approx((200_000, 200_000, 1), rel=0.03)
    assert second[1:] == pytest.approx((200_000, 400_000, 1), rel=0.03)


def test_ride_quantiles(spark, folder):
    measures = {
        "total_amount": "total_amount",
        "trip_time_in_secs": "trip_time_in_secs",
        "speed_mph": "trip_distance / (trip_time_in_secs / 3600)",
    }
    subqueries = (
        f"SELECT {BAND}, hour(pickup_datetime), '{name}', list({expr}) FROM {RIDES} GROUP BY ALL"
        for name, expr in measures.items()
    )
    groups = {
        tuple(key): np.array(values)
        for *key, values in run_sql(folder, " UNION ALL ".join(subqueries))
    }
    estimated = queries.approx_ride_quantiles(spark, folder).collect()
    assert sorted(tuple(row[:3]) for row in estimated) == sorted(groups)
    for *key, ride_count, p50, p90, p99 in estimated:
        values = groups[tuple(key)]
        assert (
            ride_count == len(values)
            and values.min() <= p50 <= p90 <= p99 <= values.max()
        )
        for quantile, estimate in ((0.5, p50), (0.9, p90), (0.99, p99)):
            assert (values < estimate).sum() <= (quantile + 0.002) * ride_count + 1
            assert (values <= estimate).sum() >= (quantile - 0.002) * ride_count - 1


def assert_frequent_items_within_bounds(estimated, counts: dict[str, int]) -> None:
    total = sum(counts.values())
    reported = {row.hack_license: row for row in estimated}
    assert {
        licence for licence, count in counts.items() if count * 1000 >= total
    } <= reported.keys()
    for licence, row in reported.items():
        assert row.untipped_total == total
        assert (
            counts[licence] >= 0.0008 * total
            and 0 <= row["count"] - counts[licence] <= 0.0002 * total
        )


def test_frequent_untipped_licences(spark, folder):
    counts = dict(
        run_sql(
            folder,
            f"SELECT hack_license, count(*) FROM {RIDES} WHERE tip_amount = 0 GROUP BY 1",
        )
    )
    assert_frequent_items_within_bounds(
        queries.approx_frequent_untipped_drivers(spark, folder).collect(), counts
    )


def test_frequent_untipped_licences_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    common = (row_id % 1000).cast("string")
    unique = concat(lit("é"), row_id)
    licence = when(row_id % 3 == 0, "").when(row_id % 10 == 1, common).otherwise(unique)
    rides = (
        spark.range(600_000, numPartitions=4)
        .select(licence.alias("hack_license"))
        .union(spark.range(700).select(lit("just enough")))
        .withColumn("tip_amount", lit(0.0))
    )
    counts = dict(
        zip(*rides.groupBy("hack_license").count().toArrow().to_pydict().values())
    )
    assert_frequent_items_within_bounds(
        estimates.approx_frequent_untipped_drivers(rides).collect(), counts
    )


def test_sampled_daily_revenue(spark, folder):
    per_key = (
        f"SELECT {KEY}, count(*) AS n, sum(total_amount) AS x FROM {RIDES} GROUP BY ALL"
    )
    per_day = run_sql(
        folder,
        f"SELECT {DATE}, sum(n), sum(x), sqrt(sum(n * n)), sqrt(sum(x * x)) FROM ({per_key}) GROUP BY 1",
    )
    estimated = {
        day: values
        for day, *values in rows(queries.sampled_daily_revenue(spark, folder))
    }
    for day, ride_count, revenue, ride_scale, revenue_scale in per_day:
        est_rides, est_revenue = estimated.get(day, (0, 0))
        # Allow five standard deviations; one standard deviation is three times the scale.
        assert (
            abs(est_rides - ride_count) <= 15 * ride_scale
            and abs(est_revenue - revenue) <= 15 * revenue_scale
        )
    rerun_rows = rows(queries.sampled_daily_revenue(spark, folder), "date", "est_rides")
    assert rerun_rows == [(day, values[0]) for day, values in estimated.items()]
