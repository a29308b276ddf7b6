"""Test the generic operators against brute-force implementations on random rows with nulls, ties and a hot key."""

import math
import random
import re
import statistics
from collections import Counter, defaultdict
from contextlib import ExitStack
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, cos, count_distinct, floor, lit, sin, when

from meterline.operators.components import _shortcut_edges, connected_components
from meterline.operators.intervals import (
    daily_coverage,
    flag_overlaps,
    hourly_load,
    label_sessions,
)
from meterline.operators.kmeans import kmeans
from meterline.operators.nearest import match_nearest, match_next
from meterline.operators.ranking import (
    add_dense_rank,
    exact_median,
    filter_top_distinct,
)
from meterline.operators.running import add_running_totals
from meterline.operators.series import fill_missing_hours
from meterline.operators.sketches import approx_quantiles
from meterline.operators.trimming import trim_outliers
from meterline.session import using_setting
from meterline.sources.scratch import materialise
from tests.support import assert_same_rows, at, rows

GROUPS = ["hot"] * 6 + ["a", "b", "", None]


@pytest.fixture(params=[1, 2])
def pick(request):
    return random.Random(request.param)


def group_by_key(pairs):
    groups = defaultdict(list)
    for group, value in pairs:
        groups[group].append(value)
    return groups


def make_group_values(spark, rng, extremes=()):
    """Return (g, v) rows as a list and a DataFrame, with wide-ranging, closely spaced and duplicate values."""
    values = [
        None,
        0.0,
        -3.5,
        -1e9,
        1e-9,
        *extremes,
        *(round(rng.lognormvariate(2, 2), 1) for _ in range(60)),
    ]
    values += [100 + step / 1000 for step in range(20)]
    data = [(rng.choice(GROUPS), rng.choice(values)) for _ in range(400)] + [
        ("only nulls", None),
        ("single", 1.0),
    ]
    return data, spark.createDataFrame(data, "g string, v double")


def sort_descending(values):
    numbers = sorted(
        {v for v in values if v is not None and not math.isnan(v)}, reverse=True
    )
    return [math.nan] * any(v is not None and math.isnan(v) for v in values) + numbers


def test_add_running_totals(spark, pick):
    data = [
        (pick.choice(GROUPS), step, pick.choice([None, 1, 5, -2]))
        for step in pick.sample(range(1000), 300)
    ]
    df = spark.createDataFrame(data, "g string, step int, v int")
    totals = {"n": lit(1), "sum": col("v")}
    result = add_running_totals(
        df, totals, by=["g"], order=["step"], slice_by=floor(col("step") / 37)
    )
    expected = []
    for group, step, value in data:
        window_values = [v for g, s, v in data if g == group and s <= step]
        non_null = [v for v in window_values if v is not None]
        expected.append(
            (
                group,
                step,
                value,
                len(window_values),
                sum(non_null) if non_null else None,
            )
        )
    assert_same_rows(result.collect(), expected)


@pytest.mark.parametrize("by", ["g", None])
def test_filter_top_distinct(spark, pick, by):
    data, df = make_group_values(spark, pick, [math.nan])
    groups = group_by_key((g if by else "all", v) for g, v in data)
    expected = [
        (g, v) for g, v in data if v in sort_descending(groups[g if by else "all"])[:4]
    ]
    assert_same_rows(filter_top_distinct(df, "v", 4, by=by).collect(), expected)


def test_add_dense_rank(spark, pick):
    data, df = make_group_values(spark, pick, [math.nan, math.inf, -math.inf])
    groups = group_by_key(data)
    expected = [
        (g, v, None if v is None else sort_descending(groups[g]).index(v) + 1)
        for g, v in data
    ]
    assert_same_rows(add_dense_rank(df, "v", by=["g"]).collect(), expected)


def test_exact_median(spark, pick):
    data, df = make_group_values(spark, pick)
    groups = group_by_key((g, v) for g, v in data if v is not None)
    assert_same_rows(
        exact_median(df, "v", by=["g"]).collect(),
        [(g, statistics.median(v)) for g, v in groups.items()],
    )


def test_fill_missing_hours(spark):
    counts = [("a", at(0, 22), 5), ("a", at(1, 1), 7), ("b", at(3), 1)]
    series = spark.createDataFrame(counts, "g string, h timestamp_ntz, n long")
    expected = [
        ("a", at(0, 22), 5),
        ("a", at(0, 23), 0),
        ("a", at(1), 0),
        ("a", at(1, 1), 7),
        ("b", at(3), 1),
    ]
    assert rows(fill_missing_hours(series, "n", by=["g"], hour="h")) == expected


def intervals(spark, rng, count, days):
    """Generate (g, label, start, end, secs) rows on a ten-minute grid, so many intervals share only an endpoint."""
    data = []
    for _ in range(count):
        start = at(minutes=10 * rng.randrange(days * 144))
        secs = rng.choice([1, 600, 600, 1200, 3000, 17_400])
        data.append(
            (
                rng.choice(GROUPS),
                rng.choice("xxxxxyz"),
                start,
                start + timedelta(seconds=secs),
                secs,
            )
        )
    data += data[:10]
    return data, spark.createDataFrame(
        data, "g string, label string, start timestamp_ntz, end timestamp_ntz, secs int"
    )


def test_label_sessions(spark, pick):
    data, df = intervals(spark, pick, 200, days=8)
    gap = timedelta(hours=1)
    session_starts = [
        (g, s)
        for g, _, s, _, _ in data
        if all(s >= e + gap for h, _, t, e, _ in data if h == g and t < s)
    ]
    expected = [
        (*row, max(s for g, s in session_starts if g == row[0] and s <= row[2]))
        for row in data
    ]
    assert_same_rows(
        label_sessions(df, by=["g"], start="start", end="end", gap_secs=3600).collect(),
        expected,
    )


def test_daily_coverage(spark, pick):
    data, df = intervals(spark, pick, 60, days=2)
    covered = defaultdict(set)
    interval_counts = Counter()
    for group, _, start, _, secs in data:
        timestamps = [start + timedelta(seconds=n) for n in range(secs)]
        interval_counts.update({(group, ts.date()) for ts in timestamps})
        for ts in timestamps:
            covered[group, ts.date()].add(ts)
    expected = [
        (*key, interval_counts[key], len(timestamps))
        for key, timestamps in covered.items()
    ]
    assert_same_rows(
        daily_coverage(df, by=["g"], start="start", length_secs="secs").collect(),
        expected,
    )


def test_hourly_load(spark, pick):
    data, df = intervals(spark, pick, 60, days=2)
    loads = Counter(
        (group, start + timedelta(seconds=n))
        for group, _, start, _, secs in data
        for n in range(secs)
    )
    loads_by_hour = group_by_key(
        ((g, ts.replace(minute=0, second=0)), (-load, ts))
        for (g, ts), load in loads.items()
    )
    expected = []
    for (group, hour), samples in loads_by_hour.items():
        interval_count = sum(
            g == group and s < hour + timedelta(hours=1) and hour < e
            for g, _, s, e, _ in data
        )
        peak, peak_at = min(samples)
        expected.append(
            (
                group,
                hour,
                interval_count,
                -sum(load for load, _ in samples) / 3600,
                -peak,
                peak_at,
            )
        )
    assert_same_rows(
        hourly_load(df, by=["g"], start="start", length_secs="secs").collect(), expected
    )


@pytest.mark.parametrize("slice_secs", [1800, 86_400])
def test_flag_overlaps(spark, pick, slice_secs):
    data, df = intervals(spark, pick, 400, days=6)
    expected = [
        (
            g,
            label,
            start,
            end,
            row_count,
            any(
                h == g and o != label and s < end and start < e
                for h, o, s, e, _ in data
            ),
        )
        for (g, label, start, end, _), row_count in Counter(data).items()
    ]
    flagged = flag_overlaps(
        df, by=["g"], label="label", start="start", end="end", slice_secs=slice_secs
    )
    assert {row[-1] for row in expected} == {True, False}
    assert_same_rows(flagged.collect(), expected)


def test_match_nearest(spark, pick):
    keys = {
        (
            pick.choice(GROUPS),
            at(1, pick.choice([0, 1]), seconds=15 * pick.randrange(-20, 20)),
            pick.random() < 0.3,
        )
        for _ in range(200)
    }
    data = [(*key, index) for index, key in enumerate(keys)]
    expected = []
    for group, time, is_candidate, value in data:
        candidates = [(abs(t - time), t, v) for g, t, c, v in data if c and g == group]
        within_tolerance = [
            candidate
            for candidate in candidates
            if candidate[0] <= timedelta(seconds=60)
        ]
        if not is_candidate:
            expected.append(
                (
                    group,
                    time,
                    False,
                    value,
                    *min(within_tolerance, default=(None, None, None))[1:],
                )
            )
    df = spark.createDataFrame(data, "g string, t timestamp_ntz, c boolean, v int")
    matched = match_nearest(
        df, by=["g"], time="t", is_candidate=col("c"), value="v", within_secs=60
    )
    assert_same_rows(matched.collect(), expected)


def test_match_next(spark, pick):
    data = [
        (
            pick.choice(GROUPS),
            at(minutes=10 * pick.randrange(100)),
            pick.random() < 0.3,
            n,
        )
        for n in range(200)
    ]
    expected = []
    for group, time, is_candidate, value in data:
        candidates = [
            (t, v)
            for g, t, c, v in data
            if c and g == group and time <= t <= time + timedelta(minutes=40)
        ]
        if not is_candidate:
            expected.append(
                (group, time, False, value, *min(candidates, default=(None, None)))
            )
    df = spark.createDataFrame(data, "g string, t timestamp_ntz, c boolean, v int")
    matched = match_next(
        df, by=["g"], time="t", is_candidate=col("c"), value="v", within_secs=2400
    )
    assert_same_rows(matched.collect(), expected)


def test_approx_quantiles_stay_within_rank_error_on_uneven_partitions(spark):
    id_col = col("id")
    probabilities = [0.01, 0.5, 0.9, 0.99]
    sampled_id = when((id_col < 20_000) | (id_col % 10 == 0), id_col)
    df = spark.range(0, 60_000, numPartitions=6).select(
        lit(None).cast("string").alias("g"), sampled_id.alias("v")
    )
    (result,) = approx_quantiles(
        df, ["v"], probabilities, by=["g"], rank_error=0.005, fan_in=2
    ).collect()
    values = [*range(20_000), *range(20_000, 60_000, 10)]
    assert result[:3] == (None, "v", len(values))
    assert [
        (values.index(value) + 1) / len(values) for value in result.quantiles
    ] == pytest.approx(probabilities, abs=0.005)


def test_connected_components_handles_long_chains_and_hubs(spark):
    rng = random.Random(3)
    shuffled = rng.sample(range(1000, 1100), 100)
    components = [list(range(150)), shuffled]
    edges = [edge for nodes in components for edge in zip(nodes, nodes[1:])]
    edges += [(2999, leaf) for leaf in range(2000, 2200)] + [
        (5000, 5000),
        (7, 6),
        (None, 4),
    ]
    components.append([2999, *range(2000, 2200)])
    expected = [
        (node, min(nodes))
        for nodes in components
        for node in nodes
        if node != min(nodes)
    ]
    assert rows(
        connected_components(spark.createDataFrame(edges, "a int, b int"), "a", "b")
    ) == sorted(expected)


@pytest.mark.parametrize("resolution", [16_384, 8])
def test_trim_outliers(spark, resolution):
    """At a coarse resolution the bounds fall inside buckets, so reaching the same result takes extra passes."""
    rng = random.Random(4)
    data = [
        (rng.choice(GROUPS), round(rng.lognormvariate(1, 0.45), 2)) for _ in range(1500)
    ]
    data += [
        ("hot", 1e7),
        ("single", 4.0),
        *[("equal", 3.3 / 1.1), ("equal", 3.0)] * 20,
    ]
    expected = []
    for group, values in group_by_key(data).items():
        inliers = np.array(values)
        while (
            is_outlier := np.abs(inliers - inliers.mean()) > 3 * inliers.std() + 1e-9
        ).any():
            inliers = inliers[~is_outlier]
        expected.append(
            (
                group,
                len(values),
                len(inliers),
                float(inliers.mean()),
                float(inliers.min()),
                float(inliers.max()),
            )
        )
    df = spark.createDataFrame([*data, ("hot", None)], "g string, v double")
    assert_same_rows(
        trim_outliers(df, "v", by=["g"], resolution=resolution).collect(), expected
    )


def test_trim_outliers_terminates_on_non_finite_values(spark):
    df = spark.createDataFrame(
        [("a", 1.0), ("a", math.nan), ("b", 1.0), ("b", math.inf)], "g string, v double"
    )
    expected = [
        ("a", 2, 2, math.nan, 1.0, math.nan),
        ("b", 2, 2, math.inf, 1.0, math.inf),
    ]
    assert_same_rows(trim_outliers(df, "v", by=["g"]).collect(), expected)


def test_kmeans_finds_blobs_regardless_of_partitioning(spark):
    blobs = spark.range(20_000).select(
        ((col("id") % 4) * 10 + sin("id")).alias("x"),
        ((col("id") % 2) * 10 + cos(col("id") * 3)).alias("y"),
    )
    clusters = kmeans(blobs, ["x", "y"], 4, tolerance=1e-4)
    assert sorted(
        (round(c.centre[0]), round(c.centre[1]), c.size) for c in clusters
    ) == [
        (0, 0, 5000),
        (10, 10, 5000),
        (20, 0, 5000),
        (30, 10, 5000),
    ]
    assert kmeans(blobs.repartition(3), ["x", "y"], 4, tolerance=1e-4) == clusters


def test_kmeans_returns_one_cluster_per_distinct_point_when_fewer_than_k(spark):
    points = spark.createDataFrame(
        [(1.0,)] * 500 + [(1.0 + 1e-12,), (7.0,)], "x double"
    )
    clusters = kmeans(points, ["x"], 5, tolerance=1e-3)
    assert [(c.centre, c.size) for c in clusters] == [
        ((1.0,), 500),
        ((1.0 + 1e-12,), 1),
        ((7.0,), 1),
    ]


def test_shortcut_edges_uses_skew_join_for_hub_node(spark):
    edges = materialise(
        spark.range(1, 300_000, numPartitions=8).select(
            col("id").alias("node"), (col("id") * 0).alias("root")
        )
    )
    moved_edges = _shortcut_edges(
        edges, materialise(edges.toDF("node", "parent"))
    ).filter("moved")
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with ExitStack() as stack:
        for key, value in skew_join_conf.items():
            stack.enter_context(using_setting(spark, key, value))
        assert moved_edges.collect() == []
    assert re.search(
        r"Join\(skew=true\) \[root",
        moved_edges._jdf.queryExecution().executedPlan().toString(),
    )


def test_fill_missing_hours_fills_very_long_gap(spark):
    series = spark.createDataFrame(
        [(at(0), 2), (at(40_000), 3)], "hour timestamp_ntz, n long"
    )
    totals = fill_missing_hours(series, "n", hour="hour").agg(
        F.count("*"), count_distinct("hour"), F.max("hour"), F.sum("n")
    )
    assert rows(totals) == [(960_001, 960_001, at(40_000), 5)]
