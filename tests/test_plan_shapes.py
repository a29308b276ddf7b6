"""Tests for the physical plan properties that let reports scale to large and skewed input."""

import re

import pytest

from meterline.jobs.report_run import plan_text
from meterline.plans import estimates, queries, reports
from meterline.plans.catalogue import REPORTS
from meterline.sources.scratch import materialise
from meterline.sources.tables import read_trips_and_fares


@pytest.fixture
def nothing_is_small(spark):
    """Disable automatic broadcast joins to mimic a cluster, where every table exceeds the broadcast threshold."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(scope="module")
def stored_rides(spark, sample_dir):
    return materialise(queries.trip_fares(spark, sample_dir))


def plan_operators(df) -> list[str]:
    """Return the operator names in the main physical plan, starting from the root."""
    return re.findall(r"([A-Z]\w+)[^\n(]* \(\d+\)", plan_text(df).split("\n\n")[0])


@pytest.mark.parametrize("name", REPORTS)
def test_building_a_report_triggers_no_spark_job(spark, stored_rides, name):
    sc = spark.sparkContext
    sc.setJobGroup(name, "build")
    try:
        REPORTS[name].build(stored_rides)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert sc.statusTracker().getJobIdsForGroup(name) == []


@pytest.mark.parametrize("name", REPORTS)
def test_report_avoids_python_udfs_and_cartesian_or_nested_loop_joins(
    stored_rides, nothing_is_small, name
):
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop",
        plan_text(REPORTS[name].build(stored_rides)),
    )


@pytest.mark.parametrize(
    "report",
    [
        reports.top_distance_by_weekday,
        reports.fastest_trips,
        reports.max_total_by_band,
        reports.top_trips_of_top_drivers,
        reports.trip_time_deviation_by_day,
    ],
)
def test_ranking_and_comparison_reports_do_not_shuffle_full_rows(
    stored_rides, nothing_is_small, report
):
    operators = plan_operators(report(stored_rides))
    operators = operators[: operators.index("Scan")]
    assert not {"Exchange", "Window", "Sort"} & set(operators)


def test_partial_deduplication_runs_before_first_shuffle(spark, sample_dir):
    operators = [
        op
        for op in plan_operators(queries.trips_clean(spark, sample_dir))
        if op != "Project"
    ]
    assert operators == [
        "AdaptiveSparkPlan",
        "HashAggregate",
        "Exchange",
        "HashAggregate",
        "Filter",
        "Scan",
    ]


def test_join_reads_directly_from_shuffles_to_allow_skew_splitting(
    spark, sample_dir, nothing_is_small
):
    operators = plan_operators(queries.trip_fares(spark, sample_dir))
    assert "SortMergeJoin" in operators
    assert [
        operators[index + 1] for index, op in enumerate(operators) if op == "Sort"
    ] == ["Exchange", "Exchange"]


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = plan_text(queries.short_expensive_trips(spark, sample_dir))
    assert "pickup_longitude" not in plan
    pushed_filters = " ".join(re.findall(r"PushedFilters: .*", plan))
    assert (
        "LessThan(trip_distance,1.0)" in pushed_filters
        and "GreaterThan(total_amount,50.0)" in pushed_filters
    )


def test_sampling_runs_before_any_shuffle(spark, sample_dir):
    plan = plan_text(
        estimates.sampled_daily_revenue(*read_trips_and_fares(spark, sample_dir))
    )
    sampled_scan_pattern = r"Scan parquet[^(]*(?:\n[^\n]+)+\n\n\(\d+\) Filter\n[^\n]+\nCondition : [^\n]*xxhash64"
    assert len(re.findall(sampled_scan_pattern, plan)) == 2


def test_top_trips_query_scans_each_raw_table_twice(spark, sample_dir):
    top_trips = queries.top_trips_of_top_drivers(spark, sample_dir)
    assert top_trips.collect()
    plan = top_trips._jdf.queryExecution().executedPlan().toString()
    computed_subqueries = set(
        re.findall(
            r"Subquery subquery#\d+, \[id=#(\d+)\]",
            plan.rpartition("\n+- == Initial Plan")[0],
        )
    )
    assert len(computed_subqueries) == 1
