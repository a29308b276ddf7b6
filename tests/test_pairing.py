"""Test that pairing and lookups drop no records on skewed or edge-case input."""

import pytest
from pyspark.sql.functions import least, lit

from meterline.jobs.ride_store import RideStore
from meterline.operators import joins
from meterline.operators.sizing import measure_slot_load
from meterline.plans import pairing
from meterline.plans.rides import make_rides
from meterline.schemas import RIDE_SCHEMA
from tests import awkward
from tests.support import (
    assert_same_rows,
    make_fares_df,
    make_record,
    rows,
    make_trips_df,
)


def test_pairing_matches_plain_join_with_hot_key_and_many_duplicates(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(pairing, "_CROWDED_MINUTE", 50)
    monkeypatch.setattr(joins, "_BROADCAST_HASHES", 0)
    trips, fares = awkward.halves(100, 3)
    hot_records = [
        make_record(
            trip_distance=1.0 + n, tip_amount=[0.0, -0.0, None, float("nan")][n % 4]
        )
        for n in range(80)
    ]
    store = RideStore(spark, str(tmp_path))
    store.load(
        make_trips_df(spark, *trips[:60], *hot_records[:60], *hot_records[:1] * 500),
        make_fares_df(spark, *fares[40:], *hot_records[:3]),
    )
    store.merge(
        make_trips_df(spark, *trips[40:], *hot_records[40:]),
        make_fares_df(spark, *fares[:60], *hot_records),
        "april",
    )
    expected = make_rides(
        make_trips_df(spark, *trips, *hot_records),
        make_fares_df(spark, *fares, *hot_records),
    )
    assert_same_rows(rows(store.read(), *RIDE_SCHEMA.names), rows(expected))


def test_skewed_slots_are_flagged_and_excluded_from_task_count(spark):
    df = spark.range(100)
    load = measure_slot_load(
        df, least("id", lit(25)), rows_per_task=10, rows_per_slot=1
    )
    assert (load.tasks, load.has_crowds, df.filter(load.is_crowded).count()) == (
        3,
        True,
        75,
    )


@pytest.mark.parametrize("few", [0, 10])
def test_prefilter_by_hash_matches_nulls_and_equivalent_numeric_values(
    spark, monkeypatch, few
):
    monkeypatch.setattr(joins, "_FEW_HASHES", few)
    stored_rows = [(1, None), (2, 0.0), (3, float("nan")), (4, 1.0), (5, 1.0)]
    lookup_rows = [(1, None), (2, -0.0), (3, float("nan")), (4, 2.0), (6, 1.0)]
    matches = joins.prefilter_by_hash(
        spark.createDataFrame(stored_rows, "n int, tip double"),
        spark.createDataFrame(lookup_rows, "n bigint, tip double"),
    )
    assert rows(matches, "n") == [(1,), (2,), (3,)]
