"""Tests that writes avoid sorts that grow with the input and stay compact with high-cardinality vehicle IDs."""

from contextlib import ExitStack
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit, md5, spark_partition_id, to_date

from meterline.functions.clock import seconds
from meterline.jobs.report_run import plan_text
from meterline.plans.pairing import pair_trips_and_fares, union_trips_and_fares
from meterline.session import using_setting
from meterline.sources.period_table import PeriodTable
from meterline.sources.scratch import materialise
from meterline.streaming import replay
from tests.support import make_record, make_rides_df, rows

NUM_RECORDS = 600_000


@pytest.fixture(scope="module")
def large_fleet(spark):
    """Return a single-file, single-date DataFrame that cycles through 40,000 synthetic vehicle IDs."""
    vehicle_id = md5((col("id") % 40_000).cast("string")).alias("medallion")
    pickup_time = (
        lit("2013-01-07 12:00:00").cast("timestamp_ntz").alias("pickup_datetime")
    )
    return materialise(
        spark.range(NUM_RECORDS, numPartitions=1).select(vehicle_id, pickup_time)
    )


def parquet_size_bytes(base_dir: Path) -> int:
    return sum(path.stat().st_size for path in base_dir.rglob("*.parquet"))


def spy_on_parquet_writes(monkeypatch, observe) -> list:
    """Patch the Parquet writer and return a list that collects `observe(df)` just before each write."""
    observations = []
    original_parquet = DataFrameWriter.parquet

    def observe_and_write(writer, *args, **kwargs):
        observations.append(observe(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", observe_and_write)
    return observations


def test_replay_batches_store_high_cardinality_ids_compactly(
    spark, tmp_path, large_fleet
):
    replay._write_slices(large_fleet, str(tmp_path / "cut"), 3)
    assert spark.read.parquet(str(tmp_path / "cut")).count() == NUM_RECORDS
    assert parquet_size_bytes(tmp_path) < 7 * NUM_RECORDS


def test_append_stores_high_cardinality_ids_compactly(spark, tmp_path, large_fleet):
    table = PeriodTable(
        spark, str(tmp_path), large_fleet.schema, period="date", grouped=True
    )
    table.append(large_fleet)
    assert table.read().count() == NUM_RECORDS
    assert parquet_size_bytes(tmp_path) < 7 * NUM_RECORDS


def test_rewrite_stores_high_cardinality_ids_compactly(spark, tmp_path, large_fleet):
    table = PeriodTable(
        spark, str(tmp_path / "table"), large_fleet.schema, period="date"
    )
    table.rewrite(large_fleet)
    assert table.read().count() == NUM_RECORDS
    assert 0 < parquet_size_bytes(tmp_path / "table.pending") < 7 * NUM_RECORDS


def test_paired_rides_use_fewer_bytes_than_raw_ids_even_with_unique_vehicles(spark):
    num_vehicles, id_length = 30_000, 32
    # The vehicle IDs are synthetic.
    vehicle_id = md5(col("id").cast("string"))
    pickup_time = col("pickup_datetime") + seconds(col("id"))
    records_df = spark.range(num_vehicles).crossJoin(
        make_rides_df(spark, make_record())
    )
    records_df = records_df.withColumns(
        {"medallion": vehicle_id, "pickup_datetime": pickup_time}
    )
    rides_df = pair_trips_and_fares(union_trips_and_fares(records_df, records_df)).rides
    assert rides_df.count() == num_vehicles
    assert (
        0
        < sum(
            Path(urlparse(file).path).stat().st_size for file in rides_df.inputFiles()
        )
        < id_length * num_vehicles
    )


def test_table_is_split_into_consecutive_batches_without_sorting(
    spark, tmp_path, monkeypatch
):
    input_df = materialise(spark.range(6, numPartitions=1))
    monkeypatch.setattr(
        DataFrameWriter,
        "partitionBy",
        lambda *_: pytest.fail("a partitioned write sorts its rows"),
    )
    plans = spy_on_parquet_writes(monkeypatch, plan_text)
    replay._write_slices(input_df, str(tmp_path / "cut"), 3)
    assert rows(spark.read.parquet(str(tmp_path / "cut"))) == [
        (n, n // 2) for n in range(6)
    ]
    assert ["Sort" in plan for plan in plans] == [False] * 3


@pytest.mark.parametrize("step", ["append", "overwrite"])
def test_grouped_write_sorts_one_input_file_per_task(
    spark, tmp_path, monkeypatch, step
):
    num_files = 3 * spark.sparkContext.defaultParallelism
    input_df = materialise(
        spark.range(2 * num_files, numPartitions=num_files).withColumn(
            "date", to_date(lit("2013-01-07"))
        )
    )
    table = PeriodTable(
        spark, str(tmp_path), input_df.schema, period="date", time="date", grouped=True
    )
    max_partition_rows = spy_on_parquet_writes(
        monkeypatch,
        lambda df: max(rows(df.groupBy(spark_partition_id()).count(), "count")),
    )
    getattr(table, step)(input_df)
    assert max_partition_rows == [(2,)]
    assert rows(table.read()) == rows(input_df)


def test_config_override_persists_until_last_overlapping_context_exits(spark):
    key = "spark.sql.files.openCostInBytes"
    original = spark.conf.get(key)
    with ExitStack() as first, ExitStack() as second:
        first.enter_context(using_setting(spark, key, "64m"))
        second.enter_context(using_setting(spark, key, "64m"))
        first.close()
        assert spark.conf.get(key) == "64m"
    assert spark.conf.get(key) == original
