"""Shared test helpers for building records and comparing results."""

import math
import os
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterline.jobs.report_run import plan_text
from meterline.schemas import FARE_SCHEMA, LINE_SCHEMA, RIDE_SCHEMA, TRIP_SCHEMA
from meterline.session import using_setting

TABLE_SCHEMAS = {
    "trips": TRIP_SCHEMA,
    "fares": FARE_SCHEMA,
    "trip_lines": LINE_SCHEMA,
    "fare_lines": LINE_SCHEMA,
}
MONDAY = datetime(2013, 1, 7)

_SQL_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}

_DEFAULT_RIDE = {
    "medallion": "car",
    "hack_license": "ann",
    "vendor_id": "AXM",
    "rate_code": 1,
    "store_and_fwd_flag": "N",
    "pickup_datetime": MONDAY + timedelta(hours=12),
    "dropoff_datetime": MONDAY + timedelta(hours=12, minutes=10),
    "passenger_count": 1,
    "trip_time_in_secs": 600,
    "trip_distance": 3.0,
    "pickup_longitude": -73.98,
    "pickup_latitude": 40.75,
    "dropoff_longitude": -73.95,
    "dropoff_latitude": 40.78,
    "payment_type": "CRD",
    "fare_amount": 10.0,
    "surcharge": 0.5,
    "mta_tax": 0.5,
    "tip_amount": 2.0,
    "tolls_amount": 0.0,
    "total_amount": 13.0,
}


def at(
    days: float = 0, hours: float = 0, minutes: float = 0, seconds: float = 0
) -> datetime:
    """Return the timestamp at the given offset from midnight on `MONDAY`."""
    return MONDAY + timedelta(days=days, hours=hours, minutes=minutes, seconds=seconds)


def make_record(**overrides) -> dict:
    """Build a ride record from the default trip and fare fields, applying `overrides`."""
    assert overrides.keys() <= _DEFAULT_RIDE.keys()
    return {**_DEFAULT_RIDE, **overrides}


def as_arrow(records: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, records: Iterable[dict], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(as_arrow(records, schema), schema)


def make_rides_df(spark: SparkSession, *records: dict) -> DataFrame:
    return make_df(spark, records, RIDE_SCHEMA)


def make_trips_df(spark: SparkSession, *records: dict) -> DataFrame:
    return make_df(spark, records, TRIP_SCHEMA)


def make_fares_df(spark: SparkSession, *records: dict) -> DataFrame:
    return make_df(spark, records, FARE_SCHEMA)


def csv_line(record: dict, schema: StructType) -> str:
    return ",".join(
        "" if record[name] is None else str(record[name]) for name in schema.names
    )


def csv_text(records: Iterable[dict], schema: StructType) -> str:
    return "".join(
        f"{line}\n"
        for line in [",".join(schema.names), *(csv_line(r, schema) for r in records)]
    )


def make_line_records(files: dict[str, Sequence[str]]) -> list[dict]:
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]


def write_data_folder(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write each table to `data_dir` as Parquet. Omitted tables are written with no rows."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            as_arrow(tables.get(name, ()), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection and load the tables from `data_dir`."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.sql(f"CREATE TABLE {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    """Run `sql` in DuckDB against the tables in `data_dir` and return the rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, optionally selecting only `columns`."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def sort_rows(records: Iterable[Sequence]) -> list[tuple]:
    def sort_key(value):
        if isinstance(value, float):
            return (
                (2, 0)
                if math.isnan(value)
                else (1, float(f"{value:.9g}") if abs(value) > 1e-7 else 0)
            )
        return (0, 0) if value is None else (1, value)

    return sorted(
        map(tuple, records), key=lambda row: [sort_key(value) for value in row]
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"got {row}, expected {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` has the same column names, types and rows as the result of `sql` on `data_dir`."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert df.columns == expected.columns
        assert [_SQL_TYPES[dtype] for _, dtype in df.dtypes] == [
            str(dtype) for dtype in expected.types
        ]
        assert_same_rows(df.collect(), expected.fetchall())


@contextmanager
def checks_in_advance(request, test: Callable, check: Callable) -> Iterator[Callable]:
    """Submit `check` to a thread pool for each selected parametrized case of `test`.

    A single query on small tables leaves most cores idle. Yields a function that waits for the case with the
    given parameters and re-raises any exception from its check.
    """
    cases = [
        item.callspec.params for item in request.session.items if item.function is test
    ]
    pool = ThreadPoolExecutor(min(os.cpu_count(), 8))
    try:
        futures = {
            frozenset(case.items()): pool.submit(check, **case) for case in cases
        }
        yield lambda **case: futures[frozenset(case.items())].result()
    finally:
        pool.shutdown(cancel_futures=True)


def fail_once(monkeypatch, target: object, method_name: str, after: Callable) -> None:
    """Simulate a crash on the method's next call: run `after(original, *args)` instead, then raise InterruptedError."""
    original = getattr(target, method_name)

    def inject_failure(*args):
        monkeypatch.setattr(target, method_name, original)
        after(original, *args)
        raise InterruptedError

    monkeypatch.setattr(target, method_name, inject_failure)


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the number of rows that its Spark tasks read from files."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "rows read")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    # Spark quickly evicts skipped stages from the status store.
    retained_stages = [stage for stage in stages if tracker.getStageInfo(stage)]
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage).inputRecords()
        for stage in retained_stages
    )


@contextmanager
def shuffles_of(spark: SparkSession, column: str) -> Iterator[list[set[str]]]:
    """Yield a list that captures the columns of each shuffle containing `column` in the plans of Parquet writes.

    Automatic broadcast joins are disabled to match cluster-scale plans, where every table exceeds the threshold.
    """
    shuffles = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer, *args, **kwargs):
        inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan_text(writer._df))
        shuffled_columns = (set(re.findall(r"(\w+)#", text)) for text in inputs)
        shuffles.extend(names for names in shuffled_columns if column in names)
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, using_setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", "-1"
    ):
        patch.setattr(DataFrameWriter, "parquet", capture_and_write)
        yield shuffles
