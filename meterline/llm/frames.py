"""Helpers for running Python functions on partitions and adding temporary columns to a caller's DataFrame."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, pmod, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")
Rows = Iterator[tuple]

_ROWS_PER_SLICE = 1024
_BATCH_BYTES = 4 << 20


def batched(
    items: Iterable[T], size_fn: Callable[[T], int], limit: int
) -> Iterator[list[T]]:
    """Group consecutive items into batches, yielding each as soon as its total size reaches `limit`."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= limit:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def map_rows(
    df: DataFrame, transform: Callable[[Rows], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through `transform` as tuples. Rows are serialized in Arrow batches of bounded size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(
            transform(_iter_tuples(batches)), _estimate_row_bytes, _BATCH_BYTES
        ):
            yield pa.record_batch(
                [list(column) for column in zip(*rows)], schema=arrow_schema
            )

    return df.mapInArrow(map_partition, schema)


def _iter_tuples(batches: Iterator[pa.RecordBatch]) -> Rows:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_SLICE):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, _ROWS_PER_SLICE).columns
                )
            )


def _estimate_row_bytes(row: tuple) -> int:
    return sum(64 + (len(value) if hasattr(value, "__len__") else 0) for value in row)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it no longer collides with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def look_up(df: DataFrame, key: Column, lookup_df: DataFrame) -> tuple[DataFrame, str]:
    """Left join `df` on `key` to `lookup_df`, a (key, value) table with unique keys. Unmatched rows get a null value.

    The join is null-safe. Returns the joined DataFrame and the value column's name, chosen to avoid collisions.
    """
    key_name = unique_column_name(df, "key")
    value_name = unique_column_name(df, "value")
    joined = df.join(
        lookup_df.toDF(key_name, value_name), key.eqNullSafe(col(key_name)), "left"
    )
    return joined.drop(key_name), value_name


def apply_preserving_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `transform`, which may filter rows and modify `input_cols`. The result has exactly the columns of `df`.

    The other columns are packed into a struct so that columns added by `transform` cannot overwrite them.
    """
    quoted = {name: col("`" + name.replace("`", "``") + "`") for name in df.columns}
    passthrough = struct(
        *(column for name, column in quoted.items() if name not in input_cols)
    )
    result = transform(df.select(*input_cols, passthrough.alias("other_columns")))
    return result.select(
        *(
            name if name in input_cols else col("other_columns")[name].alias(name)
            for name in df.columns
        )
    )


def hash_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` distinct rows by hash. Only about that many are shuffled, regardless of task count."""
    row_hash = xxhash64(*df.columns)
    modulus = max(df.count() // max_rows, 1)
    return (
        df.where(pmod(row_hash, modulus) == 0)
        .distinct()
        .orderBy(row_hash)
        .limit(max_rows)
    )
