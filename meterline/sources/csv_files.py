"""Read vendor deliveries and write reports as folders of CSV files with headers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType, TimestampNTZType

from meterline.sources.csv_lines import typed_fields, with_fields

# Spark's reader only skips headers and blank lines. Using line breaks as separator and quote keeps each line whole.
_LINE_READ_OPTIONS = {
    "header": "true",
    "recursiveFileLookup": "true",
    "sep": "\r",
    "quote": "\n",
}
_LINE_DDL = "line_text string"
_RESULT_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv_folder(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read all files under `folder` recursively, mapping fields to `schema` by position.

    Blank lines are skipped, as is each file's header regardless of its content. Missing and malformed fields become
    null, extra fields are ignored, and strings are not trimmed. Large files are split across tasks.
    """
    return _parse_records(
        spark.read.schema(_LINE_DDL).options(**_LINE_READ_OPTIONS).csv(folder), schema
    )


def read_csv_stream(
    spark: SparkSession, folder: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Stream incoming files, parsed as in `read_csv_folder`, with at most `max_files` per micro-batch."""
    rate_limit = {"maxFilesPerTrigger": max_files} if max_files else {}
    return _parse_records(
        spark.readStream.schema(_LINE_DDL)
        .options(**_LINE_READ_OPTIONS, **rate_limit)
        .csv(folder),
        schema,
    )


def _parse_records(lines: DataFrame, schema: StructType) -> DataFrame:
    return with_fields(lines, schema).select(typed_fields(schema))


def write_result(
    df: DataFrame,
    folder: str,
    *,
    single_file: bool = False,
    order: Sequence[Column] = (),
    mode: str = "overwrite"
) -> int:
    """Write `df` to `folder` as CSV with a header, using the given save `mode`, and return the row count.

    By default each task writes its own file. With `single_file`, the result is shuffled to one partition and
    sorted by `order`, while upstream stages stay parallel. Use it only for results that fit on a single
    machine.
    """
    if single_file:
        df = df.repartition(1)
        df = df.sortWithinPartitions(*order) if order else df
    # Casting timestamps to strings matches the input format and preserves any fractional seconds.
    timestamp_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, TimestampNTZType)
    ]
    observation = Observation()
    output = df.withColumns(
        {name: col(name).cast("string") for name in timestamp_columns}
    )
    output.observe(observation, count("*").alias("rows")).write.options(
        **_RESULT_CSV_OPTIONS
    ).csv(folder, mode=mode)
    return observation.get["rows"]


def read_result(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the output of `write_result`, distinguishing empty strings from nulls."""
    return (
        spark.read.schema(schema)
        .options(**_RESULT_CSV_OPTIONS, multiLine="true", nullValue="\0")
        .csv(folder)
    )
