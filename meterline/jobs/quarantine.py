"""Jobs that quarantine invalid input so that vendors can correct it."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, greatest, lit, min_by, when
from pyspark.sql.types import StructType

from meterline.functions.rules import Rules, fare_rules, all_not_null, trip_rules
from meterline.operators.joins import union_all
from meterline.plans.quality import rejected_records
from meterline.schemas import FARE_SCHEMA, RIDE_KEY, TRIP_SCHEMA
from meterline.session import run_concurrently
from meterline.sources.csv_lines import is_header_of, malformed_reason, with_fields
from meterline.sources.files import join_path
from meterline.sources.line_archive import data_lines, is_blank
from meterline.sources.tables import replace_table

_ERROR_TYPES = ("short", "long", "bad_value")


def quarantine_rejects(trips: DataFrame, fares: DataFrame, folder: str) -> DataFrame:
    """Overwrite `<folder>/trips` and `<folder>/fares` with the full records that fail validation.

    Returns the `dataset`, ride key and `reasons` of each quarantined record.
    """

    def write_rejects(dataset: str, df: DataFrame, rules: Rules) -> DataFrame:
        rejects = replace_table(rejected_records(df, rules), join_path(folder, dataset))
        return rejects.select(lit(dataset).alias("dataset"), *RIDE_KEY, "reasons")

    jobs = [
        partial(write_rejects, "trips", trips, trip_rules()),
        partial(write_rejects, "fares", fares, fare_rules()),
    ]
    return union_all(run_concurrently(trips.sparkSession, jobs))


def audit_files(trip_lines: DataFrame, fare_lines: DataFrame, folder: str) -> DataFrame:
    """Validate each delivered file against its schema and return its blank, data and malformed line counts.

    Overwrites `<folder>/audit` with the counts, and `<folder>/trips` and `<folder>/fares` with the malformed lines,
    including file name, line number, text and error type.
    """
    jobs = [
        partial(_audit_dataset, "trips", trip_lines, TRIP_SCHEMA, folder),
        partial(_audit_dataset, "fares", fare_lines, FARE_SCHEMA, folder),
    ]
    return replace_table(
        union_all(run_concurrently(trip_lines.sparkSession, jobs)),
        join_path(folder, "audit"),
    )


def _audit_dataset(
    dataset: str, lines: DataFrame, schema: StructType, folder: str
) -> DataFrame:
    checked_lines = with_fields(data_lines(lines), schema).withColumn(
        "fault", malformed_reason(schema)
    )
    malformed_lines = checked_lines.filter(all_not_null("fault")).drop("fields")
    error_counts = (
        replace_table(malformed_lines, join_path(folder, dataset))
        .groupBy("file_name")
        .agg(
            *(
                count_if(col("fault") == error_type).alias(error_type)
                for error_type in _ERROR_TYPES
            )
        )
    )
    file_stats = lines.groupBy("file_name").agg(
        min_by("line_text", when(~is_blank(), col("line_no"))).alias("line_text"),
        count_if(is_blank()).alias("blank_lines"),
        greatest(count_if(~is_blank()) - 1, lit(0)).alias("data_lines"),
    )
    return with_fields(
        file_stats.join(error_counts, "file_name", "left"), schema
    ).select(
        lit(dataset).alias("dataset"),
        "file_name",
        is_header_of(schema).alias("header_ok"),
        "blank_lines",
        "data_lines",
        *(
            coalesce(error_type, lit(0)).alias(f"{error_type}_lines")
            for error_type in _ERROR_TYPES
        ),
    )
