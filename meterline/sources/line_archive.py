"""CSV files stored as a table of lines: (file_name, line_no, line_text).

This format is used to archive deliveries and wherever a record's position in its file matters. File sizes can be
heavily skewed, so no operation here shuffles a whole file into a single task.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    first,
    floor,
    format_string,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    row_number,
    trim,
    url_decode,
)
from pyspark.sql.types import StructType

from meterline.sources.csv_lines import typed_fields, with_fields
from meterline.sources.files import HadoopFileSystem
from meterline.sources.scratch import materialise

LINES_PER_PART = 500_000


def is_blank() -> Column:
    """Check whether a line is empty or contains only spaces."""
    return trim("line_text") == ""


def data_lines(lines: DataFrame) -> DataFrame:
    """Drop blank lines and each file's header."""
    non_blank = lines.filter(~is_blank())
    header_positions = materialise(
        non_blank.groupBy("file_name").agg(F.min("line_no").alias("line_no"))
    )
    return non_blank.join(header_positions, ["file_name", "line_no"], "left_anti")


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse lines into the same records as `read_csv_folder`, keeping file_name and line_no."""
    return with_fields(data_lines(lines), schema).select(
        "file_name", "line_no", *typed_fields(schema)
    )


def restore_folder(
    lines: DataFrame, folder: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Restore archived lines as CSV files in a new `folder`, in subfolders named after the source files.

    Large files are split into parts that are written in parallel. Each part starts with the file's header, so
    reading the parts yields the same records as reading the original file.
    """
    parts = lines.withColumn("part", floor((col("line_no") - 1) / lines_per_part))
    first_line = min_by("line_text", "line_no").alias("first")
    first_lines = parts.filter(~is_blank()).groupBy("file_name", "part").agg(first_line)
    window = Window.partitionBy("file_name").orderBy("part")
    repeated_headers = (
        first_lines.withColumns(
            {
                "line_text": first("first").over(window),
                "place": row_number().over(window),
            }
        )
        .filter(col("place") > 1)
        .select("file_name", lit(0).alias("line_no"), "line_text", "part")
    )
    (
        parts.unionByName(repeated_headers)
        .select(
            format_string("%s.%05d", "file_name", "part").alias("file"),
            "line_no",
            "line_text",
        )
        .repartition("file")
        .sortWithinPartitions("file", "line_no")
        .drop("line_no")
        .write.partitionBy("file")
        .text(folder)
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files under `folder` as a table of lines. file_name is the relative path, e.g. may/b.csv.

    Lines are numbered independently within each input split. A line's final number is its position in its split
    plus the line count of all earlier splits of that file.
    """
    prefix_pattern = rf"^[^/]*(?://[^/]*)?(?:/[^/]+(?=/)){{0,{HadoopFileSystem(spark).depth(folder)}}}/"
    relative_path = regexp_replace("_metadata.file_path", prefix_pattern, "")
    raw_lines = materialise(
        spark.read.text(folder, recursiveFileLookup=True).select(
            url_decode(replace(relative_path, lit("+"), lit("%2B"))).alias("file_name"),
            col("_metadata.file_block_start").alias("piece"),
            monotonically_increasing_id().alias("read_as"),
            col("value").alias("line_text"),
        )
    )
    cumulative_window = Window.partitionBy("file_name").orderBy("piece")
    offsets = (
        raw_lines.groupBy("file_name", "piece")
        .agg(count("*").alias("lines"), F.max("read_as").alias("last"))
        .select(
            "file_name",
            "piece",
            (F.sum("lines").over(cumulative_window) - col("last")).alias("shift"),
        )
    )
    return raw_lines.join(materialise(offsets), ["file_name", "piece"]).select(
        "file_name", (col("read_as") + col("shift")).alias("line_no"), "line_text"
    )
