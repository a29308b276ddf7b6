"""Read and write the Parquet tables in a data folder: `trips`, `fares`, `trip_lines` and `fare_lines`."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from meterline.session import run_concurrently
from meterline.sources.files import join_path


def trim_column_names(df: DataFrame) -> DataFrame:
    """Strip the whitespace that exports leave around column names."""
    names = [name.strip() for name in df.columns]
    return df if names == df.columns else df.toDF(*names)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a single file or a folder."""
    return trim_column_names(spark.read.parquet(join_path(data_dir, f"{name}.parquet")))


def read_trips_and_fares(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the raw trips and fares tables from `data_dir`."""
    trips, fares = run_concurrently(
        spark,
        [partial(read_table, spark, data_dir, name) for name in ("trips", "fares")],
    )
    return trips, fares


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at `path` with `df` and read it back."""
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)
