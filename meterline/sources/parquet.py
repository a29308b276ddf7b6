"""Parquet write helpers that keep the storage size per record roughly constant as the fleet grows."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from meterline.session import using_setting

# By default Parquet drops dictionary encoding at about 29,000 distinct ids, or if the first 20,000 rows have few
# repeats, and Snappy cannot compress hex digits. These sizes fit 230,000 ids; beyond that, zstd halves their size.
_COMPACT_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.dictionary.page.size": 8 << 20,
    "parquet.page.size": 4 << 20,
    "parquet.page.row.count.limit": 100_000,
}


def compact_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer tuned to keep high-cardinality id columns dictionary-encoded."""
    return df.write.options(**_COMPACT_WRITE_OPTIONS)


def one_file_per_task(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit each task to one input file within the context, so it sorts at most one file's worth of rows."""
    return using_setting(
        spark,
        "spark.sql.files.openCostInBytes",
        spark.conf.get("spark.sql.files.maxPartitionBytes"),
    )
