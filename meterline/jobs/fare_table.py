"""A table of current fares, upserted by ride key so that the latest delivered record replaces existing rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StringType, StructField, StructType

from meterline.functions.rules import all_of, fare_rules, all_not_null
from meterline.plans.rides import clean_fares
from meterline.schemas import FARE_SCHEMA, RIDE_KEY
from meterline.sources.files import join_path
from meterline.sources.period_table import PeriodTable
from meterline.sources.scratch import materialise, scratch_scope

CURRENT_FARE_SCHEMA = StructType(
    [*FARE_SCHEMA, StructField("source_file", StringType())]
)


def get_latest_corrections(incoming_fares: DataFrame) -> DataFrame:
    """Return the latest valid record per non-null key, by `file_name` and `line_no`, with its `source_file`."""
    value_cols = [name for name in FARE_SCHEMA.names if name not in RIDE_KEY]
    latest = F.max(
        struct(col("file_name").alias("source_file"), "line_no", *value_cols)
    )
    return (
        incoming_fares.filter(all_not_null(*RIDE_KEY) & all_of(fare_rules().values()))
        .groupBy(*RIDE_KEY)
        .agg(latest.alias("latest"))
        .select(*RIDE_KEY, "latest.*")
        .select(*CURRENT_FARE_SCHEMA.names)
    )


class FareTable:
    """Fares stored in `<table_dir>/current`, partitioned by date. `source_file` is null for uncorrected rows."""

    def __init__(self, spark: SparkSession, table_dir: str):
        self.spark = spark
        self.current = PeriodTable(
            spark, join_path(table_dir, "current"), CURRENT_FARE_SCHEMA, period="date"
        )

    def load(self, fares: DataFrame) -> None:
        """Clean the raw fares and overwrite the table with them."""
        self.current.overwrite(
            clean_fares(fares).withColumn("source_file", lit(None).cast("string"))
        )

    @scratch_scope()
    def upsert(self, incoming_fares: DataFrame) -> None:
        """Upsert incoming fare records, which must include `file_name` and `line_no`.

        File names sort by delivery date, so replaying a file cannot overwrite newer corrections. Only date
        partitions with changed rows are rewritten, and an interrupted upsert is completed by the next call.
        """
        self.current.recover()
        join_keys = list(RIDE_KEY)
        record = struct(
            *(name for name in CURRENT_FARE_SCHEMA.names if name not in RIDE_KEY)
        )
        corrections = materialise(get_latest_corrections(incoming_fares))
        existing_fares = self.current.read(self.current.periods(corrections))
        # A corrected key has exactly one stored row, so this join cannot fan out.
        corrected_fares = existing_fares.filter(all_not_null("source_file")).select(
            *join_keys, record.alias("stored")
        )
        is_update = (col("stored.source_file") <= col("source_file")) & (
            col("stored") != record
        )
        changes = materialise(
            corrections.join(corrected_fares, join_keys, "left")
            .filter(~all_not_null("stored") | is_update)
            .drop("stored")
        )
        if dates := self.current.periods(changes):
            self.current.rewrite(
                self.current.read(dates)
                .join(changes, join_keys, "left_anti")
                .unionByName(changes)
            )

    def read(self) -> DataFrame:
        """Read the current fares."""
        return self.current.read()
