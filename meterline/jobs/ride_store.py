"""A ride table built by a full load and then updated incrementally with each delivery."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StringType, StructField, StructType

from meterline.functions.clock import HOUR, time_bucket_index
from meterline.operators.joins import prefilter_by_slot
from meterline.plans.pairing import (
    count_by_minute,
    pair_trips_and_fares,
    union_trips_and_fares,
)
from meterline.schemas import (
    CLEAN_TRIP_SCHEMA,
    FARE_SCHEMA,
    RIDE_KEY,
    RIDE_SCHEMA,
    UNUSED_TRIP_COLUMNS,
)
from meterline.session import run_concurrently
from meterline.sources.files import join_path
from meterline.sources.period_table import Periods, PeriodTable
from meterline.sources.scratch import (
    materialise,
    materialise_concurrently,
    scratch_scope,
)


def materialize_inputs(trips: DataFrame, fares: DataFrame) -> list[DataFrame]:
    """Materialize records parsed from text files as temporary tables, since a store scans its inputs several times."""
    return materialise_concurrently(trips.drop(*UNUSED_TRIP_COLUMNS), fares)


class StagingStore:
    """Date-partitioned staging tables of all clean trips and fares that could be joined into a ride.

    Matched records are retained along with unmatched ones, because a fare amended later joins to the original trip.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        self.spark = spark
        self.trips = PeriodTable(
            spark,
            join_path(base_path, "trips"),
            CLEAN_TRIP_SCHEMA,
            period="date",
            grouped=True,
        )
        self.fares = PeriodTable(
            spark,
            join_path(base_path, "fares"),
            FARE_SCHEMA,
            period="date",
            grouped=True,
        )

    def add(
        self, trips: DataFrame, fares: DataFrame | None
    ) -> tuple[DataFrame, Periods]:
        """Stage the new raw records. Return all rides for the delivered keys, grouped by date, and the
        delivery's dates. `is_known` marks rides whose trip and fare were both already staged.

        All keys in the delivery are used, not just those of new records, so a retry after a failure returns the
        same rides. If `fares` is None, `trips` must be the output of `union_trips_and_fares`.
        """
        tables = [self.trips, self.fares]
        records = trips if fares is None else union_trips_and_fares(trips, fares)
        # A single scan of the delivery gives its dates, the hours to search and the shuffle size.
        counts = materialise(count_by_minute(records), compact=True)
        dates = self.trips.periods(counts)
        run_concurrently(self.spark, [partial(table.tidy, dates) for table in tables])
        if any(table.holds_any(dates) for table in tables):
            date = self.trips.partition_column
            hour = time_bucket_index(col("pickup_datetime"), HOUR)
            stored_trips, stored_fares = (
                table.read(dates, with_partition=True) for table in tables
            )
            stored = union_trips_and_fares(
                stored_trips, stored_fares, known=True, keep=[date]
            )
            existing = prefilter_by_slot(
                stored, records.select(*RIDE_KEY), hour, counts, stored_by=date
            )
            records = records.unionByName(existing)
            counts = counts.unionByName(
                existing.select("pickup_datetime", lit(1).alias("count"))
            )
        trips, fares, rides = pair_trips_and_fares(records, counts)
        appends = [
            partial(table.append, df.filter(~col("is_known")))
            for table, df in zip(tables, (trips, fares))
        ]
        run_concurrently(self.spark, appends)
        return rides, dates


class RideStore:
    """The ride table at `<base_path>/rides`, partitioned by `pickup_date`, and its trip and fare staging tables.

    The `delivery` column identifies the merge that inserted a ride; it is null for rides from the initial load.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        self.spark = spark
        self.halves = StagingStore(spark, base_path)
        schema = StructType([*RIDE_SCHEMA, StructField("delivery", StringType())])
        self.rides = PeriodTable(
            spark, join_path(base_path, "rides"), schema, period="date", grouped=True
        )

    @scratch_scope()
    def load(self, trips: DataFrame, fares: DataFrame) -> None:
        """Overwrite the store with a full load of the given raw trips and fares."""
        trips, fares, rides = pair_trips_and_fares(union_trips_and_fares(trips, fares))
        rides = rides.withColumn("delivery", lit(None).cast("string"))
        writes = [
            (self.halves.trips, trips),
            (self.halves.fares, fares),
            (self.rides, rides),
        ]
        run_concurrently(
            self.spark, [partial(table.overwrite, df) for table, df in writes]
        )

    @scratch_scope()
    def merge(self, trips: DataFrame, fares: DataFrame | None, delivery: str) -> None:
        """Join the raw records with each other and with the staged records, and insert the new rides.

        Only the delivery's date partitions are read, and only compaction rewrites them. The merge is idempotent,
        even after a partial failure. If `fares` is None, `trips` must be the output of `union_trips_and_fares`.
        """
        rides, dates = self.halves.add(trips, fares)
        self.rides.tidy(dates)
        # Records are staged before rides are written, so a ride with a new trip or fare cannot be in the table yet.
        tagged_rides = rides.withColumn("delivery", lit(delivery))
        self.rides.append_missing(
            tagged_rides, suspects=col("is_known"), identity=RIDE_SCHEMA.names
        )

    def read(self) -> DataFrame:
        """Return all rides, including the `delivery` and `pickup_date` columns."""
        return self.rides.read(with_partition=True)
