"""Structured Streaming job definitions.

Records can arrive weeks late and be redelivered months later, and none may be dropped or double-counted. No
watermark can guarantee that, and without one Spark's state store would grow without bound. Each job therefore
stores its history in date-partitioned Parquet tables, and a micro-batch reads only the partitions it affects.

Batch processing is idempotent: records are inserted only if they are missing, and aggregates track the last
batch applied to them. Combined with the streaming checkpoint, which replays failed batches, this gives every
job exactly-once semantics.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from meterline.functions.measures import pickup_date
from meterline.functions.rules import all_not_null
from meterline.jobs.ride_store import StagingStore, RideStore
from meterline.plans import drivers, quality, reports
from meterline.plans.pairing import union_trips_and_fares
from meterline.plans.rides import clean_fares, clean_trips, valid_trips
from meterline.schemas import CLEAN_TRIP_SCHEMA, FARE_SCHEMA, RIDE_KEY, RIDE_SCHEMA
from meterline.sources.files import HadoopFileSystem, join_path
from meterline.sources.period_table import PeriodTable
from meterline.sources.scratch import materialise, scratch_scope
from meterline.streaming.ledgers import RecordHistory, IncrementalTotals


class StreamJob(ABC):
    """Base class for jobs that store their tables and checkpoint in `folder`. `feeds` names the input streams.

    Jobs that set `takes_stacked` also accept trips and fares as a single DataFrame from `union_trips_and_fares`.
    """

    feeds: tuple[str, ...]
    takes_stacked = False

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def absorb(self, batch_id: int, *batches: DataFrame) -> None:
        """Update the tables with one micro-batch of raw records from each feed."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current stored result."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the streaming query, given one stream per feed.

        The query processes all available data and stops, unless `every` sets a trigger interval such as
        "1 minute". All feeds are read by a single query, so the tables never have concurrent writers.
        """
        feeds = dict(zip(self.feeds, streams, strict=True))
        if self.takes_stacked:
            # There is no predicate pushdown into a micro-batch, so selecting each feed scans all feeds and columns.
            feeds = {"halves": union_trips_and_fares(feeds["trips"], feeds["fares"])}
        columns_by_feed = {feed: stream.columns for feed, stream in feeds.items()}
        combined, *others = (
            stream.withColumn("feed", lit(feed)) for feed, stream in feeds.items()
        )
        for other in others:
            combined = combined.unionByName(other, allowMissingColumns=True)

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            batches = [
                batch.filter(col("feed") == feed).select(columns_by_feed[feed])
                for feed in feeds
            ]
            with scratch_scope():
                self.absorb(batch_id, *batches)

        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = combined.writeStream.foreachBatch(process_batch).trigger(**trigger)
        return writer.option(
            "checkpointLocation", join_path(self.folder, "checkpoint")
        ).start()

    def _table(
        self, name: str, schema: StructType | str, time_column: str = "pickup_datetime"
    ) -> PeriodTable:
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return PeriodTable(
            self.spark,
            join_path(self.folder, name),
            schema,
            period="date",
            time=time_column,
        )


class TripIngest(StreamJob):
    """Appends cleaned trips to a table, skipping duplicates."""

    feeds = ("trips",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.trips = self._table("trips", CLEAN_TRIP_SCHEMA)

    def absorb(self, batch_id: int, trips: DataFrame) -> None:
        self.trips.append_missing(materialise(clean_trips(trips)))

    def result(self) -> DataFrame:
        return self.trips.read()


class RideJoin(StreamJob):
    """Adds each ride to a `RideStore` as soon as both its trip and its fare have arrived."""

    feeds = ("trips", "fares")
    takes_stacked = True

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.store = RideStore(spark, folder)

    def absorb(
        self, batch_id: int, trips: DataFrame, fares: DataFrame | None = None
    ) -> None:
        self.store.merge(trips, fares, delivery=f"batch {batch_id}")

    def result(self) -> DataFrame:
        return self.store.read().select(*RIDE_SCHEMA.names)


class AnomalyAlerts(StreamJob):
    """Writes one alert per ride and matching anomaly rule as soon as both the trip and the fare have arrived."""

    feeds = ("trips", "fares")
    takes_stacked = True

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.halves = StagingStore(spark, folder)
        # Store the full ride in each alert so distinct rides with the same metrics are not treated as duplicates.
        self.alerts = self._table("alerts", f"rule string, {RIDE_SCHEMA.toDDL()}")

    def absorb(
        self, batch_id: int, trips: DataFrame, fares: DataFrame | None = None
    ) -> None:
        rides, dates = self.halves.add(trips, fares)
        self.alerts.tidy(dates)
        alerts = materialise(quality.anomaly_alerts(rides), compact=True)
        self.alerts.append_missing(alerts, suspects=col("is_known"))

    def result(self) -> DataFrame:
        return self.alerts.read().select(
            "rule", *RIDE_KEY, "trip_time_in_secs", "trip_distance", "total_amount"
        )


class HourlyTripCounts(StreamJob):
    """Maintains hourly trip counts and their moving average per vendor."""

    feeds = ("trips",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.trips = RecordHistory(spark, join_path(folder, "trips"), CLEAN_TRIP_SCHEMA)
        counts_ddl = "vendor_id string, time_hr timestamp_ntz, count bigint"
        self.counts = IncrementalTotals(
            spark,
            join_path(folder, "counts"),
            counts_ddl,
            keys=["time_hr", "vendor_id"],
        )
        self.averages = join_path(folder, "averages")

    def absorb(self, batch_id: int, trips: DataFrame) -> None:
        new_trips = self.trips.add(
            batch_id,
            clean_trips(trips).filter(all_not_null("vendor_id", "pickup_datetime")),
        )
        self.counts.add(batch_id, reports.hourly_counts(new_trips))
        # A late trip also changes the moving averages of later hours, however far ahead. With one row per
        # vendor and hour, a full recompute is cheap.
        self._smoothed().write.parquet(self.averages, mode="overwrite")

    def result(self) -> DataFrame:
        output_files = HadoopFileSystem(self.spark).names_in(self.averages)
        return (
            self.spark.read.parquet(self.averages) if output_files else self._smoothed()
        )

    def _smoothed(self) -> DataFrame:
        return reports.smooth_hourly_counts(self.counts.read())


class PaymentTotals(StreamJob):
    """Maintains daily revenue and average tip per payment type."""

    feeds = ("fares",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.fares = RecordHistory(spark, join_path(folder, "fares"), FARE_SCHEMA)
        totals_ddl = "date date, payment_type string, fares bigint, total_revenue double, tips bigint, total_tips double"
        self.totals = IncrementalTotals(
            spark,
            join_path(folder, "totals"),
            totals_ddl,
            keys=["date", "payment_type"],
        )

    def absorb(self, batch_id: int, fares: DataFrame) -> None:
        new_fares = self.fares.add(
            batch_id, clean_fares(fares).filter(all_not_null("pickup_datetime"))
        )
        batch_totals = new_fares.groupBy(
            pickup_date().alias("date"), "payment_type"
        ).agg(
            count("*").alias("fares"),
            F.sum("total_amount").alias("total_revenue"),
            count("tip_amount").alias("tips"),
            F.sum("tip_amount").alias("total_tips"),
        )
        self.totals.add(batch_id, batch_totals)

    def result(self) -> DataFrame:
        return (
            self.totals.read()
            .withColumn("avg_tip", try_divide("total_tips", "tips"))
            .drop("tips", "total_tips")
        )


class TopEarners(StreamJob):
    """Maintains daily earnings per licence and the top five earners per date."""

    feeds = ("fares",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        earnings_ddl = "hack_license string, fares bigint, revenue double"
        self.fares = RecordHistory(spark, join_path(folder, "fares"), FARE_SCHEMA)
        keys = ["date", "hack_license"]
        self.earnings = IncrementalTotals(
            spark,
            join_path(folder, "earnings"),
            f"date date, {earnings_ddl}",
            keys,
            period="date",
        )
        self.leaders = self._table(
            "leaders", f"date date, position int, {earnings_ddl}", "date"
        )

    def absorb(self, batch_id: int, fares: DataFrame) -> None:
        new_fares = self.fares.add(
            batch_id,
            clean_fares(fares).filter(all_not_null("hack_license", "pickup_datetime")),
        )
        dates = self.earnings.add(batch_id, drivers.daily_earnings(new_fares))
        self.leaders.replace_periods(
            drivers.daily_top_earners(self.earnings.read(dates))
        )

    def result(self) -> DataFrame:
        return self.leaders.read()


class MultiVehicleAlerts(StreamJob):
    """Maintains one alert for each licence and date with more than one vehicle."""

    feeds = ("trips",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        first_pickups_ddl = (
            "hack_license string, medallion string, pickup_datetime timestamp_ntz"
        )
        alerts_ddl = "hack_license string, date date, unique_cars bigint, second_car_at timestamp_ntz"
        self.sightings = self._table("sightings", first_pickups_ddl)
        self.alerts = self._table("alerts", alerts_ddl, "date")

    def absorb(self, batch_id: int, trips: DataFrame) -> None:
        # Only a vehicle's earliest pickup is used, so duplicate trips or stored pickups do not affect the result.
        first_pickups = materialise(drivers.first_pickups(valid_trips(trips)))
        dates = self.sightings.periods(first_pickups)
        self.sightings.tidy(dates)
        self.sightings.append(first_pickups)
        self.alerts.replace_periods(drivers.vehicle_changes(self.sightings.read(dates)))

    def result(self) -> DataFrame:
        return self.alerts.read()
