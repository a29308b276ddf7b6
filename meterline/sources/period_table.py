"""Parquet tables partitioned by date or week, so that updates touch only the affected partitions."""

import secrets
from collections.abc import Collection, Sequence
from contextlib import AbstractContextManager, nullcontext
from typing import Literal

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import coalesce, col, lit, to_date, trunc
from pyspark.sql.types import DateType, StructField, StructType

from meterline.functions.rules import is_false_or_null
from meterline.operators.joins import join_null_safe, prefilter_by_hash
from meterline.sources.files import HadoopFileSystem, join_path
from meterline.sources.parquet import compact_writer, one_file_per_task
from meterline.sources.scratch import materialise

# Partition values: period start dates as yyyy-MM-dd strings. None is the partition for null timestamps.
Periods = Collection[str | None]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Compact a partition once its file count exceeds the number expected for its size by more than this.
_MAX_EXTRA_FILES = 8
_SMALL_FILE_BYTES = 4 << 20


class PeriodTable:
    """A single-writer table at `path`, partitioned by `pickup_date` or `pickup_week`.

    The partition column is derived from the date or timestamp column `time`. Use daily partitions for records, so a
    late arrival scans only its own date. Use weekly partitions for small aggregate tables to avoid tiny daily files.

    Rows are shuffled by period on write. Set `grouped` to skip the shuffle if they are already clustered by period.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        *,
        period: Literal["date", "week"] = "week",
        time: str = "pickup_datetime",
        grouped: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_column = f"pickup_{period}"
        self._period = period
        self._time = time
        self._grouped = grouped
        self._files = HadoopFileSystem(spark)
        self._pending = f"{path.rstrip('/')}.pending"
        self._state = join_path(self._pending, "_state.json")

    def periods(self, df: DataFrame) -> Periods:
        """Collect the distinct periods in `df`. The result size is bounded by the date range, not the row count."""
        start_dates = df.select(self._start().alias("start")).distinct()
        return {
            start
            for (start,) in start_dates.select(col("start").cast("string")).collect()
        }

    def read(
        self, periods: Periods | None = None, *, with_partition: bool = False
    ) -> DataFrame:
        """Read the table, optionally pruned to `periods`. Files in other partitions are not listed."""
        folders = self._folders(periods)
        reader = self.spark.read.schema(
            StructType([*self.schema, StructField(self.partition_column, DateType())])
        )
        df = (reader.option("basePath", self.path) if folders else reader).parquet(
            *folders
        )
        return df if with_partition else df.drop(self.partition_column)

    def look_up(self, keys: DataFrame, periods: Periods) -> DataFrame:
        """Return the rows currently in `periods` that match a row of `keys` on all its columns (null-safe).

        Most incoming rows belong to new partitions and cannot match. The rest prefilter the stored rows by hash,
        before any shuffle. If all `periods` already exist, `keys` is read twice.
        """
        stored = self.read(periods)
        if not self.holds_any(periods):
            return stored
        candidates = keys.filter(self.is_in_stored(periods))
        if len(self._folders(periods)) < len(periods):
            candidates = materialise(candidates)
        return materialise(
            join_null_safe(
                prefilter_by_hash(stored, candidates),
                candidates,
                keys.columns,
                "left_semi",
            )
        )

    def holds_any(self, periods: Periods) -> bool:
        """Check whether a partition exists for any of `periods`."""
        return bool(self._folders(periods))

    def is_in_stored(self, periods: Periods) -> Column:
        """Build a predicate for rows whose period is in `periods` and already has a partition."""
        partition_values = [
            folder.rpartition("=")[2] for folder in self._folders(periods)
        ]
        return coalesce(self._start().cast("string"), lit(_NULL_PARTITION)).isin(
            partition_values
        )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table."""
        if self._files.exists(self._state):
            self._files.write_json(self._state, {"waiting": False})
        writer = self._writer(df, self._grouped)
        with self._small_sorts(df):
            writer.option("partitionOverwriteMode", "static").parquet(
                self.path, mode="overwrite"
            )

    def replace_periods(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df`."""
        self._writer(df).option("partitionOverwriteMode", "dynamic").parquet(
            self.path, mode="overwrite"
        )

    def rewrite(self, df: DataFrame) -> None:
        """Overwrite partitions with rows derived from them, which could not be recomputed after a failure.

        `replace_periods` is not atomic, so the rows are first staged in full at `<path>.pending`. From there,
        `recover` can complete an interrupted rewrite.
        """
        compact_writer(df.select(*self.schema.names)).parquet(
            self._pending, mode="overwrite"
        )
        self._files.write_json(self._state, {"waiting": True})
        self.recover()

    def recover(self) -> None:
        """Complete a pending `rewrite`. Writers must call this, or `tidy`, before reading the table."""
        if self._files.read_json(self._state) == {"waiting": True}:
            self.replace_periods(
                self.spark.read.schema(self.schema).parquet(self._pending)
            )
            self._files.write_json(self._state, {"waiting": False})

    def tidy(self, periods: Periods) -> None:
        """Run `recover`, then compact any of `periods` with too many small files. Larger ones compact less often."""
        self.recover()
        usage = {folder: self._files.usage(folder) for folder in self._folders(periods)}
        to_compact = [
            folder
            for folder, (count, size) in usage.items()
            if count > _MAX_EXTRA_FILES + size // _SMALL_FILE_BYTES
        ]
        if to_compact:
            self.rewrite(self.spark.read.schema(self.schema).parquet(*to_compact))

    def append(self, df: DataFrame) -> None:
        """Append `df` to the table."""
        # With the default attempt id, Hadoop would also commit files left behind by a killed writer.
        attempt_id = 1 + secrets.randbelow(2**31 - 2)
        writer = self._writer(df, self._grouped)
        with self._small_sorts(df):
            writer.option("mapreduce.job.application.attempt.id", attempt_id).parquet(
                self.path, mode="append"
            )

    def append_missing(
        self,
        df: DataFrame,
        *,
        suspects: Column | None = None,
        identity: Sequence[str] | None = None,
    ) -> None:
        """Append the rows of `df` that are not yet in the table. `df` must already be deduplicated.

        Rows are matched on the `identity` columns (all columns by default) using null-safe equality.
        The call is therefore idempotent, even after a partial failure. If only some rows can already exist,
        pass a `suspects` predicate that selects them; the rest are appended without a lookup.
        """
        self.recover()
        if not self._folders(None):
            self.append(df)
            return
        identity = list(identity or self.schema.names)
        is_candidate = lit(True) if suspects is None else suspects
        # Materialise the candidate duplicates once, since every step of the lookup reads them.
        candidates = df if suspects is None else materialise(df.filter(suspects))
        periods = self.periods(candidates)
        self.tidy(periods)
        if self.holds_any(periods):
            stored_keys = self.look_up(candidates.select(*identity), periods).select(
                *identity
            )
            missing = join_null_safe(candidates, stored_keys, identity, "left_anti")
            missing = self._by_period(missing) if self._grouped else missing
            df = (
                df.filter(is_false_or_null(is_candidate))
                .select(*self.schema.names)
                .union(missing.select(*self.schema.names))
            )
        self.append(df)

    def _folders(self, periods: Periods | None) -> list[str]:
        names = self._files.names_in(self.path)
        if periods is not None:
            requested_names = {
                f"{self.partition_column}={start or _NULL_PARTITION}"
                for start in periods
            }
            names = [name for name in names if name in requested_names]
        return [join_path(self.path, name) for name in names]

    def _start(self) -> Column:
        date = to_date(self._time)
        return date if self._period == "date" else trunc(date, self._period)

    def _with_period(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema.names, self._start().alias(self.partition_column))

    def _by_period(self, df: DataFrame) -> DataFrame:
        # Rebalancing writes a small partition as one file and splits a large one across tasks.
        return self._with_period(df).hint("rebalance", self.partition_column)

    def _small_sorts(self, df: DataFrame) -> AbstractContextManager[None]:
        # Each task sorts by period. Without a shuffle to resize it, a split of highly compressed files would spill.
        return one_file_per_task(df.sparkSession) if self._grouped else nullcontext()

    def _writer(self, df: DataFrame, grouped: bool = False) -> DataFrameWriter:
        df = self._with_period(df) if grouped else self._by_period(df)
        return compact_writer(df).partitionBy(self.partition_column)
