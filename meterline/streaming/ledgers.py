"""Tables with idempotent, exactly-once batch writes, so totals can be updated incrementally instead of recomputed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, when
from pyspark.sql.types import StructType

from meterline.operators.joins import join_null_safe
from meterline.sources.period_table import Periods, PeriodTable
from meterline.sources.scratch import materialise


def _with_batch_id(columns: str) -> StructType:
    return StructType.fromDDL(f"{columns}, batch_id bigint")


class RecordHistory:
    """All distinct records seen so far, partitioned by date, with the ID of the batch in which each first appeared."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.table = PeriodTable(
            spark, path, _with_batch_id(schema.toDDL()), period="date"
        )

    def add(self, batch_id: int, records: DataFrame) -> DataFrame:
        """Store already deduplicated `records` and return those not seen in an earlier batch. Idempotent on retry."""
        records = materialise(records)
        dates = self.table.periods(records)
        self.table.tidy(dates)
        existing = self.table.look_up(records, dates)

        def anti_join(other: DataFrame) -> DataFrame:
            return join_null_safe(records, other, records.columns, "left_anti")

        self.table.append(
            anti_join(existing).withColumn("batch_id", lit(batch_id).cast("long"))
        )
        return anti_join(existing.filter(col("batch_id") < batch_id))


class IncrementalTotals:
    """Running totals by `keys`, the first of which is a date or timestamp. Each row stores its last merged batch ID."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        keys: Sequence[str],
        period: str = "week",
    ):
        self.table = PeriodTable(
            spark, path, _with_batch_id(columns), period=period, time=keys[0]
        )
        self._keys = keys

    def add(self, batch_id: int, increments: DataFrame) -> Periods:
        """Merge a batch's `increments` into the totals, unless already applied, and return the affected periods."""
        self.table.recover()
        increments = materialise(increments)
        periods = self.table.periods(increments)
        if periods:
            already_applied = F.max("batch_id") == batch_id
            sums = [
                when(already_applied, max_by(name, "batch_id"))
                .otherwise(F.sum(name))
                .alias(name)
                for name in increments.columns
                if name not in self._keys
            ]
            last_batch_id = F.max(coalesce("batch_id", lit(batch_id))).alias("batch_id")
            combined = self.table.read(periods).unionByName(
                increments, allowMissingColumns=True
            )
            self.table.rewrite(combined.groupBy(*self._keys).agg(*sums, last_batch_id))
        return periods

    def read(self, periods: Periods | None = None) -> DataFrame:
        return self.table.read(periods).drop("batch_id")
