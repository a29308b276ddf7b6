"""Aggregate reports into chart data points, so plotting tools never have to load a full report."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, lit, mean, row_number, to_date

from meterline.functions.numbers import round_for_comparison
from meterline.functions.rules import all_not_null
from meterline.operators.joins import union_all
from meterline.operators.running import add_running_totals

MAX_BARS = 20


@dataclass(frozen=True)
class BarChart:
    """A bar chart of a report's top rows, sorted by descending `y`, or by ascending `x` if `along_x` is set."""

    x: str
    y: str
    title: str = ""
    along_x: bool = False
    kind: ClassVar[str] = "bar"

    def points(self, report: DataFrame, limit: int = MAX_BARS) -> DataFrame:
        """Aggregate the top `limit` rows to one row per bar: `x` as a string, its mean `y`, and its `position`."""
        x_asc = asc_nulls_last("x")
        sort_keys = (
            [x_asc]
            if self.along_x
            else [round_for_comparison("y").desc_nulls_last(), x_asc]
        )
        top_rows = (
            report.select(col(self.x).alias("x"), col(self.y).alias("y"))
            .orderBy(*sort_keys)
            .limit(limit)
        )
        # Both unpartitioned windows process at most `limit` rows.
        return (
            top_rows.filter(all_not_null("x", "y"))
            .withColumn("place", row_number().over(Window.orderBy(*sort_keys)))
            .groupBy("x")
            .agg(mean("y").alias("y"), F.min("place").alias("place"))
            .select(
                col("x").cast("string"),
                "y",
                row_number().over(Window.orderBy("place")).alias("position"),
            )
        )


@dataclass(frozen=True)
class LineChart:
    """A line chart of a report's `y` values over the date or timestamp column `x`."""

    x: str
    y: str
    title: str = ""
    kind: ClassVar[str] = "line"

    def moments(self, report: DataFrame) -> DataFrame:
        """Return the mean `y` for each timestamp `x`. Dates are cast to midnight timestamps."""
        return report.groupBy(col(self.x).cast("timestamp_ntz").alias("x")).agg(
            mean(self.y).alias("y")
        )

    def points(self, report: DataFrame) -> DataFrame:
        """Return the mean `y` for each timestamp `x`, with a `position` column in chronological order."""
        return add_point_positions(self.moments(report))


def add_point_positions(points: DataFrame, *by: str) -> DataFrame:
    """Add each point's `position` on its line. A line can have one point per ride, so work is partitioned by date."""
    return add_running_totals(
        points, {"position": lit(1)}, by=by, order=["x"], slice_by=to_date("x")
    )


def union_charts(charts: Mapping[str, DataFrame]) -> DataFrame:
    """Union the data points of several charts, with the chart name as the first column."""
    return union_all(
        points.select(lit(name).alias("chart"), "*") for name, points in charts.items()
    )
