"""Registry of the standard reports and their charts, keyed by name and listed in write order."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, desc

from meterline.plans import reports
from meterline.plans.charts import (
    BarChart,
    LineChart,
    add_point_positions,
    union_charts,
)
from meterline.schemas import RIDE_KEY
from meterline.sources.scratch import materialise

# Ride columns required by the line chart reports and the bar chart reports.
_LINE_CHART_COLUMNS = (*RIDE_KEY, "payment_type", "total_amount")
_BAR_CHART_COLUMNS = (
    *_LINE_CHART_COLUMNS,
    "passenger_count",
    "trip_distance",
    "tip_amount",
    "tolls_amount",
)


@dataclass(frozen=True)
class Report:
    """A report definition with an optional chart. If `ordered` is set, consumers expect rows in bar chart order."""

    build: Callable[[DataFrame], DataFrame]
    description: str
    chart: BarChart | LineChart | None = None
    ordered: bool = False

    @property
    def name(self) -> str:
        return self.build.__name__

    def order(self) -> list[Column]:
        """Return the sort keys that restore row order after a shuffle, or an empty list for an unordered report."""
        if not self.ordered:
            return []
        return (
            [asc(self.chart.x)]
            if self.chart.along_x
            else [desc(self.chart.y), asc(self.chart.x)]
        )


REPORTS: dict[str, Report] = {
    report.name: report
    for report in (
        Report(
            reports.weekend_hour_counts,
            "Saturday and Sunday rides per pickup hour, busiest hour first",
            BarChart("hour", "count", "Weekend rides by hour of day"),
            ordered=True,
        ),
        Report(
            reports.avg_total_by_passengers,
            "What a ride costs on average for each number of passengers",
            BarChart(
                "passenger_count",
                "avg_total",
                "Mean charge by party size",
                along_x=True,
            ),
            ordered=True,
        ),
        Report(
            reports.top_distance_by_weekday,
            "Rides with one of the three longest distances of their day of the week",
        ),
        Report(
            reports.trip_time_deviation_by_day,
            "Every ride's duration beside the mean duration of its date",
        ),
        Report(
            reports.tip_exceeds_fare,
            "Rides on which the passenger tipped more than the fare itself",
        ),
        Report(
            reports.best_hour_by_vendor,
            "The hour of day that brings each vendor the most revenue",
            BarChart(
                "vendor_id", "total_revenue", "Revenue in each vendor's strongest hour"
            ),
        ),
        Report(
            reports.revenue_by_payment,
            "Total takings and mean tip for each way of paying",
            BarChart("payment_type", "total_revenue", "Takings per way of paying"),
        ),
        Report(
            reports.top_untipped_drivers,
            "Licences with one of the ten highest counts of rides without a tip",
            BarChart(
                "hack_license", "count", "Licences with the most rides without a tip"
            ),
        ),
        Report(
            reports.avg_cost_per_mile,
            "What a mile costs with each vendor, on rides over five miles",
            BarChart(
                "vendor_id",
                "avg_cost_per_mile",
                "Price of a mile on longer rides, by vendor",
            ),
        ),
        Report(
            reports.driver_running_total,
            "One licence's earnings, added up ride by ride through each date",
            LineChart(
                "pickup_datetime",
                "running_total",
                "One licence's earnings through the day",
            ),
        ),
        Report(
            reports.short_expensive_trips,
            "Rides of under a mile that cost more than 50",
        ),
        Report(
            reports.daily_avg_change,
            "The mean charge of each date and how it differs from the date before",
            LineChart("date", "avg_daily", "Mean charge per ride, day by day"),
        ),
        Report(
            reports.avg_tip_by_toll,
            "How passengers tip on rides with and without road tolls",
            BarChart("has_tolls", "avg_tip", "Mean tip with and without tolls"),
        ),
        Report(
            reports.fastest_trips,
            "Rides of over 15 minutes with one of the ten highest speeds",
        ),
        Report(
            reports.distance_band_counts,
            "How many rides are short, medium and long",
            BarChart("dist_cat", "count", "Rides by length"),
        ),
        Report(
            reports.max_total_by_band,
            "The most expensive of the short, the medium and the long rides",
        ),
        Report(
            reports.slow_short_trips,
            "Rides that took over an hour and a half for under two miles",
        ),
        Report(
            reports.card_share_by_day,
            "All dates, ranked by the percentage of their rides that were paid by card",
            LineChart("date", "crd_percent", "Percentage of rides paid by card"),
        ),
        Report(
            reports.busy_vehicle_daily_means,
            "Each vehicle's mean miles and revenue on its days with more than 30 rides",
            BarChart(
                "medallion", "avg_daily_rev", "Vehicles that earn most on a busy day"
            ),
        ),
        Report(
            reports.top_trips_of_top_drivers,
            "The three highest charges of each of the five best-earning licences",
        ),
        Report(
            reports.surcharge_share_over,
            "Rides whose surcharge and tax come to more than 30 percent of the fare",
        ),
        Report(
            reports.hourly_moving_average,
            "Each vendor's rides per clock hour, smoothed over its last three hours with rides",
            LineChart("time_hr", "moving_avg_3h", "Smoothed rides per vendor and hour"),
        ),
        Report(
            reports.multi_vehicle_driver_days,
            "Dates on which one licence drove more than one vehicle",
        ),
        Report(
            reports.rising_earners,
            "Licences whose mean charge rose over three working days in a row",
        ),
    )
}


def bar_chart_points(rides: DataFrame) -> DataFrame:
    """Return the data points of all nine bar charts, materialising their shared input from `rides` once."""
    rides = materialise(rides.select(*_BAR_CHART_COLUMNS))
    bar_reports = (
        report for report in REPORTS.values() if isinstance(report.chart, BarChart)
    )
    return union_charts(
        {
            report.name: report.chart.points(report.build(rides))
            for report in bar_reports
        }
    )


def line_chart_points(rides: DataFrame) -> DataFrame:
    """Return the data points of all four line charts, materialising their shared input from `rides` once."""
    rides = materialise(rides.select(*_LINE_CHART_COLUMNS))
    line_reports = (
        report for report in REPORTS.values() if isinstance(report.chart, LineChart)
    )
    points = union_charts(
        {
            report.name: report.chart.moments(report.build(rides))
            for report in line_reports
        }
    )
    return add_point_positions(materialise(points), "chart")
