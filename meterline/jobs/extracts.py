"""Small extracts shared by the reports in a run to avoid repeated full scans of the rides."""

from collections import Counter
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from meterline.functions.rules import anomaly_rules, any_of
from meterline.plans import reports
from meterline.plans.catalogue import Report
from meterline.plans.totals import ride_totals
from meterline.sources.scratch import materialise_concurrently


class _Extract(NamedTuple):
    make: Callable[[DataFrame], DataFrame]
    where: str = "true"


def _filter_suspicious_rides(rides: DataFrame) -> DataFrame:
    return rides.filter(any_of(anomaly_rules().values()))


_HOURLY = _Extract(ride_totals, "is_hourly")
_BY_KIND = _Extract(ride_totals, "NOT is_hourly")
_SUSPICIOUS = _Extract(_filter_suspicious_rides)

# Extracts assume default thresholds. Reports with custom thresholds have a different builder and read all rides.
_EXTRACTS = {
    reports.weekend_hour_counts: _HOURLY,
    reports.best_hour_by_vendor: _HOURLY,
    reports.daily_avg_change: _HOURLY,
    reports.card_share_by_day: _HOURLY,
    reports.hourly_moving_average: _HOURLY,
    reports.avg_total_by_passengers: _BY_KIND,
    reports.revenue_by_payment: _BY_KIND,
    reports.avg_cost_per_mile: _BY_KIND,
    reports.avg_tip_by_toll: _BY_KIND,
    reports.distance_band_counts: _BY_KIND,
    reports.tip_exceeds_fare: _SUSPICIOUS,
    reports.short_expensive_trips: _SUSPICIOUS,
    reports.slow_short_trips: _SUSPICIOUS,
    reports.surcharge_share_over: _SUSPICIOUS,
}


def prepare_report_inputs(
    selected_reports: Sequence[Report], rides: DataFrame
) -> list[DataFrame]:
    """Return each report's input: a materialised extract if another report shares it, otherwise `rides`."""
    specs = [_EXTRACTS.get(report.build) for report in selected_reports]
    usage_counts = Counter(spec.make for spec in specs if spec)
    shared_fns = [fn for fn, count in usage_counts.items() if count > 1]
    tables = (
        dict(
            zip(shared_fns, materialise_concurrently(*(fn(rides) for fn in shared_fns)))
        )
        if shared_fns
        else {}
    )
    return [
        tables[spec.make].filter(spec.where) if spec and spec.make in tables else rides
        for spec in specs
    ]
