"""DuckDB reference queries for the expected output of each streaming job once all records have arrived."""

from meterline.jobs.sql import DELIVERIES_CTE
from meterline.plans.sql import (
    ANOMALIES,
    DATE,
    FARES_CLEAN,
    KEY,
    RIDES,
    THREE_HOUR_MEAN,
    TRIP_FARES,
    TRIPS_CLEAN,
)

STREAM_CSV_INGEST = f"{DELIVERIES_CTE} {TRIPS_CLEAN}"

STREAM_TRIP_FARES = TRIP_FARES

STREAM_ANOMALY_ALERTS = " UNION ALL ".join(
    f"SELECT '{name}' AS rule, {KEY}, trip_time_in_secs, trip_distance, total_amount FROM {RIDES} WHERE {rule}"
    for name, rule in ANOMALIES.items()
)

STREAM_HOURLY_MOVING_AVERAGE = f"""
SELECT *, {THREE_HOUR_MEAN}
FROM (SELECT vendor_id, date_trunc('hour', pickup_datetime) AS time_hr, count(*) AS count FROM ({TRIPS_CLEAN})
      WHERE vendor_id IS NOT NULL AND pickup_datetime IS NOT NULL GROUP BY ALL)"""

STREAM_DAILY_PAYMENT_TOTALS = f"""
SELECT {DATE} AS date, payment_type, count(*) AS fares, sum(total_amount) AS total_revenue, avg(tip_amount) AS avg_tip
FROM ({FARES_CLEAN}) WHERE pickup_datetime IS NOT NULL GROUP BY ALL"""

STREAM_DAILY_TOP_DRIVERS = f"""
SELECT date, CAST(row_number() OVER (PARTITION BY date ORDER BY round(revenue, 6) DESC, hack_license) AS INTEGER)
             AS position, hack_license, fares, revenue
FROM (SELECT {DATE} AS date, hack_license, count(*) AS fares, sum(total_amount) AS revenue FROM ({FARES_CLEAN})
      WHERE hack_license IS NOT NULL AND pickup_datetime IS NOT NULL GROUP BY ALL)
QUALIFY position <= 5"""

STREAM_MULTI_VEHICLE_ALERTS = f"""
SELECT hack_license, date, count(*) AS unique_cars, list(first_pickup ORDER BY first_pickup)[2] AS second_car_at
FROM (SELECT hack_license, {DATE} AS date, medallion, min(pickup_datetime) AS first_pickup FROM ({TRIPS_CLEAN})
      WHERE hack_license IS NOT NULL AND medallion IS NOT NULL AND pickup_datetime IS NOT NULL GROUP BY ALL)
GROUP BY ALL HAVING unique_cars > 1"""
