"""DuckDB SQL equivalents of the models that have exact solutions, using partial regressions and explicit residuals."""

from meterline.plans.sql import RIDES

FARE_TARIFF_FIT = f"""
WITH priced AS (
    SELECT rate_code, fare_amount AS fare, trip_distance AS miles, trip_time_in_secs / 60 AS minutes FROM {RIDES}
    WHERE rate_code IS NOT NULL AND fare_amount IS NOT NULL AND trip_distance < 30
    QUALIFY count(*) OVER (PARTITION BY rate_code) >= 30),
apart AS (
    SELECT *, miles - regr_slope(miles, minutes) OVER code * minutes AS own_miles,
              minutes - regr_slope(minutes, miles) OVER code * miles AS own_minutes
    FROM priced WINDOW code AS (PARTITION BY rate_code)),
prices AS (
    SELECT rate_code, regr_slope(fare, own_miles) AS per_mile, regr_slope(fare, own_minutes) AS per_minute
    FROM apart GROUP BY rate_code
    HAVING min(miles) < max(miles) AND min(minutes) < max(minutes) AND 1 - regr_r2(miles, minutes) > 1e-12),
fit AS (
    SELECT rate_code, count(*) AS rides, avg(fare - per_mile * miles - per_minute * minutes) AS base_fare, per_mile,
           per_minute, stddev_pop(fare - per_mile * miles - per_minute * minutes) AS rmse
    FROM priced LEFT JOIN prices USING (rate_code) GROUP BY rate_code, per_mile, per_minute)
SELECT rate_code, rides,
       {", ".join(f"if(abs({x}) < 0.001, 0, {x}) AS {x}" for x in ("base_fare", "per_mile", "per_minute", "rmse"))}
FROM fit"""

VEHICLE_TARIFF_DEVIATION = f"""
SELECT medallion, count(*) AS rides, sum(fare_amount) AS charged,
       sum(base_fare + per_mile * trip_distance + per_minute * trip_time_in_secs / 60) AS expected,
       (charged - expected) / count(*) AS excess_per_ride
FROM {RIDES} r JOIN ({FARE_TARIFF_FIT}) t USING (rate_code)
WHERE rate_code IN (1, 3, 4) AND base_fare IS NOT NULL AND fare_amount IS NOT NULL AND trip_distance < 30
GROUP BY medallion"""
