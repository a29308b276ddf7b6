"""The plans restated in plain DuckDB SQL over the views `trips` and `fares`.

These statements say what each query returns with no regard for scale. The tests compare the two.
"""

from pyspark.sql.types import StructField

from meterline.schemas import FARE_SCHEMA, TRIP_SCHEMA

KEY = "medallion, hack_license, vendor_id, pickup_datetime"
TRIP_DETAILS = (
    "rate_code, dropoff_datetime, passenger_count, trip_time_in_secs, trip_distance"
)
FARE_DETAILS = "payment_type, fare_amount, surcharge, mta_tax, tip_amount, tolls_amount, total_amount"
CLEAN_TRIP_COLUMNS = (
    "medallion, hack_license, vendor_id, rate_code, pickup_datetime, dropoff_datetime, "
    "passenger_count, trip_time_in_secs, trip_distance"
)
VALID_TRIP = "trip_distance > 0 AND trip_time_in_secs BETWEEN 1 AND 17999 AND passenger_count > 0"
DATE = "CAST(pickup_datetime AS DATE)"
HOUR = "CAST(hour(pickup_datetime) AS INTEGER)"
BAND = "CASE WHEN trip_distance < 2 THEN 'Short' WHEN trip_distance <= 10 THEN 'Medium' ELSE 'Long' END"
RIDE_END = "pickup_datetime + to_seconds(trip_time_in_secs)"
ANOMALIES = {
    "tip_exceeds_fare": "tip_amount > fare_amount",
    "short_expensive": "trip_distance < 1 AND total_amount > 50",
    "slow_short": "trip_time_in_secs > 5400 AND trip_distance < 2",
    "surcharge_share": "surcharge + mta_tax > 0.3::DOUBLE * fare_amount",
}

TRIPS_CLEAN = f"SELECT DISTINCT {CLEAN_TRIP_COLUMNS} FROM trips WHERE {VALID_TRIP}"

FARES_CLEAN = f"SELECT DISTINCT {KEY}, {FARE_DETAILS} FROM fares WHERE total_amount > 0"

TRIP_FARES = f"""
SELECT {KEY}, {TRIP_DETAILS}, {FARE_DETAILS}
FROM ({TRIPS_CLEAN}) t JOIN ({FARES_CLEAN}) f USING ({KEY})"""

RIDES = f"({TRIP_FARES})"

WEEKEND_HOUR_COUNTS = f"""
SELECT {HOUR} AS hour, count(*) AS count FROM {RIDES}
WHERE isodow(pickup_datetime) >= 6 GROUP BY ALL ORDER BY count DESC, hour"""

AVG_TOTAL_BY_PASSENGERS = f"SELECT passenger_count, avg(total_amount) AS avg_total FROM {RIDES} GROUP BY ALL ORDER BY 1"

REVENUE_BY_PAYMENT = f"""
SELECT payment_type, sum(total_amount) AS total_revenue, avg(tip_amount) AS avg_tip FROM {RIDES} GROUP BY ALL"""

AVG_COST_PER_MILE = f"""
SELECT vendor_id, avg(total_amount / trip_distance) AS avg_cost_per_mile FROM {RIDES}
WHERE trip_distance > 5 GROUP BY ALL"""

AVG_TIP_BY_TOLL = f"""
SELECT CASE WHEN tolls_amount > 0 THEN 'Yes' ELSE 'No' END AS has_tolls, avg(tip_amount) AS avg_tip
FROM {RIDES} GROUP BY ALL"""

DISTANCE_BAND_COUNTS = (
    f"SELECT {BAND} AS dist_cat, count(*) AS count FROM {RIDES} GROUP BY ALL"
)

BUSY_VEHICLE_DAILY_MEANS = f"""
SELECT medallion, avg(miles) AS avg_daily_dist, avg(revenue) AS avg_daily_rev
FROM (SELECT medallion, sum(trip_distance) AS miles, sum(total_amount) AS revenue FROM {RIDES}
      GROUP BY medallion, {DATE} HAVING count(*) > 30)
GROUP BY ALL"""

MULTI_VEHICLE_DRIVER_DAYS = f"""
SELECT hack_license, {DATE} AS date, count(DISTINCT medallion) AS unique_cars FROM {RIDES}
GROUP BY ALL HAVING unique_cars > 1"""

TOP_DISTANCE_BY_WEEKDAY = f"""
SELECT *, CAST(dayofweek(pickup_datetime) + 1 AS INTEGER) AS day FROM {RIDES}
QUALIFY dense_rank() OVER (PARTITION BY day ORDER BY trip_distance DESC) <= 3"""

BEST_HOUR_BY_VENDOR = f"""
SELECT * FROM (SELECT vendor_id, {HOUR} AS hour, sum(total_amount) AS total_revenue FROM {RIDES} GROUP BY ALL)
QUALIFY rank() OVER (PARTITION BY vendor_id ORDER BY round(total_revenue, 6) DESC) = 1"""

TOP_UNTIPPED_DRIVERS = f"""
SELECT * FROM (SELECT hack_license, count(*) AS count FROM {RIDES} WHERE tip_amount = 0 GROUP BY ALL)
QUALIFY dense_rank() OVER (ORDER BY count DESC) <= 10"""

FASTEST_TRIPS = f"""
SELECT *, trip_distance / (trip_time_in_secs / 3600) AS speed_mph FROM {RIDES} WHERE trip_time_in_secs > 900
QUALIFY dense_rank() OVER (ORDER BY speed_mph DESC) <= 10"""

MAX_TOTAL_BY_BAND = f"""
SELECT *, {BAND} AS dist_cat FROM {RIDES}
QUALIFY rank() OVER (PARTITION BY dist_cat ORDER BY total_amount DESC) = 1"""

TOP_TRIPS_OF_TOP_DRIVERS = f"""
WITH rides AS {RIDES}
SELECT * FROM rides
WHERE hack_license IN (SELECT hack_license FROM rides GROUP BY 1 ORDER BY round(sum(total_amount), 6) DESC, 1 LIMIT 5)
QUALIFY dense_rank() OVER (PARTITION BY hack_license ORDER BY total_amount DESC) <= 3"""

TIP_EXCEEDS_FARE = f"SELECT * FROM {RIDES} WHERE {ANOMALIES['tip_exceeds_fare']}"

SHORT_EXPENSIVE_TRIPS = f"SELECT * FROM {RIDES} WHERE {ANOMALIES['short_expensive']}"

SLOW_SHORT_TRIPS = f"SELECT * FROM {RIDES} WHERE {ANOMALIES['slow_short']}"

SURCHARGE_SHARE_OVER = f"SELECT * FROM {RIDES} WHERE {ANOMALIES['surcharge_share']}"

TRIP_TIME_DEVIATION_BY_DAY = f"""
SELECT medallion, {DATE} AS date, trip_time_in_secs,
       avg(trip_time_in_secs) OVER (PARTITION BY {DATE}) AS daily_avg_time,
       trip_time_in_secs - daily_avg_time AS deviation
FROM {RIDES}"""

ALL_DRIVERS_RUNNING_TOTAL = f"""
SELECT hack_license, {DATE} AS date, row_number() OVER so_far AS ride_no, pickup_datetime, total_amount,
       sum(total_amount) OVER so_far AS running_total
FROM {RIDES}
WINDOW so_far AS (PARTITION BY hack_license, {DATE} ORDER BY pickup_datetime, medallion, vendor_id, total_amount
                  ROWS UNBOUNDED PRECEDING)"""

DRIVER_RUNNING_TOTAL = f"""
SELECT pickup_datetime, total_amount, running_total FROM ({ALL_DRIVERS_RUNNING_TOTAL})
WHERE hack_license = (SELECT hack_license FROM {RIDES} GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"""

DAILY_AVG_CHANGE = f"""
SELECT *, lag(avg_daily) OVER (ORDER BY date) AS prev_day_avg, avg_daily - prev_day_avg AS diff
FROM (SELECT {DATE} AS date, avg(total_amount) AS avg_daily FROM {RIDES} GROUP BY ALL)"""

CARD_SHARE_BY_DAY = f"""
WITH rides AS {RIDES},
every AS (SELECT {DATE} AS date, count(*) AS total_count FROM rides GROUP BY ALL),
card AS (SELECT {DATE} AS date, count(*) AS crd_count FROM rides WHERE payment_type = 'CRD' GROUP BY ALL)
SELECT date, total_count, crd_count, (crd_count / total_count) * 100 AS crd_percent,
       CAST(dense_rank() OVER (ORDER BY crd_percent DESC) AS INTEGER) AS rank
FROM every JOIN card USING (date)"""

THREE_HOUR_MEAN = "avg(count) OVER (PARTITION BY vendor_id ORDER BY time_hr ROWS 2 PRECEDING) AS moving_avg_3h"

HOURLY_RIDES = f"""
SELECT vendor_id, date_trunc('hour', pickup_datetime) AS time_hr, count(*) AS count FROM {RIDES} GROUP BY ALL"""

HOURLY_MOVING_AVERAGE = f"SELECT *, {THREE_HOUR_MEAN} FROM ({HOURLY_RIDES})"

HOURLY_MOVING_AVERAGE_FILLED = f"""
WITH counts AS ({HOURLY_RIDES}),
hours AS (SELECT vendor_id, unnest(generate_series(min(time_hr), max(time_hr), INTERVAL 1 HOUR)) AS time_hr
          FROM counts GROUP BY vendor_id)
SELECT *, {THREE_HOUR_MEAN}
FROM (SELECT vendor_id, time_hr, coalesce(count, 0) AS count FROM hours LEFT JOIN counts USING (vendor_id, time_hr))"""

RISING_EARNERS = f"""
SELECT DISTINCT hack_license
FROM (SELECT hack_license, {DATE} AS date, avg(total_amount) AS mean FROM {RIDES} GROUP BY ALL)
WINDOW days AS (PARTITION BY hack_license ORDER BY date)
QUALIFY mean > lag(mean) OVER days + 1e-9 AND lag(mean) OVER days > lag(mean, 2) OVER days + 1e-9"""


def _bar_chart_sql(
    chart: str, report: str, x: str, y: str, along_x: bool = False
) -> str:
    order = (
        f"{x} NULLS LAST"
        if along_x
        else f"round({y}, 6) DESC NULLS LAST, {x} NULLS LAST"
    )
    return f"""
SELECT '{chart}' AS chart, CAST({x} AS VARCHAR) AS x, avg({y}) AS y,
       CAST(row_number() OVER (ORDER BY min(place)) AS INTEGER) AS position
FROM (SELECT *, row_number() OVER (ORDER BY {order}) AS place FROM ({report}))
WHERE place <= 20 AND {x} IS NOT NULL AND {y} IS NOT NULL GROUP BY {x}"""


BAR_CHART_POINTS = " UNION ALL ".join(
    [
        _bar_chart_sql("weekend_hour_counts", WEEKEND_HOUR_COUNTS, "hour", "count"),
        _bar_chart_sql(
            "avg_total_by_passengers",
            AVG_TOTAL_BY_PASSENGERS,
            "passenger_count",
            "avg_total",
            along_x=True,
        ),
        _bar_chart_sql(
            "best_hour_by_vendor", BEST_HOUR_BY_VENDOR, "vendor_id", "total_revenue"
        ),
        _bar_chart_sql(
            "revenue_by_payment", REVENUE_BY_PAYMENT, "payment_type", "total_revenue"
        ),
        _bar_chart_sql(
            "top_untipped_drivers", TOP_UNTIPPED_DRIVERS, "hack_license", "count"
        ),
        _bar_chart_sql(
            "avg_cost_per_mile", AVG_COST_PER_MILE, "vendor_id", "avg_cost_per_mile"
        ),
        _bar_chart_sql("avg_tip_by_toll", AVG_TIP_BY_TOLL, "has_tolls", "avg_tip"),
        _bar_chart_sql(
            "distance_band_counts", DISTANCE_BAND_COUNTS, "dist_cat", "count"
        ),
        _bar_chart_sql(
            "busy_vehicle_daily_means",
            BUSY_VEHICLE_DAILY_MEANS,
            "medallion",
            "avg_daily_rev",
        ),
    ]
)

LINE_CHART_POINTS = f"""
SELECT chart, x, avg(y) AS y, row_number() OVER (PARTITION BY chart ORDER BY x) AS position
FROM (SELECT 'driver_running_total' AS chart, pickup_datetime AS x, running_total AS y FROM ({DRIVER_RUNNING_TOTAL})
      UNION ALL SELECT 'daily_avg_change', CAST(date AS TIMESTAMP), avg_daily FROM ({DAILY_AVG_CHANGE})
      UNION ALL SELECT 'card_share_by_day', CAST(date AS TIMESTAMP), crd_percent FROM ({CARD_SHARE_BY_DAY})
      UNION ALL SELECT 'hourly_moving_average', time_hr, moving_avg_3h FROM ({HOURLY_MOVING_AVERAGE}))
GROUP BY chart, x"""

CLEANING_REPORT = f"""
WITH t AS (SELECT DISTINCT {CLEAN_TRIP_COLUMNS} FROM trips), f AS (SELECT DISTINCT * FROM fares)
SELECT 'trips' AS dataset, 'raw' AS measure, count(*) AS row_count FROM trips
UNION ALL SELECT 'trips', 'duplicate', (SELECT count(*) FROM trips) - count(*) FROM t
UNION ALL SELECT 'trips', 'distance', count(*) FROM t WHERE (trip_distance > 0) IS NOT TRUE
UNION ALL SELECT 'trips', 'duration', count(*) FROM t WHERE (trip_time_in_secs BETWEEN 1 AND 17999) IS NOT TRUE
UNION ALL SELECT 'trips', 'passengers', count(*) FROM t WHERE (passenger_count > 0) IS NOT TRUE
UNION ALL SELECT 'trips', 'rejected', count(*) FROM t WHERE ({VALID_TRIP}) IS NOT TRUE
UNION ALL SELECT 'trips', 'clean', count(*) FROM t WHERE {VALID_TRIP}
UNION ALL SELECT 'fares', 'raw', count(*) FROM fares
UNION ALL SELECT 'fares', 'duplicate', (SELECT count(*) FROM fares) - count(*) FROM f
UNION ALL SELECT 'fares', 'total', count(*) FROM f WHERE (total_amount > 0) IS NOT TRUE
UNION ALL SELECT 'fares', 'rejected', count(*) FROM f WHERE (total_amount > 0) IS NOT TRUE
UNION ALL SELECT 'fares', 'clean', count(*) FROM f WHERE total_amount > 0"""

TRIPS_WITHOUT_FARE = (
    f"SELECT * FROM ({TRIPS_CLEAN}) t ANTI JOIN ({FARES_CLEAN}) f USING ({KEY})"
)

FARES_WITHOUT_TRIP = (
    f"SELECT * FROM ({FARES_CLEAN}) f ANTI JOIN ({TRIPS_CLEAN}) t USING ({KEY})"
)

JOIN_RECONCILIATION = f"""
SELECT {DATE} AS date,
       count(*) FILTER (kind = 'trip') AS clean_trips, count(*) FILTER (kind = 'fare') AS clean_fares,
       count(*) FILTER (kind = 'ride') AS rides,
       count(*) FILTER (kind = 'lone trip') AS trips_without_fare,
       count(*) FILTER (kind = 'lone fare') AS fares_without_trip, sum(lost) AS unmatched_revenue
FROM (SELECT 'trip' AS kind, pickup_datetime, 0::DOUBLE AS lost FROM ({TRIPS_CLEAN})
      UNION ALL SELECT 'fare', pickup_datetime, 0 FROM ({FARES_CLEAN})
      UNION ALL SELECT 'ride', pickup_datetime, 0 FROM {RIDES}
      UNION ALL SELECT 'lone trip', pickup_datetime, 0 FROM ({TRIPS_WITHOUT_FARE})
      UNION ALL SELECT 'lone fare', pickup_datetime, total_amount FROM ({FARES_WITHOUT_TRIP}))
GROUP BY 1"""

JOIN_KEY_CONFLICTS = f"""
SELECT {KEY}, trip_rows, fare_rows, trip_rows * fare_rows AS rides, fare_total, fare_total * trip_rows AS joined_total
FROM (SELECT {KEY}, count(*) AS trip_rows FROM ({TRIPS_CLEAN}) GROUP BY ALL) t
JOIN (SELECT {KEY}, count(*) AS fare_rows, sum(total_amount) AS fare_total FROM ({FARES_CLEAN}) GROUP BY ALL) f
USING ({KEY})
WHERE trip_rows > 1 OR fare_rows > 1"""

NEAR_TIME_FARE_MATCH = f"""
WITH t AS (SELECT * FROM (SELECT DISTINCT {KEY} FROM ({TRIPS_WITHOUT_FARE})) WHERE COLUMNS(*) IS NOT NULL),
f AS (SELECT {KEY}, sum(total_amount) AS fare_total FROM ({FARES_WITHOUT_TRIP}) GROUP BY ALL)
SELECT t.*, f.pickup_datetime AS fare_pickup_datetime, fare_total
FROM t LEFT JOIN f
  ON t.medallion = f.medallion AND t.hack_license = f.hack_license AND t.vendor_id = f.vendor_id
 AND abs(epoch_us(f.pickup_datetime) - epoch_us(t.pickup_datetime)) <= 60000000
QUALIFY row_number() OVER (PARTITION BY t.medallion, t.hack_license, t.vendor_id, t.pickup_datetime
                           ORDER BY abs(epoch_us(f.pickup_datetime) - epoch_us(t.pickup_datetime)),
                                    f.pickup_datetime) = 1"""

METER_CONSISTENCY_AUDIT = f"""
SELECT medallion, count(*) AS rides, count(*) FILTER (money > 0.005::DOUBLE) AS wrong_total,
       count(*) FILTER (micros > 60000000) AS wrong_duration,
       count(*) FILTER (money IS NULL OR micros IS NULL) AS incomplete
FROM (SELECT medallion,
             abs(total_amount - (fare_amount + surcharge + mta_tax + tip_amount + tolls_amount)) AS money,
             abs(epoch_us(dropoff_datetime) - epoch_us({RIDE_END})) AS micros
      FROM {RIDES})
GROUP BY medallion"""

RISING_EARNING_STREAKS = f"""
WITH RECURSIVE days AS (SELECT hack_license, {DATE} AS date, sum(total_amount) AS revenue FROM {RIDES} GROUP BY ALL),
streaks AS (
    SELECT hack_license, date AS start_date, date AS end_date, 1 AS days, revenue AS first_revenue,
           revenue AS last_revenue
    FROM days
    UNION ALL
    SELECT s.hack_license, start_date, d.date, s.days + 1, first_revenue, d.revenue
    FROM streaks s JOIN days d
      ON d.hack_license = s.hack_license AND d.date = s.end_date + 1 AND d.revenue > s.last_revenue + 1e-6)
SELECT * FROM streaks
QUALIFY days >= 3 AND days = max(days) OVER (PARTITION BY hack_license, start_date)
                  AND days = max(days) OVER (PARTITION BY hack_license, end_date)"""

DRIVER_SCORECARD = f"""
WITH rides AS {RIDES},
days AS (SELECT hack_license, {DATE} AS date, count(DISTINCT medallion) AS cars, sum(total_amount) AS takings
         FROM rides GROUP BY ALL),
by_day AS (SELECT hack_license, count(*) FILTER (cars > 1) AS multi_vehicle_days,
                  first(date ORDER BY round(takings, 6) DESC, date) AS best_date
           FROM days GROUP BY hack_license)
SELECT hack_license, count(*) AS rides, count(DISTINCT {DATE}) AS working_days, count(DISTINCT medallion) AS vehicles,
       sum(total_amount) AS revenue, count(*) FILTER (tip_amount = 0) AS untipped_rides, multi_vehicle_days,
       median(total_amount) AS median_total, best_date
FROM rides JOIN by_day USING (hack_license) GROUP BY hack_license, multi_vehicle_days, best_date"""

DRIVER_ANOMALY_RATES = f"""
SELECT *, (flagged / rides) / nullif(sum(flagged) OVER () / sum(rides) OVER (), 0) AS lift
FROM (SELECT hack_license, count(*) AS rides,
             {", ".join(f"count(*) FILTER ({rule}) AS {name}" for name, rule in ANOMALIES.items())},
             count(*) FILTER ({" OR ".join(ANOMALIES.values())}) AS flagged
      FROM {RIDES} GROUP BY hack_license)"""

MONTHLY_DRIVER_RANKING = f"""
WITH ranks AS (
    SELECT *, CAST(dense_rank() OVER (PARTITION BY month ORDER BY round(revenue, 6) DESC) AS INTEGER) AS rank
    FROM (SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS month, hack_license,
                 sum(total_amount) AS revenue
          FROM {RIDES} GROUP BY ALL))
SELECT later.*, earlier.rank AS prev_rank, earlier.rank - later.rank AS places_gained
FROM ranks later LEFT JOIN ranks earlier
  ON earlier.hack_license = later.hack_license AND earlier.month + INTERVAL 1 MONTH = later.month"""

DRIVER_SHIFTS = f"""
WITH marked AS (
    SELECT *, {RIDE_END} AS ride_end,
           max({RIDE_END}) OVER (PARTITION BY hack_license ORDER BY pickup_datetime
                                 RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS busy_until
    FROM {RIDES}),
labelled AS (
    SELECT *, max(pickup_datetime) FILTER (busy_until IS NULL OR pickup_datetime >= busy_until + INTERVAL 4 HOUR)
                  OVER (PARTITION BY hack_license ORDER BY pickup_datetime) AS shift_start
    FROM marked)
SELECT hack_license, shift_start, max(ride_end) AS shift_end, count(*) AS rides,
       count(DISTINCT medallion) AS vehicles, sum(total_amount) AS revenue
FROM labelled GROUP BY ALL"""

OVERLAPPING_DRIVER_TRIPS = f"""
WITH spans AS (SELECT hack_license, medallion, pickup_datetime, {RIDE_END} AS ride_end FROM ({TRIPS_CLEAN})
               WHERE hack_license IS NOT NULL AND medallion IS NOT NULL AND pickup_datetime IS NOT NULL)
SELECT hack_license, {DATE} AS date, count(*) AS trips, count(*) FILTER (clash) AS clashing_trips,
       min(pickup_datetime) FILTER (clash) AS first_clash
FROM (SELECT *, EXISTS (SELECT 1 FROM spans other
                        WHERE other.hack_license = own.hack_license AND other.medallion <> own.medallion
                          AND other.pickup_datetime < own.ride_end AND own.pickup_datetime < other.ride_end) AS clash
      FROM spans own)
GROUP BY ALL HAVING clashing_trips > 0"""

REVENUE_SUBTOTALS = f"""
SELECT CAST(grouping(vendor_id, payment_type, dist_cat) AS INTEGER) AS level, vendor_id, payment_type, dist_cat,
       count(*) AS rides, sum(total_amount) AS total_revenue, avg(tip_amount) AS avg_tip
FROM (SELECT *, {BAND} AS dist_cat FROM {RIDES})
GROUP BY CUBE (vendor_id, payment_type, dist_cat) HAVING count(*) > 0"""

TRIMMED_COST_PER_MILE = f"""
WITH RECURSIVE costs AS (SELECT vendor_id, {BAND} AS dist_cat, total_amount / trip_distance AS cost FROM {RIDES}),
steps AS (
    SELECT vendor_id, dist_cat, count(*) AS rides, count(*) AS kept, avg(cost) AS avg_cost_per_mile,
           min(cost) AS min_cost, max(cost) AS max_cost, stddev_pop(cost) AS deviation
    FROM costs GROUP BY ALL
    UNION ALL
    SELECT vendor_id, dist_cat, rides, count(*), avg(cost), min(cost), max(cost), stddev_pop(cost)
    FROM steps JOIN costs USING (vendor_id, dist_cat)
    WHERE cost BETWEEN min_cost AND max_cost AND abs(cost - avg_cost_per_mile) <= 3 * deviation + 1e-9
    GROUP BY vendor_id, dist_cat, rides, kept HAVING count(*) < kept)
SELECT * EXCLUDE (deviation) FROM steps QUALIFY kept = min(kept) OVER (PARTITION BY vendor_id, dist_cat)"""

VEHICLE_DAILY_UTILISATION = f"""
SELECT medallion, CAST(second AS DATE) AS date, count(DISTINCT trip) AS trips, count(DISTINCT second) AS occupied_secs,
       100 * occupied_secs / 86400 AS occupied_percent
FROM (SELECT medallion, trip, unnest(range(start, start + to_seconds(trip_time_in_secs), INTERVAL 1 SECOND)) AS second
      FROM (SELECT *, row_number() OVER () AS trip, date_trunc('second', pickup_datetime) AS start
            FROM ({TRIPS_CLEAN}) WHERE medallion IS NOT NULL AND pickup_datetime IS NOT NULL))
GROUP BY 1, 2"""

MAPPED_TRIPS = f"""
SELECT *, CAST(floor(pickup_longitude * 100) AS INTEGER) AS from_x,
          CAST(floor(pickup_latitude * 100) AS INTEGER) AS from_y,
          CAST(floor(dropoff_longitude * 100) AS INTEGER) AS to_x,
          CAST(floor(dropoff_latitude * 100) AS INTEGER) AS to_y
FROM (SELECT DISTINCT * FROM trips)
WHERE {VALID_TRIP} AND pickup_datetime IS NOT NULL
  AND pickup_longitude BETWEEN -74.5 AND -73.5 AND pickup_latitude BETWEEN 40.3 AND 41.2
  AND dropoff_longitude BETWEEN -74.5 AND -73.5 AND dropoff_latitude BETWEEN 40.3 AND 41.2"""

TOP_ROUTES_BY_HOUR = f"""
SELECT hour, CAST(row_number() OVER busiest AS INTEGER) AS position, from_x, from_y, to_x, to_y, trips, speed_mph
FROM (SELECT {HOUR} AS hour, from_x, from_y, to_x, to_y,
             count(*) AS trips, 3600 * sum(trip_distance) / sum(trip_time_in_secs) AS speed_mph
      FROM ({MAPPED_TRIPS}) GROUP BY ALL)
WINDOW busiest AS (PARTITION BY hour ORDER BY trips DESC, from_x, from_y, to_x, to_y)
QUALIFY position <= 10"""

CELL_FLOW_BALANCE = f"""
WITH mapped AS ({MAPPED_TRIPS}),
leaving AS (SELECT {HOUR} AS hour, from_x AS x, from_y AS y, count(*) AS n FROM mapped GROUP BY ALL),
arriving AS (SELECT CAST(hour({RIDE_END}) AS INTEGER) AS hour, to_x AS x, to_y AS y, count(*) AS n
             FROM mapped GROUP BY ALL)
SELECT hour, x, y, coalesce(leaving.n, 0) AS pickups, coalesce(arriving.n, 0) AS dropoffs,
       pickups - dropoffs AS shortfall
FROM leaving FULL JOIN arriving USING (hour, x, y)"""

DAILY_NET_REVENUE = f"""
WITH payments AS (
    SELECT {DATE} AS date, total_amount AS amount,
           CASE WHEN total_amount > 0 THEN 'charge' WHEN was_charged THEN 'refund' ELSE 'stray' END AS kind
    FROM (SELECT DISTINCT * FROM fares WHERE total_amount <> 0) f
    LEFT JOIN (SELECT DISTINCT {KEY}, true AS was_charged FROM ({FARES_CLEAN})) c USING ({KEY}))
SELECT date, count(*) FILTER (kind = 'charge') AS charges, sum(if(kind = 'charge', amount, 0)) AS charged,
       count(*) FILTER (kind = 'refund') AS refunds, sum(if(kind = 'refund', -amount, 0)) AS refunded,
       count(*) FILTER (kind = 'stray') AS stray_refunds, charged - refunded AS net_revenue
FROM payments GROUP BY date"""


def _normalise_id_sql(code: str) -> str:
    return f"""upper(trim(array_to_string(
        [CASE WHEN unicode(c) = 160 THEN ' ' WHEN c BETWEEN '！' AND '～' THEN chr(unicode(c) - 65248) ELSE c END
         FOR c IN string_split({code}, '')], ''), ' '))"""


ID_SPELLING_VARIANTS = f"""
WITH ids AS (UNPIVOT (SELECT {KEY} FROM trips UNION ALL SELECT {KEY} FROM fares)
             ON medallion, hack_license, vendor_id INTO NAME field VALUE spelling),
uses AS (SELECT field, spelling, count(*) AS records FROM ids GROUP BY ALL),
spelt AS (SELECT field, spelling, {_normalise_id_sql("spelling")} AS standard, records FROM uses)
SELECT spelt.*, coalesce(meant.records, 0) AS standard_records
FROM spelt LEFT JOIN uses meant ON meant.field = spelt.field AND meant.spelling = spelt.standard
WHERE spelt.spelling <> spelt.standard"""

_STANDARD_IDS = (
    f"[{', '.join(map(_normalise_id_sql, ('medallion', 'hack_license', 'vendor_id')))}]"
)

UNMATCHED_FARE_CAUSES = f"""
WITH lost AS (SELECT *, {_STANDARD_IDS} AS ids FROM ({FARES_CLEAN}) f ANTI JOIN ({TRIPS_CLEAN}) t USING ({KEY})),
spare AS (SELECT *, {_STANDARD_IDS} AS ids FROM ({TRIPS_CLEAN}) t ANTI JOIN ({FARES_CLEAN}) f USING ({KEY})),
traced AS (
    SELECT *, (SELECT min(abs(epoch_us(spare.pickup_datetime) - epoch_us(lost.pickup_datetime))) FROM spare
               WHERE spare.ids = lost.ids) AS micros_off
    FROM lost LEFT JOIN (SELECT DISTINCT {KEY}, true AS arrived FROM trips) t USING ({KEY}))
SELECT ids[3] AS vendor_id,
       CASE WHEN list_count(ids) < 3 OR pickup_datetime IS NULL THEN 'incomplete_key'
            WHEN arrived THEN 'rejected_trip' WHEN micros_off = 0 THEN 'misspelt_id'
            WHEN micros_off <= 120000000 THEN 'clock_offset' ELSE 'missing_trip' END AS cause,
       count(*) AS fares, sum(total_amount) AS revenue
FROM traced GROUP BY 1, 2"""

HOURLY_PEAK_LOAD = f"""
WITH spans AS (SELECT date_trunc('second', pickup_datetime) AS begins, begins + to_seconds(trip_time_in_secs) AS ends
               FROM ({TRIPS_CLEAN}) WHERE pickup_datetime IS NOT NULL),
pieces AS (SELECT time_hr, greatest(begins, time_hr) AS moment, least(ends, time_hr + INTERVAL 1 HOUR) AS leaves
           FROM (SELECT *, unnest(range(date_trunc('hour', begins), ends, INTERVAL 1 HOUR)) AS time_hr FROM spans)),
totals AS (SELECT time_hr, count(*) AS trips, sum(date_diff('second', moment, leaves)) / 3600 AS avg_load
           FROM pieces GROUP BY ALL),
loads AS (SELECT time_hr, moment, count(*) AS under_way
          FROM (SELECT DISTINCT time_hr, moment FROM pieces) JOIN spans ON begins <= moment AND moment < ends
          GROUP BY ALL)
SELECT time_hr, trips, avg_load, under_way AS peak_load, moment AS peak_at FROM totals JOIN loads USING (time_hr)
QUALIFY row_number() OVER (PARTITION BY time_hr ORDER BY under_way DESC, moment) = 1"""


def _location_sql(end: str) -> str:
    return f"""min([{end}_longitude, {end}_latitude])
           FILTER ({end}_longitude BETWEEN -74.5 AND -73.5 AND {end}_latitude BETWEEN 40.3 AND 41.2)"""


def _haversine_miles_sql(here: str, there: str, radius: float) -> str:
    return f"""2 * {radius} * asin(sqrt(pow(sin(radians({there}[2] - {here}[2]) / 2), 2)
           + cos(radians({here}[2])) * cos(radians({there}[2])) * pow(sin(radians({there}[1] - {here}[1]) / 2), 2)))"""


def _stops_sql(end: str, time: str) -> str:
    return f"""
    SELECT medallion, pickup_datetime AS hired_at, {time} AS time, {_location_sql(end)} AS place
    FROM trips WHERE {VALID_TRIP} AND medallion IS NOT NULL AND pickup_datetime IS NOT NULL GROUP BY ALL"""


_EMPTY_LEGS = f"""
SELECT medallion, free_at, place[1] AS longitude, place[2] AS latitude,
       CASE WHEN gap BETWEEN -60 AND 0 THEN 0 WHEN gap <= 3600 THEN gap END AS wait_secs,
       CASE WHEN gap <= 3600 THEN {_haversine_miles_sql("place", "next_place", 3958.8)} END AS empty_miles
FROM (SELECT d.medallion, d.time AS free_at, d.place, p.place AS next_place, date_diff('second', d.time, p.time) AS gap
      FROM ({_stops_sql("dropoff", RIDE_END)}) d
      ASOF LEFT JOIN ({_stops_sql("pickup", "pickup_datetime")}) p ON d.medallion = p.medallion AND d.hired_at < p.time)
WHERE place IS NOT NULL"""

WAIT_FOR_NEXT_TRIP = f"""
SELECT CAST(hour(free_at) AS INTEGER) AS hour, CAST(floor(longitude * 100) AS INTEGER) AS x,
       CAST(floor(latitude * 100) AS INTEGER) AS y, count(*) AS dropoffs,
       count(*) FILTER (wait_secs >= 0) AS hired_again, avg(wait_secs) FILTER (wait_secs >= 0) AS avg_wait_secs,
       avg(empty_miles) FILTER (wait_secs >= 0) AS avg_empty_miles
FROM ({_EMPTY_LEGS}) GROUP BY ALL"""

IMPOSSIBLE_VEHICLE_MOVES = f"""
SELECT * FROM ({_EMPTY_LEGS}) WHERE wait_secs < 0 OR empty_miles > 80 * (wait_secs + 60) / 3600"""

VENDOR_FEED_GAPS = f"""
WITH counts AS (SELECT vendor_id, date_trunc('hour', pickup_datetime) AS time_hr, count(*) AS n FROM ({TRIPS_CLEAN})
                WHERE vendor_id IS NOT NULL AND pickup_datetime IS NOT NULL GROUP BY ALL),
clock AS (SELECT vendor_id, unnest(generate_series(min(time_hr), max(feed_end), INTERVAL 1 HOUR)) AS time_hr
          FROM (SELECT *, max(time_hr) OVER () AS feed_end FROM counts) GROUP BY vendor_id),
series AS (SELECT *, max(time_hr) FILTER (n > 0) OVER (PARTITION BY vendor_id ORDER BY time_hr) AS last_heard
           FROM clock LEFT JOIN counts USING (vendor_id, time_hr)),
guessed AS (SELECT *, sum(n) OVER alike / nullif(count(*) OVER alike - count(*) FILTER (n IS NULL) OVER own, 0) AS guess
            FROM series WINDOW alike AS (PARTITION BY vendor_id, hour(time_hr)),
                               own AS (PARTITION BY vendor_id, hour(time_hr), last_heard)),
judged AS (SELECT *, n IS NULL AND round(coalesce(sum(guess) FILTER (n IS NULL) OVER gap, 0), 6) >= 10 AS is_outage
           FROM guessed WINDOW gap AS (PARTITION BY vendor_id, last_heard))
SELECT vendor_id, min(time_hr) AS first_hour, max(time_hr) AS last_hour, count(*) AS hours, sum(usual) AS missing_trips
FROM (SELECT *, avg(coalesce(n, 0)) FILTER (NOT is_outage) OVER (PARTITION BY vendor_id, hour(time_hr)) AS usual
      FROM judged)
WHERE is_outage GROUP BY vendor_id, last_heard"""

DRIVER_VEHICLE_FLEETS = f"""
WITH RECURSIVE pairs AS (SELECT DISTINCT hack_license, medallion FROM {RIDES}),
neighbours AS (SELECT DISTINCT a.medallion, b.medallion AS other FROM pairs a JOIN pairs b USING (hack_license)),
reach AS (SELECT medallion, other FROM neighbours
          UNION
          SELECT reach.medallion, neighbours.other FROM reach JOIN neighbours ON neighbours.medallion = reach.other),
fleets AS (SELECT medallion, min(other) AS fleet FROM reach GROUP BY ALL),
members AS (SELECT 'vehicle' AS kind, medallion AS member, fleet FROM fleets
            UNION SELECT 'driver', hack_license, fleet FROM pairs JOIN fleets USING (medallion))
SELECT *, count(*) FILTER (kind = 'driver') OVER (PARTITION BY fleet) AS fleet_drivers,
       count(*) FILTER (kind = 'vehicle') OVER (PARTITION BY fleet) AS fleet_vehicles
FROM members"""

SHAREABLE_TRIPS = f"""
WITH located AS MATERIALIZED (
    SELECT row_number() OVER () AS id, * FROM (
        SELECT {CLEAN_TRIP_COLUMNS}, {_location_sql("pickup")} AS pickup, {_location_sql("dropoff")} AS dropoff FROM trips
        WHERE {VALID_TRIP} AND medallion IS NOT NULL AND pickup_datetime IS NOT NULL GROUP BY ALL)
    WHERE pickup IS NOT NULL AND dropoff IS NOT NULL),
sharing AS (
    SELECT DISTINCT a.id, a.trip_distance AS miles FROM located a JOIN located b
    ON b.pickup_datetime BETWEEN a.pickup_datetime - INTERVAL 300 SECOND AND a.pickup_datetime + INTERVAL 300 SECOND
    WHERE a.medallion <> b.medallion AND {_haversine_miles_sql("a.pickup", "b.pickup", 3959)} <= 0.25
      AND {_haversine_miles_sql("a.dropoff", "b.dropoff", 3959)} <= 0.25)
SELECT date_trunc('hour', pickup_datetime) AS time_hr, count(*) AS trips, count(miles) AS shareable_trips,
       coalesce(sum(miles), 0) AS shareable_miles
FROM located LEFT JOIN sharing USING (id) GROUP BY ALL"""


def _column_profile_sql(table: str, field: StructField) -> str:
    name = field.name
    kind = field.dataType.simpleString()
    finite = f"CASE WHEN isfinite({name}::DOUBLE) THEN {name}::DOUBLE END"
    number = finite if kind in ("int", "double") else "NULL::DOUBLE"
    time = name if kind == "timestamp_ntz" else "NULL::TIMESTAMP"
    return f"""
SELECT '{table}' AS dataset, '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS nulls,
       count(DISTINCT {name}) AS distinct_values,
       (SELECT coalesce(max(n), 0) FROM (SELECT count({name}) AS n FROM {table} GROUP BY {name})) AS top_count,
       min({number}) AS min_value, median({number}) AS median_value, max({number}) AS max_value,
       min({time}) AS earliest, max({time}) AS latest
FROM {table}"""


INPUT_COLUMN_PROFILE = " UNION ALL ".join(
    _column_profile_sql(table, field)
    for table, schema in (("trips", TRIP_SCHEMA), ("fares", FARE_SCHEMA))
    for field in schema
)
