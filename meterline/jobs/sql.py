"""The batch jobs' results restated in plain DuckDB SQL over the four views of a data folder."""

from pyspark.sql.types import StructType

from meterline.plans import sql as plans
from meterline.plans.catalogue import REPORTS
from meterline.plans.profiles import MONITORED_FARE_COLUMNS, MONITORED_TRIP_COLUMNS
from meterline.plans.sql import DATE, FARE_DETAILS, FARES_CLEAN, KEY, RIDES, TRIP_FARES
from meterline.schemas import FARE_SCHEMA, TRIP_SCHEMA

# What a field of each type must look like, and what it is then cast to.
_TYPE_FORMATS = {
    "int": (r"[-+]?\d+", "INTEGER"),
    "double": (r"[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?", "DOUBLE"),
    "timestamp_ntz": (r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", "TIMESTAMP"),
}


def _split_lines_sql(archive: str) -> str:
    """The lines that are not blank, with their `fields` and whether they are their file's header."""
    return f"""
SELECT file_name, line_no, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
       [nullif(regexp_replace(field, '^"(.*)"$', '\\1'), '')
        FOR field IN regexp_extract_all(line_text || ',', '("[^"]*"|[^,]*),', 1)] AS fields
FROM {archive} WHERE trim(line_text, ' ') <> ''"""


def _value(schema: StructType, place: int) -> str:
    field = f"fields[{place + 1}]"
    if (kind := schema[place].dataType.simpleString()) not in _TYPE_FORMATS:
        return field
    pattern, sql_type = _TYPE_FORMATS[kind]
    return f"CASE WHEN regexp_full_match({field}, '{pattern}') THEN TRY_CAST({field} AS {sql_type}) END"


def _parse_records_sql(archive: str, schema: StructType, extra: str = "") -> str:
    values = ", ".join(
        f"{_value(schema, place)} AS {name}" for place, name in enumerate(schema.names)
    )
    return (
        f"SELECT {values}{extra} FROM ({_split_lines_sql(archive)}) WHERE NOT is_header"
    )


READ_TRIP_CSV = _parse_records_sql("trip_lines", TRIP_SCHEMA)

READ_FARE_CSV = _parse_records_sql("fare_lines", FARE_SCHEMA)

# In front of a statement, this makes `trips` and `fares` mean the delivered records.
DELIVERIES_CTE = f"WITH trips AS MATERIALIZED ({READ_TRIP_CSV}), fares AS MATERIALIZED ({READ_FARE_CSV})"

REPORT_SIZES = " UNION ALL ".join(
    f"""SELECT '{name}' AS report, {position} AS position, count(*) AS row_count,
               count(*) > 0 AND {report.chart is not None} AS charted
        FROM ({getattr(plans, name.upper())})"""
    for position, (name, report) in enumerate(REPORTS.items(), 1)
)

TRIP_REPORT_JOB = f"""{DELIVERIES_CTE}
SELECT *, (SELECT count(*) FROM ({plans.TRIPS_CLEAN})) AS clean_trips,
          (SELECT count(*) FROM ({FARES_CLEAN})) AS clean_fares
FROM ({REPORT_SIZES})"""

SINGLE_REPORT_JOB = f"""{DELIVERIES_CTE}
SELECT {DATE} AS date, count(*) AS row_count, CAST(sum(trip_time_in_secs) AS BIGINT) AS total_secs,
       avg(trip_time_in_secs) AS daily_avg_time, max(trip_time_in_secs) - daily_avg_time AS max_deviation
FROM {RIDES} GROUP BY 1"""

RIDES_TABLE_LOAD = f"{DELIVERIES_CTE} SELECT *, {DATE} AS pickup_date FROM {RIDES}"

RIDES_INCREMENTAL_MERGE = f"""
WITH earlier AS ({TRIP_FARES}),
every_trip AS (SELECT * FROM trips UNION ALL {READ_TRIP_CSV}),
every_fare AS (SELECT * FROM fares UNION ALL {READ_FARE_CSV}),
merged AS (WITH trips AS (FROM every_trip), fares AS (FROM every_fare) {TRIP_FARES})
SELECT *, false AS is_new FROM earlier
UNION ALL SELECT *, true FROM (FROM merged EXCEPT FROM earlier)"""

FARE_CORRECTIONS_UPSERT = f"""
WITH corrections AS (
    SELECT {KEY}, {FARE_DETAILS}, file_name AS source_file
    FROM ({_parse_records_sql("fare_lines", FARE_SCHEMA, ", file_name, line_no")})
    WHERE total_amount > 0 AND medallion IS NOT NULL AND hack_license IS NOT NULL AND vendor_id IS NOT NULL
      AND pickup_datetime IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY file_name DESC, line_no DESC) = 1)
SELECT * FROM corrections
UNION ALL SELECT *, NULL FROM ({FARES_CLEAN}) stored ANTI JOIN corrections USING ({KEY})"""

REJECTED_ROWS_QUARANTINE = f"""
SELECT * FROM (
    SELECT 'trips' AS dataset, {KEY},
           concat_ws(',', CASE WHEN (trip_distance > 0) IS NOT TRUE THEN 'distance' END,
                          CASE WHEN (trip_time_in_secs BETWEEN 1 AND 17999) IS NOT TRUE THEN 'duration' END,
                          CASE WHEN (passenger_count > 0) IS NOT TRUE THEN 'passengers' END) AS reasons
    FROM trips
    UNION ALL SELECT 'fares', {KEY}, 'total' FROM fares WHERE (total_amount > 0) IS NOT TRUE)
WHERE reasons <> ''"""


def _audit_sql(dataset: str, archive: str, schema: StructType) -> str:
    width = len(schema)
    bad_value = " OR ".join(
        f"(fields[{n + 1}] IS NOT NULL AND {_value(schema, n)} IS NULL)"
        for n in range(width)
    )
    return f"""
SELECT '{dataset}' AS dataset, file_name,
       count(*) FILTER (is_header AND [trim(name, ' ') FOR name IN fields] = {schema.names}) > 0 AS header_ok,
       count(*) FILTER (fields IS NULL) AS blank_lines, count(*) FILTER (NOT is_header) AS data_lines,
       count(*) FILTER (NOT is_header AND len(fields) < {width}) AS short_lines,
       count(*) FILTER (NOT is_header AND len(fields) > {width}) AS long_lines,
       count(*) FILTER (NOT is_header AND len(fields) = {width} AND ({bad_value})) AS bad_value_lines
FROM {archive} LEFT JOIN ({_split_lines_sql(archive)}) USING (file_name, line_no) GROUP BY file_name"""


CSV_FILE_AUDIT = f"{_audit_sql('trips', 'trip_lines', TRIP_SCHEMA)} UNION ALL {_audit_sql('fares', 'fare_lines', FARE_SCHEMA)}"

DAILY_VENDOR_SUMMARY = f"""
SELECT *, rides - lag(rides) OVER (PARTITION BY vendor_id ORDER BY date) AS rides_change
FROM (SELECT {DATE} AS date, vendor_id, count(*) AS rides, sum(total_amount) AS revenue, sum(trip_distance) AS miles,
             avg(trip_time_in_secs) AS avg_secs, avg(tip_amount) AS avg_tip,
             100 * count(*) FILTER (payment_type = 'CRD') / count(*) AS crd_percent,
             count(DISTINCT hack_license) AS drivers, count(DISTINCT medallion) AS vehicles
      FROM {RIDES} GROUP BY ALL)"""


def _drift_sql(sides: str, name: str) -> str:
    is_code = name in ("rate_code", "payment_type")
    frame = (
        f"PARTITION BY vendor_id, {name}"
        if is_code
        else f"PARTITION BY vendor_id ORDER BY {name}"
    )
    return f"""
SELECT vendor_id, '{name}' AS column_name, count(is_old) AS stored_values, count(is_new) AS delivered_values,
       {"sum(gap / ties) / 2" if is_code else "max(gap)"} AS drift
FROM (SELECT *, count(*) OVER part AS ties,
             abs(count(is_old) OVER part / nullif(count(is_old) OVER whole, 0)
                 - count(is_new) OVER part / nullif(count(is_new) OVER whole, 0)) AS gap
      FROM {sides} WHERE {f"{name} IS NOT NULL" if is_code else f"NOT isnan({name})"}
      WINDOW part AS ({frame}), whole AS (PARTITION BY vendor_id))
GROUP BY vendor_id"""


def _union_stored_and_delivered_sql(clean: str) -> str:
    return f"""
SELECT *, 1 AS is_old FROM ({clean}) UNION ALL BY NAME SELECT *, 1 AS is_new FROM ({DELIVERIES_CTE} {clean})"""


DELIVERY_DRIFT = f"""
WITH both_trips AS MATERIALIZED ({_union_stored_and_delivered_sql(plans.TRIPS_CLEAN)}), both_fares AS MATERIALIZED ({_union_stored_and_delivered_sql(FARES_CLEAN)})
{" UNION ALL ".join(_drift_sql("both_trips", name) for name in MONITORED_TRIP_COLUMNS)} UNION ALL
{" UNION ALL ".join(_drift_sql("both_fares", name) for name in MONITORED_FARE_COLUMNS)}"""
