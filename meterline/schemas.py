"""Schemas for the two source feeds and the tables derived from them.

Each ride is reported as both a trip record and a fare record. Timestamps are local times without a time zone.
"""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INT = IntegerType()
_NUMBER = DoubleType()
_TIME = TimestampNTZType()


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Schemas of the vendor CSV files, with columns in file order.
TRIP_SCHEMA = schema_of(
    medallion=_TEXT,
    hack_license=_TEXT,
    vendor_id=_TEXT,
    rate_code=_INT,
    store_and_fwd_flag=_TEXT,
    pickup_datetime=_TIME,
    dropoff_datetime=_TIME,
    passenger_count=_INT,
    trip_time_in_secs=_INT,
    trip_distance=_NUMBER,
    pickup_longitude=_NUMBER,
    pickup_latitude=_NUMBER,
    dropoff_longitude=_NUMBER,
    dropoff_latitude=_NUMBER,
)
FARE_SCHEMA = schema_of(
    medallion=_TEXT,
    hack_license=_TEXT,
    vendor_id=_TEXT,
    pickup_datetime=_TIME,
    payment_type=_TEXT,
    fare_amount=_NUMBER,
    surcharge=_NUMBER,
    mta_tax=_NUMBER,
    tip_amount=_NUMBER,
    tolls_amount=_NUMBER,
    total_amount=_NUMBER,
)

# Columns that identify a ride's vehicle, licence and terminal vendor.
ID_COLUMNS = ("medallion", "hack_license", "vendor_id")

# Join key between trips and fares. It is not unique and may contain nulls.
RIDE_KEY = (*ID_COLUMNS, "pickup_datetime")

# Trip columns not used by any report.
UNUSED_TRIP_COLUMNS = (
    "store_and_fwd_flag",
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
)

CLEAN_TRIP_SCHEMA = StructType(
    [field for field in TRIP_SCHEMA if field.name not in UNUSED_TRIP_COLUMNS]
)
RIDE_SCHEMA = StructType(
    [FARE_SCHEMA[name] for name in RIDE_KEY]
    + [
        field
        for field in (*CLEAN_TRIP_SCHEMA, *FARE_SCHEMA)
        if field.name not in RIDE_KEY
    ]
)

# Schema for text files stored as a table, one row per line.
LINE_SCHEMA = schema_of(file_name=_TEXT, line_no=LongType(), line_text=_TEXT)
