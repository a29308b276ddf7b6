"""Synthetic edge-case test data for a small taxi fleet.

Low cardinality makes ties, duplicate keys and overlaps common, and many values are boundary values. The dates
cover a month boundary and the start of daylight saving time. The data is skewed: one licence has a third of the rides.
"""

import random
from datetime import datetime, timedelta

from meterline.schemas import FARE_SCHEMA, TRIP_SCHEMA
from tests.support import csv_line, make_line_records, make_record

_DAYS = [
    datetime(2013, 1, 31),
    *(datetime(2013, 3, day) for day in (1, 7, 8, 9, 10, 11, 13)),
    datetime(2013, 4, 1),
]
_FIELD_CHOICES = {
    "vendor_id": ["AXM", "AXM", "AXM", "BRV", "BRV", "axm", "", "AXM "],
    "rate_code": [1, 1, 1, 1, 2, 5, 99],
    "store_and_fwd_flag": ["N", "Y"],
    "passenger_count": [1, 1, 1, 2, 3, 200, 0, *range(4, 26)],
    "trip_time_in_secs": [
        1,
        60,
        600,
        600,
        900,
        901,
        1800,
        3600,
        5400,
        5401,
        17999,
        18000,
        0,
    ],
    "trip_distance": [
        0.5,
        0.99,
        1.0,
        1.99,
        2.0,
        3.3,
        5.0,
        5.01,
        10.0,
        10.01,
        100.0,
        0.0,
    ],
    "pickup_longitude": [-73.98, -73.975, -74.5, -73.5, 0.0],
    "pickup_latitude": [40.75, 40.3, 40.76],
    "dropoff_longitude": [-73.95, -73.96, 40.7],
    "dropoff_latitude": [40.78, 41.2],
    "payment_type": ["CRD", "CRD", "CRD", "CSH", "CSH", "crd", "", " CRD"],
    "fare_amount": [2.5, 10.0, 10.0, 52.0, 0.0, -2.5],
    "surcharge": [0.0, 0.25, 0.5, 2.5],
    "tip_amount": [0.0, 0.0, 0.0, 2.0, 2.5, 11.0, -1.0],
    "tolls_amount": [0.0, 0.0, 4.8, -4.8],
    "total_amount": [0.1, 0.2, 0.3, 13.0, 13.0, 13.0, 14.5, 50.0, 50.01, 999.0, 0.0],
}
# Synthetic, deliberately malformed CSV lines.
_JUNK_LINES = ["", "   ", "*** no signal – é ***", "#,#", ",,,,,,,,,,", ",,,,,,,,,,,,,"]
_BAD_FIELDS = ["N/A", "$7.50", "2013-13-41 25:61:00", "99999999999", "1.2.3"]


def _random_ride(rng: random.Random) -> dict:
    garage = rng.choice("ppqr")
    pickup = rng.choice(_DAYS) + timedelta(
        hours=rng.choice([0, 1, 2, 2, 3, 7, 11, 18, 23]),
        minutes=rng.choice([0, 0, 1, 10, 30, 59]),
        seconds=rng.choice([0, 0, 0, 30, 59]),
    )
    ride = make_record(
        medallion=garage + rng.choice(["1", "1", "1", "2", "Ｚ", "😀"]),
        hack_license=(
            "nobody"
            if garage == "p" and rng.random() < 0.7
            else garage + rng.choice("123456789")
        ),
        pickup_datetime=pickup,
        **{name: rng.choice(values) for name, values in _FIELD_CHOICES.items()},
    )
    clock_skew = rng.choice([0, 0, 60, -61, 3600])
    ride["dropoff_datetime"] = pickup + timedelta(
        seconds=ride["trip_time_in_secs"] + clock_skew
    )
    if pickup.day == 8:
        ride["payment_type"] = "CSH"
    return {
        name: None if rng.random() < 0.01 else value for name, value in ride.items()
    }


def halves(
    rides: int, seed: int, fractions: bool = False
) -> tuple[list[dict], list[dict]]:
    """Generate trips and fares with duplicates, updates, unmatched records and clock skew."""
    rng = random.Random(seed)
    trips, fares = [], []
    for _ in range(rides):
        ride, draw = _random_ride(rng), rng.random()
        if fractions and ride["pickup_datetime"] and rng.random() < 0.1:
            ride["pickup_datetime"] += timedelta(
                microseconds=rng.choice([1, 500_000, 999_999])
            )
        if draw > 0.03:
            trips.append(ride)
        if draw < 0.15 and ride["pickup_datetime"]:
            for offset in rng.sample([-61, -60, -30, 30, 60, 61], 2):
                fares.append(
                    {
                        **ride,
                        "pickup_datetime": ride["pickup_datetime"]
                        + timedelta(seconds=offset),
                    }
                )
        else:
            fares.append(ride)
        if draw > 0.85:
            trips.append(
                {
                    **ride,
                    **rng.choice(
                        [{}, {"pickup_latitude": 40.8}, {"trip_distance": 7.0}]
                    ),
                }
            )
            fares.append(
                {
                    **ride,
                    **rng.choice([{}, {"tip_amount": 5.0}, {"total_amount": 77.0}]),
                }
            )
    rng.shuffle(trips)
    rng.shuffle(fares)
    return trips, fares


def _files(records: list[dict], schema, seed: int) -> list[dict]:
    rng = random.Random(seed)
    header = ",".join(schema.names)
    files = {
        "a.csv": [header],
        "b 2+%.csv": ["", " ", header.replace(",", ", ")],
        "_c.csv": [header.upper()],
        "d.csv": [header + ",extra"],
    }
    for record in records:
        fields, draw = csv_line(record, schema).split(","), rng.random()
        if draw < 0.03:
            fields = fields[: rng.randrange(2, len(fields))]
        elif draw < 0.06:
            fields += ["surplus", "x" * 5000]
        elif draw < 0.10:
            fields[rng.randrange(3, len(fields))] = rng.choice(_BAD_FIELDS)
        elif draw < 0.13:
            fields = [f'"{field}"' for field in fields]
        elif draw < 0.15:
            fields[4] = '"A,B"'
        lines = rng.choice(list(files.values()))
        lines.append(",".join(fields))
        if draw > 0.95:
            lines.append(rng.choice([*_JUNK_LINES, header]))
    return make_line_records(
        {**files, "header only.csv": [header], "blank.csv": ["", " "]}
    )


def tables() -> dict[str, list[dict]]:
    """Build all four tables. The CSV files include duplicates, missing counterparts and updates of stored records."""
    trips, fares = halves(1500, seed=1, fractions=True)
    new_trips, new_fares = halves(400, seed=2)

    def drop_subsecond_records(records):
        return [
            r
            for r in records
            if not (r["pickup_datetime"] and r["pickup_datetime"].microsecond)
        ]

    new_trips += drop_subsecond_records(trips[:150])
    new_fares += drop_subsecond_records(
        fares[:150] + [{**fare, "total_amount": 21.0} for fare in fares[140:180]]
    )
    return {
        "trips": trips[100:],
        "fares": fares[100:],
        "trip_lines": _files(new_trips, TRIP_SCHEMA, seed=3),
        "fare_lines": _files(new_fares, FARE_SCHEMA, seed=4),
    }
