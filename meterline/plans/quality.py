"""Data quality reports on rejected records, unmatched keys, join fan-out and internally inconsistent records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    when,
)

from meterline.functions.clock import seconds
from meterline.functions.measures import itemised_total, pickup_date
from meterline.functions.rules import (
    Rules,
    all_of,
    anomaly_rules,
    any_of,
    is_false_or_null,
    fare_rules,
    all_not_null,
    matching_rule_names,
    trip_rules,
)
from meterline.functions.text import normalize_code
from meterline.operators.nearest import match_nearest
from meterline.plans.rides import clean_fares, clean_trips, valid_trips
from meterline.schemas import ID_COLUMNS, RIDE_KEY, UNUSED_TRIP_COLUMNS
from meterline.sources.tables import trim_column_names


def cleaning_report(trips: DataFrame, fares: DataFrame) -> DataFrame:
    """Count each input's raw and duplicate rows, and the distinct rows that fail each rule, are rejected or pass."""
    return _cleaning_counts(
        "trips", trips, trip_rules(), UNUSED_TRIP_COLUMNS
    ).unionByName(_cleaning_counts("fares", fares, fare_rules()))


def _cleaning_counts(
    dataset: str, df: DataFrame, rules: Rules, drop: Sequence[str] = ()
) -> DataFrame:
    df = trim_column_names(df).drop(*drop)
    raw_count = coalesce(F.sum("count"), lit(0))
    is_valid = all_of(rules.values())
    counts = {
        "raw": raw_count,
        "duplicate": raw_count - F.count("*"),
        **{name: count_if(is_false_or_null(rule)) for name, rule in rules.items()},
        "rejected": count_if(is_false_or_null(is_valid)),
        "clean": count_if(is_valid),
    }
    return (
        df.groupBy(*df.columns)
        .count()
        .agg(
            lit(dataset).alias("dataset"),
            *(count.alias(name) for name, count in counts.items()),
        )
        .unpivot("dataset", list(counts), "measure", "row_count")
    )


def rejected_records(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the raw records that fail any rule, including duplicates, with the failed rules listed in `reasons`."""
    reasons = array_join(
        matching_rule_names(
            {name: is_false_or_null(rule) for name, rule in rules.items()}
        ),
        ",",
    )
    return (
        trim_column_names(df)
        .filter(is_false_or_null(all_of(rules.values())))
        .withColumn("reasons", reasons)
    )


def _key_counts(trips: DataFrame, fares: DataFrame) -> DataFrame:
    """Compute `trip_rows`, `fare_rows` and `fare_total` per ride key, aggregating a union instead of joining."""
    combined = trips.select(*RIDE_KEY, lit(True).alias("is_trip")).unionByName(
        fares.select(*RIDE_KEY, lit(False).alias("is_trip"), "total_amount"),
        allowMissingColumns=True,
    )
    return combined.groupBy(*RIDE_KEY).agg(
        count_if("is_trip").alias("trip_rows"),
        count_if(~col("is_trip")).alias("fare_rows"),
        F.sum("total_amount").alias("fare_total"),
    )


def _joined_row_count() -> Column:
    return col("trip_rows") * col("fare_rows")


def join_reconciliation(trips: DataFrame, fares: DataFrame) -> DataFrame:
    """Reconcile clean trips and fares with the joined rides per pickup date, reporting unmatched rows and revenue."""
    is_matched = all_not_null(*RIDE_KEY) & (_joined_row_count() > 0)

    def sum_if(value: Column | str, condition: Column) -> Column:
        return coalesce(
            F.sum(when(condition, col(value) if isinstance(value, str) else value)),
            lit(0),
        )

    return (
        _key_counts(clean_trips(trips), clean_fares(fares))
        .groupBy(pickup_date().alias("date"))
        .agg(
            F.sum("trip_rows").alias("clean_trips"),
            F.sum("fare_rows").alias("clean_fares"),
            sum_if(_joined_row_count(), is_matched).alias("rides"),
            sum_if("trip_rows", ~is_matched).alias("trips_without_fare"),
            sum_if("fare_rows", ~is_matched).alias("fares_without_trip"),
            sum_if("fare_total", ~is_matched).alias("unmatched_revenue"),
        )
    )


def join_key_conflicts(trips: DataFrame, fares: DataFrame) -> DataFrame:
    """Find join keys that fan out to multiple rides, with their actual `fare_total` and the reported `joined_total`."""
    conflicts = _key_counts(clean_trips(trips), clean_fares(fares)).filter(
        all_not_null(*RIDE_KEY) & (_joined_row_count() > 1)
    )
    return conflicts.select(
        *RIDE_KEY,
        "trip_rows",
        "fare_rows",
        _joined_row_count().alias("rides"),
        "fare_total",
        (col("fare_total") * col("trip_rows")).alias("joined_total"),
    )


def near_time_fare_match(
    trips: DataFrame, fares: DataFrame, within_secs: int = 60
) -> DataFrame:
    """Match each unmatched trip key to the nearest unmatched fare key with the same IDs, at most `within_secs` away."""
    unmatched = _key_counts(valid_trips(trips), clean_fares(fares)).filter(
        all_not_null(*RIDE_KEY) & (_joined_row_count() == 0)
    )
    matches = match_nearest(
        unmatched,
        by=ID_COLUMNS,
        time="pickup_datetime",
        is_candidate=col("fare_rows") > 0,
        value="fare_total",
        within_secs=within_secs,
    )
    return matches.select(
        *RIDE_KEY,
        col("match_time").alias("fare_pickup_datetime"),
        col("match_value").alias("fare_total"),
    )


def unmatched_fare_causes(
    trips: DataFrame, fares: DataFrame, within_secs: int = 120
) -> DataFrame:
    """Count the clean `fares` dropped by the join and sum their `revenue`, per normalized vendor ID and `cause`.

    Each fare is assigned the first cause that applies:

    * incomplete_key: the fare's join key contains a null;
    * rejected_trip: its trip was received but failed validation;
    * misspelt_id: an unmatched trip has the same key after normalizing case, padding and character width;
    * clock_offset: an unmatched trip with the same normalized IDs started at most `within_secs` earlier or later;
    * missing_trip: no corresponding trip was found.
    """
    fares = clean_fares(fares)
    is_valid = all_of(trip_rules().values())
    key_stats = (
        trim_column_names(trips)
        .select(*RIDE_KEY, is_valid.eqNullSafe(True).alias("is_valid"))
        .unionByName(fares.select(*RIDE_KEY, "total_amount"), allowMissingColumns=True)
        .filter(all_not_null(*RIDE_KEY))
        .groupBy(*RIDE_KEY)
        .agg(
            F.count("is_valid").alias("trips"),
            (count_if("is_valid") > 0).alias("has_valid_trip"),
            F.count("total_amount").alias("fares"),
            F.sum("total_amount").alias("revenue"),
        )
    )
    unmatched = key_stats.filter(col("has_valid_trip") != (col("fares") > 0))
    matches = match_nearest(
        unmatched.withColumns({name: normalize_code(col(name)) for name in ID_COLUMNS}),
        by=ID_COLUMNS,
        time="pickup_datetime",
        is_candidate=col("has_valid_trip"),
        value="trips",
        within_secs=within_secs,
    )
    cause = (
        when(col("trips") > 0, "rejected_trip")
        .when(col("match_time") == col("pickup_datetime"), "misspelt_id")
        .when(all_not_null("match_time"), "clock_offset")
        .otherwise("missing_trip")
    )
    null_key_fares = fares.filter(~all_not_null(*RIDE_KEY)).select(
        normalize_code(col("vendor_id")), lit("incomplete_key"), lit(1), "total_amount"
    )
    unmatched_fares = matches.select(
        "vendor_id", cause.alias("cause"), "fares", "revenue"
    ).union(null_key_fares)
    return unmatched_fares.groupBy("vendor_id", "cause").agg(
        *(F.sum(name).alias(name) for name in ("fares", "revenue"))
    )


def meter_consistency_audit(
    rides: DataFrame, amount_tolerance: float = 0.005, tolerance_secs: int = 60
) -> DataFrame:
    """Count rides per vehicle whose total differs from the itemised sum or whose duration contradicts the timestamps.

    `incomplete` counts the rides where a null prevented either check.
    """
    wrong_total = F.abs(col("total_amount") - itemised_total()) > amount_tolerance
    elapsed_time = col("dropoff_datetime") - col("pickup_datetime")
    wrong_duration = F.abs(elapsed_time - seconds(col("trip_time_in_secs"))) > seconds(
        tolerance_secs
    )
    return rides.groupBy("medallion").agg(
        F.count("*").alias("rides"),
        count_if(wrong_total).alias("wrong_total"),
        count_if(wrong_duration).alias("wrong_duration"),
        count_if(wrong_total.isNull() | wrong_duration.isNull()).alias("incomplete"),
    )


def anomaly_alerts(rides: DataFrame) -> DataFrame:
    """Return one row per ride and matching anomaly rule, with the rule name in `rule`."""
    rules = anomaly_rules()
    return rides.filter(any_of(rules.values())).withColumn(
        "rule", explode(matching_rule_names(rules))
    )
