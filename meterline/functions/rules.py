"""Named predicates: validation rules that records must pass and anomaly rules that flag suspicious rides."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, col, lit, when

Rules = Mapping[str, Column]

# A duration of five hours or more indicates that the meter was left on by mistake.
MAX_TRIP_SECS = 18_000


def trip_rules(max_secs: int = MAX_TRIP_SECS) -> Rules:
    """Return the validation rules for trips."""
    duration = col("trip_time_in_secs")
    return {
        "distance": col("trip_distance") > 0,
        "duration": (duration > 0) & (duration < max_secs),
        "passengers": col("passenger_count") > 0,
    }


def fare_rules() -> Rules:
    """Return the validation rules for fares."""
    return {"total": col("total_amount") > 0}


def tip_exceeds_fare() -> Column:
    """Flag rides where the tip exceeds the fare."""
    return col("tip_amount") > col("fare_amount")


def short_expensive(max_miles: float = 1, min_total: float = 50) -> Column:
    """Flag rides shorter than `max_miles` that cost more than `min_total`."""
    return (col("trip_distance") < max_miles) & (col("total_amount") > min_total)


def slow_short(min_secs: int = 5400, max_miles: float = 2) -> Column:
    """Flag rides shorter than `max_miles` that took longer than `min_secs`."""
    return (col("trip_time_in_secs") > min_secs) & (col("trip_distance") < max_miles)


def surcharge_share(ratio_threshold: float = 0.3) -> Column:
    """Flag rides where surcharge plus tax exceeds `ratio_threshold` times the fare."""
    return col("surcharge") + col("mta_tax") > col("fare_amount") * ratio_threshold


def anomaly_rules() -> Rules:
    """Return the four anomaly rules with their default thresholds."""
    return {
        "tip_exceeds_fare": tip_exceeds_fare(),
        "short_expensive": short_expensive(),
        "slow_short": slow_short(),
        "surcharge_share": surcharge_share(),
    }


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return reduce(and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(or_, conditions, lit(False))


def all_not_null(*columns: str) -> Column:
    """Return whether all the given columns are non-null."""
    return all_of(col(name).isNotNull() for name in columns)


def is_false_or_null(condition: Column) -> Column:
    """Return whether `condition` evaluates to false or null."""
    return ~condition.eqNullSafe(True)


def matching_rule_names(rules: Rules) -> Column:
    """Return an array with the names of the rules that evaluate to true, in rule order."""
    return array_compact(array(*(when(rule, name) for name, rule in rules.items())))
