"""CSV line parser shared by the folder, archive and stream readers and by the audit.

Spark's built-in CSV parser accepts `NaN`, `12F` and `0x1p3` as numbers and fails a task on a line with too many fields.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    substring,
    transform,
    trim,
    when,
)
from pyspark.sql.types import DoubleType, IntegerType, StructType, TimestampNTZType

from meterline.functions.numbers import is_finite
from meterline.functions.rules import any_of

# Matches a double-quoted field, where embedded quotes are escaped by doubling.
_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
# Accepted input format for each data type.
_TYPE_PATTERNS = {
    IntegerType(): r"^ *+[-+]?\d++ *+$",
    DoubleType(): r"^ *+[-+]?[\d.]++(?:[eE][-+]?\d++)? *+$",
    TimestampNTZType(): r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$",
}


def with_fields(lines: DataFrame, schema: StructType) -> DataFrame:
    """Split `line_text` into a `fields` array and strip enclosing quotes. Extra fields may remain unsplit."""
    line = col("line_text")

    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.rlike(rf"^{_QUOTED_FIELD_PATTERN}\z"), unescaped).otherwise(
            field
        )

    quoted_split = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_QUOTED_FIELD_PATTERN}|[^,]*+),"), 1
    )
    plain_split = split(line, ",", len(schema) + 1)
    fields = when(line.contains('"'), transform(quoted_split, unquote)).otherwise(
        plain_split
    )
    # `explode` blocks predicate pushdown, which would otherwise split the line again for every filter.
    return lines.withColumn("fields", explode(array(fields)))


def typed_fields(schema: StructType) -> list[Column]:
    """Cast `fields` to the columns of `schema` by position. Empty, missing or malformed fields become null."""
    columns = []
    for index, field in enumerate(schema):
        raw_value = get("fields", index)
        pattern = _TYPE_PATTERNS.get(field.dataType)
        value = when(
            raw_value.rlike(pattern) if pattern else raw_value != "",
            raw_value.try_cast(field.dataType),
        )
        if field.dataType == DoubleType():
            value = when(is_finite(value), value)
        columns.append(value.alias(field.name))
    return columns


def malformed_reason(schema: StructType) -> Column:
    """Return why `fields` fails validation against `schema` ('short', 'long' or 'bad_value'), or null if valid."""
    size_diff = size("fields") - len(schema)
    malformed = (
        (get("fields", index) != "") & value.isNull()
        for index, value in enumerate(typed_fields(schema))
    )
    return (
        when(size_diff < 0, "short")
        .when(size_diff > 0, "long")
        .when(any_of(malformed), "bad_value")
    )


def is_header_of(schema: StructType) -> Column:
    """Check whether the trimmed `fields` exactly match the column names of `schema`, in order."""
    return transform("fields", lambda name: trim(name)).eqNullSafe(lit(schema.names))
