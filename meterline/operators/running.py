"""Running totals over groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when


def add_running_totals(
    df: DataFrame,
    totals: Mapping[str, Column],
    *,
    by: Sequence[str],
    order: Sequence[Column | str],
    slice_by: Column,
    is_large: Column | bool = True,
) -> DataFrame:
    """Add a column for each expression in `totals` with its cumulative sum per group, including the current row.

    A plain window sorts a whole group in one task. Instead, `slice_by`, which must be non-decreasing along `order`,
    splits each group into slices. A small window over the slice subtotals gives each slice's starting offset. The
    offset is prepended to the slice as an opening row, and the slices are then summed independently.

    Small groups would get nearly as many offset rows as data rows, so a group is only sliced if `is_large`,
    which must be constant within the group.
    """
    terms = {name: f"_term_{name}" for name in totals}
    slice_by = when(lit(is_large), slice_by)
    sliced = df.withColumns(
        {
            "_slice": slice_by,
            "_opening": lit(False),
            **{terms[n]: totals[n] for n in totals},
        }
    )

    offset_window = (
        Window.partitionBy(*by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        sliced.filter(lit(is_large))
        .groupBy(*by, "_slice")
        .agg(*(F.sum(term).alias(term) for term in terms.values()))
        .withColumns(
            {
                "_opening": lit(True),
                **{term: F.sum(term).over(offset_window) for term in terms.values()},
            }
        )
    )

    running_window = (
        Window.partitionBy(*by, "_slice")
        .orderBy(desc("_opening"), *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        sliced.unionByName(offsets, allowMissingColumns=True)
        .withColumns(
            {name: F.sum(term).over(running_window) for name, term in terms.items()}
        )
        .filter(~col("_opening"))
        .drop("_slice", "_opening", *terms.values())
    )
