"""Operators on timestamps and time intervals. None of them joins a group's rows pairwise."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    min_by,
    sequence,
    stack,
    struct,
    to_date,
    when,
)

from meterline.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    seconds_since_origin,
    seconds,
    time_bucket_index,
    time_bucket_start,
)
from meterline.operators.joins import join_null_safe


def label_sessions(
    df: DataFrame, *, by: Sequence[str], start: str, end: str, gap_secs: int
) -> DataFrame:
    """Add `session_start`. A new session begins when a row starts at least `gap_secs` after all earlier rows end.

    Rows that start in the same `gap_secs`-wide time slot always share a session. Sessions are therefore computed
    over slots, whose count is bounded by the time range, and joined back to the rows.
    """
    bucketed = df.withColumn("_slot", time_bucket_index(col(start), gap_secs))
    slot_window = Window.partitionBy(*by).orderBy("_slot")
    previous_max_end = F.max("_end").over(
        slot_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_session = col("_start") < previous_max_end + seconds(gap_secs)
    sessions = (
        bucketed.groupBy(*by, "_slot")
        .agg(F.min(start).alias("_start"), F.max(end).alias("_end"))
        .withColumn("_opens", when(continues_session, None).otherwise(col("_start")))
        .select(*by, "_slot", F.max("_opens").over(slot_window).alias("session_start"))
    )
    return join_null_safe(bucketed, sessions, [*by, "_slot"]).drop("_slot")


def daily_coverage(
    df: DataFrame, *, by: Sequence[str], start: str, length_secs: str
) -> DataFrame:
    """Return the number of `intervals` and their `covered_secs` per group and `date`, counting overlapping time once.

    Intervals are split at midnight, and those that start in the same second are merged first, so a window
    partition holds at most 86,400 rows.
    """
    start_sec, end_sec = col("_from"), col("_to")
    preceding_window = (
        Window.partitionBy(*by, "_slot")
        .orderBy("_from")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_covered = greatest(
        end_sec - greatest(start_sec, F.max(end_sec).over(preceding_window)), lit(0)
    )
    return (
        _split_into_slots(df, by, start, length_secs, DAY)
        .groupBy(*by, "_slot", "_from")
        .agg(F.max(end_sec).alias("_to"), count("*").alias("_intervals"))
        .withColumn("_new", newly_covered)
        .groupBy(*by, "_slot")
        .agg(
            F.sum("_intervals").alias("intervals"), F.sum("_new").alias("covered_secs")
        )
        .select(
            *by,
            to_date(time_bucket_start(col("_slot"), DAY)).alias("date"),
            "intervals",
            "covered_secs"
        )
    )


def hourly_load(
    df: DataFrame, *, by: Sequence[str] = (), start: str, length_secs: str
) -> DataFrame:
    """Return the number of `intervals` and their concurrency per group and `hour`: the time-weighted `avg_load`,
    and the `peak_load`, first reached at `peak_at`.

    Intervals are split at hour boundaries, and their start and end events are netted per second first, so a
    window partition holds at most 3,601 rows.
    """
    events = stack(lit(2), col("_from"), lit(1), col("_to"), lit(-1))
    remaining_secs = (col("_slot") + 1) * HOUR - col("_second")
    return (
        _split_into_slots(df, by, start, length_secs, HOUR)
        .select(*by, "_slot", events.alias("_second", "_step"))
        .groupBy(*by, "_slot", "_second")
        .agg(
            F.sum("_step").alias("_change"), count_if(col("_step") > 0).alias("_begun")
        )
        .withColumn(
            "_load",
            F.sum("_change").over(Window.partitionBy(*by, "_slot").orderBy("_second")),
        )
        .groupBy(*by, "_slot")
        .agg(
            F.sum("_begun").alias("intervals"),
            (F.sum(col("_change") * remaining_secs) / HOUR).alias("avg_load"),
            F.max("_load").alias("peak_load"),
            time_bucket_start(
                min_by("_second", struct(-col("_load"), "_second")), 1
            ).alias("peak_at"),
        )
        .select(
            *by,
            time_bucket_start(col("_slot"), HOUR).alias("hour"),
            "intervals",
            "avg_load",
            "peak_load",
            "peak_at"
        )
    )


def _split_into_slots(
    df: DataFrame, by: Sequence[str], start: str, length_secs: str, slot_secs: int
) -> DataFrame:
    """Explode each interval into one row per `_slot` it spans, with `_from` and `_to` seconds clipped to that slot."""
    start_sec = col("_from")
    end_sec = col("_to")
    slot = col("_slot")
    return (
        df.select(*by, seconds_since_origin(col(start)).alias("_from"), length_secs)
        .withColumn("_to", start_sec + col(length_secs))
        .withColumn(
            "_slot",
            explode(
                sequence(floor(start_sec / slot_secs), floor((end_sec - 1) / slot_secs))
            ),
        )
        .withColumns(
            {
                "_from": greatest(start_sec, slot * slot_secs),
                "_to": least(end_sec, (slot + 1) * slot_secs),
            }
        )
    )


def flag_overlaps(
    df: DataFrame,
    *,
    by: Sequence[str],
    label: str,
    start: str,
    end: str,
    slice_secs: int = 30 * MINUTE
) -> DataFrame:
    """Flag intervals that overlap another in the same group with a different `label`. End times are exclusive.

    Returns each distinct interval with its row count in `copies` and an `overlaps` flag. Intervals are replicated
    to every time slice they span, and each window partition holds one slice of one group.
    """
    first_slice = time_bucket_index(col(start), slice_secs)
    exploded = df.select(
        *by,
        label,
        start,
        end,
        explode(sequence(first_slice, time_bucket_index(col(end), slice_secs))).alias(
            "_slice"
        )
    )
    slice_window = Window.partitionBy(*by, "_slice")

    # Look back: the latest end with a different label is that of `_leader` (the running max) or of the best runner-up.
    preceding_window = slice_window.orderBy(start, label).rowsBetween(
        Window.unboundedPreceding, -1
    )
    label_differs = col("_leader")[label] != col(label)
    runner_up_end = when(label_differs, least(col("_leader")[end], col(end)))
    other_end = when(label_differs, col("_leader")[end]).otherwise(
        F.max(runner_up_end).over(preceding_window)
    )

    # Look ahead: the next start with a different label is at the first label change.
    desc_window = slice_window.orderBy(desc(start), desc(label))
    label_change_start = when(
        lag(label).over(desc_window) != col(label), lag(start).over(desc_window)
    )
    other_start = F.min("_change").over(
        desc_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    return (
        exploded.withColumn("_leader", F.max(struct(end, label)).over(preceding_window))
        .withColumn("_other_end", other_end)
        .withColumn("_change", label_change_start)
        .withColumn(
            "_overlaps", (col("_other_end") > col(start)) | (other_start < col(end))
        )
        .groupBy(*by, label, start, end)
        .agg(
            count_if(col("_slice") == first_slice).alias("copies"),
            (count_if("_overlaps") > 0).alias("overlaps"),
        )
    )
