"""As-of join that finds the latest preceding event per key without a range join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, hour, struct, to_date, unix_date

from shelflift.operators.joins import lookup_join, never_broadcast
from shelflift.operators.stacking import union_by_name
from shelflift.session import cut_lineage


def asof_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    output_col: str = "event",
) -> DataFrame:
    """Add a struct with the latest event matching each row's keys at or before its timestamp, or null if none exists.

    The struct contains the timestamp followed by the remaining event columns. Ties are broken by the largest
    values of those columns, in order. Null keys never match.

    Each key's timeline is bucketed by hour to spread hot keys across tasks. A running maximum finds the latest
    event within each hour, and a second running maximum over one row per hour forward-fills it into
    later hours.
    """
    event = struct(
        time_col,
        *(column for column in events.columns if column not in (*keys, time_col))
    )
    matching_events = lookup_join(
        events.dropna(subset=time_col), df.select(*keys).distinct(), keys, "left_semi"
    )
    deduped_events = matching_events.groupBy(*keys, time_col).agg(
        F.max(event).alias("_event")
    )
    probes = df.select(*keys, time_col, struct(*df.columns).alias("_row"))
    hour_bucket = unix_date(to_date(time_col)) * 24 + hour(time_col)
    timeline = cut_lineage(
        union_by_name([deduped_events, probes]).withColumn("_hour", hour_bucket)
    )

    prior_hours_window = (
        Window.partitionBy(*keys)
        .orderBy("_hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    forward_filled = (
        timeline.groupBy(*keys, "_hour")
        .agg(F.max("_event").alias("_event"))
        .select(
            *keys, "_hour", F.max("_event").over(prior_hours_window).alias("_carried")
        )
    )

    events_first = col("_event").isNull()
    current_hour_window = (
        Window.partitionBy(*keys, "_hour")
        .orderBy(time_col, events_first)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.withColumn("_latest", F.max("_event").over(current_hour_window))
        .filter(col("_row").isNotNull())
        .join(never_broadcast(forward_filled), [*keys, "_hour"], "left")
        .select("_row.*", coalesce("_latest", "_carried").alias(output_col))
    )
