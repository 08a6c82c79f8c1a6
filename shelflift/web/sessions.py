"""Sessionization of user events by inactivity gap, with conversion metrics per session."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    lag,
    lit,
    make_dt_interval,
    sequence,
    struct,
    to_date,
)

from shelflift.functions.numbers import sums
from shelflift.functions.web import is_product_view
from shelflift.operators.joins import lookup_join
from shelflift.session import cut_lineage
from shelflift.sources.raw import Sources

_SESSION_KEY = ["user_id", "session_start"]

# Event types of the two funnel steps that precede an order.
_STEPS = ("cart", "checkout")


def _slot(timestamp_col: str, minutes: int) -> Column:
    return expr(
        f"timestampdiff(MINUTE, TIMESTAMP_NTZ '0001-01-01', {timestamp_col}) DIV {minutes}"
    )


def sessionize_events(events: DataFrame, pause_minutes: int) -> DataFrame:
    """Return one row per user session. A new session starts after more than ``pause_minutes`` of inactivity.

    Events in the same time bucket of that length always share a session, so they are pre-aggregated. The window that
    merges buckets into sessions then sees one row per bucket, however many events a kiosk or a crawler sends.
    """
    if pause_minutes < 1:
        raise ValueError("the pause must be at least a minute")
    count_filters = {"events": lit(True), "product_views": is_product_view()}
    count_filters |= {step: col("event_type") == step for step in _STEPS}
    user_window = Window.partitionBy("user_id").orderBy("slot")
    timeout_at = lag("session_end").over(user_window) + make_dt_interval(
        mins=lit(pause_minutes)
    )
    return (
        events.dropna(subset="user_id")
        .select("user_id", "event_id", "created_at", "traffic_source", "event_type")
        .distinct()
        .groupBy("user_id", _slot("created_at", pause_minutes).alias("slot"))
        .agg(
            F.min(struct("created_at", "event_id", "traffic_source")).alias("first"),
            F.max("created_at").alias("session_end"),
            *(
                count_if(condition).alias(name)
                for name, condition in count_filters.items()
            ),
        )
        .withColumn("is_new", col("first.created_at") > timeout_at)
        .withColumn("visit", count_if("is_new").over(user_window))
        .groupBy("user_id", "visit")
        .agg(
            F.min("first").alias("first"),
            F.max("session_end").alias("session_end"),
            *sums(*count_filters),
        )
        .selectExpr(
            "user_id",
            "first.created_at AS session_start",
            "session_end",
            "first.traffic_source",
            "events",
            "product_views",
            *(f"{step} > 0 AS reached_{step}" for step in _STEPS),
        )
    )


def with_order_counts(
    sessions: DataFrame, orders: DataFrame, pause_minutes: int
) -> DataFrame:
    """Add the user's order count from session start to session timeout, using a range join bucketed by day."""
    open_until = col("session_end") + make_dt_interval(mins=lit(pause_minutes))
    days = explode(sequence(to_date("session_start"), to_date(open_until))).alias("day")
    session_days = sessions.select(*_SESSION_KEY, open_until.alias("open_until"), days)
    order_counts = (
        lookup_join(
            orders.withColumn("day", to_date("created_at")),
            session_days,
            ["user_id", "day"],
            "inner",
        )
        .filter("created_at BETWEEN session_start AND open_until")
        .groupBy(*_SESSION_KEY)
        .agg(count("*").alias("orders"))
    )
    return sessions.join(order_counts, _SESSION_KEY, "left").fillna(0, "orders")


def web_sessions(
    spark: SparkSession, source_dir: str, *, pause_minutes: int = 30
) -> DataFrame:
    """Sessionize user events, reporting each session's traffic source, cart and checkout flags, and order count."""
    sources = Sources(spark, source_dir)
    sessions = cut_lineage(sessionize_events(sources.web_events, pause_minutes))
    return with_order_counts(sessions, sources.web_orders, pause_minutes)
