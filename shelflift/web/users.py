"""Lookups for a single web user. Ids are pushed down to the scans as literal filters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from shelflift.functions.numbers import coalesce_zero
from shelflift.operators.numbering import with_global_row_number
from shelflift.sources.raw import Sources


def _resolve_ids(df: DataFrame, **ids: int | None) -> list[Column]:
    """Return the ids as literals, filling any that are ``None`` from the most frequent matching combination.

    Ties go to the smallest ids. If there are no candidate rows, all literals are null and match nothing.
    """
    if None in ids.values():
        candidates = df.dropna(subset=list(ids))
        for name, value in ids.items():
            if value is not None:
                candidates = candidates.filter(col(name) == value)
        most_frequent = (
            candidates.groupBy(*ids).count().orderBy(desc("count"), *ids).first()
        )
        if most_frequent is not None:
            ids = {name: most_frequent[name] for name in ids}
        else:
            ids = dict.fromkeys(ids)
    return [lit(value).cast("bigint") for value in ids.values()]


def user_event_history(
    spark: SparkSession, source_dir: str, *, user_id: int | None = None
) -> DataFrame:
    """Return a user's events, numbered chronologically. Defaults to the most active user."""
    events = Sources(spark, source_dir).web_events
    (user_lit,) = _resolve_ids(events, user_id=user_id)
    return with_global_row_number(
        events.filter(col("user_id") == user_lit), "created_at", "event_id"
    ).orderBy("position")


def user_order_history(
    spark: SparkSession,
    source_dir: str,
    *,
    user_id: int | None = None,
    product_id: int | None = None
) -> DataFrame:
    """Return a user's orders with one product's totals. Defaults to the user-product pair with the most items."""
    sources = Sources(spark, source_dir)
    user_lit, product_lit = _resolve_ids(
        sources.web_order_items, user_id=user_id, product_id=product_id
    )
    product_totals = (
        sources.web_order_items.filter(
            (col("user_id") == user_lit) & (col("product_id") == product_lit)
        )
        .groupBy("order_id")
        .agg(count("*").alias("units"), F.sum("sale_price").alias("product_amount"))
    )
    orders = sources.web_orders.filter(col("user_id") == user_lit)
    return orders.join(product_totals, "order_id", "left").select(
        *orders.columns,
        product_lit.alias("product_id"),
        coalesce_zero("units").alias("product_units"),
        "product_amount"
    )
