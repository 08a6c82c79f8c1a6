"""Streaming jobs for the web shop: deduplicated product view counts and item-to-order matching."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from shelflift.functions.numbers import sums
from shelflift.functions.web import is_complete
from shelflift.operators.joins import lookup_join
from shelflift.operators.stacking import union_by_name
from shelflift.session import cut_lineage, shuffle_partitions, run_concurrently
from shelflift.sources.schemas import WEB_EVENTS, WEB_ORDER_ITEMS, WEB_ORDERS, TableSpec
from shelflift.sources.warehouse import Table
from shelflift.streaming.journal import COMPACTION_INTERVAL, JournaledTable
from shelflift.streaming.runner import BATCHES, StreamJob
from shelflift.web.traffic import product_views

SEEN_VIEWS = TableSpec(
    "seen_product_views",
    "event_day date NOT NULL, event_id bigint NOT NULL, batch bigint NOT NULL",
    partition_by="event_day",
    key=("event_id",),
)

DAILY_VIEWS = TableSpec(
    "product_views_daily",
    """event_day date NOT NULL, product_id string, views bigint, anonymous_views bigint, last_view_at timestamp_ntz,
    batch bigint NOT NULL""",
    partition_by="event_day",
    key=("event_day", "product_id"),
)

_ORDER_KEY = ("order_id", "user_id")

KNOWN_ORDERS = TableSpec(
    "known_orders",
    "order_id bigint NOT NULL, user_id bigint NOT NULL, order_day date, order_status string, batch bigint NOT NULL",
    partition_by="batch",
)

EARLY_ITEMS = TableSpec(
    "early_order_items",
    """order_id bigint NOT NULL, user_id bigint NOT NULL, product_id bigint, sale_price double,
    item_created_at timestamp_ntz NOT NULL, batch bigint NOT NULL""",
    partition_by="batch",
)

MATCHED_ITEMS = TableSpec(
    "matched_order_items",
    """order_day date NOT NULL, order_id bigint NOT NULL, user_id bigint NOT NULL, product_id bigint,
    sale_price double, order_status string, item_created_at timestamp_ntz NOT NULL, batch bigint NOT NULL""",
    partition_by="batch",
)


def count_views(views: DataFrame) -> DataFrame:
    return views.groupBy("event_day", "product_id").agg(
        count("*").alias("views"),
        count_if(col("user_id").isNull()).alias("anonymous_views"),
        F.max("created_at").alias("last_view_at"),
    )


def stream_product_views(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    batches: int = BATCHES,
    fold_every: int = COMPACTION_INTERVAL,
) -> DataFrame:
    """Incrementally count product page views per day, deduplicating redelivered events.

    A duplicate can arrive at any time, so event ids must be retained indefinitely. They are stored in a table rather
    than in streaming state: a duplicate has the same timestamp as its original, so each micro-batch reads only the
    ids in the affected day partitions. It then counts only the new events.
    """
    job = StreamJob(spark, source_dir, DAILY_VIEWS, warehouse_dir, batches)
    aggs = [
        *sums("views", "anonymous_views"),
        F.max("last_view_at").alias("last_view_at"),
    ]
    counts = JournaledTable(job.warehouse, DAILY_VIEWS, aggs, fold_every)
    seen_views = job.warehouse.table(SEEN_VIEWS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        views = batch_df.distinct().withColumn("batch", lit(batch_id))
        affected_days = seen_views.insert_missing(views.select(*SEEN_VIEWS.columns))
        new_events = seen_views.read(affected_days).filter(col("batch") == batch_id)
        counts.record(
            count_views(views.join(new_events, "event_id", "left_semi")), batch_id
        )

    events = product_views(job.read(WEB_EVENTS))
    job.on_changes(
        events.select("event_day", "event_id", "created_at", "user_id", "product_id"),
        process_batch,
    )
    return counts.read()


def join_items_to_orders(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Left join items to ``orders``, leaving the order columns null for unmatched items.

    Items are repartitioned evenly first so that Spark can split a skewed order even if it came from a single file.
    """
    return lookup_join(
        items.repartition(shuffle_partitions(items.sparkSession)), orders, _ORDER_KEY
    )


def stream_order_item_match(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Join completed web order items to their orders when the two arrive on separate streams.

    The streaming query is stateless. Each order is stored once, and an item is buffered only if it arrives before its
    order. Each micro-batch joins its items to the stored orders and its orders to the buffered items, reading only
    the files that overlap the required range of order ids.
    """
    job = StreamJob(spark, source_dir, MATCHED_ITEMS, warehouse_dir, batches)
    known_orders = job.warehouse.table(KNOWN_ORDERS)
    early_items = job.warehouse.table(EARLY_ITEMS)
    for table in (known_orders, early_items):
        table.create_if_missing()
    orders = job.read(WEB_ORDERS).selectExpr(
        *_ORDER_KEY, "date(created_at) AS order_day", "status AS order_status"
    )
    completed_items = job.read(WEB_ORDER_ITEMS).filter(is_complete())
    items = completed_items.selectExpr(
        *_ORDER_KEY, "product_id", "sale_price", "created_at AS item_created_at"
    )
    has_order = col("order_day").isNotNull()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def read_history(table: Table, lookup_keys: DataFrame) -> DataFrame:
            in_range = col("order_id").between(
                *lookup_keys.agg(F.min("order_id"), F.max("order_id")).first()
            )
            return (
                table.read().filter((col("batch") < batch_id) & in_range).drop("batch")
            )

        def write_batch(table: Table, df: DataFrame) -> None:
            table.replace(
                df.withColumn("batch", lit(batch_id)).select(*table.spec.columns),
                [batch_id],
            )

        new_orders = batch_df.filter(has_order).select(*orders.columns)
        new_items = batch_df.filter(~has_order).select(*items.columns)
        joined = cut_lineage(
            join_items_to_orders(
                new_items,
                union_by_name([new_orders, read_history(known_orders, new_items)]),
            )
        )
        late_matches = lookup_join(
            read_history(early_items, new_orders), new_orders, _ORDER_KEY, "inner"
        )
        run_concurrently(
            spark,
            partial(write_batch, known_orders, new_orders),
            partial(write_batch, early_items, joined.filter(~has_order)),
            partial(
                write_batch,
                job.table,
                union_by_name([joined.filter(has_order), late_matches]),
            ),
        )

    return job.on_changes(
        union_by_name([orders, items]).filter("user_id IS NOT NULL"), process_batch
    ).drop("batch")
