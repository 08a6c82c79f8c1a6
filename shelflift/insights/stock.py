"""Closing stock and stockouts, derived by subtracting daily sales from each store's opening stock."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    when,
)

from shelflift.functions.dates import DayRange
from shelflift.functions.numbers import coalesce_zero, sum_columns
from shelflift.operators.joins import (
    partitioned_cross_join,
    never_broadcast,
    repartition_for_explode,
)
from shelflift.operators.tiles import estimate_task_count
from shelflift.sources.raw import Sources

_STORE_PRODUCT_KEY = ["store_id", "product_id"]


def summarize_stock(
    opening_levels: DataFrame, stores: DataFrame, lines: DataFrame, days: DayRange
) -> DataFrame:
    """Summarise closing stock for every store and product, including those with no sales.

    ``opening_levels`` holds the ``opening_stock`` per ``product_id`` that every store is replenished to each morning.
    Only days with sales are computed. All other days close at the opening stock and only need to be counted, which
    avoids a full store-product-day cross join. Lines are shuffled once, by store and product, with the number of
    partitions scaled to the row count.
    """
    lines = lines.filter(days.holds("date"))
    store_count = stores.count()
    num_partitions = estimate_task_count(
        lines.sparkSession, lines.count() + store_count * opening_levels.count()
    )

    def build_store_product_grid(store_ids: DataFrame) -> DataFrame:
        return partitioned_cross_join(
            repartition_for_explode(opening_levels, "product_id"),
            store_ids,
            "store_id",
            store_count,
        ).repartition(num_partitions, *_STORE_PRODUCT_KEY)

    opening_stock = col("opening_stock")
    daily_sales = (
        lines.repartition(num_partitions, *_STORE_PRODUCT_KEY)
        .groupBy(*_STORE_PRODUCT_KEY, "date")
        .agg(*sum_columns("number_of_items"))
    )
    remaining_stock = greatest(opening_stock - col("number_of_items"), lit(0))
    sale_day_stats = (
        daily_sales.join(
            never_broadcast(
                build_store_product_grid(stores.select("store_id").distinct())
            ),
            _STORE_PRODUCT_KEY,
        )
        .groupBy(*_STORE_PRODUCT_KEY)
        .agg(
            count("*").alias("days"),
            F.sum("number_of_items").alias("items_sold"),
            F.min(remaining_stock).alias("lowest"),
            F.sum(remaining_stock).alias("summed"),
            F.max(when(col("date") == days.last, remaining_stock)).alias("last"),
            count_if(remaining_stock == 0).alias("sold_out"),
        )
    )
    store_products = build_store_product_grid(stores.select("store_id"))
    days_without_sales = len(days) - coalesce_zero("days")
    return store_products.join(
        never_broadcast(sale_day_stats), _STORE_PRODUCT_KEY, "left"
    ).select(
        "store_id",
        "product_id",
        coalesce_zero("items_sold").alias("items_sold"),
        least("lowest", when(days_without_sales > 0, opening_stock)).alias("min_stock"),
        (
            (coalesce_zero("summed") + days_without_sales * opening_stock) / len(days)
        ).alias("mean_stock"),
        coalesce("last", opening_stock).alias("last_stock"),
        (
            coalesce_zero("sold_out")
            + when(opening_stock == 0, days_without_sales).otherwise(0)
        ).alias("sold_out_days"),
    )


def closing_stock(
    spark: SparkSession,
    source_dir: str,
    *,
    opening_path: str,
    days: DayRange | None = None
) -> DataFrame:
    """Subtract daily sales from the opening stock in a Parquet table, and summarise closing stock and stockouts."""
    sources = Sources(spark, source_dir)
    return summarize_stock(
        spark.read.parquet(opening_path),
        sources.stores,
        sources.lines,
        days or sources.sale_days,
    )
