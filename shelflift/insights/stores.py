"""Sales and customer metrics by store and by city."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    when,
)

from shelflift.functions.dates import (
    HOLIDAYS,
    LOOKBACK_DAYS,
    DayRange,
    day_type,
    month_start,
    optional_isin,
    report_days,
)
from shelflift.functions.numbers import sums, sum_columns
from shelflift.layers.dimensions import get_city_coordinates, with_prices
from shelflift.operators.joins import lookup_join
from shelflift.sources.raw import Sources
from shelflift.sources.schemas import TableSpec
from shelflift.sources.warehouse import Warehouse

# HyperLogLog sketches of 2^13 registers take at most 8 KB and have a standard error of 1.2%.
_BUYER_PRECISION = 13

# Partitioned by month because sketches are small. A rerun replaces a day's sketches for all stores.
BUYER_SKETCHES = TableSpec(
    "store_buyer_sketches",
    "month date NOT NULL, store_id bigint NOT NULL, date date NOT NULL, buyers binary NOT NULL",
    partition_by="month",
    key=("date",),
)


def aggregate_sales_by_day_type(
    lines: DataFrame, holidays: Collection[date] = HOLIDAYS
) -> DataFrame:
    """Aggregate sales by store and day type. Orders never span days, so daily distinct counts are additive."""
    daily_sales = lines.groupBy("store_id", "date").agg(
        count_distinct("order_id").alias("orders"),
        count("*").alias("lines"),
        *sums("number_of_items"),
    )
    return (
        daily_sales.groupBy("store_id", day_type("date", holidays).alias("day_type"))
        .agg(
            count("*").alias("days"), *sum_columns("orders", "lines", "number_of_items")
        )
        .withColumn("orders_per_day", col("orders") / col("days"))
    )


def sales_by_day_type(
    spark: SparkSession, source_dir: str, *, holidays: Collection[date] = HOLIDAYS
) -> DataFrame:
    """Compare each store's sales on weekdays, Fridays, weekends and holidays."""
    return aggregate_sales_by_day_type(Sources(spark, source_dir).lines, holidays)


def aggregate_sales_by_city(
    lines: DataFrame, products: DataFrame, stores: DataFrame, cities: DataFrame
) -> DataFrame:
    """Aggregate monthly sales by city and category, then join the city coordinates.

    Two distinct counts make Spark expand each row into three, so lines are pre-aggregated by order and category.
    """
    measures = ("number_of_items", "total_price", "total_cost")
    order_keys = ("date", "order_id", "customer_id", "store_id")
    order_category_totals = (
        with_prices(lines, products, "category")
        .groupBy(*order_keys, "category")
        .agg(*sums(*measures))
    )
    sales_with_city = lookup_join(
        order_category_totals, stores.select("store_id", "province", "city"), "store_id"
    )
    monthly_sales = sales_with_city.groupBy(
        month_start("date").alias("month"), "province", "city", "category"
    ).agg(
        count_distinct("date", "order_id").alias("orders"),
        count_distinct("customer_id").alias("customers"),
        *sum_columns(*measures),
    )
    return lookup_join(monthly_sales, get_city_coordinates(cities), "city").select(
        "month",
        "province",
        "city",
        "category",
        "city_lat",
        "city_long",
        "orders",
        "customers",
        *measures,
    )


def city_category_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report monthly orders, customers, revenue and cost per city and category for the sales map."""
    sources = Sources(spark, source_dir)
    return aggregate_sales_by_city(
        sources.lines, sources.products, sources.stores, sources.cities
    )


def build_buyer_sketches(lines: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of distinct customers per store and day."""
    return (
        lines.dropna(subset=["store_id", "customer_id"])
        .groupBy("store_id", "date")
        .agg(hll_sketch_agg("customer_id", _BUYER_PRECISION).alias("buyers"))
        .withColumn("month", month_start("date"))
    )


def estimate_trailing_buyers(
    sketches: DataFrame, lookback: int = LOOKBACK_DAYS, days: DayRange | None = None
) -> DataFrame:
    """Estimate distinct customers per store for each trading day and its trailing window, using only the sketches."""
    report_day_estimate = when(
        col("date") == col("report_day"), hll_sketch_estimate("buyers")
    )
    return (
        sketches.withColumn("report_day", explode(report_days("date", lookback, days)))
        .groupBy("store_id", "report_day")
        .agg(
            F.max(report_day_estimate).alias("day_customers"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("trailing_customers"),
        )
        .dropna(subset="day_customers")
        .withColumnRenamed("report_day", "date")
    )


def trailing_buyers_approx(
    spark: SparkSession,
    source_dir: str,
    *,
    days: DayRange | None = None,
    lookback: int = LOOKBACK_DAYS,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Estimate each store's distinct customers over the report day and the ``lookback`` days before it.

    Runs incrementally: only sales within ``days`` are read, and earlier days use sketches stored by previous runs.
    """
    table = Warehouse(spark, warehouse_dir).table(BUYER_SKETCHES)
    table.upsert(
        build_buyer_sketches(
            Sources(spark, source_dir).lines.filter(optional_isin("date", days))
        )
    )
    month_partitions = days and {
        day.replace(day=1) for day in days.starting_earlier(lookback)
    }
    return estimate_trailing_buyers(table.read(month_partitions), lookback, days)
