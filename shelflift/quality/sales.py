"""Data quality checks for raw sale lines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    row_number,
    to_date,
    when,
)

from shelflift.functions.dates import DayRange, optional_isin
from shelflift.functions.numbers import coalesce_zero, sums, sum_columns
from shelflift.functions.vocabulary import IN_STORE, ONLINE
from shelflift.operators.joins import lookup_join
from shelflift.sources.raw import Sources
from shelflift.sources.schemas import SALES, TableSpec
from shelflift.sources.warehouse import Warehouse

ACCEPTED = "ok"

# Each date partition is split into accepted and quarantined directories, so a single pass writes both.
CHECKED_SALES = TableSpec(
    "checked_sales",
    f"{SALES.ddl}, verdict string NOT NULL, outcome string NOT NULL",
    partition_by="sale_date",
    split_by="outcome",
)

# A line is late if it is loaded more than this many calendar days after its sale date.
MAX_LOAD_DELAY_DAYS = 1

_LINE_DEDUP_KEY = (
    "sale_date",
    "order_id",
    "product_id",
    "customer_id",
    "store_id",
    "number_of_items",
    "purchase_type",
)


def with_verdict(
    sales: DataFrame, products: DataFrame, stores: DataFrame, customers: DataFrame
) -> DataFrame:
    """Add a ``verdict`` column with each line's first failed validation rule, or ``ACCEPTED``.

    Guest purchases, returns and duplicate lines are valid.
    """
    price_flags = products.selectExpr(
        "product_id", "retail_price IS NOT NULL AND cost IS NOT NULL AS has_price"
    )
    enriched = lookup_join(sales, price_flags, "product_id")
    enriched = lookup_join(
        enriched, stores.selectExpr("store_id", "true AS known_store"), "store_id"
    )
    enriched = lookup_join(
        enriched,
        customers.selectExpr("customer_id", "true AS known_customer"),
        "customer_id",
    )
    purchase_type = col("purchase_type")
    verdict = (
        when(col("has_price").isNull(), "bad_product")
        .when(~col("has_price"), "no_price")
        .when(coalesce_zero("number_of_items") == 0, "bad_quantity")
        .when(
            purchase_type.isNull() | ~purchase_type.isin(IN_STORE, ONLINE),
            "bad_purchase_type",
        )
        .when(col("known_store").isNull(), "bad_store")
        .when(
            col("customer_id").isNotNull() & col("known_customer").isNull(),
            "unknown_customer",
        )
        .otherwise(ACCEPTED)
    )
    return enriched.select(*sales.columns, verdict.alias("verdict"))


def accepted_sales(warehouse: Warehouse, days: DayRange | None = None) -> DataFrame:
    """Read the lines that passed validation. Partition pruning skips the quarantined files."""
    return (
        warehouse.table(CHECKED_SALES)
        .read(days)
        .filter("outcome = 'accepted'")
        .select(*SALES.columns)
    )


def quarantined_sales(warehouse: Warehouse, days: DayRange | None = None) -> DataFrame:
    """Read the lines that failed validation, including their ``verdict``."""
    return (
        warehouse.table(CHECKED_SALES)
        .read(days)
        .filter("outcome = 'quarantined'")
        .drop("outcome")
    )


def sale_validation(
    spark: SparkSession,
    source_dir: str,
    *,
    days: DayRange | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Write the lines for ``days`` (default: all) as accepted or quarantined, and count them by date and verdict."""
    sources = Sources(spark, source_dir)
    table = Warehouse(spark, warehouse_dir).table(CHECKED_SALES)
    sales = sources.sales.filter(optional_isin("sale_date", days))
    validated = with_verdict(sales, sources.products, sources.stores, sources.customers)
    outcome = when(col("verdict") == ACCEPTED, "accepted").otherwise("quarantined")
    table.replace(validated.withColumn("outcome", outcome), days)
    return (
        table.read(days)
        .groupBy("sale_date", "verdict")
        .agg(count("*").alias("lines"), *sum_columns("number_of_items"))
    )


def audit_sales_loads(sales: DataFrame, stores: DataFrame, days: DayRange) -> DataFrame:
    """Count total, late and duplicate lines per store and day, including store days with no data."""
    is_late = datediff(to_date("loaded_at"), "sale_date") > MAX_LOAD_DELAY_DAYS
    last_loaded_at = F.max("loaded_at").alias("loaded_at")
    load_stats = (
        sales.filter(days.holds("sale_date"))
        .groupBy(*_LINE_DEDUP_KEY)
        .agg(
            count("*").alias("lines"),
            count_if(is_late).alias("late_lines"),
            last_loaded_at,
        )
        .groupBy("store_id", col("sale_date").alias("date"))
        .agg(
            *sums("lines", "late_lines"),
            expr("sum(lines - 1) AS repeated_lines"),
            last_loaded_at,
        )
        .withColumnRenamed("loaded_at", "last_loaded_at")
    )
    store_days = stores.select("store_id", explode(days.as_array()).alias("date"))
    return store_days.join(load_stats, ["store_id", "date"], "left").fillna(0)


def sale_delivery_audit(
    spark: SparkSession, source_dir: str, *, days: DayRange | None = None
) -> DataFrame:
    """Report missing, late-arriving and duplicate sales per store and day."""
    sources = Sources(spark, source_dir)
    return audit_sales_loads(sources.sales, sources.stores, days or sources.sale_days)


def sale_preview(spark: SparkSession, source_dir: str, *, rows: int = 5) -> DataFrame:
    """Return the first sale lines in a deterministic order, as a spot check after a load."""
    sort_order = [asc_nulls_last(name) for name in (*_LINE_DEDUP_KEY, "loaded_at")]
    # Each task keeps only its top N rows, so there is no global sort and the window runs on the limited result.
    preview = Sources(spark, source_dir).sales.orderBy(*sort_order).limit(rows)
    return preview.select(
        row_number().over(Window.orderBy(*sort_order)).cast("bigint").alias("position"),
        "*",
    )
