"""The stock ledger: daily running stock levels per store and product.

Sales are deducted from the day's opening stock, and excess demand is lost. Deliveries are added after closing.
"""

import logging
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lag, lit, struct, when

from shelflift.functions.dates import DayRange, optional_isin
from shelflift.functions.numbers import coalesce_zero, sum_columns
from shelflift.operators.joins import (
    partitioned_cross_join,
    lookup_join,
    never_broadcast,
    repartition_for_explode,
)
from shelflift.operators.stacking import union_by_name
from shelflift.sources.raw import Sources
from shelflift.sources.schemas import TableSpec
from shelflift.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

STORE_PRODUCT_KEY = ("store_id", "product_id")

STOCK_LEDGER = TableSpec(
    "stock_ledger",
    """date date NOT NULL, store_id bigint NOT NULL, product_id bigint NOT NULL, opening_stock bigint,
    items_sold bigint, shortfall bigint, stock_quantity bigint, delivered bigint, carried_stock bigint""",
    partition_by="date",
    key=("date", *STORE_PRODUCT_KEY),
)

# Snapshot of stock per store and product after the last run, so the next run avoids a full ledger scan.
STOCK_BALANCE = TableSpec(
    "stock_balance",
    "store_id bigint NOT NULL, product_id bigint NOT NULL, carried_stock bigint",
)
_BALANCE_DAY = f"{STOCK_BALANCE.name}.day"


def _clip_at_zero(amount: Column | str) -> Column:
    return greatest(amount, lit(0))


def stock_movements(sources: Sources) -> DataFrame:
    """Union sale lines and deliveries into rows of ``date``, store, product, ``items_sold`` and ``delivered``."""
    sales_df = sources.lines.selectExpr(
        "date", *STORE_PRODUCT_KEY, "number_of_items AS items_sold"
    )
    deliveries_df = sources.stock_deliveries.distinct().selectExpr(
        "delivery_date AS date", *STORE_PRODUCT_KEY, "quantity AS delivered"
    )
    return union_by_name([sales_df, deliveries_df])


def starting_stock(sources: Sources) -> DataFrame:
    """Return the stock count before the first movement, as ``carried_stock`` per store and product."""
    return sources.opening_stock.select(
        *STORE_PRODUCT_KEY, _clip_at_zero("stock_quantity").alias("carried_stock")
    )


def build_stock_ledger(
    initial_stock_df: DataFrame, movements_df: DataFrame
) -> DataFrame:
    """Build one ledger row per store, product and day with movements. Initial stock is a delivery with a null date.

    Stock cannot go negative, so a plain running sum is not enough. Each day's delivery is a lower bound on the stock
    after that day, and the highest such bound so far, rolled forward with the running sum, is the actual stock. Two
    window functions therefore replace a loop, and even a best seller has at most one row per store and day.
    """
    daily_groups = union_by_name(
        [initial_stock_df.withColumnRenamed("carried_stock", "delivered"), movements_df]
    ).groupBy("date", *STORE_PRODUCT_KEY)
    window = Window.partitionBy(*STORE_PRODUCT_KEY).orderBy("date")
    balance = col("balance")
    items_sold = col("items_sold")
    opening_stock = col("opening_stock")
    return (
        daily_groups.agg(*sum_columns("items_sold", "delivered"))
        .withColumn("balance", F.sum(col("delivered") - items_sold).over(window))
        .withColumn(
            "carried_stock",
            balance
            + _clip_at_zero(F.max(_clip_at_zero("delivered") - balance).over(window)),
        )
        .withColumn("opening_stock", lag("carried_stock", default=0).over(window))
        .withColumns(
            {
                "shortfall": _clip_at_zero(items_sold - opening_stock),
                "stock_quantity": _clip_at_zero(opening_stock - items_sold),
            }
        )
        .select(*STOCK_LEDGER.columns)
    )


def _latest_stock(initial_stock_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    latest_stock = F.max(struct("date", "carried_stock"))["carried_stock"].alias(
        "carried_stock"
    )
    return (
        union_by_name(
            [
                initial_stock_df,
                ledger_df.select("date", *STORE_PRODUCT_KEY, "carried_stock"),
            ]
        )
        .groupBy(*STORE_PRODUCT_KEY)
        .agg(latest_stock)
    )


def _stored_days_through(table: Table, day: date) -> list[date]:
    return sorted(stored_day for stored_day in table.stored_days() if stored_day <= day)


def _stock_after(
    stored_days: list[date], sources: Sources, warehouse: Warehouse
) -> DataFrame:
    if not stored_days:
        return starting_stock(sources)
    if warehouse.read_state(_BALANCE_DAY) == str(stored_days[-1]):
        return warehouse.table(STOCK_BALANCE).read()
    return _latest_stock(
        starting_stock(sources), warehouse.table(STOCK_LEDGER).read(stored_days)
    )


def _extend_ledger(
    sources: Sources, initial_stock_df: DataFrame, date_filter: Column
) -> DataFrame:
    """Build new ledger rows. Unknown stores and products are dropped after aggregation, when far fewer rows remain."""
    ledger_df = build_stock_ledger(
        initial_stock_df, stock_movements(sources).filter(date_filter)
    )
    ledger_df = lookup_join(ledger_df, sources.products, "product_id", "left_semi")
    return lookup_join(ledger_df, sources.stores, "store_id", "left_semi")


def stock_with_replenishment(
    spark: SparkSession,
    source_dir: str,
    *,
    days: DayRange | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Write and return the stock ledger for the given days, or for the full history by default.

    An incremental run resumes from the stock stored for earlier days. Any missing days between those and the range are
    backfilled, so the ledger has no gaps. If a past day's input changes, rerun from that day through the latest.
    """
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    table = warehouse.table(STOCK_LEDGER)
    prior_days = []
    build_range = None
    if days:
        prior_days = _stored_days_through(table, days.first - timedelta(1))
        resume_date = (
            prior_days[-1] + timedelta(1)
            if prior_days
            else stock_movements(sources).agg(F.min("date")).first()[0]
        )
        build_range = DayRange(min(resume_date or days.first, days.first), days.last)
        log.info("building the stock ledger for %s", build_range)
    initial_stock_df = _stock_after(prior_days, sources, warehouse)
    warehouse.write_state(_BALANCE_DAY, None)
    table.replace(
        _extend_ledger(
            sources, initial_stock_df, optional_isin("date", build_range)
        ).dropna(subset="date"),
        build_range,
    )
    if days and (stored_days := _stored_days_through(table, days.last)):
        warehouse.table(STOCK_BALANCE).replace(
            _latest_stock(initial_stock_df, table.read(build_range))
        )
        warehouse.write_state(_BALANCE_DAY, str(stored_days[-1]))
    return table.read_audited(days)


def stock_on_day(
    spark: SparkSession, source_dir: str, *, day: date, layers_dir: str | None = None
) -> DataFrame:
    """Return the opening, closing and post-delivery stock for every store and product on ``day``.

    Resumes from the ledger in the ``layers_dir`` warehouse if given; otherwise computes from the first movement.
    """
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, layers_dir)
    prior_days = _stored_days_through(warehouse.table(STOCK_LEDGER), day - timedelta(1))
    date_filter = (
        DayRange(prior_days[-1] + timedelta(1), day).holds("date")
        if prior_days
        else col("date") <= day
    )
    stock_cols = ("opening_stock", "stock_quantity", "carried_stock")
    ledger_df = _extend_ledger(
        sources, _stock_after(prior_days, sources, warehouse), date_filter
    )
    latest_df = ledger_df.groupBy(*STORE_PRODUCT_KEY).agg(
        F.max(struct("date", *stock_cols)).alias("row")
    )
    products_df = repartition_for_explode(
        sources.products.select("product_id"), "product_id"
    )
    stores_df = sources.stores.select("store_id")
    store_products_df = partitioned_cross_join(
        products_df, stores_df, "store_id", stores_df.count()
    ).join(never_broadcast(latest_df), list(STORE_PRODUCT_KEY), "left")
    has_movement_on_day = col("row.date") == day
    carried_stock = coalesce_zero("row.carried_stock")
    stock_exprs = (
        when(has_movement_on_day, col("row")[name]).otherwise(carried_stock).alias(name)
        for name in stock_cols
    )
    return store_products_df.select(
        lit(day).alias("date"), *STORE_PRODUCT_KEY, *stock_exprs
    )
