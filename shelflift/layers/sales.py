"""The daily sales layer: order lines aggregated, priced and enriched with dimension attributes."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from shelflift.functions.dates import DayRange, optional_isin
from shelflift.functions.numbers import sums
from shelflift.layers.dimensions import (
    get_city_coordinates,
    select_product_columns,
    with_totals,
)
from shelflift.operators.joins import fits_broadcast, lookup_join
from shelflift.operators.keys import require_unique_ids
from shelflift.operators.tiles import TILE, Tiles, count_rows_per_day
from shelflift.sources import schemas
from shelflift.sources.raw import Sources
from shelflift.sources.schemas import TableSpec
from shelflift.sources.warehouse import Table, Warehouse

SALES_LAYER = TableSpec(
    "sale_customer_product_daily",
    """date date NOT NULL, product_id bigint, purchase_type string, product_name string, category string,
    brand string, order_id bigint NOT NULL, number_of_items bigint, retail_price double, retail_cost double,
    total_price double, total_cost double, customer_id bigint, home_address string, customer_long double,
    customer_lat double, email string, age bigint, gender string, account_created_date date,
    is_vip_membership bigint, family_size bigint, occupation string, annual_salary_estimate bigint,
    ad_group bigint, store_id bigint, store_name string, store_address string, city string, province string,
    store_lat double, store_long double, city_population bigint, city_lat double, city_long double""",
    partition_by="date",
    key=("date", "product_id", "customer_id", "store_id", "order_id", "purchase_type"),
)

_CUSTOMER_COLUMN_NAMES = {"longitude": "customer_long", "latitude": "customer_lat"}
_STORE_COLUMN_NAMES = {
    "address": "store_address",
    "lat": "store_lat",
    "long": "store_long",
    "population": "city_population",
}


def select_dimension_columns(sources: Sources) -> dict[TableSpec, DataFrame]:
    """Select the columns that each dimension adds to the layer. Stores include their city's coordinates."""
    stores = sources.stores.withColumnsRenamed(_STORE_COLUMN_NAMES)
    return {
        schemas.PRODUCTS: select_product_columns(sources.products),
        schemas.CUSTOMERS: sources.customers.withColumnsRenamed(_CUSTOMER_COLUMN_NAMES),
        schemas.STORES: lookup_join(
            stores, get_city_coordinates(sources.cities), "city"
        ),
    }


def store_sales_layer(
    sources: Sources, warehouse: Warehouse, days: Collection[date] | None
) -> Table:
    """Overwrite the sales layer's partitions for ``days``, or the whole table if ``days`` is None.

    Duplicate dimension ids would inflate revenue, so they fail the job. A missing dimension row yields nulls and
    never drops a sale.

    Only the narrow order lines are shuffled, and only once. They are aggregated, enriched and written within their
    tiles, so wide rows are never sorted.
    """
    dimensions = select_dimension_columns(sources)
    require_unique_ids(
        {spec.name: dim_df.select(*spec.key) for spec, dim_df in dimensions.items()}
    )
    small_dims = [
        spec
        for spec in dimensions
        if fits_broadcast(sources.spark, sources.stored_bytes(spec))
    ]
    dimensions |= {spec: broadcast(dimensions[spec]) for spec in small_dims}
    lines = sources.lines.filter(optional_isin("date", days))
    tiles = Tiles(sources.spark, count_rows_per_day(lines), "order_id")
    sales = (
        tiles.deal(lines).groupBy(TILE, *SALES_LAYER.key).agg(*sums("number_of_items"))
    )
    # Customers, the widest dimension, are always joined within the tiles and last, which leaves the rows in date order.
    broadcast_dims = [spec for spec in small_dims if spec != schemas.CUSTOMERS]
    for spec in (schemas.PRODUCTS, schemas.STORES, schemas.CUSTOMERS):
        if spec not in broadcast_dims:
            sales = tiles.attach(sales, lines, dimensions[spec], *spec.key)
    for spec in broadcast_dims:
        sales = lookup_join(sales, dimensions[spec], spec.key)
    table = warehouse.table(SALES_LAYER)
    table.replace(with_totals(sales.drop(TILE)), days, arranged=True)
    return table


def sale_customer_product_daily(
    spark: SparkSession,
    source_dir: str,
    *,
    days: DayRange | None = None,
    warehouse_dir: str | None = None
) -> DataFrame:
    """Write the sales layer for the given days (all by default) and return the stored rows."""
    table = store_sales_layer(
        Sources(spark, source_dir), Warehouse(spark, warehouse_dir), days
    )
    return table.read_audited(days)
