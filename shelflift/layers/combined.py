"""The combined daily layer: sales and campaign costs for every product and day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, struct, when

from shelflift.functions.dates import DayRange
from shelflift.functions.numbers import discounted, coalesce_zero, sums
from shelflift.functions.vocabulary import (
    ACTIVITY_COSTS,
    AD_MEASURES,
    CAMPAIGN_HEADER,
    CAMPAIGN_HEADER_DDL,
    PLAN_TERMS,
    ddl,
)
from shelflift.layers.costs import COST_LAYER, build_cost_layer
from shelflift.layers.dimensions import select_product_columns, with_totals
from shelflift.layers.sales import SALES_LAYER
from shelflift.operators.joins import never_broadcast
from shelflift.operators.tiles import TILE, Tiles, count_rows_per_day
from shelflift.sources.raw import Sources
from shelflift.sources.schemas import TableSpec
from shelflift.sources.warehouse import Table, Warehouse

_MEASURES = (*ACTIVITY_COSTS, *AD_MEASURES)
_PRICES = ("retail_price", "retail_cost")
_PRODUCT_DAY_KEY = ["date", "product_id", TILE]
_SALES_KEY = (*_PRODUCT_DAY_KEY, "purchase_type")

# More days per tile means fewer copies of the products to shuffle, but more output files per day.
_MIN_DAYS_PER_TILE = 8

COMBINED_LAYER = TableSpec(
    "campaign_cost_sale_product_daily",
    f"""date date NOT NULL, product_id bigint NOT NULL, purchase_type string, product_name string,
    category string, brand string, number_of_items bigint, retail_price double, retail_cost double,
    total_price double, total_cost double, campaign_id bigint, {CAMPAIGN_HEADER_DDL}, discount double,
    estimated_sales_increase double, count_product bigint, {ddl(_MEASURES, "double")},
    retail_discount_price double, total_discount_price double""",
    partition_by="date",
    key=("date", "product_id", "purchase_type", "campaign_id"),
)


def roll_up_costs(cost_layer: DataFrame) -> DataFrame:
    """Sum the cost layer over agencies and ad groups, into one ``campaign`` struct per day, product and campaign."""
    plan_columns = ("campaign_id", *CAMPAIGN_HEADER, *PLAN_TERMS, "count_product")
    measure_aggs = [
        F.expr(f"CAST(sum({name}) AS double) AS {name}") for name in _MEASURES
    ]
    cost_totals = cost_layer.groupBy("date", "product_id", *plan_columns).agg(
        *measure_aggs
    )
    return cost_totals.select(
        "date", "product_id", struct(*plan_columns, *_MEASURES).alias("campaign")
    )


def with_revenue(df: DataFrame) -> DataFrame:
    """Fill null totals with 0 and add the discounted prices, which are null when there is no discount."""
    filled = df.withColumns(
        {
            name: coalesce_zero(name)
            for name in ("number_of_items", "total_price", "total_cost")
        }
    )
    return filled.withColumns(
        {
            "retail_discount_price": discounted(col("retail_price"), col("discount")),
            "total_discount_price": discounted(col("total_price"), col("discount")),
        }
    )


def build_product_tiles(products: DataFrame, sales: DataFrame, days: DayRange) -> Tiles:
    """Build tiles sized by the product count plus the sales row count for each day."""
    product_count = products.count()
    daily_sales_counts = count_rows_per_day(sales)
    rows_per_day = {day: product_count + daily_sales_counts.get(day, 0) for day in days}
    return Tiles(products.sparkSession, rows_per_day, "product_id", _MIN_DAYS_PER_TILE)


def build_product_day_grid(
    products: DataFrame,
    daily_sales: DataFrame,
    cost_layer: DataFrame,
    days: DayRange,
    tiles: Tiles,
) -> DataFrame:
    """Left-join sales and costs to every product and day. Costs repeat per purchase type, and sales per campaign.

    ``daily_sales`` must be partitioned by ``tiles`` with one row per day, product and purchase type. Costs are also
    pre-aggregated, so best sellers do not skew the joins. Product-day rows are generated within their tiles and are
    never reshuffled.

    Most rows have no campaign, so they hold one null struct instead of forty null columns until
    :func:`project_combined_layer` flattens it.
    """
    costs = tiles.deal(roll_up_costs(cost_layer.filter(days.holds("date"))))
    return (
        tiles.repeat_daily(select_product_columns(products))
        .join(never_broadcast(daily_sales), _PRODUCT_DAY_KEY, "left")
        .join(never_broadcast(costs), _PRODUCT_DAY_KEY, "left")
    )


def project_combined_layer(grid: DataFrame) -> DataFrame:
    """Project :func:`build_product_day_grid` output to the layer schema, computing totals at list price if absent."""
    flattened = grid.select("*", "campaign.*")
    grid_with_totals = (
        flattened if "total_price" in flattened.columns else with_totals(flattened)
    )
    return with_revenue(grid_with_totals).selectExpr(*COMBINED_LAYER.columns)


def _build_grid_from_sources(sources: Sources, days: DayRange) -> DataFrame:
    lines = sources.lines.filter(days.holds("date"))
    tiles = build_product_tiles(sources.products, lines, days)
    daily_sales = tiles.deal(lines).groupBy(*_SALES_KEY).agg(*sums("number_of_items"))
    cost_layer = build_cost_layer(sources.plan, sources.budget_log, sources.ads, days)
    return build_product_day_grid(
        sources.products, daily_sales, cost_layer, days, tiles
    )


def _repartition_stored_sales(stored_sales: DataFrame, tiles: Tiles) -> DataFrame:
    """Repartition sales by tile. To reduce shuffle size, derivable totals are nulled out and recomputed afterwards."""
    total_price, total_cost = (col("number_of_items") * col(name) for name in _PRICES)
    derived_totals = {"total_price": total_price, "total_cost": total_cost}
    flagged = stored_sales.withColumn(
        "is_plain",
        total_price.eqNullSafe(col("total_price"))
        & total_cost.eqNullSafe(col("total_cost")),
    )
    is_derivable = col("is_plain")
    repartitioned = tiles.deal(
        flagged.withColumns(
            {name: when(~is_derivable, col(name)) for name in derived_totals}
        )
    )
    return repartitioned.withColumns(
        {
            name: when(is_derivable, expr).otherwise(col(name))
            for name, expr in derived_totals.items()
        }
    )


def _build_grid_from_layers(
    products: DataFrame, layers: Warehouse, days: DayRange
) -> DataFrame:
    """Build the grid from stored layers, preserving stored prices and totals. Current list prices are only a fallback."""
    stored_price_aggs = [avg(price).alias(f"booked_{price}") for price in _PRICES]
    stored_sales = layers.table(SALES_LAYER).read(days)
    tiles = build_product_tiles(products, stored_sales, days)
    grouped_sales = _repartition_stored_sales(stored_sales, tiles).groupBy(*_SALES_KEY)
    daily_sales = grouped_sales.agg(
        *sums("number_of_items", "total_price", "total_cost"), *stored_price_aggs
    )
    grid = build_product_day_grid(
        products, daily_sales, layers.table(COST_LAYER).read(days), days, tiles
    )
    grid = grid.withColumns(
        {price: coalesce(f"booked_{price}", price) for price in _PRICES}
    )
    return grid.drop(*(f"booked_{price}" for price in _PRICES))


def combine_sources(sources: Sources, days: DayRange) -> DataFrame:
    """Build the combined layer directly from the source tables, without writing to the warehouse."""
    return project_combined_layer(_build_grid_from_sources(sources, days))


def store_combined_layer(
    sources: Sources,
    warehouse: Warehouse,
    days: DayRange,
    layers: Warehouse | None = None,
) -> Table:
    """Overwrite the partitions for ``days``, reading sales and costs from ``layers`` if given, else from the sources."""
    grid = (
        _build_grid_from_layers(sources.products, layers, days)
        if layers
        else _build_grid_from_sources(sources, days)
    )
    table = warehouse.table(COMBINED_LAYER)
    table.replace(project_combined_layer(grid), days, arranged=True)
    return table


def campaign_cost_sale_product_daily(
    spark: SparkSession,
    source_dir: str,
    *,
    days: DayRange | None = None,
    layers_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Write the combined layer for the given days (default: the full sales date range) and return its rows.

    If ``layers_dir`` is set, the sales and cost layers are read from that warehouse, so later list price changes
    do not restate historical revenue.
    """
    sources = Sources(spark, source_dir)
    layers = Warehouse(spark, layers_dir) if layers_dir else None
    days = days or sources.sale_days
    return store_combined_layer(
        sources, Warehouse(spark, warehouse_dir), days, layers
    ).read_audited(days)
