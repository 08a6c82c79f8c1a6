"""Jobs that build all three daily layers: a nightly single-day run and a resumable date-range backfill."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from shelflift.functions.dates import DayRange, partition_id
from shelflift.functions.numbers import total, sum_columns
from shelflift.layers.combined import COMBINED_LAYER, store_combined_layer
from shelflift.layers.costs import COST_LAYER, store_cost_layer
from shelflift.layers.sales import SALES_LAYER, store_sales_layer
from shelflift.operators.stacking import union_tables
from shelflift.operators.tiles import TILE, Tiles, count_rows_per_day
from shelflift.plans.progress import resumable
from shelflift.session import run_concurrently
from shelflift.sources.raw import Sources
from shelflift.sources.warehouse import Warehouse

DEFAULT_JOB_DATE = date(2025, 3, 20)

# Maps each layer to the amount column summed in its audit.
_AUDITED_AMOUNTS = {
    SALES_LAYER: "total_price",
    COST_LAYER: "cost_ad_total",
    COMBINED_LAYER: "total_price",
}

StepRunner = Callable[[str, Callable[[], object]], object]


def _run_unconditionally(_step: str, action: Callable[[], object]) -> object:
    return action()


def write_layers(
    sources: Sources,
    warehouse: Warehouse,
    days: DayRange,
    run: StepRunner = _run_unconditionally,
) -> None:
    """Write the sales and cost layers concurrently, then build the combined layer from them if both succeed."""
    run_concurrently(
        warehouse.spark,
        partial(
            run,
            f"{SALES_LAYER.name} {days}",
            partial(store_sales_layer, sources, warehouse, days),
        ),
        partial(
            run,
            f"{COST_LAYER.name} {days}",
            partial(store_cost_layer, sources, warehouse, days),
        ),
    )
    run(
        f"{COMBINED_LAYER.name} {days}",
        partial(store_combined_layer, sources, warehouse, days, warehouse),
    )


def nightly_warehouse_run(
    spark: SparkSession,
    source_dir: str,
    *,
    job_date: date = DEFAULT_JOB_DATE,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Rebuild one day in all three layers and return one audit row per layer."""
    warehouse = Warehouse(spark, warehouse_dir)
    day = DayRange.single(job_date)
    write_layers(Sources(spark, source_dir), warehouse, day)
    audits = {
        spec.name: warehouse.table(spec)
        .read(day)
        .agg(count("*").alias("row_cnt"), total(amount_col).alias("amount"))
        for spec, amount_col in _AUDITED_AMOUNTS.items()
    }
    audit_df = union_tables(audits).withColumn("date", lit(job_date))
    return audit_df.select(
        "table_name",
        "date",
        partition_id("date").alias("partition_id"),
        "row_cnt",
        "amount",
    )


def warehouse_backfill(
    spark: SparkSession,
    source_dir: str,
    *,
    days: DayRange | None = None,
    days_per_step: int = 366,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Backfill the three layers and return row and distinct product counts per layer and day.

    ``days`` defaults to the first through the last sale date. If interrupted, rerunning with the same arguments
    resumes from the unfinished steps. A smaller ``days_per_step`` loses less work on failure but runs more Spark jobs.
    """
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    days = days or sources.sale_days
    with resumable(warehouse, "layers", source_dir, days) as progress:
        for step_days in days.split(days_per_step):
            write_layers(sources, warehouse, step_days, progress.run)
    return union_tables(
        {
            spec.name: _count_per_day(warehouse.table(spec).read(days))
            for spec in _AUDITED_AMOUNTS
        }
    )


def _count_per_day(df: DataFrame) -> DataFrame:
    """Count rows and distinct products per day. Each (date, product) is in one tile, so tile counts are additive."""
    tiled = Tiles(df.sparkSession, count_rows_per_day(df), "product_id").deal(df)
    product_counts = tiled.groupBy(TILE, "date", "product_id").agg(
        count("*").alias("row_cnt")
    )
    return product_counts.groupBy("date").agg(
        *sum_columns("row_cnt"), count("product_id").alias("product_cnt")
    )
