"""Explode records with product arrays into one row per product."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, arrays_zip, explode_outer, posexplode

from shelflift.functions.numbers import coalesce_zero
from shelflift.functions.vocabulary import CAMPAIGN_HEADER_DDL
from shelflift.session import cached
from shelflift.sources.csv_files import export_csv, read_csv
from shelflift.sources.raw import Sources
from shelflift.sources.schemas import TableSpec
from shelflift.sources.warehouse import Warehouse

BUDGET_DETAIL = TableSpec(
    "dwd_budget",
    """budget_id bigint NOT NULL, date date NOT NULL, campaign_id bigint NOT NULL, activity string,
    spent bigint, estimated_budget bigint, product_id bigint, product_list_len bigint,
    agency_or_specialist string""",
    partition_by="date",
)

# A campaign's plan arrives as numbered sheets, each with parallel arrays of products and discounts.
RAGGED_CAMPAIGN_SHEETS = TableSpec(
    "ragged_campaign_sheets",
    f"""campaign_id bigint NOT NULL, sheet bigint, {CAMPAIGN_HEADER_DDL}, estimated_sales_increase double,
    product_ids array<bigint>, discounts array<double>""",
)


def list_length(column: str) -> Column:
    """Return the array length including null elements, or 0 for a null array."""
    return coalesce_zero(array_size(column)).cast("bigint")


def explode_budget_lists(budget_log: DataFrame) -> DataFrame:
    """Return one row per entry and product. A null or empty product list yields one row with a null product."""
    exploded = budget_log.withColumn("product_id", explode_outer("product_id_list"))
    return exploded.selectExpr(*BUDGET_DETAIL.columns)


def split_campaign_sheets(sheets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the plan rows of valid sheets, and the sheets whose product and discount arrays differ in length.

    Mismatched arrays are never padded, because there is no way to tell which product is missing its discount.
    """
    is_valid = list_length("product_ids") == list_length("discounts")
    entries = sheets.filter(is_valid).select(
        "*",
        list_length("product_ids").alias("product_list_len"),
        posexplode(arrays_zip("product_ids", "discounts")).alias("position", "entry"),
    )
    plan_rows = entries.selectExpr(
        *sheets.drop("product_ids", "discounts").columns,
        "CAST(position AS bigint) AS position",
        "entry.product_ids AS product_id",
        "entry.discounts AS discount",
        "product_list_len",
    )
    return plan_rows, sheets.filter(~is_valid)


def export_campaign_plan(
    sheets: DataFrame, warehouse: Warehouse, target_dir: str
) -> DataFrame:
    """Quarantine sheets with mismatched array lengths, export the valid plan rows as CSV, and read them back."""
    with cached(RAGGED_CAMPAIGN_SHEETS.conform(sheets)) as cached_sheets:
        plan_rows, invalid_sheets = split_campaign_sheets(cached_sheets)
        warehouse.table(RAGGED_CAMPAIGN_SHEETS).replace(invalid_sheets)
        export_csv(plan_rows, target_dir)
    return read_csv(warehouse.spark, target_dir, plan_rows.schema)


def load_campaign_sheets(
    spark: SparkSession,
    source_dir: str,
    *,
    target_dir: str,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Convert Parquet campaign sheets to CSV plan rows, rejecting sheets with mismatched array lengths."""
    sheets = spark.read.schema(RAGGED_CAMPAIGN_SHEETS.ddl).parquet(source_dir)
    return export_campaign_plan(sheets, Warehouse(spark, warehouse_dir), target_dir)


def budget_list_split(
    spark: SparkSession, source_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the budget log with one row per entry and product, overwriting the date partitions present in the log."""
    table = Warehouse(spark, warehouse_dir).table(BUDGET_DETAIL)
    table.replace_present(explode_budget_lists(Sources(spark, source_dir).budget_log))
    return table.read_audited()
