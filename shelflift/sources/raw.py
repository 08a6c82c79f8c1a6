"""Read the source tables in a folder using their declared schemas."""

from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelflift.errors import InvalidInputError
from shelflift.functions.dates import DayRange, timestamp_ntz_lit
from shelflift.sources import files, schemas
from shelflift.sources.schemas import TableSpec


@dataclass
class Sources:
    """Source tables stored at ``<folder>/<name>.parquet``, each a single file or an optionally partitioned folder.

    A table's file listing is cached on first access, so a job sees a consistent snapshot of it. If
    ``loaded_before`` is set, sale lines loaded into the warehouse at or after that time are filtered out.
    """

    spark: SparkSession
    folder: str
    loaded_before: datetime | None = None

    def read(self, spec: TableSpec) -> DataFrame:
        df = self.spark.read.schema(spec.ddl).parquet(spec.path_in(self.folder))
        return df.selectExpr(*spec.columns)

    def stored_bytes(self, spec: TableSpec) -> int:
        return files.size(self.spark, spec.path_in(self.folder))

    @cached_property
    def sales(self) -> DataFrame:
        """Point-of-sale and online order lines."""
        lines = self.read(schemas.SALES)
        if self.loaded_before is None:
            return lines
        return lines.filter(col("loaded_at") < timestamp_ntz_lit(self.loaded_before))

    @cached_property
    def lines(self) -> DataFrame:
        """Sale lines with ``sale_date`` renamed to ``date``, matching the other dated tables."""
        return self.sales.withColumnRenamed("sale_date", "date")

    @cached_property
    def sale_days(self) -> DayRange:
        """The inclusive date range from the first sale to the last, used as the default for dense tables."""
        min_date, max_date = self.sales.agg(
            F.min("sale_date"), F.max("sale_date")
        ).first()
        if min_date is None:
            raise InvalidInputError(
                f"{schemas.SALES.name} is empty, so the days to work on must be given"
            )
        return DayRange(min_date, max_date)

    @cached_property
    def plan(self) -> DataFrame:
        """The campaign plan, with one row per campaign and planned product."""
        return self.read(schemas.PLAN)

    @cached_property
    def products(self) -> DataFrame:
        return self.read(schemas.PRODUCTS)

    @cached_property
    def customers(self) -> DataFrame:
        return self.read(schemas.CUSTOMERS)

    @cached_property
    def stores(self) -> DataFrame:
        return self.read(schemas.STORES)

    @cached_property
    def cities(self) -> DataFrame:
        return self.read(schemas.CITIES)

    @cached_property
    def budget_log(self) -> DataFrame:
        return self.read(schemas.BUDGET_LOG)

    @cached_property
    def ads(self) -> DataFrame:
        return self.read(schemas.ADS)

    @cached_property
    def opening_stock(self) -> DataFrame:
        return self.read(schemas.OPENING_STOCK)

    @cached_property
    def stock_deliveries(self) -> DataFrame:
        return self.read(schemas.STOCK_DELIVERIES)

    @cached_property
    def marketplace_lines(self) -> DataFrame:
        """Third-party marketplace sale lines, with ``sale_date`` renamed to ``date``."""
        return self.read(schemas.MARKETPLACE_SALES).withColumnRenamed(
            "sale_date", "date"
        )

    @cached_property
    def web_users(self) -> DataFrame:
        return self.read(schemas.WEB_USERS)

    @cached_property
    def web_events(self) -> DataFrame:
        return self.read(schemas.WEB_EVENTS)

    @cached_property
    def web_orders(self) -> DataFrame:
        return self.read(schemas.WEB_ORDERS)

    @cached_property
    def web_order_items(self) -> DataFrame:
        return self.read(schemas.WEB_ORDER_ITEMS)
