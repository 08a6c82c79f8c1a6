"""Table specs, schema validation, and the schemas of all source tables."""

import posixpath
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from shelflift.errors import SchemaMismatchError

# (actual, expected) type pairs that can be cast losslessly.
_WIDENINGS = {("int", "bigint"), ("int", "double"), ("float", "double")}


@dataclass(frozen=True)
class TableSpec:
    """A table's name, DDL schema, partition column and merge key.

    If ``split_by`` is set, each partition is subpartitioned by that column.
    """

    name: str
    ddl: str
    partition_by: str | None = None
    key: tuple[str, ...] = ()
    split_by: str | None = None

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def folder_columns(self) -> list[str]:
        return [name for name in (self.partition_by, self.split_by) if name]

    def path_in(self, base_dir: str) -> str:
        """Return the table path. Sources and warehouses share a layout, so a loaded warehouse can serve as a source."""
        return posixpath.join(base_dir, f"{self.name}.parquet")

    def conform(self, df: DataFrame) -> DataFrame:
        """Validate ``df``, then reorder and cast its columns to match the schema.

        A schema mismatch raises immediately. A null in a NOT NULL column fails only when an action evaluates it.
        """
        self.check_columns(df)
        return df.selectExpr(*map(self.checked_value, self.columns))

    def check_columns(self, df: DataFrame) -> None:
        """Raise ``SchemaMismatchError`` for missing columns, unexpected columns or incompatible types."""
        actual_types = dict(df.dtypes)
        errors = [
            f"unexpected column {name}"
            for name in actual_types
            if name not in self.columns
        ]
        for field in self.schema:
            expected = field.dataType.simpleString()
            actual = actual_types.get(field.name)
            if actual is None:
                errors.append(f"missing column {field.name}")
            elif (
                actual not in (expected, "void")
                and (actual, expected) not in _WIDENINGS
            ):
                errors.append(f"{field.name} is {actual}, not {expected}")
        if errors:
            raise SchemaMismatchError(
                f"rows do not fit {self.name}: {'; '.join(errors)}"
            )

    def checked_value(self, column: str) -> str:
        """Return a SQL expression that casts a column to its declared type and enforces NOT NULL."""
        field = self.schema[column]
        expr = f"CAST(`{field.name}` AS {field.dataType.simpleString()})"
        if not field.nullable:
            expr = f"coalesce({expr}, raise_error('{self.name}.{field.name} must not be null'))"
        return f"{expr} AS `{field.name}`"


PRODUCTS = TableSpec(
    "dim_product",
    """product_id bigint NOT NULL, product_name string, cost double, category string, brand string,
    retail_price double, sku string""",
    key=("product_id",),
)

CUSTOMERS = TableSpec(
    "dim_customer",
    """customer_id bigint NOT NULL, home_address string, longitude double, latitude double, email string,
    age bigint, gender string, account_created_date date, is_vip_membership bigint, family_size bigint,
    occupation string, annual_salary_estimate bigint, ad_group bigint""",
    key=("customer_id",),
)

STORES = TableSpec(
    "dim_store",
    """store_id bigint NOT NULL, store_name string, address string, city string, province string,
    lat double, long double, population bigint""",
    key=("store_id",),
)

CITIES = TableSpec("dim_city", "city string NOT NULL, lat double, long double")

SALES = TableSpec(
    "dwd_sale",
    """sale_date date NOT NULL, customer_id bigint, order_id bigint NOT NULL, store_id bigint,
    product_id bigint, number_of_items bigint, purchase_type string, loaded_at timestamp_ntz NOT NULL""",
    partition_by="sale_date",
)

PLAN = TableSpec(
    "dwd_campaign",
    """campaign_id bigint NOT NULL, campaign_name string NOT NULL, campaign_type string NOT NULL,
    start_date date NOT NULL, end_date date NOT NULL, estimated_budget bigint NOT NULL,
    approved_budget bigint NOT NULL, real_spent_budget bigint NOT NULL, product_id bigint NOT NULL,
    discount double, estimated_sales_increase double NOT NULL""",
    key=("campaign_id", "product_id"),
)

BUDGET_LOG = TableSpec(
    "budget_log",
    """budget_id bigint NOT NULL, date date NOT NULL, campaign_id bigint NOT NULL, activity string,
    spent bigint, estimated_budget bigint, product_id_list array<bigint>, product_list_len bigint,
    agency_or_specialist string""",
)

ADS = TableSpec(
    "dwd_ads",
    """date date NOT NULL, ad_group bigint, product_id bigint, impressions bigint, clicks bigint, cpc double,
    conversions bigint, cost double, campaign_id bigint, ads_campaign_type string,
    agency_or_specialist string""",
)

WEB_USERS = TableSpec(
    "web_users",
    """id bigint NOT NULL, created_at timestamp_ntz NOT NULL, traffic_source string, age bigint,
    gender string, country string, state string, city string, user_geom string""",
    key=("id",),
)

WEB_EVENTS = TableSpec(
    "web_events",
    """event_id bigint NOT NULL, user_id bigint, created_at timestamp_ntz NOT NULL, traffic_source string,
    event_type string, uri string""",
)

WEB_ORDERS = TableSpec(
    "web_orders",
    """order_id bigint NOT NULL, user_id bigint, status string, num_of_item bigint,
    created_at timestamp_ntz NOT NULL""",
    key=("order_id",),
)

WEB_ORDER_ITEMS = TableSpec(
    "web_order_items",
    """order_id bigint NOT NULL, user_id bigint, product_id bigint, sale_price double, status string,
    created_at timestamp_ntz NOT NULL""",
)

OPENING_STOCK = TableSpec(
    "stock_opening",
    "store_id bigint NOT NULL, product_id bigint NOT NULL, stock_quantity bigint",
    key=("store_id", "product_id"),
)

STOCK_DELIVERIES = TableSpec(
    "stock_delivery",
    "delivery_id bigint NOT NULL, delivery_date date NOT NULL, store_id bigint, product_id bigint, quantity bigint",
)

MARKETPLACE_SALES = TableSpec(
    "marketplace_sale",
    "sale_date date NOT NULL, product_id bigint, number_of_items bigint",
)

DIMENSIONS = (PRODUCTS, CUSTOMERS, STORES, CITIES)
RETAIL_FACTS = (
    SALES,
    PLAN,
    BUDGET_LOG,
    ADS,
    OPENING_STOCK,
    STOCK_DELIVERIES,
    MARKETPLACE_SALES,
)
WEB_TABLES = (WEB_USERS, WEB_EVENTS, WEB_ORDERS, WEB_ORDER_ITEMS)
SOURCE_TABLES = {spec.name: spec for spec in (*DIMENSIONS, *RETAIL_FACTS, *WEB_TABLES)}
