"""Referential integrity checks for null and orphaned foreign keys."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, lit, when

from shelflift.functions.numbers import total
from shelflift.operators.stacking import union_by_name
from shelflift.sources import schemas
from shelflift.sources.raw import Sources


class ForeignKey(NamedTuple):
    """A column of ``table`` that references the column of the same name in ``target``."""

    table: str
    column: str
    target: str


FOREIGN_KEYS = (
    ForeignKey(schemas.SALES.name, "product_id", schemas.PRODUCTS.name),
    ForeignKey(schemas.SALES.name, "customer_id", schemas.CUSTOMERS.name),
    ForeignKey(schemas.SALES.name, "store_id", schemas.STORES.name),
    ForeignKey(schemas.STORES.name, "city", schemas.CITIES.name),
    ForeignKey(schemas.PLAN.name, "product_id", schemas.PRODUCTS.name),
    ForeignKey(schemas.BUDGET_LOG.name, "campaign_id", schemas.PLAN.name),
    ForeignKey(schemas.ADS.name, "product_id", schemas.PRODUCTS.name),
    ForeignKey(schemas.ADS.name, "campaign_id", schemas.PLAN.name),
    ForeignKey(schemas.ADS.name, "ad_group", schemas.CUSTOMERS.name),
)


def audit_foreign_key(
    foreign_key: ForeignKey, child_df: DataFrame, parent_df: DataFrame
) -> DataFrame:
    """Return a single row with the foreign key's null and orphan counts.

    Uses a union and one aggregation by key instead of a join, so frequent keys are partially aggregated
    before the shuffle and the parent key does not have to be unique.
    """
    key_counts = (
        union_by_name(
            [
                child_df.selectExpr(
                    f"{foreign_key.column} AS value", "1 AS uses", "false AS is_known"
                ),
                parent_df.selectExpr(
                    f"{foreign_key.column} AS value", "0 AS uses", "true AS is_known"
                ),
            ]
        )
        .groupBy("value")
        .agg(expr("sum(uses) AS uses"), expr("bool_or(is_known) AS is_known"))
    )
    is_orphan = expr("value IS NOT NULL AND NOT is_known")
    return key_counts.agg(
        lit(foreign_key.table).alias("table_name"),
        lit(foreign_key.column).alias("column_name"),
        total("uses").alias("row_cnt"),
        total(when(col("value").isNull(), col("uses"))).alias("null_rows"),
        total(when(is_orphan, col("uses"))).alias("unknown_rows"),
        count_if(is_orphan).alias("unknown_values"),
    )


def audit_foreign_keys(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    return union_by_name(
        audit_foreign_key(fk, tables[fk.table], tables[fk.target])
        for fk in foreign_keys
    )


def link_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the rows with null or orphaned values for each foreign key in the source tables."""
    sources = Sources(spark, source_dir)
    table_names = {name for fk in FOREIGN_KEYS for name in (fk.table, fk.target)}
    return audit_foreign_keys(
        {name: sources.read(schemas.SOURCE_TABLES[name]) for name in table_names}
    )
