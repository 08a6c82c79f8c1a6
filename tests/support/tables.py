"""Source row factories with defaults, so each test specifies only the relevant values."""

from collections.abc import Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelflift.sources.schemas import SOURCE_TABLES, TableSpec


def day(day_number: int) -> date:
    """Return the given day of March 2025. Values outside 1-31 roll over into earlier or later months."""
    return date(2025, 3, 1) + timedelta(day_number - 1)


def product(
    product_id: int, retail_price: float | None = 10.0, **values: object
) -> dict:
    return {
        "product_id": product_id,
        "retail_price": retail_price,
        "cost": 4.0,
        **values,
    }


def make_sale(
    day_number: int, product_id: int | None = 1, items: int | None = 1, **values: object
) -> dict:
    return {
        "sale_date": day(day_number),
        "order_id": 1,
        "customer_id": 1,
        "store_id": 1,
        "product_id": product_id,
        "number_of_items": items,
        "purchase_type": "instore",
        "loaded_at": datetime.combine(day(day_number + 1), datetime.min.time()),
        **values,
    }


def planned(
    campaign_id: int,
    start_day: int,
    end_day: int,
    product_id: int = 1,
    **values: object,
) -> dict:
    return {
        "campaign_id": campaign_id,
        "campaign_name": f"Campaign {campaign_id}",
        "campaign_type": "Seasonal",
        "start_date": day(start_day),
        "end_date": day(end_day),
        "estimated_budget": 900,
        "approved_budget": 1000,
        "real_spent_budget": 800,
        "product_id": product_id,
        "discount": 0.1,
        "estimated_sales_increase": 20.0,
        **values,
    }


def entry(
    day_number: int,
    spent: int | None,
    product_ids: list | None = None,
    **values: object,
) -> dict:
    return {
        "budget_id": 1,
        "date": day(day_number),
        "campaign_id": 1,
        "activity": "Flyer Launch",
        "spent": spent,
        "product_id_list": product_ids,
        "product_list_len": len(product_ids or ()),
        "agency_or_specialist": "north",
        **values,
    }


def ad(day_number: int, cost: float | None, **values: object) -> dict:
    return {
        "date": day(day_number),
        "campaign_id": 1,
        "product_id": 1,
        "ad_group": 1,
        "cost": cost,
        "ads_campaign_type": "email-ads",
        "agency_or_specialist": "north",
        **values,
    }


def write_rows(spec: TableSpec, rows: list[dict], path: Path) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(spec.schema)), path)


def write_sources(source_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    assert set(tables) <= set(SOURCE_TABLES)
    for name, spec in SOURCE_TABLES.items():
        write_rows(spec, tables.get(name, []), Path(spec.path_in(str(source_dir))))
    return str(source_dir)


def create_dataframe(spark: SparkSession, ddl: str, rows: list[tuple]) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first and floats rounded to six decimal places."""
    rows = (df.select(*columns) if columns else df).collect()
    rounded_rows = [
        tuple(round(value, 6) if isinstance(value, float) else value for value in row)
        for row in rows
    ]
    return sorted(
        rounded_rows, key=lambda row: [(value is not None, value) for value in row]
    )


def list_data_files(directory: str) -> set[Path]:
    """List Parquet part files. Each write uses new file names, so equal sets mean nothing was rewritten."""
    return set(Path(directory).rglob("part-*.parquet"))
