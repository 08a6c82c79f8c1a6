"""Load sales and dimensions from CSV files, and export tables as CSV."""

import posixpath
import re
from contextlib import ExitStack
from dataclasses import replace
from datetime import date
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    char_length,
    coalesce,
    col,
    expr,
    inline,
    lit,
    struct,
    to_csv,
)

from shelflift.errors import InvalidInputError, ConfigurationError
from shelflift.functions.numbers import total, sum_columns
from shelflift.operators.joins import broadcast_if_small, lookup_join
from shelflift.operators.keys import require_unique_ids
from shelflift.operators.stacking import union_by_name, union_tables
from shelflift.session import cached, run_concurrently, create_local_dataframe
from shelflift.sources import schemas
from shelflift.sources.csv_files import (
    RAW_RECORD,
    CsvFile,
    export_csv,
    inspect_files,
    read_csv,
)
from shelflift.sources.raw import Sources
from shelflift.sources.schemas import TableSpec
from shelflift.sources.warehouse import Table, Warehouse

LOADED_SALES = replace(
    schemas.SALES, ddl=f"{schemas.SALES.ddl}, delivery string NOT NULL"
)

# A rejected record may have no parsable date, so the quarantine table is partitioned by delivery.
REJECTED_SALE_RECORDS = TableSpec(
    "rejected_sale_records",
    f"delivery string NOT NULL, file string, sale_date date, {RAW_RECORD} string NOT NULL",
    partition_by="delivery",
)

_PARSED_SALE_RECORDS = TableSpec(
    "parsed_sale_records",
    f"""{schemas.SALES.ddl.replace(' NOT NULL', '')}, {RAW_RECORD} string, file string, delivery string,
    is_unfit boolean""",
)


def _is_invalid_record(spec: TableSpec) -> Column:
    """Check whether a record failed to parse or has a null in a non-nullable column."""
    null_checks = (
        col(field.name).isNull() for field in spec.schema if not field.nullable
    )
    return reduce(or_, null_checks, col(RAW_RECORD).isNotNull())


def load_sales(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    table_name: str = schemas.SALES.name,
    delivery: str | None = None,
) -> DataFrame:
    """Load a directory of sales CSV files, quarantine invalid records, and return a daily load summary.

    Rows are tagged with their delivery, and a load replaces only rows from the same delivery. By default each file is
    its own delivery, identified by name and content regardless of directory: reloading it is idempotent, and any other
    file is appended. To allow later corrections, load the directory as one named ``delivery``. Reloading that name then
    replaces all of its previous rows, across all dates.
    """
    if delivery is not None and not re.fullmatch(r"[\w-]+", delivery, re.ASCII):
        raise InvalidInputError(
            "a delivery's name may hold only letters, digits, hyphens and underscores"
        )
    warehouse = Warehouse(spark, warehouse_dir)
    table = warehouse.table(replace(LOADED_SALES, name=table_name))
    quarantine = warehouse.table(REJECTED_SALE_RECORDS)
    files = inspect_files(spark, source_dir)
    deliveries = [delivery] if delivery else sorted({file.digest for file in files})
    parsed = _parse_sales(spark, source_dir, files, delivery).withColumn(
        "is_unfit", _is_invalid_record(schemas.SALES)
    )
    records = warehouse.table(_PARSED_SALE_RECORDS).stage(parsed, apart="is_unfit")
    is_invalid = col("is_unfit")
    # Spark keeps no raw text for records that parse but lack a required value, so serialize those back to CSV.
    raw_record = coalesce(RAW_RECORD, to_csv(struct(*schemas.SALES.columns)))
    rejected = (
        records.filter(is_invalid)
        .withColumn(RAW_RECORD, raw_record)
        .select(*quarantine.spec.columns)
    )
    accepted = records.filter(~is_invalid).select(*table.spec.columns)
    days, _ = run_concurrently(
        spark,
        partial(
            _replace_delivery_lines, warehouse, table, accepted, deliveries, delivery
        ),
        partial(quarantine.replace, rejected, deliveries),
    )
    return _summarize_daily_load(
        table.read(days).filter(col("delivery").isin(deliveries)),
        quarantine.read(deliveries),
    )


def _parse_sales(
    spark: SparkSession, source_dir: str, files: list[CsvFile], delivery: str | None
) -> DataFrame:
    """Parse sales files. Multiline mode is not splittable, so it is used only for files with embedded newlines."""
    file_path = col("_metadata.file_path")

    def parse(multiline: bool) -> DataFrame:
        records = read_csv(
            spark,
            source_dir,
            schemas.SALES.schema,
            keep_unreadable=True,
            multiline=multiline,
        )
        paths = [file.path for file in files if file.multiline == multiline]
        return records.filter(file_path.isin(paths)).withColumn("file", file_path)

    delivery_lookup = create_local_dataframe(
        spark,
        [(file.path, delivery or file.digest) for file in files],
        "file string, delivery string",
    )
    return lookup_join(
        union_by_name(map(parse, (False, True))),
        broadcast_if_small(delivery_lookup, len(files)),
        "file",
    )


def _replace_delivery_lines(
    warehouse: Warehouse,
    table: Table,
    lines: DataFrame,
    deliveries: list[str],
    name: str | None,
) -> set[date]:
    """Replace the deliveries' rows and return the affected dates.

    Every partition a named delivery has ever touched is recorded before the write, so reloads leave no stale rows.
    """
    days = set(table.partitions_of(lines))
    if name:
        state_key = f"{table.spec.name}.{name}.days"
        days.update(map(date.fromisoformat, warehouse.read_state(state_key) or ()))
        warehouse.write_state(state_key, sorted(map(str, days)))
    delete_keys = create_local_dataframe(
        warehouse.spark, [(delivery,) for delivery in deliveries], "delivery string"
    )
    table.exchange(broadcast_if_small(delete_keys, len(deliveries)), lines, days)
    return days


def _summarize_daily_load(loaded: DataFrame, rejected: DataFrame) -> DataFrame:
    records = union_by_name(
        [
            loaded.selectExpr(
                "sale_date",
                "1 AS loaded_rows",
                "number_of_items",
                "int(customer_id IS NULL) AS guest_rows",
            ),
            rejected.selectExpr("sale_date", "1 AS rejected_rows"),
        ]
    )
    return records.groupBy("sale_date").agg(
        *sum_columns("loaded_rows", "rejected_rows", "number_of_items", "guest_rows")
    )


def load_dimensions(
    spark: SparkSession, source_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Reload the four dimensions from the CSV files in ``<source_dir>/<table>`` and profile the stored tables.

    All files are validated before any write, so invalid input leaves the existing tables unchanged.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    tables = [warehouse.table(spec) for spec in schemas.DIMENSIONS]
    with ExitStack() as stack:
        checks, writes = [], []
        for table in tables:
            csv_dir = posixpath.join(source_dir, table.spec.name)
            parsed = read_csv(spark, csv_dir, table.spec.schema, keep_unreadable=True)
            records = stack.enter_context(cached(parsed))
            checks.append(partial(_validate_dimension, table.spec, records))
            writes.append(partial(table.replace, records.drop(RAW_RECORD)))
        run_concurrently(spark, *checks)
        run_concurrently(spark, *writes)
    return union_tables(
        {table.spec.name: profile_columns(table.read()) for table in tables}
    )


def _validate_dimension(spec: TableSpec, records: DataFrame) -> None:
    invalid_row = records.filter(_is_invalid_record(spec)).first()
    if invalid_row is not None:
        raise InvalidInputError(
            f"{spec.name} has an unreadable or incomplete record: {invalid_row[RAW_RECORD] or invalid_row}"
        )
    if spec.key:
        require_unique_ids({spec.name: records.select(*spec.key)})


def profile_columns(df: DataFrame) -> DataFrame:
    """Return row, null and distinct counts per column, plus the total character count for string columns."""
    profiles = []
    for name, data_type in df.dtypes:
        char_count = (
            total(char_length(name))
            if data_type == "string"
            else lit(None).cast("bigint")
        )
        profiles.append(
            struct(
                lit(name).alias("column_name"),
                expr("count(*) AS row_cnt"),
                expr(f"count(*) - count(`{name}`) AS null_cnt"),
                expr(f"count(DISTINCT `{name}`) AS distinct_cnt"),
                char_count.alias("char_cnt"),
            )
        )
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def export_table(
    spark: SparkSession,
    source_dir: str,
    *,
    table_name: str = schemas.CUSTOMERS.name,
    target_dir: str | None = None,
) -> DataFrame:
    """Export a source or warehouse table as CSV files, then read them back and return the result.

    Any previous export in the target directory is overwritten.
    """
    warehouse_specs = {
        name: table.spec
        for name, table in Warehouse(spark, source_dir).tables().items()
    }
    spec = (schemas.SOURCE_TABLES | warehouse_specs).get(table_name)
    if spec is None:
        raise ConfigurationError(f"{source_dir} has no table {table_name}")
    target_dir = target_dir or Warehouse(spark).path(table_name)
    export_csv(Sources(spark, source_dir).read(spec), target_dir)
    return read_csv(spark, target_dir, spec.schema)
