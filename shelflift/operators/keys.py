"""Join key validation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from shelflift.errors import InvalidInputError
from shelflift.operators.stacking import union_tables


def require_unique_ids(ids_by_table: Mapping[str, DataFrame]) -> None:
    """Raise if an id is null or duplicated. Each DataFrame must contain only its table's id column."""
    all_ids = union_tables(
        {name: id_df.toDF("id") for name, id_df in ids_by_table.items()}
    )
    counts = all_ids.groupBy("table_name", "id").agg(count("*").alias("rows"))
    violation = counts.filter((col("rows") > 1) | col("id").isNull()).first()
    if violation is not None:
        reason = (
            "a null id"
            if violation.id is None
            else f"the id {violation.id} in {violation.rows} rows"
        )
        raise InvalidInputError(f"{violation.table_name} has {reason}")
