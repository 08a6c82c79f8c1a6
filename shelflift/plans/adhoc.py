"""Ad-hoc Spark SQL over source and warehouse tables."""

from pyspark.sql import DataFrame, SparkSession

from shelflift.sources import files
from shelflift.sources.raw import Sources
from shelflift.sources.schemas import SOURCE_TABLES
from shelflift.sources.warehouse import Warehouse


def register_views(sources: Sources, layers_dir: str | None = None) -> None:
    """Register each existing source and warehouse table as a temporary view with the same name."""
    for spec in SOURCE_TABLES.values():
        if files.exists(sources.spark, spec.path_in(sources.folder)):
            sources.read(spec).createOrReplaceTempView(spec.name)
    if layers_dir:
        for name, table in Warehouse(sources.spark, layers_dir).tables().items():
            table.read().createOrReplaceTempView(name)


def sql_query(
    spark: SparkSession,
    source_dir: str,
    *,
    statement: str,
    layers_dir: str | None = None
) -> DataFrame:
    """Run a Spark SQL statement that can reference source tables, layers and reports by name."""
    register_views(Sources(spark, source_dir), layers_dir)
    return spark.sql(statement)
