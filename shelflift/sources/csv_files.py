"""Read and write CSV files in a single lossless dialect.

Files are UTF-8 with a header row and RFC 4180 quoting. An empty field is null and ``""`` is an empty string.
Leading and trailing whitespace, backslashes and line breaks are preserved.
"""

import re
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, concat_ws, lit, md5, regexp_count, xxhash64
from pyspark.sql.types import StringType, StructField, StructType

from shelflift.errors import ConfigurationError
from shelflift.sources import files

RAW_RECORD = "raw_record"

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
}

# Spark writes only millisecond precision by default. The reader needs no format and accepts any precision.
_TIME_FORMATS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Spark reads an empty field as nullValue, then converts every value equal to nullValue to null. The default,
# an empty string, would also turn a quoted "" into null, so use a sentinel containing Unicode noncharacters.
_NULL_MARKER = "\uffffnull\uffff"

_EXPORT_ENTRY = re.compile(r"\.?(part-.*\.csv|_SUCCESS|_temporary)(\.crc)?")


class CsvFile(NamedTuple):
    """CSV file metadata. ``digest`` hashes the name and lines, not the location. ``multiline`` prevents splitting."""

    path: str
    digest: str
    multiline: bool


def inspect_files(spark: SparkSession, folder: str) -> list[CsvFile]:
    """Compute each file's digest and multiline flag in a single distributed scan.

    A file contains multiline records if and only if one of its lines has an unbalanced quote.
    """
    lines = spark.read.text(folder).select(
        "value", "_metadata.file_path", "_metadata.file_name"
    )
    file_stats = lines.groupBy("file_path", "file_name").agg(
        F.sum(xxhash64("value").cast("decimal(38, 0)")).alias("checksum"),
        bool_or(regexp_count("value", lit('"')) % 2 == 1).alias("multiline"),
    )
    file_metadata = file_stats.select(
        "file_path", md5(concat_ws("/", "file_name", "checksum")), "multiline"
    )
    return [CsvFile(*row) for row in file_metadata.collect()]


def export_csv(df: DataFrame, folder: str) -> None:
    """Write one file per partition of ``df``, overwriting a previous export. Fail if ``folder`` holds anything else."""
    for name in files.list_names(df.sparkSession, folder):
        if not _EXPORT_ENTRY.fullmatch(name):
            raise ConfigurationError(
                f"{folder} holds {name}, which is not part of an earlier export"
            )
    df.write.options(**_DIALECT, **_TIME_FORMATS).mode("overwrite").csv(folder)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    keep_unreadable: bool = False,
    multiline: bool = True,
) -> DataFrame:
    """Read CSV files with an explicit schema. Each header must match the schema's column names and order.

    A malformed record fails the job unless ``keep_unreadable`` is set, which puts its text in a ``raw_record``
    column (null for valid records). Spark parses only the columns a query uses, so materialise all columns
    before filtering on ``raw_record``.

    In multiline mode, each file is read by a single task. If values never contain line breaks, pass
    ``multiline=False`` so Spark can split large files.
    """
    if keep_unreadable:
        schema = StructType([*schema, StructField(RAW_RECORD, StringType())])
    reader = spark.read.schema(schema).options(
        **_DIALECT,
        nullValue=_NULL_MARKER,
        multiLine=multiline,
        enforceSchema=False,
        mode="PERMISSIVE" if keep_unreadable else "FAILFAST",
        columnNameOfCorruptRecord=RAW_RECORD,
    )
    return reader.csv(path)
