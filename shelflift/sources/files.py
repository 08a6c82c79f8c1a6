"""File utilities built on the Hadoop FileSystem API, so they work with any path Spark can read."""

import json
import posixpath
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import Any

from py4j.java_gateway import is_instance_of
from pyspark.sql import DataFrame, SparkSession

from shelflift.errors import ConfigurationError

_STAGING_SUFFIX = ".new"


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    # Hadoop stores a local file's checksum in a sidecar file, and the pair cannot be renamed atomically.
    has_checksum_files = is_instance_of(
        spark.sparkContext._gateway, fs, "org.apache.hadoop.fs.ChecksumFileSystem"
    )
    return fs.getRawFileSystem() if has_checksum_files else fs, hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the normalised, fully qualified URI of ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def count_input_files(rows: DataFrame) -> int:
    """Count a DataFrame's input files without transferring their paths from the JVM to Python."""
    return len(rows._jdf.inputFiles())


def sample_file_per_leaf_folder(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> list[str]:
    """Return one data file per leaf partition folder under ``names``, as paths relative to ``folder``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)

    def find_sample_files(relative_path: str) -> Iterator[str]:
        for status in fs.listStatus(hadoop_path.suffix(f"/{relative_path}")):
            name = status.getPath().getName()
            if name.startswith("part-"):
                yield f"{relative_path}/{name}"
                return
            if "=" in name:
                yield from find_sample_files(f"{relative_path}/{name}")

    return [path for name in names for path in find_sample_files(name)]


def filter_existing_paths(
    spark: SparkSession, folder: str, relative_paths: Iterable[str]
) -> list[str]:
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    return [
        path for path in relative_paths if fs.exists(hadoop_path.suffix(f"/{path}"))
    ]


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the entries directly under ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, parent: str, name: str) -> str:
    """Create a folder that is deleted when the application exits. Fail if it already exists."""
    folder = posixpath.join(parent, name)
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise ConfigurationError(f"cannot create a new folder at {folder}")
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def short_lived_folder(spark: SparkSession, parent: str, name: str) -> Iterator[str]:
    """Create a folder that is deleted when the ``with`` block exits. Fail if it already exists."""
    folder = make_temporary_folder(spark, parent, name)
    try:
        yield folder
    finally:
        fs, hadoop_path = _get_filesystem_and_path(spark, folder)
        fs.delete(hadoop_path, True)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write JSON to a staging file and rename it over ``path``, so a crash never leaves a partial document there."""
    write_bytes(spark, path + _STAGING_SUFFIX, json.dumps(document, indent=1).encode())
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.rename(hadoop_path.suffix(_STAGING_SUFFIX), hadoop_path):
        # Most distributed file systems can only rename over an existing file through the FileContext API.
        rename_enum = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
        rename_options = spark.sparkContext._gateway.new_array(rename_enum, 1)
        rename_options[0] = rename_enum.OVERWRITE
        file_context_class = getattr(spark._jvm, "org.apache.hadoop.fs.FileContext")
        file_context = file_context_class.getFileContext(
            fs.getUri(), spark._jsc.hadoopConfiguration()
        )
        file_context.rename(
            hadoop_path.suffix(_STAGING_SUFFIX), hadoop_path, rename_options
        )


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON document, or return None if no complete document was ever written."""
    content = _read_bytes(spark, path)
    if content:
        return json.loads(content)
    # Object store renames are not atomic: partway through, only the staging file exists.
    try:
        return json.loads(_read_bytes(spark, path + _STAGING_SUFFIX))
    except json.JSONDecodeError:
        return None


def _read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return b""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()
