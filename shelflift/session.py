"""Spark session configuration, shared checkpoint storage and concurrent execution of independent actions."""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelflift.errors import ConfigurationError
from shelflift.sources import files

T = TypeVar("T")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for each column expression dominates planning time for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single report generates more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "4000",
}

_LOCAL_SESSION_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "8g",
    "spark.driver.defaultJavaOptions": (
        "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages "
        "-XX:ReservedCodeCacheSize=512m"
    ),
}

_DEFAULTS = {
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Whole-stage codegen can be several times slower on schemas as wide as the layer tables.
    "spark.sql.codegen.maxFields": "32",
}

# In local mode, inputs of a few megabytes should still use all cores.
_LOCAL_DEFAULTS = {
    "spark.sql.files.openCostInBytes": "128k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}

# On a cluster, streaming state may exceed executor memory.
_CLUSTER_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Tracking the state row count adds a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_MIN_LISTING_TASKS = 16
_MAX_CONCURRENT_ACTIONS = 8

TASK_BYTES_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

# Spark sizes tasks by compressed bytes, but sale lines need about ten times that much memory during a sort.
MAX_SORTED_TASK_BYTES = 16 << 20

# A map task for a wide shuffle buffers its entire input split, at over twenty times its Parquet size.
_SMALL_TASK_LIMITS = {
    TASK_BYTES_SETTING: MAX_SORTED_TASK_BYTES,
    "spark.sql.files.maxPartitionBytes": 8 << 20,
}

_limit_lock = threading.Lock()
_limit_users: Counter[SparkSession] = Counter()
_limit_exit_stacks: dict[SparkSession, ExitStack] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset when using ``spark-submit``."""
    builder = SparkSession.builder.appName("shelflift").config(map=_SESSION_SETTINGS)
    if master:
        builder = builder.master(master).config(
            map=_LOCAL_SESSION_SETTINGS if master.startswith("local") else {}
        )
    return apply_default_settings(
        builder.config(map=dict(settings or {})).getOrCreate()
    )


def apply_default_settings(spark: SparkSession) -> SparkSession:
    """Apply default tuning options without overriding values already set on the session.

    These options do not affect results. Jobs never call this, so it is opt-in for user-supplied sessions.
    """
    sc = spark.sparkContext
    defaults = _DEFAULTS | (
        _LOCAL_DEFAULTS if sc.master.startswith("local") else _CLUSTER_DEFAULTS
    )
    # Spark would otherwise launch one task per partition folder during partition discovery.
    listing_tasks = max(sc.defaultParallelism, _MIN_LISTING_TASKS)
    defaults["spark.sql.sources.parallelPartitionDiscovery.parallelism"] = str(
        listing_tasks
    )
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, which is shared by all executors and survives executor loss.

    It must be configured on a cluster. Only local sessions fall back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise ConfigurationError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelflift-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a temporary folder under the shared folder, deleted when the application exits."""
    return files.make_temporary_folder(
        spark, shared_folder(spark), f"shelflift-{uuid.uuid4().hex}"
    )


def scoped_temp_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Create a temporary folder under the shared folder, deleted when the ``with`` block exits."""
    return files.short_lived_folder(
        spark, shared_folder(spark), f"shelflift-{uuid.uuid4().hex}"
    )


def cut_lineage(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, so the result can be reused even after executor loss."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    return rows.checkpoint()


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side rows via Arrow, so reading it needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


@contextmanager
def temporary_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session setting within the block and restore its previous state on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Cap partition sizes within the block so each task can sort in memory. Smaller configured sizes are kept.

    Blocks may overlap across threads. The last one to exit restores the session's original settings.
    """
    with _limit_lock:
        if spark not in _limit_exit_stacks:
            stack = ExitStack()
            parse_bytes = getattr(
                spark._jvm, "org.apache.spark.network.util.JavaUtils"
            ).byteStringAsBytes
            for name, max_bytes in _SMALL_TASK_LIMITS.items():
                current_value = spark.conf.get(name, None)
                if current_value is None or parse_bytes(current_value) > max_bytes:
                    stack.enter_context(temporary_setting(spark, name, str(max_bytes)))
            _limit_exit_stacks[spark] = stack
        _limit_users[spark] += 1
    try:
        yield
    finally:
        with _limit_lock:
            _limit_users[spark] -= 1
            if not _limit_users[spark]:
                del _limit_users[spark]
                _limit_exit_stacks.pop(spark).close()


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """On a cluster, use the RocksDB state store for streams started in the block, unless configured otherwise."""
    is_local = spark.sparkContext.master.partition("[")[0] == "local"
    with ExitStack() as stack:
        for name, value in _CLUSTER_DEFAULTS.items():
            if not is_local and spark.conf.get(name, None) is None:
                stack.enter_context(temporary_setting(spark, name, value))
        yield


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the block and unpersist on exit. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, wait for all of them, and raise the first failure."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
