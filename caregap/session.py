"""Spark session setup, shared scratch storage and concurrent job submission."""

import operator
import re
import tempfile
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from caregap.sources.files import Folder

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_JOBS = 8

# Target compressed input size per sort task. Sorting needs several times this much memory.
SORT_TASK_BYTES = 16 << 20

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # A run compiles several hundred classes; the default cache of 100 would keep evicting them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Skew is measured in compressed bytes, and rows that share a key compress unusually well.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
}

_TASK_SIZES = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

_config_lock = Lock()
_saved_settings: dict[tuple[SparkSession, str], list[str | None]] = defaultdict(list)


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``conf`` and the cluster's settings override the SQL defaults."""
    settings = {**STARTUP_SETTINGS, **(conf or {})}
    builder = SparkSession.builder.appName("caregap").config(map=settings)
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in SQL_DEFAULTS.items():
        if not spark_conf.contains(key) and key not in settings:
            spark.conf.set(key, value)
    return spark


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit.

    Contexts may overlap across threads; the original value is restored when the last one exits.
    """
    with _config_lock:
        for key, value in settings.items():
            _saved_settings[spark, key].append(spark.conf.get(key, None))
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _config_lock:
            for key in settings:
                if (previous_value := _saved_settings[spark, key].pop()) is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, previous_value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the automatic broadcast join threshold in bytes, which is negative if disabled."""
    return _get_conf_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")


def limit_task_size(
    spark: SparkSession, input_bytes: int
) -> AbstractContextManager[None]:
    """Return a context that caps task size, so that larger inputs run as more tasks.

    By default Spark grows tasks toward one per core and uses a fixed number of shuffle partitions.
    In this context a task reads about ``SORT_TASK_BYTES``, or one Parquet row group if that is
    larger. Session settings for smaller tasks or more partitions are preserved.
    """
    size_settings = {
        key: str(min(_get_conf_bytes(spark, key), SORT_TASK_BYTES))
        for key in _TASK_SIZES
    }
    current_partitions = int(
        spark.conf.get(_INITIAL_PARTITIONS, None) or get_shuffle_partitions(spark)
    )
    # Row-based shuffle data compresses less well than columnar storage.
    min_partitions = 2 * input_bytes // SORT_TASK_BYTES
    return configured(
        spark,
        {
            **size_settings,
            _INITIAL_PARTITIONS: str(max(current_partitions, min_partitions)),
        },
    )


def _get_conf_bytes(spark: SparkSession, key: str) -> int:
    setting = spark.conf.get(key).strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** " kmgtp".index(unit or " ")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may go without the setting; it then gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if context.master != "local" and not context.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="caregap-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/caregap-{purpose}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder under the shared folder, to be deleted when the application exits."""
    folder = Folder(spark, new_scratch_path(spark, "scratch"))
    folder.create_until_exit()
    return folder.path


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once by writing it to the shared folder as Parquet, and read it back.

    This truncates the lineage, and the result survives executor loss. It also provides the size
    statistics that downstream joins need in order to choose between a broadcast and a shuffle.
    """
    spark = df.sparkSession
    path = f"{scratch_folder(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Repartition round-robin across all shuffle partitions, ahead of a step with high fan-out.

    Spark sizes tasks by input bytes, and would otherwise run such a step on only a few tasks.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession))


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a Spark action for each item in a thread pool, and return the results in input order."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent actions concurrently, and return their results in order."""
    return map_concurrently(spark, operator.call, actions)
