"""Create and configure a Spark session, and run independent actions concurrently."""

import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import wraps
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from sparkmart.filesystem import FileSystem

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_ACTIONS = 5

INPUT_BYTES_PER_TASK = 64 * 2**20
MAX_SHUFFLE_TASKS = 100_000
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# The JVM won't JIT-compile methods above this size, so Spark should split the generated code for very wide rows.
CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

# Delete a query's shuffle files when it ends. Suitable for queries whose results are written and never recomputed.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Keep the last value of a duplicate JSON key. Duplicate keys are valid JSON, but Spark rejects them by default.
DUPLICATE_JSON_KEY_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

# Arrow batches can reach 64 MB by default. With long strings, the JVM and Python each buffer several per task.
ARROW_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

# These can only be set at application startup.
STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Settings from spark-submit or the caller take precedence over these.
SQL_DEFAULTS = {
    **CODEGEN_SETTINGS,
    **DUPLICATE_JSON_KEY_SETTINGS,
    **ARROW_BATCH_SETTINGS,
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ui.explainMode": "simple",
}

# Number of active ``session_defaults`` blocks using each (session, setting) pair, across all threads.
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_settings_lock = threading.Lock()


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for the jobs, though they run in any session.

    If ``master`` is omitted, spark-submit provides it.
    """
    builder = SparkSession.builder.appName("sparkmart").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_default_settings(spark, SQL_DEFAULTS)
    return spark


def configure_shuffle_partitions(spark: SparkSession, data_dir: str) -> None:
    """Raise the initial shuffle partition count for large inputs, unless already set. AQE coalesces small ones."""
    required_partitions = (
        FileSystem(spark, data_dir).total_bytes(data_dir) // INPUT_BYTES_PER_TASK
    )
    if required_partitions > get_shuffle_partitions(spark):
        apply_default_settings(
            spark,
            {_INITIAL_PARTITIONS_KEY: str(min(required_partitions, MAX_SHUFFLE_TASKS))},
        )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(
        spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    with _settings_lock:
        acquired = [
            name for name in settings if _setting_ref_counts[spark, name]
        ] + apply_default_settings(spark, settings)
        _setting_ref_counts.update((spark, name) for name in acquired)
    try:
        yield
    finally:
        with _settings_lock:
            for name in acquired:
                _setting_ref_counts[spark, name] -= 1
                if not _setting_ref_counts[spark, name]:
                    del _setting_ref_counts[spark, name]
                    spark.conf.unset(name)


@contextmanager
def session_override(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def parses_json(job: Callable[..., Result]) -> Callable[..., Result]:
    """Decorate a job to default to ``DUPLICATE_JSON_KEY_SETTINGS``. It must finish all parsing before returning."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> Result:
        with session_defaults(spark, DUPLICATE_JSON_KEY_SETTINGS):
            return job(spark, *args, **kwargs)

    return wrapper


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Call ``action`` on the items concurrently, so that one job's straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    """Apply the settings that are not already set on the session, and return their names."""
    unset_names = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_names:
        spark.conf.set(name, settings[name])
    return unset_names
