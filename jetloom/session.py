"""Spark session settings tuned for jet data, and size thresholds for execution strategies."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession
from pyspark.util import inheritable_thread_target

BROADCAST_BYTES = "spark.jetloom.broadcastBytes"
SINGLE_TASK_ROWS = "spark.jetloom.singleTaskRows"

# About 200 MB per task, for full jet rows or for narrow rows with only keys and counts.
JETS_PER_TASK = 100_000
NARROW_ROWS_PER_TASK = 4_000_000

_CONCURRENT_JOBS = 16
_SHORT_METHOD_BYTES = 1500

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One export or sweep generates more classes than the default 100, and many are reused.
    "spark.sql.codegen.cache.maxEntries": "1000",
}

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # A padded jet takes 19 KB, so the default 4,096 rows per batch would take 80 MB per task.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Padded blocks compress 20x, so even a small file is worth splitting across tasks.
    "spark.sql.files.openCostInBytes": str(512 * 1024),
    # Full record rows generate longer methods, which the JVM optimises poorly or not at all.
    "spark.sql.codegen.hugeMethodLimit": "6000",
    # The intake streams keep one bit of state per jet, which could outgrow an on-heap state store.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session with the recommended settings.

    ``settings`` can override any default; ``spark-submit`` can override only ``SESSION_SETTINGS``.
    """
    settings = settings or {}
    builder = SparkSession.builder.appName("jetloom")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **settings}).getOrCreate()
    explicit_settings = dict(spark.sparkContext.getConf().getAll()) | settings
    for key in SESSION_SETTINGS.keys() - explicit_settings.keys():
        spark.conf.set(key, SESSION_SETTINGS[key])
    return spark


@contextmanager
def at_most(spark: SparkSession, setting: str, limit: int) -> Iterator[None]:
    """Temporarily cap a session setting at ``limit``. A current value <= 0 means unlimited."""
    if 0 < int(spark.conf.get(setting)) <= limit:
        yield
        return
    previous_value = spark.conf.get(setting, None)
    spark.conf.set(setting, limit)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, previous_value)


def limit_codegen_method_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap generated method size so jobs on full jet rows skip whole-stage codegen.

    Whole-stage codegen fuses a stage into one method with a loop per array column. The JVM takes
    so long to optimise that method that the stage runs several times slower.
    """
    return at_most(spark, "spark.sql.codegen.hugeMethodLimit", _SHORT_METHOD_BYTES)


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether a table's measured size is within the broadcast threshold."""
    return size_bytes <= int(spark.conf.get(BROADCAST_BYTES, str(64 * 1024**2)))


def fits_one_task(spark: SparkSession, num_rows: int) -> bool:
    """Return whether ``num_rows`` narrow rows are few enough to process in a single task."""
    return num_rows <= int(spark.conf.get(SINGLE_TASK_ROWS, "100000"))


def tasks_for(
    spark: SparkSession, num_rows: int, per_task: int = NARROW_ROWS_PER_TASK
) -> int:
    """Return a task count that uses all cores, with at most ``per_task`` rows per task."""
    return max(spark.sparkContext.defaultParallelism, -(-num_rows // per_task))


def run_concurrently(spark: SparkSession, job: Callable, items: Iterable) -> list:
    """Run ``job`` on each item in a thread pool so Spark jobs overlap; return results in order."""
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
