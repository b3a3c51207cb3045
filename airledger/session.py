"""Spark session setup and shared storage for intermediate job results."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Settings that must be applied before Spark starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs share most of their generated code, but the default codegen cache is too small to hold it.
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# Readings compress to about 12 bytes per row, so even a few megabytes are enough input for one task.
READING_SCAN_DEFAULTS = {"spark.sql.files.maxPartitionBytes": "32m"}

# When partitioning by year, keep one writer open per year to avoid a sort, which buffers rows at about 20 times
# their on-disk size. A task that reaches this writer limit sorts its remaining rows, spilling as needed.
SPLIT_WRITE_DEFAULTS = {"spark.sql.maxConcurrentOutputFileWriters": "64"}

# Defaults that apply unless overridden by the cluster or the caller.
QUERY_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle after the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    **READING_SCAN_DEFAULTS,
    "spark.sql.files.openCostInBytes": "256k",
    **SPLIT_WRITE_DEFAULTS,
}


def apply_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply defaults for config keys that are not set on the session, and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


@contextmanager
def temporary_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply defaults within a context. If contexts overlap, a key is unset when the last one using it exits."""
    # Store this state on the session, because the module may be serialized to executors and locks can't be pickled.
    lock, active_keys = vars(spark).setdefault(
        "_airledger_defaults", (threading.Lock(), [])
    )
    with lock:
        applied_keys = apply_defaults(spark, defaults)
        acquired_keys = [
            key for key in defaults if key in applied_keys or key in active_keys
        ]
        active_keys.extend(key for key in acquired_keys)
    try:
        yield
    finally:
        with lock:
            for key in acquired_keys:
                active_keys.remove(key)
                if key not in active_keys:
                    spark.conf.unset(key)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for this library. Any other Spark session gives the same results."""
    builder = SparkSession.builder.appName("airledger").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_defaults(spark, QUERY_DEFAULTS)
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not folder:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="airledger-")
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{get_shared_folder(spark)}/airledger/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def get_task_count(df: DataFrame) -> int:
    """Return the task count for heavy work on a scanned or checkpointed DataFrame: max(partitions, cores)."""
    return max(
        df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism
    )


def ensure_parallelism(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition a DataFrame by key only if it has too few partitions to use half the cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if 2 * df.rdd.getNumPartitions() >= parallelism
        else df.repartition(parallelism, partition_key)
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that a large write doesn't block a small one."""
    make_inheritable = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [pool.submit(make_inheritable(action)) for action in actions]
    return [future.result() for future in futures]
