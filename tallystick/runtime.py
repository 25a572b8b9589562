"""Helpers for materializing intermediate results so that they survive executor loss."""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tallystick.files import Folder

T = TypeVar("T")
_SETTINGS_LOCK = threading.Lock()
_SETTING_USERS: WeakKeyDictionary[SparkSession, Counter[str]] = WeakKeyDictionary()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, named by ``spark.checkpoint.dir``.

    Only a session on a single machine may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tallystick-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so they can be reused without recomputation."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage_to_parquet(
    rows: DataFrame, label: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``rows`` to Parquet in the shared directory with the given writer ``options`` and read them back.

    Use this instead of ``checkpoint_dataframe`` in loops: a checkpoint inherits its plan's size estimate,
    which every join multiplies, whereas a Parquet table reports its actual size.
    """
    staging_path = new_scratch_path(rows.sparkSession, label)
    rows.write.options(**(options or {})).parquet(staging_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(staging_path)


@contextmanager
def spooled(
    rows: DataFrame, label: str, partition_by: str | None = None
) -> Iterator[DataFrame]:
    """Like ``stage_to_parquet``, but delete the files on exit so that long-running jobs do not accumulate them."""
    spark = rows.sparkSession
    with Folder(spark, shared_folder(spark)).scratch(label) as scratch_dir:
        rows.write.parquet(f"{scratch_dir}/rows", partitionBy=partition_by)
        yield spark.read.schema(rows.schema).parquet(f"{scratch_dir}/rows")


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that the session has not already set.

    Contexts may overlap across threads. Each setting is reference-counted and unset when its last context exits.
    """
    with _SETTINGS_LOCK:
        ref_counts = _SETTING_USERS.setdefault(spark, Counter())
        managed_keys = [
            key
            for key in settings
            if ref_counts[key] or spark.conf.get(key, None) is None
        ]
        ref_counts.update(managed_keys)
        for key in managed_keys:
            spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            ref_counts.subtract(managed_keys)
            for key in managed_keys:
                if not ref_counts[key]:
                    spark.conf.unset(key)


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lineage is preserved, so lost blocks are recomputed."""
    if rows.is_cached:
        yield rows
        return
    # Let AQE coalesce the cached plan's shuffle partitions, or a small batch would produce thousands of files.
    with default_settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist(level)
    try:
        yield rows
    finally:
        rows.unpersist()


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has too few partitions for expensive per-row work."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores)
        if rows.rdd.getNumPartitions() * 2 <= num_cores
        else rows
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so that none is blocked by another's straggler tasks."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
