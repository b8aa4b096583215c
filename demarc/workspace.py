"""Materialize intermediate results on the cluster's shared storage so that they survive executor loss."""

from __future__ import annotations

import pickle
import posixpath
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any
from urllib.parse import urlparse

from pyspark import Broadcast, StorageLevel, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from demarc.folders import UniqueFolder

_MAX_CONCURRENT_ACTIONS = 16
_SMALL_SCAN_BYTES = 32 << 20
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per session and config key: the original value, followed by the overrides of all active ``setting`` blocks.
_setting_overrides: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_settings_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a session that runs on one machine may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if current_dir and (
        not configured_dir
        or posixpath.dirname(current_dir).endswith(
            posixpath.normpath(urlparse(configured_dir).path)
        )
    ):
        return current_dir
    if not configured_dir and not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="demarc-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows``, computing them once and truncating their lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within a ``with`` block. Lineage is preserved, so lost partitions can be recomputed."""
    try:
        yield rows.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    finally:
        rows.unpersist()


def scratch_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet, truncating their lineage like ``checkpoint``.

    Use this in iterative algorithms: a checkpoint inherits its plan's size estimate, which every self-join squares,
    whereas a Parquet table resets the estimate to its actual size.
    """
    return _materialize_parquet(rows, new_scratch_path(rows.sparkSession, "scratch"))


class ScratchTables(AbstractContextManager):
    """Context manager that deletes its scratch tables on exit, except those passed to ``keep``."""

    def __init__(self) -> None:
        self._folders: dict[DataFrame, UniqueFolder] = {}

    def __exit__(self, *_: object) -> None:
        self.drop(*self._folders)

    def table(self, rows: DataFrame) -> DataFrame:
        folder = UniqueFolder(
            rows.sparkSession, shared_folder(rows.sparkSession), "scratch"
        )
        table = _materialize_parquet(rows, folder.path)
        self._folders[table] = folder
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete superseded tables early. DataFrames not created by ``table`` are ignored."""
        for table in tables:
            if folder := self._folders.pop(table, None):
                folder.remove()

    def replacing(self, previous: DataFrame) -> Callable[[DataFrame], DataFrame]:
        """Return a function that materializes the next iteration's table and then drops ``previous``."""

        def save(rows: DataFrame) -> DataFrame:
            table = self.table(rows)
            self.drop(previous)
            return table

        return save

    def keep(self, table: DataFrame) -> DataFrame:
        """Exclude a table from cleanup on exit."""
        del self._folders[table]
        return table


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session config within a ``with`` block. Blocks in different threads may exit in any order."""
    token = object()
    with _settings_lock:
        overrides = _setting_overrides.get((spark, key)) or {
            None: spark.conf.get(key, None)
        }
        spark.conf.set(key, value)
        _setting_overrides[spark, key], overrides[token] = overrides, value
    try:
        yield
    finally:
        with _settings_lock:
            del overrides[token]
            if len(overrides) == 1:
                del _setting_overrides[spark, key]
            if (latest := next(reversed(overrides.values()))) is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, latest)


def cap_size_setting(
    spark: SparkSession, key: str, max_bytes: int
) -> AbstractContextManager[None]:
    """Temporarily cap a byte-size config at ``max_bytes``, keeping the session's value if it is lower."""
    current_bytes = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            spark.conf.get(key)
        )
    )
    return setting(spark, key, str(min(current_bytes, max_bytes)))


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete each action's shuffle files when it finishes, instead of waiting for garbage collection."""
    return setting(spark, _SHUFFLE_CLEANUP_KEY, "true")


def save_with_metrics(
    rows: DataFrame,
    save: Callable[[DataFrame], DataFrame] = checkpoint,
    **aggregates: str,
) -> tuple[DataFrame, dict[str, Any]]:
    """Save ``rows`` and evaluate the given SQL aggregates over them in the same pass."""
    observation = Observation()
    saved = save(
        rows.observe(
            observation,
            *(F.expr(f"{sql} AS {name}") for name, sql in aggregates.items()),
        )
    )
    return saved, observation.get


class BackgroundActions(AbstractContextManager):
    """Run Spark actions in background threads. On exit, wait for them and for any actions they submit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._pool = ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS)
        self._started: list[Future] = []

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        errors = [error for future in self._started if (error := future.exception())]
        self._pool.shutdown()
        if errors and not exc_type:
            raise errors[0]

    def start(self, action: Callable[[], Any]) -> Future:
        future = self._pool.submit(inheritable_thread_target(self._spark)(action))
        self._started.append(future)
        return future


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with BackgroundActions(spark) as background:
        futures = [background.start(action) for action in actions]
    return [future.result() for future in futures]


def task_count(spark: SparkSession) -> int:
    """Return the partition count for a small but compute-heavy stage, which AQE would coalesce into too few tasks."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def repartition_small_scan(scan: DataFrame, key: str) -> DataFrame:
    """Hash-partition a scan of a few small files across all cores by a unique ``key``.

    Other scans are returned unchanged, because Spark already splits them.
    """
    parallelism = scan.sparkSession.sparkContext.defaultParallelism
    if len(files := scan.inputFiles()) >= parallelism:
        return scan
    # A streaming micro-batch reports no input files and has no size estimate.
    n_bytes = (
        int(str(scan._jdf.queryExecution().analyzed().stats().sizeInBytes()))
        if files
        else 0
    )
    return (
        scan.repartition(parallelism, key)
        if n_bytes < parallelism * _SMALL_SCAN_BYTES
        else scan
    )


def broadcast_with_classes(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a bounded-size value with its class definitions, so executors can unpickle it without the package."""
    return spark.sparkContext.broadcast(_PickledByValue(cloudpickle.dumps(value)))


class _PickledByValue(bytes):
    def __reduce__(self) -> tuple:
        return pickle.loads, (bytes(self),)


def _materialize_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
