"""Run streaming queries over all available input with the ``availableNow`` trigger."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from demarc.folders import Folder
from demarc.sinks.store import Store
from demarc.workspace import setting, shared_folder

BatchHandler = Callable[[DataFrame, int], object]

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_available_now(
    stream: DataFrame, store: Store, name: str, handler: BatchHandler
) -> None:
    """Call ``handler`` with each new micro-batch of ``stream`` and its id until all available input is processed.

    The checkpoint is stored under the store's root, so a later call resumes from it. The last batch may then be
    replayed, so ``handler`` must be idempotent. If no batch has ever been committed, ``handler`` is called with
    an empty batch and id -1, so that its tables are created.
    """
    checkpoint_dir = Folder(store.spark, f"{store.root}/_progress/{name}")
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_dir.path
    )
    writer.foreachBatch(handler).trigger(availableNow=True).start().awaitTermination()
    if not checkpoint_dir.glob("commits/[0-9]*"):
        handler(store.spark.createDataFrame([], stream.schema), -1)


def run_available_now_stateful(
    stream: DataFrame, store: Store, name: str, handler: BatchHandler
) -> None:
    """Run an aggregating or deduplicating stream with ``run_available_now``. Batches contain only updated rows.

    State is never evicted by a watermark, because input can be arbitrarily late and no row may be dropped.
    It is therefore stored in RocksDB, on the executors' disks rather than their heaps.
    """
    spark = store.spark

    def stage_and_process(batch_df: DataFrame, batch_id: int) -> None:
        # Writing the batch runs its stateful operators exactly once. Reading it back moves the work to the caller's
        # session, where AQE and its skew handling are available; a stateful stream's session has AQE disabled.
        with Folder(spark, shared_folder(spark)).staging() as staging:
            batch_df.write.parquet(f"{staging.path}/batch")
            handler(
                spark.read.schema(batch_df.schema).parquet(f"{staging.path}/batch"),
                batch_id,
            )

    with (
        setting(spark, f"{_STATE_STORE}.providerClass", _ROCKSDB),
        setting(
            spark, f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled", "true"
        ),
    ):
        run_available_now(stream, store, name, stage_and_process)
