"""Apply NumPy transforms to a DataFrame in size-bounded batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from demarc.kernels.ragged import iter_bounded_slices
from demarc.workspace import cap_size_setting, checkpoint

# A transform yields tuples holding the input row index of each output row, followed by the output columns.
BatchTransform = Callable[[pa.RecordBatch], Iterable[tuple]]

# Vertices per transform call: large enough to amortise NumPy's call overhead, small enough to fit in the CPU cache.
BATCH_LOAD = 1 << 15
# Bytes per Arrow batch sent to a Python worker, enough for a few transform calls.
BATCH_BYTES = 2 << 20


def map_batches(
    rows: DataFrame,
    step: BatchTransform,
    passthrough_cols: Sequence[str],
    returns: str,
    load: int = BATCH_LOAD,
) -> DataFrame:
    """Apply ``step`` to slices of ``rows`` whose ``load`` column sums to about ``load``.

    The result has the input's ``passthrough_cols``, followed by the columns in the DDL schema string ``returns``.
    """
    passthrough_cols = list(passthrough_cols)
    schema = StructType(
        [
            *(rows.schema[name] for name in passthrough_cols),
            *StructType.fromDDL(returns),
        ]
    )
    output_cols = schema.names

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_bounded_slices(batch["load"].to_numpy(), load):
                for source_idx, *columns in step(batch[row_slice]):
                    passthrough_arrays = (
                        batch[name].take(source_idx + row_slice.start)
                        for name in passthrough_cols
                    )
                    yield pa.RecordBatch.from_arrays(
                        [*passthrough_arrays, *columns], output_cols
                    )

    return rows.mapInArrow(transform_batches, schema)


def limit_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches sent to Python to ``BATCH_BYTES`` plus one row for actions run in the ``with`` block.

    When each row holds a whole file or tile, Spark's default batch size would send a task's entire input at once.
    """
    return cap_size_setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES
    )


def checkpoint_batches(rows: DataFrame) -> DataFrame:
    """Checkpoint the output of ``map_batches``, with input batches capped by ``limit_batch_size``."""
    with limit_batch_size(rows.sparkSession):
        return checkpoint(rows)
