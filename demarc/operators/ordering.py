"""Global ordering without moving all rows into a single window partition.

Rows are range-partitioned and a window function runs within each range. Values needed from other ranges come from
a small summary table with one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from demarc.operators.columns import quoted
from demarc.workspace import checkpoint

RANGE_COLUMN = "_range"
COPIES_PER_ROW = 100_000


def ascending(keys: Sequence[str]) -> list[Column]:
    return [F.asc_nulls_last(key) for key in keys]


def sort_rows(df: DataFrame, *keys: str) -> DataFrame:
    """Sort ascending with nulls last. Strings sort by code point, so ``10`` precedes ``9``.

    Spark keeps rows with equal sort keys in one partition, so ties are broken by the other atomic columns and then by
    input partition ID. This spreads a hot key or a heavily duplicated row across many tasks.
    """
    tiebreakers = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, AtomicType) and field.name not in keys
    ]
    with_partition_id = df.selectExpr("*", "spark_partition_id() AS _origin")
    return with_partition_id.orderBy(
        *ascending([*map(quoted, [*keys, *tiebreakers]), "_origin"])
    ).drop("_origin")


def with_range_ids(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition by ``order_by`` and add each row's partition ID. Rows must be unique on ``order_by``.

    Range boundaries are sampled, so the IDs are checkpointed to keep them stable across retries.
    """
    return checkpoint(
        df.repartitionByRange(*ascending(order_by)).withColumn(
            RANGE_COLUMN, F.spark_partition_id()
        )
    )


def with_prefix_sum(
    df: DataFrame, order_by: Sequence[str], weight: Column, output_column: str
) -> DataFrame:
    """Add ``output_column``, the sum of ``weight`` over all preceding rows. Rows must be unique on ``order_by``."""
    partitioned = with_range_ids(df, order_by)
    preceding_ranges = Window.orderBy(RANGE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    range_offsets = (
        partitioned.groupBy(RANGE_COLUMN)
        .agg(F.sum(weight).alias("_total"))
        .select(
            RANGE_COLUMN,
            F.zeroifnull(F.sum("_total").over(preceding_ranges)).alias("_carried"),
        )
    )
    cumulative_window = (
        Window.partitionBy(RANGE_COLUMN)
        .orderBy(*ascending(order_by))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.join(F.broadcast(range_offsets), RANGE_COLUMN)
        .withColumn(
            output_column,
            F.col("_carried") + F.sum(weight).over(cumulative_window) - weight,
        )
        .drop(RANGE_COLUMN, "_carried")
    )


def with_adjacent_value(
    partitioned: DataFrame,
    order_by: Sequence[str],
    value: Column,
    output_column: str,
    following: bool,
) -> DataFrame:
    """Add ``output_column``, the ``value`` of the preceding or following row, to the output of ``with_range_ids``.

    ``value`` and the ``order_by`` columns must not be null. The first row overall (last, if ``following``) gets null.
    """
    offset_fn, boundary_agg = (F.lead, F.min_by) if following else (F.lag, F.max_by)
    boundary_values = (
        partitioned.groupBy(RANGE_COLUMN)
        .agg(boundary_agg(value, F.struct(*order_by)).alias("_end"))
        .select(
            RANGE_COLUMN,
            offset_fn("_end").over(Window.orderBy(RANGE_COLUMN)).alias("_carried"),
        )
    )
    adjacent_in_range = offset_fn(value).over(
        Window.partitionBy(RANGE_COLUMN).orderBy(*ascending(order_by))
    )
    joined = partitioned.join(F.broadcast(boundary_values), RANGE_COLUMN)
    return joined.withColumn(
        output_column, F.coalesce(adjacent_in_range, F.col("_carried"))
    ).drop("_carried")


def number_rows(
    df: DataFrame, output_column: str, copies_per_row: int = COPIES_PER_ROW
) -> DataFrame:
    """Add a global row number starting at 1, ordered by all columns. Duplicate rows get consecutive numbers.

    Duplicates are collapsed to a count before the sort and exploded after it, in chunks that are repartitioned across
    the cluster, so no single task has to process all copies of a heavily duplicated row.
    """
    columns = df.columns
    row_counts = df.groupBy(*columns).agg(F.count("*").alias("_copies"))
    chunks = with_prefix_sum(
        row_counts, columns, F.col("_copies"), "_before"
    ).selectExpr(
        *columns,
        "_before + _copies AS _last",
        f"explode(sequence(_before + 1, _before + _copies, {copies_per_row})) AS _first",
    )
    return chunks.repartition("_first").selectExpr(
        f"explode(sequence(_first, least(_last, _first + {copies_per_row - 1}))) AS {output_column}",
        *columns,
    )
