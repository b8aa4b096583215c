"""Equi-joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demarc.workspace import save_with_metrics, task_count

BROADCAST_BYTES = 32 << 20


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    nulls_match: bool = True,
) -> DataFrame:
    """Join on identically named keys and keep one copy of them. Duplicate keys on the right multiply rows.

    Put the potentially skewed side on the left. Spark broadcasts the right side if it is small enough; otherwise
    adaptive query execution splits the skewed partitions. It can only do so when both sides are shuffled for this join
    alone, so the keys are always compared with ``<=>``: that hashes differently from a ``groupBy`` on the same keys
    before or after the join, whose shuffle would otherwise be reused and pin the hot key to one task.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if not nulls_match:
        right = right.dropna(subset=keys)
    aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def salted_join(
    left: DataFrame, right: DataFrame, on: str, matches_per_task: int = 256
) -> DataFrame:
    """Inner join on a key that may be skewed on both sides.

    Adaptive query execution detects skew by input size and cannot predict a large output. So the right rows of a hot
    key are salted, and each left row is replicated for every salt value of its key. ``right`` should be materialized.
    """
    hot_keys = (
        right.groupBy(on)
        .agg(F.expr(f"ceil(count(*) / {matches_per_task}) AS _lots"))
        .where("_lots > 1")
    )

    def salt_and_repartition(rows: DataFrame, salt_expr: str) -> DataFrame:
        salted = (
            lookup_join(rows, hot_keys, on)
            .fillna({"_lots": 1})
            .selectExpr("* EXCEPT (_lots)", f"{salt_expr} AS _lot")
        )
        return salted.repartition(task_count(rows.sparkSession), on, "_lot")

    salted_right = salt_and_repartition(right, "pmod(xxhash64(*), _lots)")
    replicated_left = salt_and_repartition(left, "explode(sequence(0, _lots - 1))")
    return replicated_left.join(salted_right, [on, "_lot"]).drop("_lot")


def total_bytes_expr(rows: DataFrame, where: str = "true") -> str:
    """Build a SQL aggregate that estimates the in-memory size of ``rows``. Nested values are measured as strings."""
    variable_width_columns = [
        name
        for name, dtype in rows.dtypes
        if dtype.startswith(("string", "binary", "struct", "array", "map"))
    ]
    size_exprs = [
        str(8 + 8 * len(rows.columns)),
        *(
            f"coalesce(octet_length(string(`{name}`)), 0)"
            for name in variable_width_columns
        ),
    ]
    return f"coalesce(sum(if({where}, {' + '.join(size_exprs)}, 0)), 0)"


def broadcast_if_small(rows: DataFrame, n_bytes: int) -> DataFrame:
    """Add a broadcast hint to avoid a shuffle if ``n_bytes``, from ``total_bytes_expr``, is within the threshold."""
    return F.broadcast(rows) if n_bytes <= BROADCAST_BYTES else rows


def materialize_lookup_with_stats(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a lookup table, add a broadcast hint if it is small, and evaluate SQL aggregates over it."""
    materialized, metrics = save_with_metrics(
        rows, n_bytes=total_bytes_expr(rows), **aggregates
    )
    return broadcast_if_small(materialized, metrics["n_bytes"]), metrics


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize a lookup table and add a broadcast hint if it is small."""
    return materialize_lookup_with_stats(rows)[0]


def flag_duplicate_keys(
    rows: DataFrame, keys: Sequence[str], flag_column: str, min_count: int = 2
) -> DataFrame:
    """Add a boolean ``flag_column`` marking rows whose key occurs at least ``min_count`` times. Nulls compare equal."""
    return lookup_join(
        rows,
        rows.groupBy(*keys).agg((F.count("*") >= min_count).alias(flag_column)),
        keys,
        "inner",
    )


def find_duplicate_key_rows(
    rows: DataFrame, keys: Sequence[str], min_count: int = 2
) -> DataFrame:
    """Return every row whose key occurs at least ``min_count`` times, including the first occurrence."""
    return (
        flag_duplicate_keys(rows, keys, "_repeated", min_count)
        .where("_repeated")
        .drop("_repeated")
    )


def union_by_name(*tables: DataFrame) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)
