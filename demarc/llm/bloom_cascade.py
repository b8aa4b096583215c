"""Exact set membership as a column expression: a cascade of Bloom filters (Larisch et al., 2017).

The first level stores the members. The second stores the first level's false positives within a known universe, the
third stores the members that pass the second, and so on until a level has no false positives. A key is a member if
it passes an odd number of consecutive levels. This is exact for keys in the universe, takes about ten bits per member
regardless of key length, and needs no join. Building and probing use only built-in functions. Each level is a
single-row table that tasks read through a scalar subquery, so the filter's bits never inflate the query plan.
"""

from __future__ import annotations

from contextlib import AbstractContextManager
from dataclasses import dataclass
from math import ceil, log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demarc.workspace import ScratchTables, save_with_metrics, scratch_table, setting

MAX_LEVEL_BYTES = 32 << 20

_WORDS_PER_CHUNK = 4096


@dataclass(frozen=True)
class BloomLevel:
    """A Bloom filter. ``words`` is a scalar subquery that returns an array of ``n_words`` longs."""

    depth: int
    n_words: int
    n_probes: int
    words: Column | None = None

    def probes(self) -> Column:
        return F.sequence(F.lit(1), F.lit(self.n_probes))

    def bit(self, key: Column, probe: Column) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(self.depth), probe, key), F.lit(64 * self.n_words)
        ).cast("int")

    def passes(self, key: Column) -> Column:
        def is_set(probe: Column) -> Column:
            bit = self.bit(key, probe)
            return F.getbit(F.get(self.words, F.shiftright(bit, 6)), bit % 64) == 1

        return F.forall(self.probes(), is_set)


@dataclass(frozen=True)
class BloomCascade:
    levels: tuple[BloomLevel, ...]

    @property
    def n_bytes(self) -> int:
        return 8 * sum(level.n_words for level in self.levels)

    def contains(self, key: Column) -> Column:
        """Test whether ``key`` is a member. Apply the column to a DataFrame inside ``allow_lambda_subqueries``."""
        is_member = F.lit(False)
        for level in reversed(self.levels):
            is_member = F.when(level.passes(key), ~is_member).otherwise(False)
        return is_member


def allow_lambda_subqueries(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily allow subqueries in lambda functions so that they can read a cascade level.

    Spark rejects these by default because it mishandles subqueries that reference lambda variables. Levels never do.
    """
    return setting(
        spark,
        "spark.sql.analyzer.allowSubqueryExpressionsInLambdasOrHigherOrderFunctions",
        "true",
    )


def build_cascade(
    members: DataFrame, universe: DataFrame, n_probes: int = 7
) -> BloomCascade:
    """Build a cascade from the ``key`` column of ``members``, exact for those keys and every ``key`` in ``universe``.

    Each level has a false positive rate of about ``2 ** -n_probes``. The universe is scanned but never shuffled, and
    may contain duplicate keys. If it is so large that the first level's false positives would push the second over
    ``MAX_LEVEL_BYTES``, the first is rebuilt with more probes. Null keys are ignored.
    """
    members, universe = (keys.select("key").dropna() for keys in (members, universe))
    with ScratchTables() as scratch, allow_lambda_subqueries(members.sparkSession):

        def save_and_count(keys: DataFrame) -> tuple[DataFrame, int]:
            keys, metrics = save_with_metrics(keys, scratch.table, n_keys="count(*)")
            return keys, metrics["n_keys"]

        included, n_included = save_and_count(members.distinct())
        levels, first_level_probes, excluded = [], n_probes, universe
        while n_included:
            level = _build_bloom_filter(
                included,
                n_included,
                len(levels),
                n_probes if levels else first_level_probes,
            )
            hits = excluded.where(level.passes(F.col("key")))
            false_positives, n_false_positives = save_and_count(
                hits if levels else hits.distinct().subtract(included)
            )
            if (
                not levels
                and 8 * _n_words(n_false_positives, n_probes) > MAX_LEVEL_BYTES
            ):
                first_level_probes += n_probes
                continue
            levels.append(level)
            included, n_included, excluded = (
                false_positives,
                n_false_positives,
                included,
            )
    return BloomCascade(tuple(levels))


def _n_words(n_keys: int, n_probes: int) -> int:
    return ceil(n_keys * n_probes / log(2) / 64)


def _build_bloom_filter(
    keys: DataFrame, n_keys: int, depth: int, n_probes: int
) -> BloomLevel:
    level = BloomLevel(depth, _n_words(n_keys, n_probes), n_probes)
    if 8 * level.n_words > MAX_LEVEL_BYTES:
        raise ValueError(
            f"{n_keys} keys are too many for one cascade; build one per slice of the members."
        )
    bits = keys.select(
        F.explode(
            F.transform(level.probes(), lambda i: level.bit(F.col("key"), i))
        ).alias("bit")
    )
    zero_words = keys.sparkSession.range(level.n_words, numPartitions=1).selectExpr(
        "id AS place", "0L AS word"
    )
    words = (
        zero_words.union(
            bits.selectExpr("shiftright(bit, 6)", "shiftleft(1L, bit % 64)")
        )
        .groupBy("place")
        .agg(F.bit_or("word").alias("word"))
        .groupBy(F.expr(f"place DIV {_WORDS_PER_CHUNK} AS chunk"))
        .agg(F.expr("sort_array(collect_list(struct(place, word))).word AS words"))
        .agg(
            F.expr(
                "flatten(sort_array(collect_list(struct(chunk, words))).words) AS words"
            )
        )
    )
    return BloomLevel(depth, level.n_words, n_probes, scratch_table(words).scalar())
