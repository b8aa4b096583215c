"""Streaming sink tables with exactly-once micro-batch writes.

Each micro-batch commits one version. Writes are idempotent: a committed batch that Spark replays after a restart is
skipped. Compaction is tiered: every eighth version merges the previous seven, every 64th the previous 63 batches, and
so on. This keeps read and write amplification low, even for long-running streams.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demarc.operators.joins import lookup_join
from demarc.sinks.store import Store

BATCH_ID_COLUMN = "batch_id"
COMPACT_AFTER = 8

_HASH_COLUMN = "index_hash"
# Maximum number of keys to push down for page skipping. More would touch most pages anyway.
_MAX_SEEKS = 256


class _Version(NamedTuple):
    path: str
    first_batch: int
    last_batch: int


class Journal:
    """An append-only table or, given ``keys``, an upsert table where a batch replaces all earlier rows for its keys.

    Files are sorted by a hash of the ``index`` columns, if any, so that ``matching`` can skip most of the data.
    If ``keys`` is set, ``index`` must be a subset of it.
    """

    def __init__(
        self,
        store: Store,
        table: str,
        keys: Sequence[str] = (),
        index: Sequence[str] = (),
        compact_after: int = COMPACT_AFTER,
    ):
        self.store = store
        self.table = table
        self.compact_after = compact_after
        self.keys, self.index = list(keys), list(index)

    def add(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Commit a batch unless it is already committed, and return its stored rows."""
        versions = self._live_versions()
        stored = (
            self._read(versions)
            if versions and versions[-1].last_batch >= batch_id
            else self._commit(df, batch_id, versions)
        )
        return stored.where(f"{BATCH_ID_COLUMN} = {batch_id}").drop(
            BATCH_ID_COLUMN, _HASH_COLUMN
        )

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self._current(self._live_versions(), "true")

    def last_batch(self) -> int | None:
        return max(
            (version.last_batch for version in self._live_versions()), default=None
        )

    def matching(self, df: DataFrame) -> DataFrame:
        """Read the current rows whose index values appear in ``df``."""
        candidates = self._current(self._live_versions(), self._seek(df))
        return lookup_join(
            candidates, df.select(*self.index).distinct(), self.index, "left_semi"
        )

    def unseen(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows of ``df`` whose index values do not appear in any batch before ``batch_id``."""
        if not (versions := self._live_versions()):
            return df
        existing = (
            self._read(versions)
            .where(self._seek(df))
            .where(f"{BATCH_ID_COLUMN} < {batch_id}")
        )
        return lookup_join(df, existing.select(*self.index), self.index, "left_anti")

    def _commit(
        self, df: DataFrame, batch_id: int, versions: list[_Version]
    ) -> DataFrame:
        compaction_span = 1
        while (
            batch_id >= 0
            and (batch_id + 1) % (compaction_span * self.compact_after) == 0
        ):
            compaction_span *= self.compact_after
        to_compact = [
            version
            for version in versions
            if version.last_batch > batch_id - compaction_span
        ]
        df = df.selectExpr("*", f"{batch_id}L AS {BATCH_ID_COLUMN}")
        if to_compact:
            df = self._latest(
                self._read(to_compact).drop(_HASH_COLUMN).unionByName(df)
            ).hint("rebalance")
        if self.index:
            df = df.withColumn(
                _HASH_COLUMN, F.xxhash64(*self.index)
            ).sortWithinPartitions(_HASH_COLUMN)
        first_batch = to_compact[0].first_batch if to_compact else batch_id
        return self.store.write(self.table, df, tag=f"batches{first_batch}to{batch_id}")

    def _seek(self, df: DataFrame) -> str:
        """Build a Parquet pushdown predicate that matches a superset of the index values in ``df``."""
        hashes = df.select(F.xxhash64(*self.index)).distinct().take(_MAX_SEEKS + 1)
        return " OR ".join(
            [
                str(len(hashes) > _MAX_SEEKS),
                *(f"{_HASH_COLUMN} = {value}L" for (value,) in hashes),
            ]
        )

    def _live_versions(self) -> list[_Version]:
        versions = []
        for path in reversed(self.store.versions(self.table)):
            version = _Version(
                path, *map(int, re.search(r"-batches(-?\d+)to(-?\d+)$", path).groups())
            )
            if not versions or version.last_batch < versions[-1].first_batch:
                versions.append(version)
        return versions[::-1]

    def _read(self, versions: list[_Version]) -> DataFrame:
        return self.store.spark.read.parquet(
            *[version.path for version in versions] or [self.store.path(self.table)]
        )

    def _current(self, versions: list[_Version], condition: str) -> DataFrame:
        df = self._read(versions).where(condition)
        return (self._latest(df) if len(versions) > 1 else df).drop(
            BATCH_ID_COLUMN, _HASH_COLUMN
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        if not self.keys:
            return df
        return lookup_join(
            df,
            df.groupBy(*self.keys).agg(F.max(BATCH_ID_COLUMN).alias(BATCH_ID_COLUMN)),
            [*self.keys, BATCH_ID_COLUMN],
            "left_semi",
        )
