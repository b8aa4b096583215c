"""Count the PartEnum signatures that each document shares with other documents.

A corpus has nearly as many signatures as words and most are unique, so a hash aggregate would hold them all in memory
without reducing the data. Instead, they are shuffled as arrays into shards of bounded size, and each shard is sorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demarc.kernels.ragged import expand_ranges, nest, mark_run_starts
from demarc.llm.partenum import PartEnum
from demarc.llm.text import BATCH_BYTES, slice_batches, iter_text_slices
from demarc.workspace import task_count

PARITIES = ("even", "odd")
SHARD_BYTES = 4 << 20


def count_shared_signatures(
    docs: DataFrame, scheme: PartEnum, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Count shared signatures in the ``even`` and ``odd`` size bands for each ``doc_id`` that shares at least one.

    Uses one shard per ``shard_bytes`` of ``text``. Counts are summed across rows with the same id, including null.
    """
    n_shards = (
        1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // shard_bytes
    )

    def shard_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, BATCH_BYTES):
            signatures, row_idx = map(
                np.concatenate, zip(*_iter_signatures(batch["text"], scheme))
            )
            signatures = _salt_signatures(signatures)
            shard_ids = ((signatures >> 1) % n_shards).astype(
                np.min_scalar_type(n_shards)
            )
            order = np.argsort(shard_ids, kind="stable")
            offsets = np.append(
                np.flatnonzero(mark_run_starts(shard_ids[order])), len(order)
            )
            list_arrays = nest(signatures[order], offsets), nest(
                batch["doc_id"].take(row_idx[order]), offsets
            )
            yield pa.record_batch(
                [shard_ids[order[offsets[:-1]]].astype(np.int64), *list_arrays],
                ["shard", "signatures", "ids"],
            )

    sharded_df = docs.select("doc_id", "text").mapInArrow(
        shard_signatures, "shard long, signatures array<long>, ids array<long>"
    )
    shards = sharded_df.repartition(task_count(docs.sparkSession), "shard").groupBy(
        "shard"
    )
    shared_by_doc = shards.applyInArrow(
        _find_shared_signatures, "doc_id long, parity long"
    ).groupBy("doc_id")
    return shared_by_doc.agg(
        *(
            F.count_if(F.col("parity") == parity).alias(name)
            for parity, name in enumerate(PARITIES)
        )
    )


def _iter_signatures(
    texts: pa.Array, scheme: PartEnum
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of signatures with the index of the text that each belongs to."""
    for text_slice in iter_text_slices(texts):
        sets = scheme.sets(texts[text_slice])
        assignments = scheme.place(np.diff(sets.offsets))
        signatures, offsets = scheme.sign(sets, assignments)
        yield signatures, np.repeat(
            text_slice.start + assignments.owner, np.diff(offsets)
        )


def _salt_signatures(signatures: np.ndarray) -> np.ndarray:
    """Salt frequent signatures to reduce skew, in groups of 2 or 3 so they stay shared. The first group is unsalted."""
    order = np.argsort(signatures)
    counts = np.diff(
        np.flatnonzero(mark_run_starts(signatures[order])), append=len(order)
    )
    run_idx, rank = expand_ranges(np.zeros_like(counts), counts)
    salt = np.empty_like(signatures)
    salt[order] = np.minimum(rank // 2, np.maximum(counts // 2 - 1, 0)[run_idx])
    return signatures + (salt << 1)


def _find_shared_signatures(shard: pa.Table) -> pa.Table:
    """Return one row per occurrence of each signature that appears more than once in the shard."""
    signatures, ids = (
        shard[name].combine_chunks().flatten() for name in ("signatures", "ids")
    )
    signatures = signatures.to_numpy()
    order = np.argsort(signatures)
    is_duplicate = ~mark_run_starts(signatures[order])
    shared_idx = order[is_duplicate | np.roll(is_duplicate, -1)]
    return pa.table(
        {"doc_id": ids.take(shared_idx), "parity": signatures[shared_idx] & 1}
    )
