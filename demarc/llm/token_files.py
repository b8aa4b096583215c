"""Store token ids as Parquet list columns laid out for selective reads.

``<path>/shards`` holds the documents sorted by ``doc_id``, one file per shard. ``input_ids`` is dictionary encoded,
and the ascending ``doc_id`` and ``offset`` columns are delta encoded. Row groups and pages have configured sizes and
every page is indexed, so a range query on documents or token positions reads only the matching pages, and a
metadata-only query reads no token ids. ``<path>/index`` stores each shard's offset in the global token sequence.
A ``_SUCCESS`` file marks the directory as complete.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demarc.folders import Folder
from demarc.kernels.ragged import counts_to_offsets, unnest
from demarc.llm.tables import read_documents
from demarc.llm.text import BATCH_BYTES, frugal, slice_batches, sanitised_text
from demarc.llm.tokenizing import Encoder, load_word_encoder
from demarc.sinks.store import COMMIT_MARKER, Store
from demarc.workspace import (
    new_scratch_path,
    scratch_table,
    broadcast_with_classes,
    task_count,
)

_SHARDS_SCHEMA = (
    "doc_id long, shard int, offset long, n_tokens long, input_ids array<int>"
)
_INDEX_SCHEMA = "shard int, shard_start long, shard_tokens long"


@dataclass(frozen=True)
class ShardLayout:
    """Sharding and Parquet writer settings for token files.

    ``n_shards`` defaults to the session's shuffle partition count. ``dictionary=False`` also delta encodes token ids.
    """

    n_shards: int | None = None
    row_group_bytes: int = 32 << 20
    page_bytes: int = 512 << 10
    page_rows: int = 1024
    dictionary: bool = True
    compression: str = "zstd"

    def options(self) -> dict[str, str | int | bool]:
        return {
            "compression": self.compression,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#input_ids.list.element": self.dictionary,
            "parquet.dictionary.page.size": 4 << 20,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 64,
        }


def write_tokens(
    docs: DataFrame, path: str, encoder: Encoder, layout: ShardLayout = ShardLayout()
) -> None:
    """Tokenize each document in full and write the token ids to a new directory at ``path``.

    A null or empty text encodes to the end id alone. Rows with a duplicate ``doc_id`` are kept and ordered by text
    hash, and rows with a null ``doc_id`` sort last. Columns other than ``doc_id`` and ``text`` are ignored. Empty
    input produces empty tables.
    """
    spark = docs.sparkSession
    broadcast_encoder = broadcast_with_classes(spark, encoder)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_offset = 0
        for batch in slice_batches(batches, BATCH_BYTES):
            ids = broadcast_encoder.value.encode(batch["text"])
            offsets = next_offset + ids.offsets.to_numpy().astype(np.int64)
            next_offset = offsets[-1]
            columns = {
                "offset": offsets[:-1],
                "n_tokens": np.diff(offsets),
                "input_ids": ids,
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "shard": batch["shard"]} | columns
            )

    # Use the input partition id as the last range key to spread heavily duplicated rows across shards.
    texts = docs.select(F.col("doc_id").cast("long"), sanitised_text().alias("text"))
    texts = texts.withColumn("origin", F.spark_partition_id())
    sort_keys = F.asc_nulls_last("doc_id"), F.xxhash64("text"), "origin"
    sharded = texts.repartitionByRange(
        layout.n_shards or task_count(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys[:2])
    encoded = sharded.select(
        "doc_id", F.spark_partition_id().alias("shard"), "text"
    ).mapInArrow(encode_batches, _SHARDS_SCHEMA)
    with frugal(spark):
        encoded.write.options(**layout.options()).parquet(f"{path}/shards")
    broadcast_encoder.destroy()

    shards = spark.read.schema(_SHARDS_SCHEMA).parquet(f"{path}/shards")
    shard_ids, sizes = (
        shards.groupBy("shard").sum("n_tokens").toArrow().sort_by("shard").columns
    )
    # Use Arrow: a DataFrame built from a Python list would start a second Python worker pool on every executor.
    index = pa.table(
        {
            "shard": shard_ids,
            "shard_start": counts_to_offsets(sizes.to_numpy())[:-1],
            "shard_tokens": sizes,
        }
    )
    spark.createDataFrame(index, _INDEX_SCHEMA).repartition(1).write.parquet(
        f"{path}/index"
    )
    Folder(spark, path).touch(COMMIT_MARKER)


def read_tokens(
    spark: SparkSession, path: str, positions: range | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``input_ids``.

    If ``positions`` is given, return only the documents that start in that range. This filter, like any filter on
    ``doc_id``, is pushed down to skip files, row groups and pages.
    """
    shards = spark.read.schema(_SHARDS_SCHEMA).parquet(f"{path}/shards")
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")
    if positions is not None:
        overlapping = index.where(
            f"shard_start < {positions.stop} AND shard_start + shard_tokens > {positions.start}"
        )
        first, last = overlapping.selectExpr("min(struct(*))", "max(struct(*))").first()
        shards = shards.where(
            f"(shard > {first.shard} OR shard = {first.shard} AND offset >= {positions.start - first.shard_start}) AND "
            f"(shard < {last.shard} OR shard = {last.shard} AND offset < {positions.stop - last.shard_start})"
            if first
            else "false"
        )
    joined = shards.join(F.broadcast(index), "shard")
    return joined.selectExpr(
        "doc_id", "shard_start + offset AS start", "n_tokens", "input_ids"
    )


def with_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``input_ids`` with ``ids_crc32``, the CRC-32 of the ids as little-endian unsigned 32-bit integers."""

    def compute_checksums(input_ids: pa.Array) -> pa.Array:
        ids, offsets = unnest(input_ids)
        ids = ids.to_numpy().astype("<u4")
        return pa.array(
            [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets.tolist())],
            pa.int64(),
        )

    def checksum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.drop_columns("input_ids").append_column(
                "ids_crc32", compute_checksums(batch["input_ids"])
            )

    return tokens.mapInArrow(
        checksum_batches,
        tokens.drop("input_ids")
        .withColumn("ids_crc32", F.lit(None).cast("long"))
        .schema,
    )


def export_tokens(
    docs: DataFrame, encoder: Encoder, path: str | None = None
) -> DataFrame:
    """Write token files, then read them back and return each document's offset, token count and checksum.

    ``path`` defaults to a new location in the shared scratch directory.
    """
    path = path or new_scratch_path(docs.sparkSession, "tokens")
    write_tokens(docs, path, encoder)
    with frugal(docs.sparkSession):
        return scratch_table(with_checksums(read_tokens(docs.sparkSession, path)))


def token_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all documents as token ids and return each document's offset, token count and checksum."""
    return export_tokens(
        read_documents(spark, data_dir),
        load_word_encoder(),
        Store(spark, output_dir).next_path("tokens"),
    )
