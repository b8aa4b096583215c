"""Detect benchmark contamination in documents with q-gram filtering (Rasmussen, Stoye and Myers, 2006).

A passage starts at every character of a benchmark item. By the q-gram lemma, a text within ``k`` edits of a passage
of ``m`` characters shares at least ``m + 1 - (k + 1) * q`` of its q-grams, on ``k + 1`` adjacent diagonals. Shared
q-grams are therefore counted in a sliding window over overlapping diagonal bands, and only windows that reach this
threshold are aligned. The filter has no false negatives.

Items are indexed in overlapping segments, such that each passage is fully contained in exactly one. This bounds the
size of an index block regardless of item length, and indexes each q-gram at most twice. An item shorter than ``q`` is
treated as a single q-gram, in a separate index for its length. Blocks are broadcast as compressed text, which is much
smaller than their index. Each task buffers a chunk of documents, then indexes and searches the blocks one at a time,
so many blocks share one scan.

Texts are lowercased before comparison, and each run of non-alphanumeric characters is collapsed to one space.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demarc.kernels.ragged import (
    iter_bounded_slices,
    expand_ranges,
    nest,
    counts_to_offsets,
    mark_run_starts,
    unnest,
)
from demarc.llm.tables import read_benchmark, read_documents
from demarc.llm.text import (
    to_code_points,
    get_case_folding_table,
    slice_batches,
    apply_text_udf,
    sanitised_text,
)
from demarc.operators.joins import lookup_join, materialize_lookup
from demarc.workspace import (
    ScratchTables,
    save_with_metrics,
    scratch_table,
    broadcast_with_classes,
)

PASSAGES_PER_PASS = 1_000_000
BENCHMARK_BYTES_PER_SCAN = 64 << 20

# Large enough to amortise indexing: searching this much text takes far longer than building a block's index.
_RUN_BYTES = 32 << 20
_SLICE_BYTES = 1 << 20
_HITS_PER_STEP = 1 << 20
_BANDS_PER_STEP = 1 << 7
_PRESENCE_BITS = 24
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SENTINEL_CODE_POINT = np.uint32(0xFFFFFFFF)
# Unicode scripts written without spaces between words first appear at the Thai block.
_UNSPACED_SCRIPTS_START = 0x0E00
_LEAKS_SCHEMA = "doc_id long, text_hash long, item_id long, item_start long, length long, end long, edits long"


@dataclass(frozen=True)
class MatchConfig:
    """Settings for approximate passage matching.

    A passage is any substring of ``length`` characters (about 13 words by default); a shorter item is one passage.
    A match allows ``error_rate`` edits per character, capped at what the q-gram lemma supports for the passage length.
    Passages shorter than ``q`` characters must match exactly and on word boundaries.
    """

    length: int = 80
    error_rate: float = 0.08
    q: int = 10

    def __post_init__(self) -> None:
        if not (1 < self.q <= self.length and self.error_rate >= 0):
            raise ValueError(f"No filter has these settings: {self}")

    def budget(self, lengths: np.ndarray) -> np.ndarray:
        return np.minimum(
            (lengths * self.error_rate).astype(np.int64), lengths // self.q - 1
        ).clip(min=0)


class NormalisedText(NamedTuple):
    """Case-folded code points (0 for a space), per-text offsets, and each code point's position in its source text."""

    codes: np.ndarray
    offsets: np.ndarray
    origins: np.ndarray


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    passages_per_pass: int = PASSAGES_PER_PASS,
) -> DataFrame:
    """Return the match with the fewest ``edits`` for each document and each benchmark passage it contains.

    The columns are ``doc_id``, ``text_hash``, ``item_id``, the passage's ``item_start`` and ``length``, the match's
    exclusive ``end``, and ``edits``. Positions and lengths are in code points. Every item with a letter or digit is
    searched, however short. Null and empty texts never match, on either side. Documents are never shuffled: the
    benchmark is broadcast in blocks of about ``passages_per_pass`` passages, and the documents are scanned once per
    ``BENCHMARK_BYTES_PER_SCAN`` of serialised blocks.
    """
    with ScratchTables() as scratch:
        return _search_blocks(
            docs,
            _split_benchmark(benchmark, matching, passages_per_pass, scratch),
            matching,
            every_passage=True,
        )


def flag_leaks(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, leaked item count, minimum edits and longest passage length.

    Very short items can match by chance; use ``max_length`` to spot these. Null and empty texts are not contaminated.
    Each row is checked against its own text, so duplicate rows and null ids are preserved. Other columns are ignored.
    """
    with ScratchTables() as scratch:
        leaks = _search_blocks(
            docs,
            _split_benchmark(benchmark, matching, PASSAGES_PER_PASS, scratch),
            matching,
        )
    return _with_leaks(docs, leaks, "left").selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "zeroifnull(n_items) AS n_items",
        "min_edits",
        "max_length",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    passages_per_pass: int = PASSAGES_PER_PASS,
) -> DataFrame:
    """Return the rows whose own text contains no benchmark passage, unchanged and regardless of id.

    Null and empty texts are kept. A single-block benchmark is applied as a filter, so no text is shuffled however many
    documents are contaminated. With multiple blocks, the leaks are unioned and anti-joined, giving the same result.
    """
    with ScratchTables() as scratch:
        blocks = _split_benchmark(benchmark, matching, passages_per_pass, scratch)
        if len(blocks) != 1:
            return _with_leaks(
                docs, _search_blocks(docs, blocks, matching), "left_anti"
            ).select("row.*")
        broadcast_block = broadcast_with_classes(
            docs.sparkSession, _BenchmarkBlock(blocks[0].toArrow(), matching)
        )
    return docs.where(
        ~apply_text_udf(lambda: broadcast_block.value.detector(), "boolean")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains an exact or approximate match of a benchmark passage."""
    return flag_leaks(read_documents(spark, data_dir), read_benchmark(spark, data_dir))


def _split_benchmark(
    benchmark: DataFrame,
    matching: MatchConfig,
    passages_per_pass: int,
    scratch: ScratchTables,
) -> list[DataFrame]:
    # Size blocks by the number of indexed characters, which is two per passage for long items.
    metric_exprs = {
        "n_stretches": "count(*)",
        "n_codes": "zeroifnull(sum(size(codes)))",
    }
    segments, metrics = save_with_metrics(
        _build_passage_segments(benchmark, matching), scratch.table, **metric_exprs
    )
    n_blocks = min(
        ceil(metrics["n_codes"] / (2 * passages_per_pass)), metrics["n_stretches"]
    )
    return [
        segments.where(f"pmod(xxhash64(*), {n_blocks}) = {block_id}")
        for block_id in range(n_blocks)
    ]


def _search_blocks(
    docs: DataFrame,
    blocks: list[DataFrame],
    matching: MatchConfig,
    every_passage: bool = False,
) -> DataFrame:
    spark = docs.sparkSession
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("text_hash"),
        sanitised_text().alias("text"),
    )
    leak_dfs = [spark.createDataFrame([], _LEAKS_SCHEMA)]
    for payload in _iter_broadcast_payloads(blocks):
        broadcast_blocks = spark.sparkContext.broadcast(payload)
        search = partial(
            _search_partition,
            shipped=broadcast_blocks,
            matching=matching,
            every_passage=every_passage,
        )
        leak_dfs.append(scratch_table(texts.mapInArrow(search, _LEAKS_SCHEMA)))
        broadcast_blocks.destroy()
    return reduce(DataFrame.union, leak_dfs[1:] or leak_dfs)


def _iter_broadcast_payloads(blocks: list[DataFrame]) -> Iterator[list[bytes]]:
    """Serialise the blocks to Parquet and group them into one size-limited broadcast payload per scan."""

    def serialise_block(block: DataFrame) -> bytes:
        sink = pa.BufferOutputStream()
        encodings = {"origins.list.element": "DELTA_BINARY_PACKED"}
        pq.write_table(
            block.toArrow(),
            sink,
            compression="zstd",
            use_dictionary=False,
            column_encoding=encodings,
        )
        return sink.getvalue().to_pybytes()

    return _batch_by_size(map(serialise_block, blocks), len, BENCHMARK_BYTES_PER_SCAN)


def _search_partition(
    batches: Iterator[pa.RecordBatch],
    shipped: Broadcast,
    matching: MatchConfig,
    every_passage: bool,
) -> Iterator[pa.RecordBatch]:
    chunks = (
        [batches]
        if len(shipped.value) == 1
        else _batch_by_size(batches, lambda batch: batch.nbytes, _RUN_BYTES)
    )
    for chunk in chunks:
        for block_bytes in shipped.value:
            segments = pq.ParquetFile(pa.BufferReader(block_bytes)).read(
                use_threads=False
            )
            yield from _BenchmarkBlock(segments, matching).search(
                iter(chunk), every_passage
            )


def _batch_by_size(
    items: Iterator, size: Callable[..., int], limit: int
) -> Iterator[list]:
    """Group consecutive items into batches with a total size of at most ``limit``. Oversized items are batched alone."""
    batch, batch_size = [], 0
    for item in items:
        if batch and batch_size + size(item) > limit:
            yield batch
            batch, batch_size = [], 0
        batch.append(item)
        batch_size += size(item)
    if batch:
        yield batch


def _with_leaks(docs: DataFrame, leaks: DataFrame, how: str) -> DataFrame:
    join_keys = ["doc_id", "text_hash"]
    agg_exprs = map(
        F.expr,
        [
            "count(DISTINCT struct(item_id)) n_items",
            "min(edits) min_edits",
            "max(length) max_length",
        ],
    )
    keyed_docs = docs.selectExpr(
        "doc_id", "xxhash64(text) AS text_hash", "struct(*) AS row"
    )
    return lookup_join(
        keyed_docs,
        materialize_lookup(leaks.groupBy(*join_keys).agg(*agg_exprs)),
        join_keys,
        how,
    )


def _normalise(texts: pa.Array, folding_table: np.ndarray) -> NormalisedText:
    """Case-fold texts and collapse separators. A text containing a word has one trailing space and no leading space."""
    chars = to_code_points(texts)
    folded = folding_table.take(chars.codes)
    is_alnum = folded != 0
    origins = np.flatnonzero(is_alnum | np.roll(is_alnum, 1))
    offsets = np.searchsorted(origins, chars.offsets)
    return NormalisedText(
        folded[origins],
        offsets,
        origins - np.repeat(chars.offsets[:-1], np.diff(offsets)),
    )


def _build_passage_segments(benchmark: DataFrame, matching: MatchConfig) -> DataFrame:
    """Split items into segments of up to ``matching.length`` consecutive passages, with ``codes`` and ``origins``."""
    stride = matching.length

    def split_into_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        folding_table = get_case_folding_table()
        for batch in slice_batches(batches):
            text = _normalise(batch["text"], folding_table)
            sizes = np.diff(text.offsets) - 1
            last_start = np.maximum(sizes - matching.length, 0)
            item, segment = expand_ranges(
                np.zeros_like(sizes), (sizes > 0) * (last_start // stride + 1)
            )
            lengths = np.minimum(
                sizes[item] - segment * stride, stride + matching.length - 1
            )
            positions = expand_ranges(text.offsets[item] + segment * stride, lengths)[1]
            offsets = counts_to_offsets(lengths)
            codes = nest(text.codes[positions].view(np.int32), offsets)
            origins = nest(text.origins[positions], offsets)
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"].take(item),
                    "origins": origins,
                    "codes": codes,
                }
            )

    items = benchmark.select(
        F.col("item_id").cast("long"), sanitised_text().alias("text")
    ).distinct()
    return items.mapInArrow(
        split_into_segments, "item_id long, origins array<long>, codes array<int>"
    )


def _hash_qgrams(codes: np.ndarray, q: int) -> np.ndarray:
    """Compute a 32-bit hash of the q-gram at each position. A collision costs at most an extra alignment."""
    n_qgrams = max(len(codes) - q + 1, 0)
    hashes = np.zeros(n_qgrams, np.uint32)
    for offset in range(q):
        hashes += codes[offset : offset + n_qgrams]
        hashes *= _HASH_MULTIPLIER
    return hashes


class _BenchmarkBlock:
    """A block of benchmark segments, with one index per required q-gram length."""

    def __init__(self, segments: pa.Table, matching: MatchConfig):
        q = np.minimum(
            segments["codes"].combine_chunks().value_lengths().to_numpy(), matching.q
        )
        self.indexes = [
            _QGramIndex(segments.filter(q == length), matching, length)
            for length in np.unique(q).tolist()
        ]

    def search(
        self, batches: Iterator[pa.RecordBatch], every_passage: bool
    ) -> Iterator[pa.RecordBatch]:
        """Yield each document's best match per passage if ``every_passage`` is set, otherwise per benchmark item."""
        folding_table = get_case_folding_table()
        bitmaps = [index.presence() for index in self.indexes]
        for batch in slice_batches(batches, _SLICE_BYTES):
            text = _normalise(batch["text"], folding_table)
            for index, bitmap in zip(self.indexes, bitmaps):
                doc, passage, edits, end = index.matches(text, bitmap, every_passage)
                columns = {
                    name: batch[name].take(doc) for name in ("doc_id", "text_hash")
                }
                segment = index.owner(passage)
                columns |= {
                    "item_id": index.item_ids.take(segment),
                    "item_start": index.origins[passage],
                }
                columns |= {
                    "length": index.lengths[segment],
                    "end": text.origins[end - 1] + (text.codes[end - 1] != 0),
                }
                yield pa.record_batch(columns | {"edits": edits})

    def detector(self) -> Callable[[pa.Array], pa.Array]:
        """Return a vectorised predicate that tests whether each text contains any passage."""
        folding_table = get_case_folding_table()
        bitmaps = [index.presence() for index in self.indexes]

        def has_leak(texts: pa.Array) -> pa.Array:
            text = _normalise(texts, folding_table)
            is_contaminated = np.zeros(len(texts), bool)
            for index, bitmap in zip(self.indexes, bitmaps):
                is_contaminated[index.matches(text, bitmap, every_passage=False)[0]] = (
                    True
                )
            return pa.array(is_contaminated)

        return has_leak


class _QGramIndex:
    """An inverted q-gram index over benchmark segments. Passages are identified by their start offset in ``codes``."""

    def __init__(self, segments: pa.Table, matching: MatchConfig, q: int):
        codes, self.offsets = unnest(segments["codes"].combine_chunks())
        self.codes = codes.to_numpy().view(np.uint32)
        self.item_ids = segments["item_id"].combine_chunks()
        self.origins = segments["origins"].combine_chunks().flatten().to_numpy()
        self.item = self.item_ids.dictionary_encode(
            null_encoding="encode"
        ).indices.to_numpy()
        self.q, self.sizes, self.whole_words = q, np.diff(self.offsets), q < matching.q
        self.lengths = np.minimum(self.sizes, matching.length)
        self.budgets = matching.budget(self.lengths)
        self.needed = self.lengths + 1 - (self.budgets + 1) * self.q
        # Bands start every ``step`` diagonals and are twice that wide, so any ``step + 1`` adjacent diagonals fit in one.
        self.step = max(int(self.budgets.max(initial=0)), 1)

        segment, position = expand_ranges(self.offsets[:-1], self.sizes - self.q + 1)
        hashes = _hash_qgrams(self.codes, self.q)[position]
        order = np.argsort(hashes)
        self.stretch = segment[order].astype(np.int32)
        self.place = (position - self.offsets[segment])[order].astype(np.int32)
        self.grams, counts = np.unique(hashes, return_counts=True)
        self.postings = counts_to_offsets(counts).astype(np.int32)

    def owner(self, passage: np.ndarray) -> np.ndarray:
        """Return the index of the segment containing each passage."""
        return np.searchsorted(self.offsets, passage, "right") - 1

    def presence(self) -> np.ndarray:
        """Build a bitmap of the indexed hash prefixes, which rejects most of a text's q-grams without a binary search."""
        bitmap = np.zeros(1 << _PRESENCE_BITS, bool)
        bitmap[self.grams >> 32 - _PRESENCE_BITS] = True
        return bitmap

    def matches(
        self, text: NormalisedText, bitmap: np.ndarray, every_passage: bool
    ) -> np.ndarray:
        """Return document, passage, edits and end arrays for each document's best match per passage or per item."""

        def select_best_matches(candidates: np.ndarray) -> np.ndarray:
            group_key = (
                candidates[1] if every_passage else self.item[self.owner(candidates[1])]
            )
            order = np.lexsort(
                (candidates[3], candidates[1], candidates[2], group_key, candidates[0])
            )
            return candidates[
                :, order[mark_run_starts(candidates[0, order], group_key[order])]
            ]

        matches = [np.empty((4, 0), np.int64)]
        for doc, segment, passage, diagonal in self._dense_windows(text, bitmap):
            edits, end = self._align(
                text, doc, passage, self.lengths[segment], diagonal
            )
            is_match = edits <= self.budgets[segment]
            if self.whole_words:
                is_match &= ~_splits_word(text.codes, end - self.q) & ~_splits_word(
                    text.codes, end
                )
            matches.append(
                select_best_matches(np.stack([doc, passage, edits, end])[:, is_match])
            )
        return select_best_matches(np.hstack(matches))

    def _dense_windows(
        self, text: NormalisedText, bitmap: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the document, segment, passage and first band diagonal of windows that meet the q-gram threshold."""
        hashes = _hash_qgrams(text.codes, self.q)
        position = np.flatnonzero(bitmap.take(hashes >> 32 - _PRESENCE_BITS))
        slot = np.searchsorted(self.grams, hashes[position]).clip(
            max=len(self.grams) - 1
        )
        is_shared = self.grams[slot] == hashes[position]
        position = position[is_shared]
        slot = slot[is_shared]
        starts = self.postings[slot]
        counts = self.postings[slot + 1] - self.postings[slot]

        max_span = int(self.sizes.max(initial=0)) + 2 * self.step
        n_bands = (len(hashes) + max_span) // self.step + 1
        for chunk in iter_bounded_slices(counts, _HITS_PER_STEP):
            # Overlap chunks by the length of a match, so that all of its q-grams fall within one chunk.
            chunk = slice(
                chunk.start,
                np.searchsorted(position, position[chunk.stop - 1] + max_span),
            )
            hit, posting = expand_ranges(starts[chunk], counts[chunk])
            doc = np.searchsorted(text.offsets, position[chunk], "right") - 1
            band = (position[chunk][hit] - self.place[posting] + max_span) // self.step
            shape = len(text.offsets), len(self.sizes), n_bands, max_span
            hits = np.ravel_multi_index(
                (doc[hit], self.stretch[posting], band, self.place[posting]), shape
            )
            yield from self._slide(
                np.sort(np.concatenate([hits, hits - max_span])), shape
            )

    def _slide(
        self, hits: np.ndarray, shape: tuple[int, int, int, int]
    ) -> Iterator[np.ndarray]:
        """Apply the q-gram threshold to each passage in a band. ``hits`` are sorted by document, segment, band, offset."""
        max_span = shape[-1]
        bin_starts = np.flatnonzero(mark_run_starts(hits // max_span))
        bins = hits[bin_starts] // max_span * max_span
        n_shared = np.diff(bin_starts, append=len(hits))
        bins = bins[n_shared >= self.needed[np.unravel_index(bins, shape)[1]]]
        for chunk_start in range(0, len(bins), _BANDS_PER_STEP):
            candidate_bins = bins[chunk_start : chunk_start + _BANDS_PER_STEP]
            segment = np.unravel_index(candidate_bins, shape)[1]
            windows = expand_ranges(
                candidate_bins, self.sizes[segment] - self.lengths[segment] + 1
            )[1]
            doc, segment, band, offset = np.unravel_index(windows, shape)
            start, stop = np.searchsorted(
                hits, [windows, windows + self.lengths[segment] - self.q + 1]
            )
            candidates = np.stack(
                [
                    doc,
                    segment,
                    self.offsets[segment] + offset,
                    band * self.step - max_span + offset,
                ]
            )
            if (meets_threshold := stop - start >= self.needed[segment]).any():
                yield candidates[:, meets_threshold]

    def _align(
        self,
        text: NormalisedText,
        doc: np.ndarray,
        passage: np.ndarray,
        lengths: np.ndarray,
        diagonal: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each passage's minimum banded edit distance to the text, and the end position of that alignment."""
        band_width = 2 * self.step
        positions = diagonal + np.arange(lengths.max() + band_width)[:, None]
        in_bounds = (positions >= text.offsets[doc]) & (
            positions < text.offsets[doc + 1]
        )
        doc_codes = np.where(
            in_bounds, text.codes.take(positions, mode="clip"), _SENTINEL_CODE_POINT
        )
        shifts = np.arange(band_width, dtype=np.int32)[:, None]
        costs = np.zeros((band_width, len(doc)), np.int32)
        for row in range(lengths.max()):
            passage_codes = self.codes.take(passage + row, mode="clip")
            next_costs = costs + (doc_codes[row : row + band_width] != passage_codes)
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            costs = np.where(
                row < lengths,
                np.minimum.accumulate(next_costs - shifts) + shifts,
                costs,
            )
        return costs.min(axis=0), np.minimum(
            diagonal + lengths + costs.argmin(axis=0), text.offsets[doc + 1]
        )


def _splits_word(codes: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return whether each position falls between two alphanumeric characters of a space-delimited script."""
    adjacent_codes = codes.take([positions - 1, positions], mode="wrap")
    return ((adjacent_codes > 0) & (adjacent_codes < _UNSPACED_SCRIPTS_START)).all(
        axis=0
    )
