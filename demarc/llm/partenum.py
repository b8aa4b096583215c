"""Shingle sets and their PartEnum signatures (Arasu, Ganti and Kaushik, VLDB 2006).

Sets are grouped into size bands. Within a band, the Jaccard threshold bounds the Hamming distance between similar
sets. The shingle domain is split into enough parts that at least one has at most ``tolerated`` differences, and each
part is split into ``cells``. A signature hashes a set's shingles in all but ``tolerated`` cells of a part, with one
signature per combination of cells. Similar sets are therefore guaranteed to share a signature.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, pairwise
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from demarc.kernels.ragged import (
    expand_ranges,
    counts_to_offsets,
    offsets_to_parent_indices,
    mark_run_starts,
)
from demarc.llm.text import (
    to_code_points,
    mix64,
    split_on_whitespace,
    hash_word_windows,
)


class ShingleSets(NamedTuple):
    """Sorted sets of 64-bit hashes in a ragged array: set ``i`` is ``shingles[offsets[i]:offsets[i + 1]]``."""

    shingles: np.ndarray
    offsets: np.ndarray


class BandAssignments(NamedTuple):
    """One entry per (set, band) pair. ``may_differ`` bounds how many of its signatures a similar set can lack."""

    owner: np.ndarray
    band: np.ndarray
    n_parts: np.ndarray
    may_differ: np.ndarray


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for ``width``-word shingle sets, which are similar if ``100 * intersection >= percent * union``.

    ``spare`` is the fraction of extra parts above the required minimum. It makes similar sets share multiple
    signatures, so each set can drop its most frequent ones.
    """

    width: int = 5
    percent: int = 80
    cells: int = 3
    tolerated: int = 1
    spare: float = 0.15

    def __post_init__(self) -> None:
        if not (
            self.width > 0
            and 0 < self.percent <= 100
            and 0 <= self.tolerated < self.cells
            and self.spare >= 0
        ):
            raise ValueError(f"No signature scheme has these settings: {self}")

    def sets(self, texts: pa.Array) -> ShingleSets:
        """Return each ASCII-lowercased text's distinct shingles. Fewer than ``width`` words form a single shingle."""
        words = split_on_whitespace(to_code_points(pc.ascii_lower(texts)))
        hashes, window_sizes = hash_word_windows(words, self.width)
        text_idx = offsets_to_parent_indices(words.offsets)
        is_shingle = (window_sizes == self.width) | mark_run_starts(text_idx)
        hashes = hashes[is_shingle]
        text_idx = text_idx[is_shingle]
        offsets = counts_to_offsets(is_shingle)[words.offsets]
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        distinct_mask = mark_run_starts(text_idx, hashes)
        return ShingleSets(
            hashes[distinct_mask], counts_to_offsets(distinct_mask)[offsets]
        )

    def place(self, sizes: np.ndarray) -> BandAssignments:
        """Assign each set to its size band and, if needed, the one below, as pairs match in the smaller set's band."""
        limits = self._band_limits()
        slack = 100 - self.percent
        set_idx = np.flatnonzero(sizes)
        band = np.searchsorted(limits, sizes[set_idx])
        needs_lower_band = 100 * limits[band - 1] >= self.percent * sizes[set_idx]
        set_idx = np.append(set_idx, set_idx[needs_lower_band])
        band = np.append(band, band[needs_lower_band] - 1)
        size, limit = sizes[set_idx], limits[band]
        max_distance = np.where(
            size <= limit,
            size * slack // self.percent,
            (size + limit) * slack // (100 + self.percent),
        )
        n_parts = np.ceil(
            (limit * slack // self.percent + 1)
            * (1 + self.spare)
            / (self.tolerated + 1)
        ).astype(int)
        # Worst case: differences change the most signatures when spread evenly across the parts.
        diffs_per_part, remainder = np.divmod(max_distance, n_parts)
        n_changed = self._lost_signatures()
        max_changed = (
            remainder * n_changed[diffs_per_part + 1]
            + (n_parts - remainder) * n_changed[diffs_per_part]
        )
        return BandAssignments(set_idx, band, n_parts, max_changed)

    def must_share(self, assignments: BandAssignments) -> np.ndarray:
        """Return the minimum number of signatures that each band assignment shares with a similar set."""
        return (
            assignments.n_parts * comb(self.cells, self.tolerated)
            - assignments.may_differ
        )

    def sign(
        self, sets: ShingleSets, assignments: BandAssignments
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the signatures of each band assignment and their offsets. The lowest bit encodes band parity."""
        part_offsets = counts_to_offsets(assignments.n_parts)
        assignment_idx, shingle_idx = expand_ranges(
            sets.offsets[assignments.owner], np.diff(sets.offsets)[assignments.owner]
        )
        shingles = sets.shingles[shingle_idx]
        cell = (
            (shingles >> 33).view(np.int64)
            * (assignments.n_parts * self.cells)[assignment_idx]
        ) >> 31
        cell_hashes = np.zeros((part_offsets[-1], self.cells), np.uint64)
        np.add.at(
            cell_hashes.ravel(),
            cell + (part_offsets * self.cells)[assignment_idx],
            shingles,
        )

        assignment_idx, part = expand_ranges(
            np.zeros_like(assignments.n_parts), assignments.n_parts
        )
        band = assignments.band[assignment_idx]
        seed, signatures = mix64(part << 16 | band), []
        for subset in combinations(range(self.cells), self.cells - self.tolerated):
            seed = mix64(seed)
            signatures.append(
                mix64(sum((cell_hashes[:, cell] for cell in subset), seed)).view(
                    np.int64
                )
                & ~1
                | band & 1
            )
        return np.column_stack(signatures).ravel(), part_offsets * len(signatures)

    def _band_limits(self) -> np.ndarray:
        """Return the maximum set size of each band. Similar sets are at most one band apart."""
        limits = [0]
        while limits[-1] < 1 << 31:
            limits.append((limits[-1] + 1) * 100 // min(self.percent, 90))
        return np.array(limits)

    def _lost_signatures(self) -> np.ndarray:
        """Return the number of changed signatures in a part, indexed by the number of changed cells."""
        n_unchanged = [
            comb(self.cells - changed_cells, self.cells - self.tolerated)
            for changed_cells in range(self.cells + 1)
        ]
        return n_unchanged[0] - np.array(n_unchanged)
