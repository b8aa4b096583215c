import numpy as np
import pytest

from demarc.kernels import edges
from demarc.kernels.edges import SlabIndex, build_ring_edges, split
from demarc.kernels.ragged import Paths


@pytest.mark.parametrize(
    "direction", [1, 1j, np.exp(0.7j)], ids=["east-west", "north-south", "diagonal"]
)
def test_jagged_border_has_few_candidate_pairs_in_any_direction(direction):
    count = 200_000
    border = np.arange(count) + 10j * np.random.default_rng(1).random(count)
    points = direction * np.r_[border, count + 500j, 500j, border[0]]
    ring_edges = build_ring_edges(
        Paths(points, np.array([0, len(points)])), np.zeros(1, int), np.ones(1, int)
    )
    assert sum(len(first) for first, _ in SlabIndex(ring_edges).pairs()) < 10 * count
    segments = split(ring_edges)
    assert len(segments.a) == count + 2 and (segments.below + segments.above == 1).all()


@pytest.mark.parametrize("seed", range(5))
def test_slab_partitioning_preserves_segments_and_coverage(monkeypatch, seed):
    rng = np.random.default_rng(seed)
    x, y = rng.integers(0, 4, (2, 900, 3)) + rng.integers(
        0, [[[6]], [[60]]], (2, 900, 1)
    )
    rings = Paths((x + 1j * y)[:, [0, 1, 2, 0]].ravel(), 4 * np.arange(901))
    ring_edges = build_ring_edges(rings, np.arange(900) % 3, rng.integers(-2, 3, 900))
    monkeypatch.setattr(edges, "_FEW_PAIRS", 0)
    slab_segments = split(ring_edges)
    monkeypatch.setattr(edges, "_FEW_PAIRS", 10**9)
    assert all(map(np.array_equal, slab_segments, split(ring_edges)))
