"""Invariant checks for topology-preserving simplification."""

from itertools import groupby

from tests.support.brute import distance_to_edge, build_adjacency


def _drop_consecutive_duplicates(ring):
    return [vertex for vertex, _ in groupby(ring)]


def stretches(rings):
    """Split each ring into arcs at junctions, the vertices where three or more distinct edges meet."""
    rings = list(map(_drop_consecutive_duplicates, rings))
    adjacency = build_adjacency(edge for ring in rings for edge in zip(ring, ring[1:]))
    for ring in rings:
        split_indices = [
            i for i, vertex in enumerate(ring[:-1]) if len(adjacency[vertex]) > 2
        ] or [0]
        for start, end in zip(
            split_indices, split_indices[1:] + [split_indices[0] + len(ring) - 1]
        ):
            yield (ring[:-1] * 2)[start : end + 1]


def assert_valid_simplification(original, simplified, tolerance, jts):
    """Assert that geometries stay valid and within ``tolerance``, and that shared edges are simplified identically."""
    assert original.keys() == simplified.keys()
    edge_replacements = {}
    for key, polygons in original.items():
        assert jts.shape(simplified[key]).java.isValid()
        assert list(map(len, polygons)) == list(map(len, simplified[key]))
        for old_ring, new_ring in zip(sum(polygons, []), sum(simplified[key], [])):
            old_ring = _drop_consecutive_duplicates(old_ring)[:-1]
            i = start = old_ring.index(new_ring[0])
            for new_edge in zip(new_ring, new_ring[1:]):
                while old_ring[i % len(old_ring)] != new_edge[1]:
                    old_edge = frozenset(
                        (old_ring[i % len(old_ring)], old_ring[(i + 1) % len(old_ring)])
                    )
                    assert (
                        distance_to_edge(old_ring[i % len(old_ring)], *new_edge)
                        <= tolerance + 1e-9
                    )
                    assert edge_replacements.setdefault(old_edge, set(new_edge)) == set(
                        new_edge
                    )
                    i += 1
                    assert i <= start + len(old_ring)
            assert i == start + len(old_ring)
