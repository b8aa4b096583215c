"""Graph traversal within a single batch, using pointer jumping."""

from __future__ import annotations

import numpy as np

from demarc.kernels.ragged import counts_to_offsets


def find_roots(parent: np.ndarray) -> np.ndarray:
    """Return the root of each node in a forest where roots are their own parents."""
    while not np.array_equal(grandparent := parent[parent], parent):
        parent = grandparent
    return parent


def find_connected_components(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node ID in its connected component, given the edges ``(a[i], b[i])``."""
    label = np.arange(n_nodes)
    while (labels_differ := label[a] != label[b]).any():
        a = label[a[labels_differ]]
        b = label[b[labels_differ]]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        label = find_roots(label)
    return label


def order_by_successor(
    successor: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order nodes by following their ``successor`` links, where -1 marks the end of a sequence.

    Returns the nodes in order, the offsets at which sequences start, and whether each sequence is a cycle.
    """
    n_nodes = len(successor)
    linked = np.flatnonzero(successor >= 0)
    ancestor = np.arange(n_nodes)
    head = np.arange(n_nodes) - n_nodes
    ancestor[successor[linked]] = linked
    # Propagating the minimum selects the head: the first node of an open sequence, or the smallest node of a cycle.
    head[successor[linked]] += n_nodes
    rank, stride = np.zeros(n_nodes, np.int64), 1
    while len(to_update := np.flatnonzero(head[ancestor] < head)):
        head[to_update], rank[to_update] = (
            head[ancestor[to_update]],
            rank[ancestor[to_update]] + stride,
        )
        ancestor, stride = ancestor[ancestor], stride * 2
    is_head = rank == 0
    sequence_id = (np.cumsum(is_head) - 1)[head]
    offsets = counts_to_offsets(np.bincount(sequence_id))
    order = np.empty(n_nodes, np.int64)
    order[offsets[sequence_id] + rank] = np.arange(n_nodes)
    return order, offsets, head[is_head] >= 0
