"""Single-machine reference algorithms used to verify the distributed implementations."""

import math

from tests.support.world import group_by_key


def build_adjacency(edges):
    return {
        node: set(neighbours)
        for node, neighbours in group_by_key(
            pair for a, b in edges for pair in ((a, b), (b, a))
        ).items()
    }


def connected_components(edges):
    adjacency = build_adjacency(edges)
    unvisited = set(adjacency)
    while unvisited:
        component = frontier = {unvisited.pop()}
        while frontier := {
            neighbour
            for node in frontier
            for neighbour in adjacency[node]
            if neighbour in unvisited
        }:
            unvisited -= frontier
            component |= frontier
        yield component


def propagate_labels(seed_labels, edges):
    """Map each reachable node to the smallest label among its nearest seeds and the hop count, using BFS."""
    adjacency, visited, frontier, hops = (
        build_adjacency(edges),
        {},
        dict(seed_labels),
        0,
    )
    while frontier:
        visited |= {node: (label, hops) for node, label in frontier.items()}
        candidates = group_by_key(
            (neighbour, frontier[node])
            for node in frontier
            for neighbour in adjacency.get(node, ())
        )
        frontier, hops = {
            node: min(labels)
            for node, labels in candidates.items()
            if node not in visited
        }, hops + 1
    return visited


def assert_greedy_colouring(colours, edges):
    adjacency = build_adjacency(edges)
    for node, colour in colours.items():
        neighbour_colours = {
            colours[neighbour] for neighbour in adjacency.get(node, ())
        }
        assert (
            colour >= 1
            and colour not in neighbour_colours
            and neighbour_colours >= set(range(1, colour))
        )


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def distance_to_edge(point, a, b):
    dx, dy = b[0] - a[0], b[1] - a[1]
    fraction = min(
        max(
            ((point[0] - a[0]) * dx + (point[1] - a[1]) * dy)
            / (dx * dx + dy * dy or 1),
            0,
        ),
        1,
    )
    return math.dist(point, (a[0] + fraction * dx, a[1] + fraction * dy))


def count_douglas_peucker_edges(path, tolerance):
    """Return the number of edges in a path after Douglas-Peucker simplification."""
    distances = [distance_to_edge(point, path[0], path[-1]) for point in path]
    if max(distances) <= tolerance:
        return 1
    split = distances.index(max(distances))
    return count_douglas_peucker_edges(
        path[: split + 1], tolerance
    ) + count_douglas_peucker_edges(path[split:], tolerance)
