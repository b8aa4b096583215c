"""Graph algorithms implemented as iterative joins.

To keep the iteration count low, each iteration does as much as possible within blocks of bounded size and defers only
cross-block work. Each result is saved to shared storage, which truncates the lineage and survives executor loss.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from heapq import heappop, heappush
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demarc.kernels.links import find_connected_components
from demarc.operators.joins import lookup_join, union_by_name
from demarc.workspace import ScratchTables, save_with_metrics, scratch_table

LINKS_PER_BLOCK = 1_000_000
NODES_PER_BLOCK = 1 << 16


def symmetrize_links(links: DataFrame) -> DataFrame:
    """Return each link ``a``, ``b`` in both directions."""
    return links.selectExpr("inline(array(struct(a, b), struct(b AS a, a AS b)))")


def connected_components(
    links: DataFrame, block_links: int = LINKS_PER_BLOCK
) -> DataFrame:
    """Label each ``node`` of the undirected links ``a``, ``b`` with the smallest node in its ``component``.

    Links are partitioned into blocks, and each block contracts its local components. Nodes that appear in several
    blocks link those components, giving a smaller graph for the next iteration, until it fits in one block.
    """
    schema = links.selectExpr("a AS node", "a AS component").schema
    merge_blocks = partial(_merge_connected, block_links=block_links)
    with ScratchTables() as scratch:
        component_mappings, stale_tables = [], []
        for seed in count():
            links, metrics = save_with_metrics(
                links.where("a <> b").distinct(), scratch.table, n_links="count(*)"
            )
            scratch.drop(*stale_tables)
            if metrics["n_links"] <= block_links:
                break
            # Partition by the endpoint with the higher hash. The task splits a high-degree node's links into blocks.
            partition_key = F.expr(
                f"if(xxhash64(a, {seed}) > xxhash64(b, {seed}), a, b)"
            )
            partitioned = links.repartition(
                ceil(metrics["n_links"] / block_links), partition_key
            ).sortWithinPartitions(partition_key, "a", "b")
            local_labels = scratch.table(partitioned.mapInArrow(merge_blocks, schema))
            component_mappings.append(
                scratch.table(
                    local_labels.groupBy("node").agg(
                        F.min("component").alias("component")
                    )
                )
            )
            stale_tables = [links, local_labels]
            links = lookup_join(
                local_labels.toDF("node", "a"),
                component_mappings[-1].toDF("node", "b"),
                "node",
                "inner",
            ).drop("node")

        labels = links.coalesce(1).mapInArrow(merge_blocks, schema)
        for mapping in reversed(component_mappings):
            relabelled = lookup_join(
                mapping, scratch.table(labels).toDF("component", "root"), "component"
            )
            labels = relabelled.selectExpr(
                "node", "coalesce(root, component) AS component"
            )
        return scratch_table(labels)


def resolve_chains(links: DataFrame) -> DataFrame:
    """Resolve each ``node`` to its final ``target`` by pointer jumping, given one outgoing link per node.

    Returns ``node``, the final ``target``, the number of ``hops`` and ``ended``, which is false for chains that enter
    a cycle. A chain ends at a null target or at one with no outgoing link. Each iteration doubles the distance covered.
    """
    chains = links.selectExpr("node", "target", "1L AS hops", "target IS NULL AS ended")
    previous_n_open = None
    with ScratchTables() as scratch:
        while True:
            successors = chains.selectExpr(
                "node AS target", "struct(target, hops, ended) AS next"
            )
            advanced = lookup_join(
                chains.where("NOT ended"), successors, "target"
            ).selectExpr(
                "node",
                "if(next IS NULL, target, next.target) AS target",
                "hops + coalesce(next.hops, 0) AS hops",
                "coalesce(next.ended, true) AS ended",
            )
            advanced = chains.where("ended").union(advanced)
            chains, metrics = save_with_metrics(
                advanced, scratch.replacing(chains), n_open="count_if(NOT ended)"
            )
            # Each iteration resolves at least one remaining acyclic chain, so no progress means only cycles are left.
            if metrics["n_open"] in (0, previous_n_open):
                return scratch.keep(chains)
            previous_n_open = metrics["n_open"]


def propagate_labels(
    seeds: DataFrame,
    links: DataFrame,
    node_order: DataFrame,
    block_size: int = NODES_PER_BLOCK,
) -> DataFrame:
    """Assign each reachable ``node`` the ``label`` of the seed with the fewest ``hops``; ties use the smallest label.

    ``seeds`` has those three columns, ``links`` has the undirected pairs ``a``, ``b``, and ``node_order`` gives each
    linked ``node`` a unique index ``place`` such that neighbours tend to be close. Labels propagate through a whole
    block of indices at once, so one iteration is needed per block crossed rather than per hop.
    """
    blocks = node_order.selectExpr("node", f"place div {block_size} AS block")
    directed_links = lookup_join(
        symmetrize_links(links).toDF("node", "neighbour"), blocks, "node", "inner"
    )
    directed_links = scratch_table(
        lookup_join(
            directed_links, blocks.toDF("neighbour", "its_block"), "neighbour", "inner"
        )
    )
    intra_block_links = directed_links.where("block = its_block")
    cross_block_links = directed_links.where("block <> its_block")
    schema = seeds.select("node", "hops", "label").schema
    best_labels = seeds.selectExpr(
        "node", "struct(hops, label) AS reach", "true AS is_fresh"
    )
    with ScratchTables() as scratch:
        while True:
            frontier = lookup_join(
                best_labels.where("is_fresh").select("node", "reach.*"),
                blocks,
                "node",
                "inner",
            )
            active_links = lookup_join(
                intra_block_links,
                frontier.select("block").distinct(),
                "block",
                "left_semi",
            )
            visited = (
                frontier.groupBy("block")
                .cogroup(active_links.groupBy("block"))
                .applyInArrow(_propagate_in_block, schema)
            )
            messages = lookup_join(visited, cross_block_links, "node").selectExpr(
                "stack(2, node, hops, true, neighbour, hops + 1, false) AS (node, hops, is_spread)",
                "label",
            )
            candidates = union_by_name(
                best_labels.selectExpr("node", "reach.*", "true AS is_spread"),
                messages.where("node IS NOT NULL"),
            )
            merged = candidates.groupBy("node").agg(
                F.expr("min(struct(hops, label)) AS reach"),
                F.expr(
                    "min_by(NOT is_spread, struct(hops, label, NOT is_spread)) AS is_fresh"
                ),
            )
            best_labels, metrics = save_with_metrics(
                merged, scratch.replacing(best_labels), n_fresh="count_if(is_fresh)"
            )
            if not metrics["n_fresh"]:
                return scratch.keep(best_labels).select("node", "reach.*")


def greedy_colouring(
    node_order: DataFrame, links: DataFrame, block_size: int = NODES_PER_BLOCK
) -> DataFrame:
    """Assign each ``node`` the lowest ``colour``, starting at 1, not used by an already coloured neighbour.

    ``node_order`` and ``links`` are as in ``propagate_labels``. Blocks are coloured in parallel. If two uncoloured
    neighbours are in different blocks, a hash decides which is deferred, as in Jones and Plassmann (1993). Deferred
    nodes are repartitioned into as few blocks as possible, so that a clique does not take one iteration per node.
    """
    nodes = node_order.selectExpr(
        "node", f"place div {block_size} AS block", "bigint(null) AS colour"
    )
    schema = nodes.select("node", "colour").schema
    directed_links = scratch_table(symmetrize_links(links).toDF("node", "neighbour"))
    saved_nodes = nodes
    with ScratchTables() as scratch:
        for seed in count():
            uncoloured = nodes.where("colour IS NULL").drop("colour")
            outgoing_links = lookup_join(directed_links, uncoloured, "node", "inner")
            neighbours = lookup_join(
                outgoing_links,
                nodes.toDF("neighbour", "its_block", "its_colour"),
                "neighbour",
            )
            neighbour_has_priority = f"(xxhash64(neighbour, {seed}), neighbour) > (xxhash64(node, {seed}), node)"
            ready = (
                union_by_name(neighbours, uncoloured)
                .groupBy("node", "block")
                .agg(
                    F.expr("collect_set(its_colour) AS taken"),
                    F.expr(
                        "collect_list(if(its_colour IS NULL AND its_block = block, neighbour, null)) AS peers"
                    ),
                    F.expr(
                        f"count_if(its_colour IS NULL AND its_block <> block AND {neighbour_has_priority}) AS n_ahead"
                    ),
                )
                .where("n_ahead = 0")
            )
            coloured = ready.groupBy("block").applyInArrow(_colour_block, schema)
            updated = union_by_name(
                nodes.where("colour IS NOT NULL"),
                lookup_join(uncoloured, coloured, "node"),
            )
            saved_nodes, metrics = save_with_metrics(
                updated,
                scratch.replacing(saved_nodes),
                n_waiting="count_if(colour IS NULL)",
            )
            if not metrics["n_waiting"]:
                return scratch.keep(saved_nodes).select("node", "colour")
            nodes = saved_nodes.withColumn(
                "block",
                F.expr(
                    f"pmod(xxhash64(node), {ceil(metrics['n_waiting'] / block_size)})"
                ),
            )


def _merge_connected(
    batches: Iterator[pa.RecordBatch], block_links: int
) -> Iterator[pa.RecordBatch]:
    for block in _rebatch(batches, 2 * block_links):
        nodes = pc.unique(
            pa.chunked_array([*block["a"].chunks, *block["b"].chunks])
        ).sort()
        a, b = (pc.index_in(block[endpoint], nodes).to_numpy() for endpoint in "ab")
        yield pa.record_batch(
            {
                "node": nodes,
                "component": nodes.take(find_connected_components(len(nodes), a, b)),
            }
        )


def _rebatch(batches: Iterator[pa.RecordBatch], n_rows: int) -> Iterator[pa.Table]:
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= n_rows:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield pa.Table.from_batches(buffer)


def _propagate_in_block(fresh: pa.Table, links: pa.Table) -> pa.Table:
    """Compute shortest paths within one block, starting from the frontier nodes in ``fresh``."""
    neighbours = defaultdict(list)
    for node, neighbour in zip(
        links["node"].to_pylist(), links["neighbour"].to_pylist()
    ):
        neighbours[node].append(neighbour)
    queue = sorted(
        zip(*(fresh[name].to_pylist() for name in ("hops", "label", "node")))
    )
    visited = {}
    while queue:
        hops, label, node = heappop(queue)
        if node not in visited:
            visited[node] = {"node": node, "hops": hops, "label": label}
            for neighbour in neighbours[node]:
                heappush(queue, (hops + 1, label, neighbour))
    return pa.Table.from_pylist(
        list(visited.values()), fresh.select(["node", "hops", "label"]).schema
    )


def _colour_block(ready: pa.Table) -> pa.Table:
    """Colour the nodes with the most constraints first, which keeps the number of colours low."""
    colours = {}
    for row in sorted(
        ready.to_pylist(),
        key=lambda row: (-len(row["peers"]) - len(row["taken"]), row["node"]),
    ):
        used_colours = {*row["taken"], *map(colours.get, row["peers"])}
        colours[row["node"]] = next(
            colour for colour in count(1) if colour not in used_colours
        )
    return pa.table(
        {
            "node": pa.array(colours, ready["node"].type),
            "colour": np.fromiter(colours.values(), np.int64),
        }
    )
