"""Exact Jaccard similarity join of documents on word shingles, using PartEnum signatures.

1. Count signatures across all documents. A document that shares too few with others cannot have a match, which
   prunes most of a corpus without shuffling any text.
2. Deduplicate the remaining shingle sets, so exact duplicates add no further cost.
3. Assign each set to the buckets of its rarest signatures, and compare it with one pivot per bucket. This connects a
   group of near duplicates in linear time.
4. Compare sets that share a pivot but are still unconnected in tiles of bounded size, so no link is missed.
   ``comparisons`` builds the tiles, which never hold more pairs than an all-pairs comparison, and usually far fewer.

Connected components need only a spanning subset of the links. ``jaccard_join`` returns all links, so its tiles cover
every set of a pivot. Shingles are compared by 64-bit hashes. Nothing else is approximate, and nothing is capped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demarc.kernels.links import find_connected_components
from demarc.kernels.ragged import nest, offsets_to_parent_indices, unnest
from demarc.llm.comparisons import build_comparison_tiles
from demarc.llm.partenum import PartEnum, ShingleSets
from demarc.llm.signature_counts import PARITIES, count_shared_signatures
from demarc.llm.tables import read_documents
from demarc.llm.text import frugal, slice_batches, sanitised_text
from demarc.operators.batches import map_batches
from demarc.operators.graphs import connected_components
from demarc.operators.joins import broadcast_if_small, lookup_join, total_bytes_expr
from demarc.workspace import ScratchTables, save_with_metrics, scratch_table, task_count

TILE_SHINGLES = 1 << 18
_COLUMNS_PER_PRODUCT = 4096
_PAIRS_SCHEMA = "a long, b long, n_common long, n_union long"


class JaccardJoinResult(NamedTuple):
    """Output of ``jaccard_join``. Rows with the same shingle set form a class, identified by their smallest id.

    ``members`` has each row's ``doc_id``, ``n_shingles``, ``class_id`` and ``n_links``, the number of other rows that
    are similar to it, including exact duplicates. ``pairs`` has each pair of similar classes once, as
    ``class_a <= class_b``, with the sizes of their intersection and union, ``n_common`` and ``n_union``.
    """

    members: DataFrame
    pairs: DataFrame


def jaccard_join(
    docs: DataFrame, scheme: PartEnum = PartEnum(), tile_shingles: int = TILE_SHINGLES
) -> JaccardJoinResult:
    """Find all pairs of similar documents.

    Exact duplicates are not expanded into pairs, but ``n`` near duplicates can produce ``n * (n - 1) / 2`` pairs.

    A text that is null or has no words forms its own class with no links. Duplicate input rows are preserved and
    count as exact duplicates. A class with only null ids has a null id, which sorts first, and an id with two texts
    can identify two classes. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    with ScratchTables() as scratch, frugal(docs.sparkSession):
        profiles, sets = _deduplicate_sets(docs, scheme, scratch)
        classes = sets.drop("shingles")
        pivots = scratch.table(_assign_pivots(sets, scheme, scratch))
        pivots = pivots.union(pivots.selectExpr("pivot AS set_id", "pivot").distinct())
        members = lookup_join(
            pivots, classes.select("set_id", "n_shingles"), "set_id", "inner"
        )
        members = members.withColumn("label", F.col("set_id"))
        tiles = build_comparison_tiles(
            members, sets, scheme.percent, tile_shingles, scratch
        )
        similar_pairs = _apply_per_tile(
            tiles, lambda tile: _find_similar_pairs(tile, scheme.percent), _PAIRS_SCHEMA
        )
        links = scratch.table(similar_pairs.distinct())
        for side in "ab":
            class_info = classes.selectExpr(
                f"set_id AS {side}",
                f"first_doc AS doc_{side}",
                f"copies AS copies_{side}",
            )
            links = lookup_join(links, class_info, side, "inner")
        links = scratch.table(links)

        endpoints = links.selectExpr(
            "stack(2, a, copies_b, b, copies_a) AS (set_id, n_near)"
        )
        link_counts = lookup_join(
            classes,
            endpoints.groupBy("set_id").agg(F.sum("n_near").alias("n_near")),
            "set_id",
        )
        doc_members = lookup_join(
            profiles.drop("shingles"), link_counts.drop("n_shingles"), "fingerprint"
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(first_doc, doc_id) AS class_id",
            "zeroifnull(copies - 1) + zeroifnull(n_near) AS n_links",
        )
        links_with_ids = links.withColumn(
            "ids", F.sort_array(F.array("doc_a", "doc_b"))
        )
        pairs = links_with_ids.selectExpr(
            "ids[0] AS class_a", "ids[1] AS class_b", "n_common", "n_union"
        )
        return JaccardJoinResult(scratch_table(doc_members), scratch_table(pairs))


def find_similar_components(
    docs: DataFrame, scheme: PartEnum = PartEnum(), tile_shingles: int = TILE_SHINGLES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    A text that is null or has no words has no shingles and no links. Duplicate input rows are preserved. A row with
    a null id can still be linked, and its ``component_id`` is null if its component has only null ids. Columns
    other than ``doc_id`` and ``text`` are ignored.
    """
    return _cluster_documents(docs, scheme, tile_shingles).select(
        "doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(docs: DataFrame, scheme: PartEnum = PartEnum()) -> DataFrame:
    """Keep the row with the smallest id in each cluster of similar documents, preserving all columns.

    Texts without words have no links, so they are all kept. Other duplicate rows are reduced to one.
    """
    key_columns = ["doc_id", "text_hash"]
    clustered = _cluster_documents(docs, scheme, TILE_SHINGLES).where(
        "group IS NOT NULL"
    )
    key_counts = clustered.groupBy("group", *key_columns).agg(
        F.count("*").alias("copies")
    )
    representatives = key_counts.groupBy("group").agg(
        F.expr("min((doc_id IS NULL, doc_id, text_hash)) AS leader")
    )
    dedup_flags = lookup_join(key_counts, representatives, "group").selectExpr(
        "(doc_id, text_hash) AS key",
        "copies > 1 AS repeats",
        "doc_id <=> leader.doc_id AND text_hash = leader.text_hash AS leads",
    )
    dedup_flags, metrics = save_with_metrics(
        dedup_flags.where("repeats OR NOT leads"),
        scratch_table,
        n_bytes=total_bytes_expr(dedup_flags),
    )
    keyed = docs.select(
        F.struct("doc_id", _text_hash()).alias("key"), F.struct("*").alias("row")
    )
    keyed = keyed.withColumn(
        "key", F.col("key").cast(dedup_flags.schema["key"].dataType)
    )
    unique_rows = lookup_join(
        keyed, broadcast_if_small(dedup_flags, metrics["n_bytes"]), "key", "left_anti"
    )
    duplicate_rows = lookup_join(
        keyed,
        broadcast_if_small(dedup_flags.where("leads"), metrics["n_bytes"]),
        "key",
        "left_semi",
    )
    return unique_rows.union(duplicate_rows.dropDuplicates(["key"])).select("row.*")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose sets of 4-word shingles have a Jaccard similarity of at least 0.85."""
    return find_similar_components(
        read_documents(spark, data_dir), PartEnum(width=4, percent=85)
    )


def _text_hash() -> Column:
    return F.xxhash64(sanitised_text()).alias("text_hash")


def _cluster_documents(
    docs: DataFrame, scheme: PartEnum, tile_shingles: int
) -> DataFrame:
    """Return the ``find_similar_components`` columns plus ``text_hash``, and ``group`` for rows that may match."""
    with ScratchTables() as scratch, frugal(docs.sparkSession):
        profiles, sets = _deduplicate_sets(docs, scheme, scratch)
        members = scratch.table(
            _compare_with_pivots(
                _assign_pivots(sets, scheme, scratch), sets, scheme.percent
            )
        )
        labels = connected_components(
            members.where("is_similar").selectExpr("pivot AS a", "set_id AS b")
        )
        members = _with_component_label(members, labels, "set_id", "label")
        tiles = build_comparison_tiles(
            members, sets, scheme.percent, tile_shingles, scratch
        )
        tile_links = _apply_per_tile(
            tiles,
            lambda tile: _find_spanning_links(tile, scheme.percent),
            "a long, b long",
        )
        new_links, metrics = save_with_metrics(
            tile_links, scratch.table, n_links="count(*)"
        )
        if metrics["n_links"]:
            labels = connected_components(labels.toDF("a", "b").union(new_links))

        grouped = _with_component_label(
            sets.drop("shingles"), labels, "set_id", "group"
        )
        component_ids = grouped.groupBy("group").agg(
            F.min("first_doc").alias("component_id")
        )
        set_components = lookup_join(grouped, component_ids, "group").select(
            "fingerprint", "group", "component_id"
        )
        result = lookup_join(
            profiles.drop("shingles"), set_components, "fingerprint"
        ).drop("fingerprint")
        return scratch_table(
            result.withColumn("component_id", F.coalesce("component_id", "doc_id"))
        )


def _deduplicate_sets(
    docs: DataFrame, scheme: PartEnum, scratch: ScratchTables
) -> tuple[DataFrame, DataFrame]:
    """Return every row's shingle profile, and the distinct candidate sets with their ``first_doc`` and ``copies``."""
    texts = docs.select(
        F.col("doc_id").cast("long"), _text_hash(), sanitised_text().alias("text")
    )
    profiles = scratch.table(_build_shingle_profiles(texts, scheme, scratch))
    return profiles, scratch.table(
        profiles.where("fingerprint IS NOT NULL")
        .groupBy("fingerprint", "n_shingles")
        .agg(
            F.expr("min(doc_id) AS first_doc"),
            F.expr("count(*) AS copies"),
            F.expr("first(shingles) AS shingles"),
        )
        .withColumn("set_id", F.monotonically_increasing_id())
    )


def _build_shingle_profiles(
    texts: DataFrame, scheme: PartEnum, scratch: ScratchTables
) -> DataFrame:
    """Compute each row's ``n_shingles``, plus its ``shingles`` and their hash unless signatures rule out any match."""

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = scheme.sets(batch["text"])
            placement = scheme.place(np.diff(sets.offsets))
            n_shared = np.stack(
                [batch[parity].fill_null(0).to_numpy() for parity in PARITIES]
            )
            candidates = set(
                placement.owner[
                    n_shared[placement.band & 1, placement.owner]
                    >= scheme.must_share(placement)
                ].tolist()
            )
            bounds = enumerate(pairwise(sets.offsets.tolist()))
            shingles = [
                sets.shingles[start:end].view(np.int64) if i in candidates else None
                for i, (start, end) in bounds
            ]
            fingerprints = [
                None if hashes is None else xxhash.xxh3_128_digest(hashes)
                for hashes in shingles
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_hash": batch["text_hash"],
                    "n_shingles": np.diff(sets.offsets),
                    "fingerprint": pa.array(fingerprints, pa.binary()),
                    "shingles": pa.array(shingles, pa.list_(pa.int64())),
                }
            )

    counts = count_shared_signatures(texts, scheme)
    counts, metrics = save_with_metrics(
        counts, scratch.table, n_bytes=total_bytes_expr(counts)
    )
    return lookup_join(
        texts, broadcast_if_small(counts, metrics["n_bytes"]), "doc_id"
    ).mapInArrow(
        profile_batches,
        "doc_id long, text_hash long, n_shingles long, fingerprint binary, shingles array<long>",
    )


def _assign_pivots(
    sets: DataFrame, scheme: PartEnum, scratch: ScratchTables
) -> DataFrame:
    """Return ``set_id`` and ``pivot`` rows such that any two similar sets share a pivot, or one is the other's pivot.

    A bucket's pivot is its most typical set: the one with the fewest shingles that no other set has. Those shingles
    also bound the size of any intersection, which prunes sets that share only boilerplate from the buckets.
    """

    def compute_signatures(batch: pa.RecordBatch) -> Iterator[tuple]:
        sets = _read_sets(batch["shingles"])
        placement = scheme.place(np.diff(sets.offsets))
        yield placement.owner, placement.may_differ, nest(*scheme.sign(sets, placement))

    by_shingle = sets.select("set_id", F.explode("shingles").alias("shingle")).groupBy(
        "shingle"
    )
    private_counts = by_shingle.agg(
        F.min("set_id").alias("set_id"), F.count("*").alias("n_sets")
    ).where("n_sets = 1")
    private_counts = private_counts.groupBy("set_id").agg(
        F.count("*").alias("n_private")
    )
    candidates = (
        lookup_join(
            sets.select("set_id", "n_shingles", "shingles"), private_counts, "set_id"
        )
        .fillna({"n_private": 0})
        .where(f"100 * (n_shingles - n_private) >= {scheme.percent} * n_shingles")
        .withColumn("load", F.col("n_shingles"))
    )
    passthrough_columns = ["set_id", "n_shingles", "n_private"]
    signatures = map_batches(
        candidates,
        compute_signatures,
        passthrough_columns,
        "may_differ long, signatures array<long>",
    )
    postings = scratch.table(signatures).selectExpr(
        "* EXCEPT (signatures)", "explode(signatures) AS signature"
    )
    buckets = postings.groupBy("signature").agg(
        F.expr("count(*) AS n_sets"),
        F.expr("min((n_private, n_shingles, set_id)).set_id AS pivot"),
        F.expr("min(n_shingles) AS smallest"),
    )
    # Prefix filter: in any fixed order, at most ``may_differ`` signatures precede the first one that two sets share.
    rarity_rank = "row_number() OVER (PARTITION BY set_id, signature & 1 ORDER BY n_sets, signature)"
    return (
        lookup_join(postings, buckets.where("n_sets > 1"), "signature")
        .withColumn("rarity", F.expr(rarity_rank))
        .where("rarity <= may_differ + 1 AND pivot <> set_id")
        .where(
            f"{100 + scheme.percent} * (n_shingles - n_private) >= {scheme.percent} * (n_shingles + smallest)"
        )
        .select("set_id", "pivot")
        .distinct()
    )


def _compare_with_pivots(
    pivots: DataFrame, sets: DataFrame, threshold_pct: int
) -> DataFrame:
    pairs = lookup_join(
        pivots, sets.select("set_id", "n_shingles", "shingles"), "set_id", "inner"
    )
    pairs = lookup_join(
        pairs,
        sets.selectExpr("set_id AS pivot", "shingles AS theirs"),
        "pivot",
        "inner",
    )
    n_common = "size(array_intersect(shingles, theirs))"
    is_similar = f"{100 + threshold_pct}L * {n_common} >= {threshold_pct} * (n_shingles + size(theirs)) AS is_similar"
    return pairs.selectExpr("pivot", "set_id", "n_shingles", is_similar)


def _with_component_label(
    df: DataFrame, labels: DataFrame, node_col: str, label_col: str
) -> DataFrame:
    """Add the component of ``node_col`` as ``label_col``. An isolated node is labelled with its own id."""
    return lookup_join(df, labels.toDF(node_col, label_col), node_col).withColumn(
        label_col, F.coalesce(label_col, node_col)
    )


def _find_spanning_links(tile: pa.Table, threshold_pct: int) -> pa.Table:
    """Return a minimal set of links that connects the similar labels in a tile."""
    pairs = _find_similar_pairs(tile, threshold_pct)
    nodes = np.unique(tile["label"].to_numpy())
    roots = nodes[
        find_connected_components(
            len(nodes),
            *(np.searchsorted(nodes, pairs[side].to_numpy()) for side in "ab"),
        )
    ]
    return pa.table({"a": roots, "b": nodes}).filter(roots != nodes)


def _apply_per_tile(
    tiles: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    keys = ["bucket", "i", "j"]
    return (
        tiles.repartition(task_count(tiles.sparkSession), *keys)
        .groupBy(*keys)
        .applyInArrow(func, schema)
    )


def _find_similar_pairs(tile: pa.Table, threshold_pct: int) -> pa.Table:
    """Return the labels ``a < b`` of each similar row-column pair in a tile, with ``n_common`` and ``n_union``."""
    is_row, is_column, label = (
        tile[name].to_numpy() for name in ("is_row", "is_column", "label")
    )
    left, right = (
        _read_sets(tile["shingles"].filter(mask).combine_chunks())
        for mask in (is_row, is_column)
    )
    n_common = _compute_intersection_sizes(left, right)
    n_union = np.add.outer(np.diff(left.offsets), np.diff(right.offsets)) - n_common
    matches = np.nonzero(
        (100 * n_common >= threshold_pct * n_union)
        & np.not_equal.outer(label[is_row], label[is_column])
    )
    a = label[is_row][matches[0]]
    b = label[is_column][matches[1]]
    sizes = {"n_common": n_common[matches], "n_union": n_union[matches]}
    return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)} | sizes)


def _read_sets(shingle_lists: pa.Array) -> ShingleSets:
    shingles, offsets = unnest(shingle_lists)
    return ShingleSets(shingles.to_numpy().view(np.uint64), offsets)


def _compute_intersection_sizes(left: ShingleSets, right: ShingleSets) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices over the shingles common to both sides."""
    common = np.intersect1d(left.shingles, right.shingles)
    sides = []
    for sets in (left, right):
        order = np.flatnonzero(np.isin(sets.shingles, common))
        order = order[np.argsort(sets.shingles[order])]
        column = np.searchsorted(common, sets.shingles[order])
        sides.append(
            (
                len(sets.offsets) - 1,
                offsets_to_parent_indices(sets.offsets)[order],
                column,
            )
        )

    sizes = np.zeros([n_sets for n_sets, _, _ in sides], np.int64)
    for start in range(0, len(common), _COLUMNS_PER_PRODUCT):
        width = min(_COLUMNS_PER_PRODUCT, len(common) - start)
        matrices = []
        for n_sets, row, column in sides:
            chunk = slice(*np.searchsorted(column, [start, start + width]))
            matrices.append(np.zeros((n_sets, width), np.float32))
            matrices[-1][row[chunk], column[chunk] - start] = 1
        sizes += (matrices[0] @ matrices[1].T).astype(np.int64)
    return sizes
