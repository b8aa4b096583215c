"""Plan comparisons between sets that share a pivot, pruning candidate pairs without losing connectivity.

Pages generated from one template share many pivots without being similar, and would be compared once per pivot. To
avoid this, sets connected by pivots start in a single *bucket*, where each pair is compared once. A bucket is split
only if that clearly lowers the total cost:

1. by pivot, if the pivots' groups barely overlap;
2. then, recursively, by the next shingles that two sets share, rarest first. A set can skip only a limited number of
   shingles and still reach the similarity threshold, so it is assigned to few of those buckets (the prefix filter of
   Chaudhuri, Ganti and Kaushik, 2006, applied recursively).

Sets that are already connected share a ``label``. Sets with a bucket's most frequent label are never compared with
each other.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demarc.operators.graphs import connected_components
from demarc.operators.joins import lookup_join, union_by_name
from demarc.workspace import ScratchTables, save_with_metrics

# Each set counts as at least this many shingles, which bounds the number of pairs in a tile.
_MIN_WEIGHT = 256
# Shuffling a set to one more bucket costs as much as this many comparisons.
_COMPARISONS_PER_SHUFFLED_SET = 64
_MIN_GAIN = 1.5
_SET_COLUMNS = ("set_id", "n_shingles", "label")


def build_comparison_tiles(
    members: DataFrame,
    sets: DataFrame,
    threshold_pct: int,
    tile_size: int,
    scratch: ScratchTables,
) -> DataFrame:
    """Build tiles (``bucket``, ``i``, ``j``) covering all similar, differently labelled ``members`` pairs per ``pivot``.

    A tile has about ``tile_size`` shingles per side. Each record holds a set's ``label`` and ``shingles``, with
    ``is_row`` and ``is_column`` flags that place the set on one or both axes of the tile.
    """
    by_pivot = scratch.table(
        _with_bucket_stats(members.selectExpr("pivot AS bucket", *_SET_COLUMNS))
    )
    components = connected_components(by_pivot.selectExpr("bucket AS a", "set_id AS b"))
    by_pivot = lookup_join(by_pivot, components.toDF("set_id", "parent"), "set_id")
    entries = _choose_cheaper_buckets(
        _with_bucket_stats(
            by_pivot.selectExpr("parent AS bucket", *_SET_COLUMNS).distinct()
        ),
        by_pivot,
    )
    entries = entries.withColumns(
        {"is_new": F.lit(True), "n_passed": F.expr("0L"), "n_matched": F.expr("0L")}
    )
    is_costly = (
        f"is_new AND n_sets * n_outside > {(tile_size // _MIN_WEIGHT) ** 2 // 16}"
    )
    levels = []

    @cache
    def get_shingle_groups() -> DataFrame:
        return scratch.table(
            _build_shingle_groups(
                lookup_join(
                    sets,
                    levels[0].where(is_costly).select("set_id"),
                    "set_id",
                    "left_semi",
                )
            )
        )

    while True:
        entries, metrics = save_with_metrics(
            entries, scratch.table, n_costly=f"count_if({is_costly})"
        )
        levels.append(entries)
        if not metrics["n_costly"]:
            return _assign_tiles(
                union_by_name(*levels).where(f"NOT ({is_costly})"), sets, tile_size
            )
        costly = entries.where(is_costly).drop("is_new")
        entries = _choose_cheaper_buckets(
            costly,
            scratch.table(
                _with_bucket_stats(
                    _split_by_next_shingle_group(
                        costly, get_shingle_groups(), threshold_pct
                    )
                )
            ),
        )


def _with_bucket_stats(entries: DataFrame) -> DataFrame:
    """Add per-bucket statistics to each entry, dropping buckets that have only one label."""
    label_stats = entries.groupBy("bucket", "label").agg(
        F.count("*").alias("n"), F.min("n_shingles").alias("smallest")
    )
    bucket_stats = label_stats.groupBy("bucket").agg(
        F.expr("max((n, label)).label AS main_label"),
        F.expr("sum(n) AS n_sets"),
        F.expr("sum(n) - max(n) AS n_outside"),
        F.expr("min(smallest) AS smallest"),
    )
    return lookup_join(entries, bucket_stats.where("n_outside > 0"), "bucket", "inner")


def _choose_cheaper_buckets(parents: DataFrame, children: DataFrame) -> DataFrame:
    """Replace each bucket in ``parents`` with its ``children``, flagged ``is_new``, if they are clearly cheaper."""
    candidates = union_by_name(
        parents.selectExpr("*", "bucket parent", "false is_new"),
        children.selectExpr("*", "true is_new"),
    )
    cost = (
        f"if(label = main_label, n_outside, n_sets) + {_COMPARISONS_PER_SHUFFLED_SET}"
    )
    choices = candidates.groupBy("parent").agg(
        F.expr(f"sum(if(is_new, {_MIN_GAIN}D, -1) * ({cost})) < 0 AS is_new")
    )
    return lookup_join(candidates, choices, ["parent", "is_new"], "left_semi").drop(
        "parent"
    )


def _build_shingle_groups(sets: DataFrame) -> DataFrame:
    """Group each set's shared shingles by the sets containing them, rarest first, ending with an empty sentinel."""
    postings = sets.select("set_id", F.explode("shingles").alias("shingle"))
    shingle_stats = postings.groupBy("shingle").agg(
        F.expr("count(*) AS n_holders"), F.expr("bit_xor(xxhash64(set_id)) AS name")
    )
    groups = (
        lookup_join(postings, shingle_stats, "shingle", "inner")
        .groupBy("set_id", "n_holders", "name")
        .agg(F.count("*").alias("size"))
        .withColumn(
            "start",
            F.expr(
                "sum(size) OVER (PARTITION BY set_id ORDER BY n_holders, name) - size"
            ),
        )
    )
    with_sentinel = union_by_name(
        groups.where("n_holders > 1"),
        sets.selectExpr("set_id", "0L name", "0L size", "n_shingles start"),
    )
    return with_sentinel.groupBy("set_id").agg(
        F.expr("collect_list((name, start, size)) AS bundles")
    )


def _split_by_next_shingle_group(
    entries: DataFrame, shingle_groups: DataFrame, threshold_pct: int
) -> DataFrame:
    """Split each bucket by the next shingle group that its sets could share.

    A bucket represents the first groups that two sets share: ``n_matched`` of a set's first ``n_passed`` shingles.
    """
    max_overlap = "(n_shingles - (next.start - n_matched))"
    prefix_filter = f"""next.start >= n_passed AND 100 * {max_overlap} >= {threshold_pct} * n_shingles
        AND {100 + threshold_pct} * {max_overlap} >= {threshold_pct} * (n_shingles + smallest)"""
    return (
        lookup_join(entries, shingle_groups, "set_id", "inner")
        .selectExpr(
            "bucket AS parent",
            *_SET_COLUMNS,
            "n_matched",
            f"inline(filter(bundles, next -> {prefix_filter}))",
        )
        .withColumn("bucket", F.xxhash64("parent", "name"))
        .selectExpr(
            "parent",
            "bucket",
            *_SET_COLUMNS,
            "start + size AS n_passed",
            "n_matched + size AS n_matched",
        )
    )


def _assign_tiles(entries: DataFrame, sets: DataFrame, tile_size: int) -> DataFrame:
    """Hash-partition each bucket's sets into blocks and pair the blocks into tiles.

    Blocks with sets outside the main label come first, and each is paired with itself and every later block.
    """
    weight = f"greatest(n_shingles, {_MIN_WEIGHT}) AS weight"
    entries = entries.selectExpr(
        "bucket", "set_id", "label", "label <> main_label AS is_outside", weight
    )
    grids = entries.groupBy("bucket").agg(
        F.expr(f"ceil(sum(if(is_outside, weight, 0)) / {tile_size}) - 1 AS last_row"),
        F.expr(f"ceil(sum(weight) / {tile_size}) - 1 AS last_lot"),
    )
    first_block = "if(is_outside, 0, last_row)"
    last_block = "if(is_outside, last_row, last_lot)"
    return (
        lookup_join(
            lookup_join(entries, grids, "bucket", "inner"),
            sets.select("set_id", "shingles"),
            "set_id",
            "inner",
        )
        .withColumn(
            "lot",
            F.expr(
                f"{first_block} + pmod(xxhash64(set_id), {last_block} - {first_block} + 1)"
            ),
        )
        .withColumn(
            "other", F.expr("explode(sequence(0, if(is_outside, last_lot, last_row)))")
        )
        .selectExpr(
            "bucket",
            "least(lot, other) AS i",
            "greatest(lot, other) AS j",
            "label",
            "shingles",
            "is_outside AND lot <= other AS is_row",
            "lot >= other AS is_column",
        )
    )
