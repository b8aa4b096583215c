"""Resample data sources to target mixture weights using only built-in Spark functions.

Each source gets a word budget and is repeated for as many full epochs as fit. To fill the remainder, its documents
are ordered by hash, and a distributed prefix sum of their word counts locates the cutoff. Only the cutoffs, one row
per source, are joined back to the documents, which avoids sorting or shuffling the text.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demarc.llm.tables import read_documents
from demarc.llm.text import WHITESPACE, WORD
from demarc.operators.joins import lookup_join, materialize_lookup
from demarc.operators.ordering import with_prefix_sum
from demarc.workspace import save_with_metrics, scratch_table


@dataclass(frozen=True)
class MixConfig:
    """Mixture settings. ``weights`` is a per-source mapping (default 0) or a sequence cycled over the sorted sources.

    The total budget is ``share`` times the corpus word count. Each source is capped at ``max_epochs`` times its own
    word count, and any excess budget is redistributed to the other sources by weight.
    """

    weights: Sequence[float] | Mapping[str | None, float] = (5, 2, 1)
    share: float = 1.5
    max_epochs: float = 2
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.share, self.max_epochs) < 0:
            raise ValueError(f"No mix has these settings: {self}")


def plan_mix(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return each row's ``doc_id``, ``size`` in words, ``source_size``, source ``target`` and words ``taken``.

    Per source, ``taken`` sums to the rounded target. A null text has zero words, and null sources form one group that
    sorts last. Duplicates (same id, source and text) are sampled identically; if the cutoff falls on them, the target
    is missed by less than one word per row. The result is independent of row order and partitioning.
    Other columns are ignored, and empty input gives empty output.
    """
    word_counts_df = scratch_table(
        _with_word_counts(docs).selectExpr("row.doc_id", "source", "key", "size")
    )
    return _with_sampled_word_counts(
        word_counts_df, _compute_cutoffs(word_counts_df, config)
    ).select("doc_id", "size", "source_size", "target", "taken")


def mix_sources(
    docs: DataFrame, config: MixConfig = MixConfig(), epoch_col: str | None = None
) -> DataFrame:
    """Build the mixture described by ``plan_mix``, with one row per document and sampled epoch, keeping all columns.

    In each source's last epoch, the document at the cutoff is truncated to fit the word budget, and its ``n_chars``
    is recomputed if that column exists. Documents without words are dropped. If ``epoch_col`` is given, that column
    is added or replaced with the zero-based index of each document's copies.
    """
    word_counts_df = _with_word_counts(docs)
    sampled_df = _with_sampled_word_counts(
        word_counts_df,
        _compute_cutoffs(scratch_table(word_counts_df.drop("row")), config),
    )
    epoch_sizes_sql = (
        "transform(sequence(0, taken - 1, size), given -> least(size, taken - given))"
    )
    exploded_df = sampled_df.selectExpr(
        "row",
        "size",
        f"posexplode(if(taken > 0, {epoch_sizes_sql}, null)) AS (epoch, n_words)",
    )
    is_truncated = F.col("n_words") < F.col("size")
    words = F.split("row.text", f"(?<=[^{WHITESPACE}])(?=[{WHITESPACE}])")
    truncated_text = F.array_join(F.slice(words, 1, F.col("n_words").cast("int")), "")
    overrides = {"text": truncated_text, "n_chars": F.length(truncated_text)}
    row = F.col("row")
    columns = {
        c: (
            F.when(is_truncated, overrides[c]).otherwise(row[c])
            if c in overrides
            else row[c]
        )
        for c in docs.columns
    }
    columns |= {epoch_col: F.col("epoch")} if epoch_col else {}
    return exploded_df.select(*(column.alias(name) for name, column in columns.items()))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a mixture 1.5 times the corpus size, assigning weights 5, 2 and 1 to the sources round-robin."""
    return plan_mix(read_documents(spark, data_dir))


def _with_word_counts(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.struct("*").alias("row"),
        "source",
        F.xxhash64("doc_id", "text").alias("key"),
        F.zeroifnull(F.regexp_count("text", F.lit(WORD))).cast("long").alias("size"),
    )


def _source_weight(config: MixConfig, rank: Column) -> Column:
    if not isinstance(config.weights, Mapping):
        return F.get(
            F.lit([float(weight) for weight in config.weights]),
            (rank % len(config.weights)).cast("int"),
        )
    weight_exprs = (
        F.when(F.col("source").eqNullSafe(source), float(weight))
        for source, weight in config.weights.items()
    )
    return F.coalesce(*weight_exprs, F.lit(0.0))


def _targets(word_counts_df: DataFrame, config: MixConfig) -> DataFrame:
    """Return each ``source`` with its ``source_size`` and a ``target`` word count allocated by water-filling.

    Sources are ordered by the level at which they reach capacity. Each gives a candidate level (words per unit weight)
    by assuming that earlier sources are saturated and the rest share the remaining budget. The true level is the max.
    """
    sources_df = word_counts_df.groupBy("source").agg(
        F.sum("size").alias("source_size")
    )
    sources_df = with_prefix_sum(sources_df, ["source"], F.lit(1), "rank").select(
        "source",
        "source_size",
        _source_weight(config, F.col("rank")).alias("weight"),
        (F.col("source_size") * float(config.max_epochs)).alias("capacity"),
    )
    sources_df, totals = save_with_metrics(
        sources_df,
        words="zeroifnull(sum(source_size))",
        weight="zeroifnull(sum(weight))",
    )
    weighted_df = sources_df.where("weight > 0").withColumn(
        "full_at", F.expr("capacity / weight")
    )
    for name in ("capacity", "weight"):
        weighted_df = with_prefix_sum(
            weighted_df, ["full_at", "source"], F.col(name), f"{name}_before"
        )
    remaining_weight = F.greatest(totals["weight"] - F.col("weight_before"), "weight")
    level = weighted_df.agg(
        F.max(
            (config.share * totals["words"] - F.col("capacity_before"))
            / remaining_weight
        )
    ).first()[0]
    return sources_df.select(
        "source",
        "source_size",
        F.least("capacity", F.col("weight") * (level or 0)).alias("target"),
    )


def _compute_cutoffs(word_counts_df: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's full ``epochs``, partial-epoch cutoff (``cut``) and words sampled there (``at_cut``)."""
    budgets_df = _targets(word_counts_df, config).selectExpr(
        "*",
        "zeroifnull(bigint(round(target)) div nullifzero(source_size)) AS epochs",
        "bigint(round(target)) - epochs * source_size AS rest",
        f"{config.seed}L AS seed",
    )
    deduped_df = (
        word_counts_df.where("size > 0")
        .groupBy("source", "key", "size")
        .agg(F.count("*").alias("copies"))
    )
    deduped_df = deduped_df.withColumn("draw", F.expr(f"xxhash64(key, {config.seed}L)"))
    prefix_sums_df = with_prefix_sum(
        deduped_df, ["source", "draw", "key", "size"], F.expr("size * copies"), "before"
    )
    end_offsets_df = with_prefix_sum(
        budgets_df, ["source"], F.col("source_size"), "start"
    )
    end_offsets_df = end_offsets_df.selectExpr("source", "start + rest AS end")
    cutoffs_df = (
        lookup_join(
            prefix_sums_df, materialize_lookup(end_offsets_df), "source", "inner"
        )
        .where("before <= end AND end < before + size * copies")
        .selectExpr(
            "source", "(draw, key, size) AS cut", "(end - before) div copies AS at_cut"
        )
    )
    return materialize_lookup(lookup_join(budgets_df, cutoffs_df, "source"))


def _with_sampled_word_counts(
    word_counts_df: DataFrame, cutoffs_df: DataFrame
) -> DataFrame:
    sort_key_sql = "(xxhash64(key, seed) AS draw, key, size)"
    last_epoch_sql = f"CASE WHEN {sort_key_sql} < cut THEN size WHEN {sort_key_sql} = cut THEN at_cut ELSE 0 END"
    return lookup_join(word_counts_df, cutoffs_df, "source").withColumn(
        "taken", F.expr(f"epochs * size + {last_epoch_sql}")
    )
