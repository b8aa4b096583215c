"""Audit filter interactions: count the documents, total and labelled, each filter removes at each position in a chain.

Each filter runs once and persists a table of failing ids, so the audit never rereads the text. A step's effect depends
only on the *set* of preceding filters, so five filters require counts for 32 prefixes rather than 600 steps. Each
count is a left-anti or left-semi join against the id tables. Ids are shuffled before being exploded by prefix, and
because the id is the only join key, none of these joins shuffles the exploded rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import permutations
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demarc.llm.tables import read_documents, read_labels
from demarc.llm.text import WORD, sanitised_text
from demarc.operators.joins import lookup_join, union_by_name
from demarc.sinks.store import Store
from demarc.workspace import run_concurrently

# Failure conditions for the row-level filters. ``DUPLICATE_FILTER`` rejects texts also found under a lower ``doc_id``.
TEXT_FILTERS = {
    "A": "n_words < 100",
    "B": "100 * n_distinct_words < 80 * n_words",
    "C": "100 * n_capitals > 10 * n_characters",
    "D": "has_symbol",
}
DUPLICATE_FILTER = "E"
# Label conditions selecting the documents whose removal counts towards each loss metric.
LOSS_CONDITIONS = {"good_lost": "quality = 1", "toxic_lost": "toxic = 1"}

# Each additional filter doubles the work per id, and eight filters already have 40,320 permutations.
MAX_FILTERS = 8


class IdTables(NamedTuple):
    """The ``row_id`` and ``part`` of all documents, plus ``row_id`` tables keyed by filter letter and by loss metric.

    ``row_id`` is non-null and unique within each table.
    """

    population: DataFrame
    failing: Mapping[str, DataFrame]
    labelled: Mapping[str, DataFrame]


def write_filter_failures(
    docs: DataFrame, labels: DataFrame, store: Store, group_col: str = "lang"
) -> IdTables:
    """Scan the texts once and write the ``filtered_documents`` and ``fails_<letter>`` tables.

    Every row gets a unique ``row_id``, so duplicate rows are counted separately. Rows with the same ``doc_id`` share
    their labels and are not treated as duplicates of each other; a null ``doc_id`` has neither labels nor duplicates.
    A document with multiple label rows gets the union of their labels. Nulls in the text and in ``group_col`` are
    treated as empty strings. Other columns are ignored, and empty input produces empty tables.
    """
    texts = docs.select(
        "doc_id",
        sanitised_text(group_col).alias("part"),
        sanitised_text().alias("text"),
    )
    doc_stats = texts.withColumn(
        "words", F.regexp_extract_all("text", F.lit(WORD), 0)
    ).selectExpr(
        "doc_id",
        "part",
        "bigint(size(words)) AS n_words",
        "bigint(size(array_distinct(words))) AS n_distinct_words",
        "bigint(regexp_count(text, '[A-Z]')) AS n_capitals",
        "bigint(length(text)) AS n_characters",
        "text RLIKE '[#$%&*|]' AS has_symbol",
        "unhex(sha2(text, 256)) AS digest",
        "monotonically_increasing_id() AS row_id",
    )
    doc_stats = store.write("filtered_documents", doc_stats)
    id_ranges = doc_stats.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    failures = {
        letter: doc_stats.where(condition) for letter, condition in TEXT_FILTERS.items()
    }
    failures[DUPLICATE_FILTER] = lookup_join(
        doc_stats, id_ranges.where("first_id < last_id"), "digest"
    ).where("doc_id > first_id")
    write_tasks = (
        partial(store.write, f"fails_{letter}", df.select("row_id"))
        for letter, df in failures.items()
    )
    labelled = {
        name: lookup_join(
            doc_stats,
            labels.where(condition).select("doc_id").distinct(),
            "doc_id",
            "left_semi",
            False,
        )
        for name, condition in LOSS_CONDITIONS.items()
    }
    return IdTables(
        doc_stats,
        dict(zip(failures, run_concurrently(docs.sparkSession, *write_tasks))),
        labelled,
    )


def audit_filter_orders(
    tables: IdTables, orders: Sequence[str] | None = None
) -> DataFrame:
    """Return one row of metrics per ``part``, ``filter_order`` and 1-based ``step``, including zero counts.

    - ``kept``: documents remaining after the step
    - ``removed``: documents removed by the step; each loss column counts the labelled documents among them
    - ``redundant``: documents that fail the step's filter but were removed by an earlier step
    - ``unique_fails``: documents that fail only the step's filter
    - ``shapley``: the filter's removals summed over all permutations (its Shapley value times the permutation count)

    Each order is a string of distinct filter letters; ``orders`` defaults to all permutations. Empty input has no
    ``part`` values, so it returns no rows.
    """
    letters = list(tables.failing)
    spark = tables.population.sparkSession
    if not 0 < len(letters) <= MAX_FILTERS or any(
        len(letter) != 1 for letter in letters
    ):
        raise ValueError(
            f"An audit takes 1 to {MAX_FILTERS} filters, each named by one letter."
        )
    filter_bits = {letter: 1 << i for i, letter in enumerate(letters)}
    orders = list(
        map("".join, permutations(letters)) if orders is None else dict.fromkeys(orders)
    )
    if any(len(set(order) & filter_bits.keys()) < len(order) for order in orders):
        raise ValueError(
            f"An order may name each of the filters {letters} once, and no others."
        )

    filter_window = Window.partitionBy("part", "bit")
    n_orders = f"factorial(bit_count(prefix)) * factorial({len(filter_bits) - 1} - bit_count(prefix))"
    effects = _count_filter_effects(tables, filter_bits).withColumns(
        {
            "unique_fails": F.max_by("removed", "prefix").over(filter_window),
            "shapley": F.sum(F.col("removed") * F.expr(n_orders)).over(filter_window),
        }
    )
    steps = [
        {
            "filter_order": order,
            "step": i + 1,
            "prefix": sum(map(filter_bits.get, order[:i])),
            "bit": filter_bits[letter],
        }
        for order in orders
        for i, letter in enumerate(order)
    ]
    schema = pa.schema(
        {
            "filter_order": pa.string(),
            "step": pa.int32(),
            "prefix": pa.int32(),
            "bit": pa.int32(),
        }
    )
    steps = spark.createDataFrame(pa.Table.from_pylist(steps, schema))
    return effects.join(F.broadcast(steps), ["prefix", "bit"]).select(
        "part",
        "filter_order",
        "step",
        "kept",
        "removed",
        "redundant",
        "unique_fails",
        *tables.labelled,
        "shapley",
    )


def filter_interactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write per-language removal counts for each step of every permutation of the five filters."""
    store = Store(spark, output_dir)
    tables = write_filter_failures(
        read_documents(spark, data_dir), read_labels(spark, data_dir), store
    )
    return store.write("filter_interactions", audit_filter_orders(tables))


def _count_filter_effects(
    tables: IdTables, filter_bits: Mapping[str, int]
) -> DataFrame:
    """Aggregate counts by ``part``, ``prefix`` (a bitmask of the preceding filters) and the next filter's ``bit``."""
    explode_bits = f"explode(array({', '.join(map(str, filter_bits.values()))})) AS bit"
    failures = union_by_name(
        *(
            tables.failing[letter].selectExpr("row_id", f"{bit} AS bit")
            for letter, bit in filter_bits.items()
        )
    )
    population = tables.population.select("row_id", "part")

    def join_on_row_id(
        df: DataFrame, ids: DataFrame, how: str, condition: str = "true"
    ) -> DataFrame:
        # A sort-merge join can spill to disk, and keeps the plan the same regardless of input size.
        right_df = ids.withColumnsRenamed({"row_id": "other_id", "bit": "failed"}).hint(
            "merge"
        )
        return df.join(right_df, F.expr(f"row_id = other_id AND {condition}"), how)

    def explode_prefixes(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "prefix", F.explode(F.sequence(F.lit(0), F.lit(sum(filter_bits.values()))))
        )

    def count_by_group(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy(*df.drop("row_id").columns).agg(F.count("*").alias(count_col))

    # Documents that pass every filter are kept under every prefix, so count them once before exploding.
    passing_counts = explode_prefixes(
        count_by_group(join_on_row_id(population, failures, "left_anti"), "kept")
    )
    failing_docs = join_on_row_id(population, failures, "left_semi")
    remaining_docs = join_on_row_id(
        explode_prefixes(failing_docs), failures, "left_anti", "prefix & failed > 0"
    )
    kept_counts = (
        union_by_name(passing_counts, count_by_group(remaining_docs, "kept"))
        .selectExpr("*", explode_bits)
        .where("prefix & bit > 0")
    )

    doc_failures = join_on_row_id(population, failures, "inner").selectExpr(
        "row_id", "part", "failed AS bit"
    )
    candidates = explode_prefixes(doc_failures).where("prefix & bit = 0")
    removals = join_on_row_id(candidates, failures, "left_anti", "prefix & failed > 0")
    metric_dfs = {
        "removed": removals,
        "redundant": join_on_row_id(
            candidates, failures, "left_semi", "prefix & failed > 0"
        ),
    }
    metric_dfs |= {
        name: join_on_row_id(removals, ids.select("row_id"), "left_semi")
        for name, ids in tables.labelled.items()
    }

    all_groups = (
        explode_prefixes(population.select("part").distinct())
        .selectExpr("*", explode_bits)
        .where("prefix & bit = 0")
    )
    metric_counts = (count_by_group(df, name) for name, df in metric_dfs.items())
    return (
        union_by_name(
            all_groups,
            kept_counts.withColumn("prefix", F.expr("prefix - bit")),
            *metric_counts,
        )
        .groupBy("part", "prefix", "bit")
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in ["kept", *metric_dfs]))
    )
