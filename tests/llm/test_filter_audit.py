import re
from collections import Counter
from itertools import permutations, product
from random import Random

import duckdb
import pyarrow as pa
import pytest

from demarc.llm.filter_audit import (
    IdTables,
    audit_filter_orders,
    filter_interactions,
    write_filter_failures,
)
from demarc.llm.sql import FILTER_INTERACTIONS_SQL
from demarc.sinks.store import Store
from tests.llm.corpus import edge_case_documents, sample_dir, table, words
from tests.support.compare import assert_same_rows

DOCUMENTS = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
LABELS = pa.schema({"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()})


def failed_filters(doc_id, text, docs):
    text, tokens = text or "", words(text)
    earlier_texts = (
        other_text or ""
        for other_id, other_text, _ in docs
        if None not in (doc_id, other_id) and other_id < doc_id
    )
    failed = {
        "A": len(tokens) < 100,
        "B": 100 * len(set(tokens)) < 80 * len(tokens),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": any(symbol in text for symbol in "#$%&*|"),
        "E": text in earlier_texts,
    }
    return {filter_id for filter_id in failed if failed[filter_id]}


def evaluate_all_chains(docs, labels):
    doc_failures = [
        (lang or "", doc_id, failed_filters(doc_id, text, docs))
        for doc_id, text, lang in docs
    ]
    quality_ids, toxic_ids = (
        {row[0] for row in labels if row[column] == 1} - {None} for column in (1, 2)
    )
    rows, shapley = [], Counter()
    for lang, order in product({row[0] for row in doc_failures}, permutations("ABCDE")):
        remaining, already_removed = [
            row[1:] for row in doc_failures if row[0] == lang
        ], []
        for step, filter_id in enumerate(order, 1):
            removed = [row for row in remaining if filter_id in row[1]]
            n_redundant = sum(filter_id in f for _, f in already_removed)
            n_unique = sum(f == {filter_id} for _, f in remaining + already_removed)
            remaining, already_removed = [
                row for row in remaining if filter_id not in row[1]
            ], already_removed + removed
            removed_per_label = (
                sum(doc_id in ids for doc_id, _ in removed)
                for ids in (quality_ids, toxic_ids)
            )
            rows.append(
                (
                    lang,
                    "".join(order),
                    step,
                    len(remaining),
                    len(removed),
                    n_redundant,
                    n_unique,
                    *removed_per_label,
                )
            )
            shapley[lang, filter_id] += len(removed)
    return [(*row, shapley[row[0], row[1][row[2] - 1]]) for row in rows]


def borderline_text(rng):
    n_words = rng.choice([99, 100, 100, 120])
    n_distinct = rng.choice([n_words, n_words * 4 // 5, n_words * 4 // 5 - 1])
    text = rng.choice(" \t\n\v\f\r").join(f"wé{i % n_distinct}" for i in range(n_words))
    return text.replace(
        "w", "W", rng.choice([0, 0, len(text) // 10, len(text) // 10 + 1])
    ) + rng.choice("...|< ")


def test_audit_matches_brute_force_over_all_filter_orders(spark, tmp_path, either_join):
    rng = Random(1)
    docs = [
        (doc_id, borderline_text(rng), rng.choice(["en", "en", "de", "", None]))
        for doc_id in range(400)
    ]
    docs += [(*row, "fr") for row in edge_case_documents()] + [
        (-1, " ".join(map(str, range(100))), "spotless")
    ]
    labels = [
        (rng.choice([None, 9010, *range(450)]), *rng.choices([0, 1, None], k=2))
        for _ in range(400)
    ]
    store = Store(spark, tmp_path)
    conflicting_columns = ["part", "row_id", "words", "prefix"]
    tables = write_filter_failures(
        table(spark, docs, DOCUMENTS, conflicting_columns),
        table(spark, labels, LABELS, conflicting_columns),
        store,
    )
    assert_same_rows(audit_filter_orders(tables), evaluate_all_chains(docs, labels))
    duplicates = (
        store.read("fails_E")
        .join(store.read("filtered_documents"), "row_id")
        .select("doc_id")
    )
    assert_same_rows(
        duplicates,
        [
            (doc_id,)
            for doc_id, text, _ in docs
            if "E" in failed_filters(doc_id, text, docs)
        ],
    )


def test_sample_audit_matches_reference_sql(spark):
    conn = duckdb.connect()
    for name in ("documents", "labels"):
        conn.read_parquet(f"{sample_dir('sf0.01')}/{name}.parquet").create_view(name)
    audit = filter_interactions(spark, sample_dir("sf0.01"))
    expected = conn.sql(FILTER_INTERACTIONS_SQL)
    assert audit.columns == expected.columns and dict(audit.dtypes)["step"] == "int"
    assert_same_rows(audit, expected.fetchall())


def test_audits_custom_id_tables_and_orders_without_shuffling_replicated_ids(spark):
    ids = spark.range(12).selectExpr("id AS row_id", "'all' AS part")
    failures = {"2": ids.where("row_id % 2 = 0"), "3": ids.where("row_id % 3 = 0")}
    tables = IdTables(ids, failures, {"small_lost": ids.where("row_id < 4")})
    audit = audit_filter_orders(tables, ["23", "3"])
    expected = [
        ("23", 1, 6, 6, 0, 4, 2, 10),
        ("23", 2, 4, 2, 2, 2, 1, 6),
        ("3", 1, 8, 4, 0, 2, 2, 6),
    ]
    assert_same_rows(audit.drop("part"), expected)

    plan = audit._jdf.queryExecution().executedPlan().toString()
    id_shuffle_inputs = re.findall(
        r"Exchange hashpartitioning\((?:row|other)_id.*\n(.*)", plan
    )
    assert id_shuffle_inputs and not any("prefix" in line for line in id_shuffle_inputs)
    assert (
        "LeftAnti" in plan
        and "LeftSemi" in plan
        and "NestedLoop" not in plan
        and "Cartesian" not in plan
    )
    for order in ("22", "24"):
        with pytest.raises(ValueError, match="once"):
            audit_filter_orders(tables, [order])


def test_empty_input_returns_no_rows(spark):
    tables = write_filter_failures(
        table(spark, [], DOCUMENTS), table(spark, [], LABELS), Store(spark)
    )
    assert audit_filter_orders(tables).collect() == []
