"""End-to-end tests for the corpus pipeline. The "toxic" terms are made-up nonsense words."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from demarc.llm.token_files import read_tokens
from demarc.sinks.store import Store
from tests.llm.corpus import (
    edge_case_documents,
    generate_text,
    sample_dir,
    table,
    words,
)
from tests.support.compare import assert_same_rows, collect_rows


def write_tables(folder, **tables):
    for name, rows in tables.items():
        schema = pq.read_schema(f"{sample_dir()}/{name}.parquet")
        records = [dict(zip(schema.names, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def test_each_stage_removes_only_its_target_rows(spark, tmp_path, either_join):
    item = generate_text("item", 30)
    clean = [(i, generate_text(i, 100)) for i in range(120)] + edge_case_documents()[:5]
    toxic = [
        (i, f"{generate_text(i, 30)} grubnik {generate_text(i + 0.5, 30)} snarfle")
        for i in range(200, 240)
    ]
    duplicates = [(300, clean[0][1]), (301, clean[1][1] + " and more"), clean[2]]
    contaminated = [(400, f"{generate_text(400, 50)} {item}")]
    texts = clean + toxic + duplicates + contaminated
    documents = [
        (i, text, "xx", ["a", "b", None][i % 3], len(text or "")) for i, text in texts
    ]
    labels = [(i, 1, 0) for i in range(80)] + [(i, 1, 1) for i in range(200, 225)]
    data_dir = write_tables(
        tmp_path, documents=documents, labels=labels, benchmark=[(1, item)]
    )

    result = collect_rows(corpus_pipeline.run(spark, data_dir, str(tmp_path / "out")))
    store = Store(spark, tmp_path / "out")
    stage_outputs = [store.read(name) for name, _ in corpus_pipeline.STAGES[:4]]
    assert all(
        df.dtypes == spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
        for df in stage_outputs
    )
    for df, expected in zip(
        stage_outputs, [clean + duplicates + contaminated, clean + contaminated, clean]
    ):
        assert_same_rows(df.select("doc_id", "text"), expected)
    mixed = collect_rows(stage_outputs[3])
    assert (
        abs(
            sum(len(words(row.text)) for row in mixed)
            - 1.5 * sum(len(words(text)) for _, text in clean)
        )
        <= 2
    )
    assert sorted(row.doc_id for row in result) == sorted(row.doc_id for row in mixed)
    assert read_tokens(spark, store.path("tokens")).count() == len(mixed)


def test_edge_case_rows_and_conflicting_columns_pass_through_all_stages(
    spark, tmp_path
):
    edge_cases = edge_case_documents()
    conflicting_columns = [
        "score",
        "key",
        "row",
        "group",
        "n_items",
        "size",
        "epoch",
        "start",
    ]
    data_dir = write_tables(
        tmp_path,
        documents=edge_cases,
        labels=[(9005, 1, 0)],
        benchmark=[(1, generate_text("item", 30))],
    )
    docs = table(spark, edge_cases, clashing=conflicting_columns)
    store = Store(spark, tmp_path / "out")
    results = []
    for name, stage in corpus_pipeline.STAGES:
        docs = store.write(name, stage(spark, docs, data_dir))
        results.append(collect_rows(docs))

    passthrough_values = (None, *["kept"] * len(conflicting_columns))
    distinct = list(dict.fromkeys(edge_cases))
    for rows, expected in zip(results, [edge_cases, distinct, distinct]):
        assert_same_rows(rows, [(*row, *passthrough_values) for row in expected])
    mixed, tokens = results[3:]
    assert {row[:2] for row in mixed} >= {row for row in distinct if words(row[1])}
    assert {row[2:] for row in mixed} == {passthrough_values}
    assert (
        abs(
            sum(len(words(row.text)) for row in mixed)
            - 1.5 * sum(len(words(row[1])) for row in distinct)
        )
        <= 0.5
    )
    assert_same_rows([row[:1] for row in tokens], [row[:1] for row in mixed])


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    result = corpus_pipeline.run(
        spark, write_tables(tmp_path, documents=[], labels=[], benchmark=[])
    )
    assert (
        result.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result.collect() == []
    )
