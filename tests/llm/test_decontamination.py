import re
from random import Random

import numpy as np
import pyarrow as pa

from demarc.llm import decontamination
from demarc.llm.decontamination import (
    MatchConfig,
    benchmark_leaks,
    drop_contaminated,
    find_leaks,
    flag_leaks,
)
from demarc.workspace import setting
from tests.llm.corpus import (
    edge_case_documents,
    generate_text,
    sample_dir,
    sample_rows,
    table,
)
from tests.support.compare import assert_same_rows

ITEMS = pa.schema({"item_id": pa.int64(), "text": pa.string()})


def normalise(text):
    return " ".join(re.findall(r"[^\W_]+", text.lower()))


def substring_edit_distance(passage, text):
    """Return the minimum edit distance between the passage and any substring of the text, using unbanded DP."""
    code_points = np.array([*map(ord, text)])
    offsets = np.arange(len(text) + 1)
    costs = np.zeros_like(offsets)
    for character in passage:
        costs = np.minimum(
            costs + 1,
            np.append(costs[0] + 1, costs[:-1] + (code_points != ord(character))),
        )
        costs = np.minimum.accumulate(costs - offsets) + offsets
    return int(costs.min())


def corrupt_text(text, n_edits, rng):
    """Apply ``n_edits`` random character deletions, substitutions or insertions."""
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "q", "q" + text[pos]]) + text[pos + 1 :]
    return text


def test_candidate_filter_keeps_all_full_alignment_matches(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_HITS_PER_STEP", 300)
    monkeypatch.setattr(decontamination, "_BANDS_PER_STEP", 7)
    rng = Random(3)
    config = MatchConfig(length=40, error_rate=0.15, q=5)
    items = [
        (0, generate_text(0, 3)),
        (1, generate_text(1, 6)),
        (2, generate_text(2, 14)),
        (3, "ab " * 15 + "ab"),
    ]
    docs = [
        (
            i,
            f"{generate_text(-i, i % 3 * 5)} {corrupt_text(rng.choice(items)[1], i % 13, rng)} {generate_text(i + 99, i % 2 * 5)}",
        )
        for i in range(10, 160)
    ]
    expected = []
    for item_id, item in items:
        last_start = max(len(item) - 40, 0)
        for start in range(last_start + 1):
            passage = item[start : start + 40]
            max_edits = min(int(0.15 * len(passage)), len(passage) // 5 - 1)
            distances = (
                (doc_id, substring_edit_distance(passage, normalise(text) + " "))
                for doc_id, text in docs
            )
            expected += [
                (doc_id, item_id, start, edits)
                for doc_id, edits in distances
                if edits <= max_edits
            ]
    leaks = find_leaks(
        table(spark, docs), table(spark, items, ITEMS), config, passages_per_pass=3
    )
    assert {row[3] for row in expected} == set(range(7))
    assert_same_rows(leaks.select("doc_id", "item_id", "item_start", "edits"), expected)


def test_detects_excerpts_at_every_item_offset(spark):
    item = "".join(generate_text("excerpts", 80).split())[:250]
    excerpts = [
        item[start : start + size]
        for size in (80, 100)
        for start in range(len(item) - size + 1)
    ]
    contaminated = [
        (i, f"{generate_text(i, 9)} {excerpt} {generate_text(-i, 9)}")
        for i, excerpt in enumerate(excerpts)
    ]
    docs = table(spark, [*contaminated, (-1, generate_text(1, 60))])
    items = table(spark, [(1, item)], ITEMS)
    assert_same_rows(
        flag_leaks(docs, items),
        [(-1, False, 0, None, None), *((i, True, 1, 0, 80) for i, _ in contaminated)],
    )
    assert [row.doc_id for row in drop_contaminated(docs, items).collect()] == [-1]


def test_drops_reformatted_and_partial_leaks_and_preserves_clean_rows(spark):
    item = generate_text("item", 50)
    items = table(
        spark,
        [
            (1, item),
            (1, item),
            (None, generate_text("no id", 40)),
            (2, None),
            (3, ""),
            (4, "one"),
        ],
        ITEMS,
    )
    contaminated = [
        (1, f"{generate_text(1, 60_000)} {item}"),
        (2, "!!\n".join(item.upper().split())),
        (3, item[60:230]),
        (9010, item),
    ]
    short_excerpts = [(4, item[:50]), (5, item[50:100])]
    docs = table(
        spark,
        contaminated + short_excerpts + edge_case_documents(),
        clashing=["row", "text_hash", "n_items"],
        partitions=1,
    )
    clean = short_excerpts + [
        row
        for row in edge_case_documents()
        if row[1] not in ("one", generate_text("no id", 40))
    ]
    for result in drop_contaminated(docs, items), drop_contaminated(
        docs, items, passages_per_pass=7
    ):
        assert_same_rows(
            result, [(*row, None, "kept", "kept", "kept") for row in clean]
        )
    assert max(
        row.end for row in find_leaks(docs, items).where("doc_id = 1").collect()
    ) == len(contaminated[0][1])


def test_detects_items_of_any_length_and_returns_one_result_per_row(spark):
    items = [
        "Who wrote Middlemarch?",
        "ten letter",
        "下列关于细胞结构和功能的叙述中哪一项是正确的",
    ]
    items += ["勾股定理", "one", "7", "?!"]
    rows = [
        (1, "Quiz: WHO wrote\nMiddlemarch", 21),
        (2, "a ten-letter word", 10),
        (3, f"第一题{items[2]}请回答", 22),
        (4, "请证明勾股定理成立", 4),
        (5, "One, two", 3),
        (5, "One, two", 3),
        (5, "a stone, oneself and 77?!", None),
        (None, "7", 1),
        (None, None, None),
        (6, "", None),
    ]
    docs = table(spark, [row[:2] for row in rows], clashing=["contaminated", "length"])
    benchmark = table(spark, list(enumerate(items)), ITEMS)
    expected = [
        (doc_id, *((True, 1, 0) if length else (False, 0, None)), length)
        for doc_id, _, length in rows
    ]
    assert_same_rows(flag_leaks(docs, benchmark), expected)
    assert_same_rows(
        drop_contaminated(docs, benchmark).select("doc_id", "text"),
        [r[:2] for r in rows if not r[2]],
    )


def test_flag_leaks_materialises_one_row_per_document_and_item_regardless_of_overlap(
    spark, monkeypatch
):
    scratch_tables = []
    original_scratch_table = decontamination.scratch_table
    preamble = generate_text("preamble", 40)
    monkeypatch.setattr(
        decontamination,
        "scratch_table",
        lambda df: scratch_tables.append(original_scratch_table(df))
        or scratch_tables[-1],
    )
    items = table(
        spark, [(i, f"{preamble} {generate_text(i, 5)}") for i in range(8)], ITEMS
    )
    flagged = flag_leaks(table(spark, [(i, preamble) for i in range(5)]), items)
    assert [row.n_items for row in flagged.collect()] == [8] * 5 and scratch_tables[
        0
    ].count() == 40


def test_multi_block_benchmark_needs_one_scan_when_within_byte_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "_RUN_BYTES", 3000)
    n_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    items = table(spark, [(i, generate_text(i, 30)) for i in range(0, 40, 4)], ITEMS)
    docs = table(
        spark,
        [
            (i, f"{generate_text(i + 100, 20)} {generate_text(i, 30)}")
            for i in range(40)
        ],
        partitions=2,
    )
    docs = docs.mapInArrow(count_rows, docs.schema)
    baseline = find_leaks(docs, items)
    assert_same_rows(
        baseline.select("doc_id", "item_id").distinct(),
        [(i, i) for i in range(0, 40, 4)],
    )
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "3"):
        n_read.value = 0
        assert_same_rows(find_leaks(docs, items, passages_per_pass=300), baseline)
        assert n_read.value == 40
        monkeypatch.setattr(decontamination, "BENCHMARK_BYTES_PER_SCAN", 1)
        assert_same_rows(find_leaks(docs, items, passages_per_pass=300), baseline)
        assert n_read.value >= 40 + 4 * 40


def test_drop_contaminated_plan_has_no_join_or_shuffle(spark, capsys):
    docs, items = (
        spark.read.parquet(f"{sample_dir()}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    drop_contaminated(docs, items).explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and not re.search("Join|Exchange", plan)


def test_empty_tables(spark):
    assert drop_contaminated(
        table(spark, [(1, "a")]), table(spark, [], ITEMS)
    ).collect() == [(1, "a", None)]
    assert (
        drop_contaminated(
            table(spark, []), table(spark, [(1, generate_text(1, 30))], ITEMS)
        ).collect()
        == []
    )
    assert flag_leaks(table(spark, [(1, "a")]), table(spark, [], ITEMS)).collect() == [
        (1, False, 0, None, None)
    ]
    assert (
        flag_leaks(
            table(spark, []), table(spark, [(1, generate_text(1, 30))], ITEMS)
        ).collect()
        == []
    )


def test_flags_exactly_the_sample_documents_containing_benchmark_items(spark):
    items = [
        normalise(text) for (text,) in sample_rows("benchmark", "text", scale="sf0.01")
    ]
    texts = [
        (doc_id, normalise(text))
        for doc_id, text in sample_rows("documents", "doc_id", "text", scale="sf0.01")
    ]
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in texts]
    assert_same_rows(
        benchmark_leaks(spark, sample_dir("sf0.01")).select("doc_id", "contaminated"),
        expected,
    )
