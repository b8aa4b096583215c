"""Tests for conversation repair. All chat turns are synthetic."""

from dataclasses import asdict
from itertools import product
from random import Random

import pyarrow as pa
import pytest

from demarc.llm.conversations import (
    conversation_repair,
    repair_conversations,
    build_repair_report,
)
from demarc.llm.turn_automaton import EditCosts, SuffixGraph, plan_edits
from demarc.sinks.store import Store
from demarc.workspace import setting
from tests.llm.corpus import generate_text, sample_dir, sample_rows, table
from tests.llm.plain_repair import find_min_cost_repair, checksum, reference_report
from tests.support.compare import assert_same_rows

TURNS = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)


def generate_signatures(max_length):
    return [
        "".join(letters)
        for length in range(max_length + 1)
        for letters in product("suaoSUAx", repeat=length)
    ]


@pytest.mark.parametrize(
    "costs",
    [EditCosts(), EditCosts(rerole=1, delete=7, insert=1, truncated=6)],
    ids=["default", "other"],
)
def test_plan_edits_minimises_cost_and_breaks_ties_lexicographically(spark, costs):
    rng = Random(1)
    cases = {
        *generate_signatures(3),
        *(
            "".join(rng.choices("suuuaaaoSUAx", k=rng.randint(4, 12)))
            for _ in range(500)
        ),
    }

    def reference_plan(signature):
        rows = [
            (
                c.lower(),
                "",
                "blank" if c == "x" else "truncated" if c.isupper() else None,
            )
            for c in signature
        ]
        return signature, *find_min_cost_repair(rows, **asdict(costs))[:2]

    plans = plan_edits(
        spark.createDataFrame(pa.table({"signature": 2 * list(cases)})), costs
    )
    assert_same_rows(
        plans.select("signature", "cost", "audit"), map(reference_plan, cases)
    )


def test_suffix_graph_has_one_node_per_distinct_suffix():
    rng, graph = Random(2), SuffixGraph(EditCosts())
    cases = {
        "".join(rng.choices("uaUx", k=rng.randint(0, 6))) + "ua" * rng.randint(0, 40)
        for _ in range(2000)
    }
    for reversed_signature in sorted(case[::-1] for case in cases):
        graph.add(reversed_signature)
    assert graph.n_nodes == len(
        {case[start:] for case in cases for start in range(len(case) + 1)}
    )
    assert graph.n_nodes < sum(map(len, cases)) / 10


def test_repair_matches_hand_computed_example(spark):
    rows = [
        (7, 0, "system", "Be brief."),
        (7, 1, "user", "Hello?"),
        (7, 1, "user", "Hello?"),
        (7, 2, "user", "Good day! \n"),
        (7, 5, "assistant", " \t"),
        (7, 6, "user", "What is"),
    ]
    repair = repair_conversations(table(spark, rows, TURNS))
    # KKDRDD and KKDRDKI cost 11 as well, but sort later.
    assert_same_rows(repair.audits, [(7, 2, 1, 1, 1, 2, 11, "KKDIKDR")])
    expected_turns = [
        (0, "system", "Be brief.", "K", 0),
        (1, "user", "Hello?", "K", 1),
        (2, "assistant", "", "I", None),
        (3, "user", "Good day! \n", "K", 2),
        (4, "assistant", "What is", "R", 6),
    ]
    assert_same_rows(repair.turns, [(7, *turn) for turn in expected_turns])


def test_edge_case_conversations_match_reference(spark, either_join):
    rng = Random(3)
    roles = [
        "user",
        "user",
        "assistant",
        "assistant",
        "system",
        "tool",
        "admin",
        "User",
        "\n",
        "",
        None,
    ]
    texts = [
        None,
        "",
        " \t\r\n\v\f",
        "Yes.",
        "Yes.\n",
        "No!",
        "Why?",
        "and then",
        " ",
        "é\U0001f600.",
        "a.b",
    ]
    texts += [
        f"{generate_text(1, 30)} {ending}" for ending in ("one.", "two.", "three")
    ]
    rows = [
        (
            conv_id,
            rng.choice([None, -3, *range(12)]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id in [None, *range(400)]
        for _ in range(rng.randint(1, 9))
    ]
    rows += [
        *rows[:30],
        (-1, None, None, None),
        (-2, 0, "user", generate_text("long", 200_000) + "?"),
    ]
    repair = repair_conversations(
        table(spark, rows, TURNS, clashing=["place", "digest", "audit", "cost"])
    )
    expected_report, expected_turns = reference_report(rows, expected=[-9])
    assert_same_rows(
        build_repair_report(repair, table(spark, [(-9,), (-9,), (0,)], TURNS)),
        expected_report,
    )
    assert_same_rows(repair.turns.drop("edit", "old_turn"), expected_turns)


def test_repairs_skewed_conversation_spanning_range_partitions(spark):
    valid_turns = [(("user", "assistant")[n % 2], f"Line {n}.") for n in range(30_000)]
    rows = [(1, 2 * n, *turn) for n, turn in enumerate(valid_turns)]
    rows += [*rows[4::5], (0, 0, "user", "Alone?"), (2, 0, "assistant", "Alone.")]
    with setting(spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1"):
        report = build_repair_report(repair_conversations(table(spark, rows, TURNS)))
    expected = [
        (0, 0, 0, 0, 0, 0, 2, "KI", checksum([("user", "Alone?"), ("assistant", "")])),
        (1, 29_999, 0, 6000, 0, 6000, 18_000, "KKKKKD" * 6000, checksum(valid_turns)),
        (2, 0, 0, 0, 0, 0, 2, "IK", checksum([("user", ""), ("assistant", "Alone.")])),
    ]
    assert_same_rows(report, expected)


def test_job_writes_repaired_sample_conversations(spark, tmp_path):
    expected_report, expected_turns = reference_report(
        sample_rows("conversations", *TURNS.names, scale="sf0.01")
    )
    assert_same_rows(
        conversation_repair(spark, sample_dir("sf0.01"), str(tmp_path)), expected_report
    )
    assert_same_rows(
        Store(spark, tmp_path).read("repaired_conversations").drop("edit", "old_turn"),
        expected_turns,
    )


def test_empty_input_returns_no_rows(spark):
    repair = repair_conversations(table(spark, [], TURNS))
    assert repair.turns.collect() == build_repair_report(repair).collect() == []


def test_rejects_zero_insert_cost():
    with pytest.raises(ValueError, match="inserting"):
        EditCosts(insert=0)
