"""Repair conversation structure so that user and assistant turns alternate and no turn is blank or duplicated.

The data stays at one row per turn. Turns are range-partitioned, sorted and compared by digest, so a long conversation
is spread over many tasks. Only its signature (one letter per turn) and its edits are ever collected into a single row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demarc.llm.tables import read_conversations
from demarc.llm.text import frugal, sanitised_text
from demarc.llm.turn_automaton import DOOMED, OTHER_ROLE, EditCosts, plan_edits
from demarc.operators.joins import lookup_join, union_by_name
from demarc.sinks.store import Store
from demarc.workspace import scratch_table

FAULTS = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")
SENTENCE_ENDS = ".!?"

_WHITESPACE = " \t\n\v\f\r"
_ROWS_PER_CHUNK = 4096


class RepairResult(NamedTuple):
    """``turns`` has ``conv_id``, a zero-based ``turn``, ``role``, ``text``, the applied ``edit`` and ``old_turn``.

    ``audits`` has one row per conversation: ``conv_id``, the ``COUNT_COLUMNS`` and ``audit``. ``gaps`` counts the
    missing turn numbers between the first and last turn, and ``illegal`` counts invalid role transitions.
    """

    turns: DataFrame
    audits: DataFrame


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts()
) -> RepairResult:
    """Apply the minimum-cost edits to each conversation in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Each row gets the first fault that applies: ``blank`` if its text is all whitespace, ``duplicate`` if an earlier
    row has the same role and text, ``truncated`` if the text lacks terminal punctuation. Blank and duplicate rows
    are always deleted, and inserted turns have empty text. Roles are identified by their first letter.

    Rows are ordered by turn, nulls first, with ties broken by role and text. A null text or role is treated as empty,
    and rows with a null ``conv_id`` form one conversation. Repeated rows count as duplicates. Other columns are
    ignored, and empty input produces empty output.
    """
    with frugal(turns.sparkSession):
        ordered = scratch_table(_with_position(turns))
        conversations = scratch_table(_compute_signatures(_with_faults(ordered)))
        plans = scratch_table(plan_edits(conversations, costs))
    planned = lookup_join(conversations, plans, "signature", "inner")
    return RepairResult(
        _apply_edits(ordered, planned),
        planned.select("conv_id", *COUNT_COLUMNS, "audit"),
    )


def build_repair_report(
    result: RepairResult, expected: DataFrame | None = None
) -> DataFrame:
    """Return ``audits`` with ``repaired_sha256``, the checksum of each conversation's ``role:text`` lines.

    Every ``conv_id`` in ``expected`` also gets a row. Those with no turns get zero counts and the empty-string checksum.
    """
    expected_ids = [] if expected is None else [expected.select("conv_id").distinct()]
    return (
        union_by_name(result.audits, _compute_checksums(result.turns), *expected_ids)
        .groupBy("conv_id")
        .agg(
            *(F.expr(f"coalesce(max({name}), 0) AS {name}") for name in COUNT_COLUMNS),
            F.expr("coalesce(max(audit), '') AS audit"),
            F.expr("coalesce(max(repaired_sha256), sha2('', 256)) AS repaired_sha256"),
        )
    )


def conversation_repair(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    costs: EditCosts = EditCosts(),
) -> DataFrame:
    """Write the repaired conversations and a report of each conversation's faults and applied edits."""
    store = Store(spark, output_dir)
    result = repair_conversations(read_conversations(spark, data_dir), costs)
    published = result._replace(
        turns=store.write("repaired_conversations", result.turns)
    )
    return store.write("conversation_repairs", build_repair_report(published))


def _with_position(turns: DataFrame) -> DataFrame:
    """Add ``place``, a row ID that increases through each conversation and is consecutive within a partition."""
    sanitised = turns.select(
        "conv_id",
        "turn",
        sanitised_text("role").alias("role"),
        sanitised_text().alias("text"),
    )
    # Range boundaries are sampled to the driver, so partition on a text prefix only. The sort uses the full text.
    partitioned = sanitised.repartitionByRange(
        "conv_id", "turn", "role", F.left("text", F.lit(16))
    )
    last_char = F.right(F.rtrim("text", F.lit(_WHITESPACE)), F.lit(1))
    return partitioned.sortWithinPartitions(
        "conv_id", "turn", "role", "text"
    ).withColumns(
        {
            "place": F.monotonically_increasing_id(),
            "digest": F.unhex(F.sha2("text", 256)),
            "is_blank": last_char == "",
            "is_finished": last_char.isin(*SENTENCE_ENDS),
        }
    )


def _with_faults(ordered: DataFrame) -> DataFrame:
    dedup_keys = ["conv_id", "role", "digest"]
    occurrences = (
        ordered.where("NOT is_blank")
        .groupBy(*dedup_keys)
        .agg(F.expr("min(place) first"), F.expr("count(*) n"))
    )
    fault = """CASE WHEN is_blank THEN 'blank' WHEN place > first THEN 'duplicate'
                    WHEN NOT is_finished THEN 'truncated' END"""
    return lookup_join(ordered, occurrences.where("n > 1"), dedup_keys).selectExpr(
        "conv_id",
        "cast(turn AS decimal(20, 0)) AS turn",
        "place",
        f"if(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), '{OTHER_ROLE}') AS initial",
        f"{fault} AS fault",
    )


def _compute_signatures(turns: DataFrame) -> DataFrame:
    """Compute each conversation's counts, ``signature`` and ``runs`` of row positions, pre-aggregating by chunk."""
    letter = f"CASE WHEN fault IS NULL THEN initial WHEN fault = 'truncated' THEN upper(initial) ELSE '{DOOMED}' END"
    chunks = turns.groupBy("conv_id", F.expr(f"place DIV {_ROWS_PER_CHUNK}")).agg(
        F.expr(
            f"sort_array(collect_list(struct(place, turn, initial, {letter} AS letter))) AS own"
        ),
        *(F.expr(f"count_if(fault = '{fault}') AS {fault}") for fault in FAULTS),
    )
    chunk_summary = """struct(
        struct(own[0].place AS first, own[0].place + size(own) - 1 AS last) AS run,
        array_join(own.letter, '') AS letters,
        array_join(own.initial, '') AS initials,
        array_min(own.turn) AS low,
        array_max(own.turn) AS high,
        size(array_compact(array_distinct(own.turn))) AS n_turns)"""
    conversations = chunks.groupBy("conv_id").agg(
        F.expr(f"sort_array(collect_list({chunk_summary})) AS pieces"),
        *(F.sum(fault).alias(fault) for fault in FAULTS),
    )
    new_turn_counts = "transform(pieces, (piece, i) -> piece.n_turns - if(piece.low = get(pieces, i - 1).high, 1, 0))"
    n_turns = f"aggregate({new_turn_counts}, 0L, (total, n) -> total + n)"
    return conversations.selectExpr(
        "conv_id",
        f"try_cast(coalesce(array_max(pieces.high) - array_min(pieces.low) + 1 - {n_turns}, 0) AS bigint) AS gaps",
        *FAULTS,
        "bigint(regexp_count(array_join(pieces.initials, ''), '(?!su|ua|au).(?=.)')) AS illegal",
        "array_join(pieces.letters, '') AS signature",
        "pieces.run AS runs",
    )


def _apply_edits(ordered: DataFrame, planned: DataFrame) -> DataFrame:
    positions = "flatten(transform(runs, run -> sequence(run.first, run.last)))"
    expected_role = "CASE WHEN turn < first_user THEN 'system' WHEN turn % 2 = first_user THEN 'user' ELSE 'assistant' END"
    turn_mapping = (
        planned.selectExpr(
            "conv_id",
            "first_user",
            f"inline(arrays_zip({positions}, new_turns)) AS (place, turn)",
        )
        .where("turn IS NOT NULL")
        .selectExpr(
            "conv_id", "bigint(turn) AS turn", f"{expected_role} AS due", "place"
        )
    )
    originals = ordered.selectExpr("place", "turn AS old_turn", "role", "text")
    role_matches = "left(role, 1) = left(due, 1)"
    retained = originals.join(turn_mapping.hint("merge"), "place").selectExpr(
        "conv_id",
        "turn",
        f"if({role_matches}, role, due) AS role",
        "text",
        f"if({role_matches}, 'K', 'R') AS edit",
        "old_turn",
    )
    return union_by_name(
        retained,
        turn_mapping.where("place IS NULL").selectExpr(
            "conv_id", "turn", "due role", "'' text", "'I' edit"
        ),
    )


def _compute_checksums(turns: DataFrame) -> DataFrame:
    """Compute a SHA-256 per conversation. Order matters, so lines are streamed from a sort that can spill to disk."""
    line = F.concat(
        F.when(F.col("turn") > 0, "\n").otherwise(""), "role", F.lit(":"), "text"
    ).cast("binary")
    lines = turns.select("conv_id", "turn", line.alias("line")).repartition("conv_id")
    output_schema = turns.select("conv_id", F.lit("").alias("repaired_sha256")).schema
    return lines.sortWithinPartitions("conv_id", "turn").mapInArrow(
        _digest_lines, output_schema
    )


def _digest_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def build_output_batch(count: int) -> pa.RecordBatch:
        checksums = pa.array(
            [digest.hexdigest() for digest in digests[:count]], pa.string()
        )
        return pa.record_batch({"conv_id": ids[:count], "repaired_sha256": checksums})

    ids, digests = None, []
    for batch in batches:
        first_turn_mask = batch["turn"].to_numpy() == 0
        ids = pa.concat_arrays(
            [ids] * bool(digests) + [batch["conv_id"].filter(first_turn_mask)]
        )
        for is_first, line in zip(first_turn_mask.tolist(), batch["line"].to_pylist()):
            if is_first:
                digests.append(hashlib.sha256())
            digests[-1].update(line)
        yield build_output_batch(len(digests) - 1)
        ids, digests = ids[-1:], digests[-1:]
    if digests:
        yield build_output_batch(1)
