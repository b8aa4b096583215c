"""Find the minimum-cost edits that make conversations match the role grammar ``(system? (user assistant)+)?``.

The edits depend only on a conversation's *signature*, which has one letter per row: ``s``, ``u``, ``a`` or ``o`` for
a system, user, assistant or other role, uppercase if the text is truncated, and ``x`` if the row must be deleted.

The signatures of all conversations form a directed acyclic word graph (DAWG) in which equal suffixes share a node.
The remaining cost from a node depends only on the grammar state, so that cost and the optimal remaining edits are
computed once per node and state. The graph is built backwards: Spark sorts the distinct signatures by their reversed
text, which makes those with a common suffix adjacent, and each adds only the nodes it does not share with its
predecessor (based on Daciuk, Mihov, Watson and Watson, "Incremental Construction of Minimal Acyclic Finite-State
Automata", 2000). A task holds one path of the graph in memory at a time. The only nodes computed twice are those on
the single path that crosses the boundary between two range partitions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from math import inf
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOOMED, OTHER_ROLE = "x", "o"

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
# The expected role in each state, and the state that role transitions to.
_EXPECTED_ROLE = "uuau"
_NEXT_STATE = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
_PLAN_SCHEMA = (
    "signature string, cost long, audit string, first_user int, new_turns array<int>"
)


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit. Keeping a row is free, but a truncated row adds ``truncated`` unless it is deleted."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or not self.insert:
            raise ValueError(
                "No cost may be negative, and inserting must cost something."
            )


class SuffixPlan(NamedTuple):
    """Linked list of the optimal edits from a node and state. ``rest`` is shared by all suffixes that reach it."""

    cost: float
    edit: str = ""
    state: int | None = None
    rest: SuffixPlan | None = None


class SuffixGraph:
    """Word graph built from reversed signatures in sorted order. A node is a list of one ``SuffixPlan`` per state."""

    def __init__(self, costs: EditCosts):
        self._costs = costs
        self._last = ""
        self.n_nodes = 1
        self._path = [
            self._with_insertions(
                [
                    SuffixPlan(0 if s in (START, AFTER_ASSISTANT) else inf)
                    for s in STATES
                ]
            )
        ]

    def add(self, reversed_signature: str) -> SuffixPlan:
        """Add a reversed signature to the graph and return its minimum-cost edit plan."""
        prefix_length = len(commonprefix([self._last, reversed_signature]))
        del self._path[prefix_length + 1 :]
        for symbol in reversed_signature[prefix_length:]:
            self._path.append(
                self._with_insertions(
                    [min(self._ways_past(symbol, state)) for state in STATES]
                )
            )
        self._last, self.n_nodes = (
            reversed_signature,
            self.n_nodes + len(reversed_signature) - prefix_length,
        )
        return self._path[-1][START]

    def _ways_past(self, symbol: str, state: int) -> Iterator[SuffixPlan]:
        """Return the candidate plans that consume ``symbol`` from ``state``.

        Each starts with a different edit, so the edit letter breaks cost ties in favour of the audit that sorts first.
        """
        costs, role = self._costs, symbol.lower()
        transitions = [("D", state, costs.delete)]
        if symbol != DOOMED:
            penalty = costs.truncated * symbol.isupper()
            edit, cost = (
                ("K", 0) if role == _EXPECTED_ROLE[state] else ("R", costs.rerole)
            )
            transitions.append((edit, _NEXT_STATE[state], cost + penalty))
            if role == "s" and state == START:
                transitions.append(("K", AFTER_SYSTEM, penalty))
        return (
            SuffixPlan(
                cost + self._path[-1][target].cost, edit, target, self._path[-1][target]
            )
            for edit, target, cost in transitions
        )

    def _with_insertions(self, node: list[SuffixPlan]) -> list[SuffixPlan]:
        """Update ``node`` in place wherever inserting a turn gives a better plan.

        Two insertions from ``AFTER_USER`` or ``AFTER_ASSISTANT`` only cycle back, so those states are resolved first.
        """
        for state in (AFTER_USER, AFTER_ASSISTANT, AFTER_SYSTEM, START):
            next_plan = node[_NEXT_STATE[state]]
            node[state] = min(
                node[state],
                SuffixPlan(
                    self._costs.insert + next_plan.cost,
                    "I",
                    _NEXT_STATE[state],
                    next_plan,
                ),
            )
        return node


def plan_edits(signatures: DataFrame, costs: EditCosts = EditCosts()) -> DataFrame:
    """Return one row per distinct ``signature``, with the ``cost`` and ``audit`` of its minimum-cost edit plan.

    ``audit`` has one letter per edit: Delete, Insert, Keep or Rerole. Ties go to the lexicographically smallest audit.
    ``new_turns`` lists each row's turn index after the repair (null if deleted), followed by the inserted turns.
    ``first_user`` is 1 if the repaired conversation starts with a system turn, and 0 otherwise.
    """
    schema = to_arrow_schema(StructType.fromDDL(_PLAN_SCHEMA))

    def plan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph = SuffixGraph(costs)
        for batch in batches:
            plans = [
                {"signature": text[::-1], **_expand_plan(graph.add(text))}
                for text in batch[0].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(plans, schema)

    reversed_signatures = signatures.select(
        F.reverse("signature").alias("backwards")
    ).distinct()
    return reversed_signatures.orderBy("backwards").mapInArrow(
        plan_partition, _PLAN_SCHEMA
    )


def _expand_plan(plan: SuffixPlan) -> dict:
    audit = []
    row_turns = []
    inserted_turns = []
    turn = 0
    first_user = 0
    step = plan
    while step.rest:
        audit.append(step.edit)
        (inserted_turns if step.edit == "I" else row_turns).append(
            None if step.edit == "D" else turn
        )
        turn += step.edit != "D"
        first_user |= step.state == AFTER_SYSTEM
        step = step.rest
    return {
        "cost": plan.cost,
        "audit": "".join(audit),
        "first_user": first_user,
        "new_turns": row_turns + inserted_turns,
    }
