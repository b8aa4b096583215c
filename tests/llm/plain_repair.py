"""Reference conversation repair using a forward search over edits, independent of the suffix graph."""

import hashlib
import heapq
import re

from tests.support.world import group_by_key

WHITESPACE = " \t\n\v\f\r"
ROLES = ("user", "assistant")


def find_min_cost_repair(rows, rerole=2, delete=3, insert=2, truncated=1):
    """Return the cheapest repair of (role, text, fault) rows as (cost, audit, turns).

    Ties are broken by expanding the lexicographically smallest audit string first.
    """
    queue, visited = [(0, "", 0, ())], set()
    while True:
        cost, audit, pos, turns = heapq.heappop(queue)
        initials = "".join(role[:1] or "?" for role, _ in turns)
        if (pos, initials, len(audit)) in visited or not re.fullmatch(
            "s?(ua)*u?", initials
        ):
            continue
        visited.add((pos, initials, len(audit)))
        if pos == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, turns
        transitions = [(insert, "I", 0, [(role, "")]) for role in ROLES]
        for role, text, fault in rows[pos : pos + 1]:
            transitions.append((delete, "D", 1, []))
            if fault in (None, "truncated"):
                transitions.append((truncated * bool(fault), "K", 1, [(role, text)]))
                transitions += [
                    (truncated * bool(fault) + rerole, "R", 1, [(new_role, text)])
                    for new_role in ROLES
                ]
        for edit_cost, edit, step, new_turns in transitions:
            heapq.heappush(
                queue,
                (cost + edit_cost, audit + edit, pos + step, (*turns, *new_turns)),
            )


def annotate_faults(rows):
    """Sort one conversation's (turn, role, text) rows and return (role, text, fault) for each."""
    sorted_rows = sorted(
        (turn is not None, turn or 0, role or "", text or "")
        for turn, role, text in rows
    )
    annotated, seen = [], set()
    for *_, role, text in sorted_rows:
        stripped = text.strip(WHITESPACE)
        faults = {
            "blank": not stripped,
            "duplicate": (role, text) in seen,
            "truncated": stripped[-1:] not in ".!?",
        }
        annotated.append(
            (
                role,
                text,
                next((name for name, applies in faults.items() if applies), None),
            )
        )
        seen.add((role, text))
    return annotated


def checksum(turns):
    return hashlib.sha256(
        "\n".join(f"{role}:{text}" for role, text in turns).encode()
    ).hexdigest()


def reference_report(rows, expected=()):
    """Return the expected report and repaired turns for (conv_id, turn, role, text) rows."""
    report, repaired = [], []
    for conv_id, conv_rows in (
        dict.fromkeys(expected, ()) | group_by_key((row[0], row[1:]) for row in rows)
    ).items():
        annotated, turn_numbers = annotate_faults(conv_rows), {
            turn for turn, *_ in conv_rows
        } - {None}
        n_gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        fault_counts = (
            sum(row[2] == name for row in annotated)
            for name in ("blank", "duplicate", "truncated")
        )
        n_illegal = sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au")
            for a, b in zip(annotated, annotated[1:])
        )
        cost, audit, turns = find_min_cost_repair(annotated)
        report.append(
            (conv_id, n_gaps, *fault_counts, n_illegal, cost, audit, checksum(turns))
        )
        repaired += [
            (conv_id, turn_number, *turn) for turn_number, turn in enumerate(turns)
        ]
    return report, repaired
