"""Parse and score licence expressions such as ``(MIT OR Apache-2.0) AND GPL-2.0-only WITH Classpath-exception-2.0``.

Expressions follow the SPDX syntax. They are converted to postfix notation with Dijkstra's shunting-yard algorithm and
evaluated in Spark, so stored scan results can be rescored under a different policy without rereading the texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from demarc.functions.codes import recode

PRECEDENCE = {"OR": 1, "AND": 2, "WITH": 3}
EXCEPTION = "exception"
RESERVED = "reserved"
UNKNOWN = "unknown"

# Reuse restriction score for each licence family, keyed by SPDX identifier prefix.
RESTRICTIONS = {
    **dict.fromkeys(["public-domain", "cc0", "unlicense", "0bsd", "wtfpl"], 0.1),
    **dict.fromkeys(
        [
            "mit",
            "isc",
            "bsd",
            "zlib",
            "bsl",
            "apache",
            "python",
            "artistic",
            "cc-by",
            "odc-by",
        ],
        0.2,
    ),
    **dict.fromkeys(["lgpl", "mpl", "epl", "cddl", "ofl"], 0.4),
    **dict.fromkeys(["gpl", "gfdl", "eupl", "cc-by-sa", "odbl"], 0.6),
    **dict.fromkeys(["agpl", "sspl"], 0.7),
    **dict.fromkeys(
        ["cc-by-nc", "cc-by-nc-sa", "cc-by-nd", "busl", "commons-clause"], 0.8
    ),
    "cc-by-nc-nd": 0.9,
    RESERVED: 1.0,
}


@dataclass(frozen=True)
class LicencePolicy:
    """Restriction scores from 0 to 1 for each licence family, and the maximum ``permitted`` score.

    Families without a score default to ``unlisted``. A licence exception multiplies its licence's score by ``relief``.
    """

    restrictions: Mapping[str, float] = field(default_factory=RESTRICTIONS.copy)
    unlisted: float = 0.9
    relief: float = 0.75
    permitted: float = 0.5


def family_of(identifier: str) -> str:
    """Return the family of a lowercase identifier by longest prefix match, or ``EXCEPTION`` or ``UNKNOWN``."""
    parts = identifier.rstrip("+").split("-")
    if (
        EXCEPTION in parts and "with" not in parts and "no" not in parts
    ) or identifier == "linux-syscall-note":
        return EXCEPTION
    matching_families = (
        family
        for family in RESTRICTIONS
        if f"{identifier.rstrip('+')}-".startswith(f"{family}-")
    )
    return max(matching_families, key=len, default=UNKNOWN)


def to_postfix(tokens: Iterable[str]) -> list[str] | None:
    """Convert infix tokens to postfix notation, or return None if the expression is malformed."""
    output = []
    operator_stack = []
    expects_operand = True
    for token in tokens:
        if expects_operand == (token in PRECEDENCE or token == ")"):
            return None
        if expects_operand:
            (operator_stack if token == "(" else output).append(token)
        else:
            while operator_stack and PRECEDENCE.get(
                operator_stack[-1], 0
            ) >= PRECEDENCE.get(token, 1):
                output.append(operator_stack.pop())
            if token in PRECEDENCE:
                operator_stack.append(token)
            elif operator_stack:
                operator_stack.pop()
            else:
                return None
        expects_operand = token in PRECEDENCE or token == "("
    return (
        None
        if expects_operand or "(" in operator_stack
        else output + operator_stack[::-1]
    )


def restriction_score(
    postfix: Column, policy: LicencePolicy = LicencePolicy()
) -> Column:
    """Compute the restriction score of a postfix licence expression. An empty expression scores 0.

    ``OR`` takes the lower score, since the user can choose, and ``AND`` the higher, since both licences apply.
    ``WITH`` multiplies the score by ``policy.relief`` when followed by an exception, and otherwise acts as ``AND``.
    """

    def evaluate_token(stack: Column, token: Column) -> Column:
        # An exception adds no restriction of its own, so it is represented as null, which least and greatest ignore.
        token_score = F.when(
            token != EXCEPTION,
            F.coalesce(recode(token, policy.restrictions), F.lit(policy.unlisted)),
        )
        right, left = F.get(stack, 0), F.get(stack, 1)
        combined_score = (
            F.when(token == "OR", F.least(left, right))
            .when((token == "WITH") & right.isNull(), left * policy.relief)
            .otherwise(F.greatest(left, right))
        )
        remaining_stack = F.slice(stack, 3, F.size(stack))
        return F.when(
            token.isin(*PRECEDENCE), F.array_prepend(remaining_stack, combined_score)
        ).otherwise(F.array_prepend(stack, token_score.cast("double")))

    return F.coalesce(
        F.get(F.aggregate(postfix, F.array().cast("array<double>"), evaluate_token), 0),
        F.lit(0.0),
    )
