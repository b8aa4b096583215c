"""Regex-based span extraction. Offsets are in code points, and end offsets are exclusive."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<kind:string,start:long,end:long>>"
ARROW_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


@dataclass(frozen=True)
class Rule:
    """Finds leftmost non-overlapping matches of ``pattern``, which must be valid in both RE2 and Python.

    Where the pattern fails, a match of ``skip`` is consumed whole and never rescanned. This drops matches that are
    too short, and avoids quadratic time for patterns that start with a repeated character class.
    """

    kind: str
    pattern: str
    skip: str | None = None

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, re.Match]]:
        """Yield each match with the index of its text. RE2 first filters out texts with no match."""
        regex = re.compile(
            f"(?P<hit>{self.pattern})" + (f"|{self.skip}" if self.skip else ""),
            re.ASCII,
        )
        for row in np.flatnonzero(
            pc.match_substring_regex(texts, self.pattern)
        ).tolist():
            yield from (
                (row, match)
                for match in regex.finditer(texts[row].as_py())
                if match["hit"]
            )


def build_span_report(
    df: DataFrame, base_kinds: Sequence[str], other_kinds: Sequence[str]
) -> DataFrame:
    """Summarise ``spans`` per row: ``doc_id``, a count per base kind, a SHA-256 of the base spans, and all spans.

    Spans are serialised as comma-separated ``kind:start:end``, sorted by start and then by kind in the order given.
    """
    kinds = F.lit([*base_kinds, *other_kinds])

    def serialise_spans(spans: Column) -> Column:
        def with_sort_key(span: Column) -> Column:
            text = F.concat_ws(":", span["kind"], span["start"], span["end"]).alias(
                "text"
            )
            return F.struct(
                span["start"], F.array_position(kinds, span["kind"]).alias("rank"), text
            )

        return F.array_join(
            F.sort_array(F.transform(spans, with_sort_key))["text"], ","
        )

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*selected_kinds))

    return df.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(serialise_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        serialise_spans(F.col("spans")).alias("spans"),
    )
