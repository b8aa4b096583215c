"""Column expressions for codes, code lists and names. Text is not trimmed unless documented otherwise."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lengths of the municipality code prefixes that identify the district and the province.
DISTRICT_CODE_LENGTH = 3
PROVINCE_CODE_LENGTH = 1


def district_code(municipality_code: Column | str) -> Column:
    return F.substring(municipality_code, 1, DISTRICT_CODE_LENGTH)


def province_code(code: Column | str) -> Column:
    return F.substring(code, 1, PROVINCE_CODE_LENGTH)


def split_on(text: Column | str, separator: str = " ") -> Column:
    """Split at every occurrence of a literal separator, keeping empty tokens."""
    return F.split(text, re.escape(separator))


def parse_code_list(code_list: Column | str) -> Column:
    """Parse a space-separated list into an array of distinct, non-empty codes."""
    return F.array_distinct(F.array_remove(split_on(code_list), ""))


def recode(
    value: Column, mapping: Mapping[str, object], keep_unknown: bool = False
) -> Column:
    """Map values by exact match. Unmapped values become null unless ``keep_unknown`` is set."""
    lookup = F.create_map(*(F.lit(item) for pair in mapping.items() for item in pair))
    mapped = F.try_element_at(lookup, value)
    return F.coalesce(mapped, value) if keep_unknown else mapped


def recode_patterns(value: Column, mapping: Mapping[str, str]) -> Column:
    """Apply, in order, each regex replacement whose pattern matches anywhere in the original value.

    Matching against the original prevents one replacement from triggering the next: the ``V`` in ``Vienna`` is only
    replaced if the original value also contained a ``V``.
    """
    never_matches = "(?!)"
    text = value
    for pattern, replacement in mapping.items():
        text = F.regexp_replace(
            text,
            F.when(value.rlike(pattern), pattern).otherwise(never_matches),
            replacement,
        )
    return text
