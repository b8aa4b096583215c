"""Column expressions for parsing downloaded text."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from demarc.functions.codes import split_on

HREF_PREFIX = 'href="'


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, returning null for invalid input."""
    return F.try_validate_utf8(content.cast("string"))


def first_line_containing(text: Column, marker: str) -> Column:
    """Return the first line containing the literal, case-sensitive marker, or null if there is none."""
    return F.get(F.filter(split_on(text, "\n"), lambda line: line.contains(marker)), 0)


def extract_last_link(line: Column, suffix: str) -> Column:
    """Extract the text after the last ``href="`` up to and including the last ``suffix``, or null if not found."""
    after_href = F.when(
        line.contains(HREF_PREFIX), F.substring_index(line, HREF_PREFIX, -1)
    )
    return F.regexp_substr(after_href, F.lit(f"(?s)^.*{re.escape(suffix)}"))
