"""Map source columns to the names and types that jobs expect."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, StringType


class MissingColumnError(ValueError):
    """Raised when an input is missing a required column."""


def quoted(name: str) -> str:
    """Backtick-quote a column name so Spark treats it literally, even if it contains dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def select_required(
    df: DataFrame,
    columns: Mapping[str, str] | Sequence[str],
    source: str = "input",
    strict: bool = True,
) -> DataFrame:
    """Select ``columns`` in the given order, renaming them if given as a mapping from old to new names.

    Missing columns raise ``MissingColumnError``, or are skipped if ``strict`` is false.
    """
    column_mapping = (
        dict(columns)
        if isinstance(columns, Mapping)
        else {column: column for column in columns}
    )
    input_cols = df.columns
    missing_cols = [column for column in column_mapping if column not in input_cols]
    if missing_cols and strict:
        raise MissingColumnError(
            f"{source} lacks the required columns {missing_cols}; it has {input_cols}"
        )
    if input_cols == list(column_mapping) == list(column_mapping.values()):
        return df
    return df.selectExpr(
        *(
            f"{quoted(old)} AS {quoted(new)}"
            for old, new in column_mapping.items()
            if old in input_cols
        )
    )


def cast_codes_to_string(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast code columns to strings. String columns are unchanged, and whole numbers have no trailing ``.0``."""
    casts = {}
    for name in columns:
        data_type = df.schema[name].dataType
        if isinstance(data_type, StringType):
            continue
        value = F.col(quoted(name))
        casts[name] = value.cast("string")
        if isinstance(data_type, FractionalType):
            integer_value = value.try_cast("decimal(38,0)")
            casts[name] = F.when(
                integer_value == value, integer_value.cast("string")
            ).otherwise(casts[name])
    return df.withColumns(casts) if casts else df
