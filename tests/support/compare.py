"""Helpers for comparing results regardless of row order."""

import math
from collections import Counter

from pyspark.sql import DataFrame

from tests.support.world import group_by_key, to_records


def collect_rows(df):
    return to_records(df.toArrow())


def nulls_last(values):
    return [(value is None, value) for value in values]


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, with float tolerances of 1e-9 (relative) and 1e-6 (absolute)."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else list(actual)
    expected = (
        collect_rows(expected) if isinstance(expected, DataFrame) else list(expected)
    )
    if (
        actual
        and expected
        and hasattr(actual[0], "_fields")
        and hasattr(expected[0], "_fields")
    ):
        assert actual[0]._fields == expected[0]._fields
    actual_groups, expected_groups = (
        group_by_key(map(_split_exact_and_floats, rows)) for rows in (actual, expected)
    )
    counts = [
        Counter({key: len(rows) for key, rows in groups.items()})
        for groups in (actual_groups, expected_groups)
    ]
    unexpected = list(counts[0] - counts[1])
    missing = list(counts[1] - counts[0])
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} surplus: {unexpected[:4]}; {len(missing)} missing: {missing[:4]}"
    for key in expected_groups:
        for actual_floats, expected_floats in zip(
            sorted(actual_groups[key], key=_round_floats),
            sorted(expected_groups[key], key=_round_floats),
        ):
            assert all(
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
                for a, b in zip(actual_floats, expected_floats)
            ), (key, actual_floats, expected_floats)


def _round_floats(floats):
    return [round(value, 3) for value in floats]


def _split_exact_and_floats(row):
    exact_key = tuple(
        "float" if isinstance(v, float) else repr(v) if isinstance(v, list) else v
        for v in row
    )
    return exact_key, [value for value in row if isinstance(value, float)]
