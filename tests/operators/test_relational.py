from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from demarc.functions.codes import parse_code_list, recode, recode_patterns, split_on
from demarc.operators.columns import (
    MissingColumnError,
    cast_codes_to_string,
    select_required,
)
from demarc.operators.joins import lookup_join, find_duplicate_key_rows
from demarc.operators.ordering import number_rows, sort_rows
from demarc.operators.similar_names import normalize_name, fuzzy_match_names
from demarc.plans.conventions import STATE_NAMES
from tests.support.brute import edit_distance
from tests.support.builders import settings
from tests.support.compare import assert_same_rows, nulls_last

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def create_text_df(spark, *values):
    return spark.createDataFrame([(value,) for value in values], "text string")


def evaluate(spark, expression, *values):
    return [
        row[0] for row in create_text_df(spark, *values).select(expression).collect()
    ]


def test_exact_recoding(spark):
    text = F.col("text")
    assert evaluate(spark, recode(text, STATE_NAMES), "W", "K", "st", None) == [
        "Vienna",
        "Carinthia",
        None,
        None,
    ]
    assert evaluate(spark, recode(text, STATE_NAMES, keep_unknown=True), "W", "X") == [
        "Vienna",
        "X",
    ]


def test_pattern_recoding_matches_against_original_value(spark):
    recoded = evaluate(
        spark,
        recode_patterns(F.col("text"), STATE_NAMES),
        "W",
        "Stmk",
        "W/V",
        "X",
        None,
    )
    assert recoded == ["Vienna", "Styriamk", "Vorarlbergienna/Vorarlberg", "X", None]


def test_code_lists_split_only_on_spaces(spark):
    assert evaluate(spark, split_on("text"), "1  2", "1,2 3", "") == [
        ["1", "", "2"],
        ["1,2 3"],
        [""],
    ]
    assert evaluate(spark, parse_code_list("text"), " 1 2 1", "", None) == [
        ["1", "2"],
        [],
        None,
    ]


def test_casting_codes_to_string_drops_zero_fraction(spark):
    df = spark.createDataFrame(
        [(1010.0, 7, "0101"), (2.5, None, None), (1e15, 0, "")],
        "a double, b int, c string",
    )
    expected = [
        ("1010", "7", "0101"),
        ("2.5", None, None),
        ("1000000000000000", "0", ""),
    ]
    assert_same_rows(cast_codes_to_string(df, ["a", "b", "c"]), expected)


def test_missing_columns_raise_only_in_strict_mode(spark):
    df = create_text_df(spark, "301").toDF("Pol. Code")
    column_mapping = {"Pol. Code": "code", "Name": "name"}
    with pytest.raises(MissingColumnError, match="Name"):
        select_required(df, column_mapping)
    assert select_required(df, column_mapping, strict=False).first().asDict() == {
        "code": "301"
    }


def test_lookup_join_handles_unmatched_duplicate_and_null_keys(spark):
    left = create_text_df(spark, "missing", "twice", None)
    right = spark.createDataFrame(
        [("twice", 1), ("twice", 2), (None, 3)], "text string, n int"
    )
    matches = [("missing", None), ("twice", 1), ("twice", 2)]
    assert_same_rows(lookup_join(left, right, "text"), matches + [(None, 3)])
    assert_same_rows(
        lookup_join(left, right, "text", nulls_match=False), matches + [(None, None)]
    )


def test_skew_join_applies_between_aggregations_on_join_key(spark):
    left = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "sha2(string(id), 256) AS payload"
    )
    right = spark.range(90_000).groupBy(F.col("id").alias("key")).count()
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, skew_join_conf):
        result = (
            lookup_join(left, right, "key")
            .groupBy("key")
            .agg(F.max("payload"), F.sum("count"))
        )
        assert len(result.collect()) == 60_001
    assert "skew=true" in result._jdf.queryExecution().executedPlan().toString()


def test_duplicate_key_rows_include_first_occurrence_and_nulls(spark):
    assert_same_rows(
        find_duplicate_key_rows(
            create_text_df(spark, "a", "a", "b", None, None), ["text"]
        ),
        [("a",), (None,)] * 2,
    )


def test_text_sorts_by_code_point_with_nulls_last(spark):
    sorted_df = sort_rows(create_text_df(spark, "9", None, "ä", "10"), "text")
    assert [row.text for row in sorted_df.collect()] == ["10", "9", "ä", None]


def test_sort_distributes_duplicate_rows_across_partitions(spark):
    df = spark.range(0, 9000, 1, 16).selectExpr(
        "if(id % 3 = 0, '5000', string(id)) AS code"
    )
    with settings(spark, NO_COALESCE_CONF):
        partition_sizes = sort_rows(df, "code").rdd.glom().map(len).collect()
    assert sum(partition_sizes) == 9000 and max(partition_sizes) < 2000


def test_row_numbers_are_consecutive_across_partitions_and_duplicates(spark):
    rng = Random(1)
    rows = [
        (rng.choice([None, *map(str, range(40))]), rng.choice([None, "a", "b"]))
        for _ in range(300)
    ]
    rows += [("20", "a")] * 150
    with settings(spark, NO_COALESCE_CONF):
        numbered_df = number_rows(
            spark.createDataFrame(rows, "code string, name string"),
            "place",
            copies_per_row=7,
        )
        assert_same_rows(
            numbered_df,
            [
                (row_number, *row)
                for row_number, row in enumerate(sorted(rows, key=nulls_last), 1)
            ],
        )


def test_name_normalization(spark):
    assert evaluate(spark, normalize_name("text"), " MÜHL-Straße ", "\tÖd", None) == [
        "muehl-strasse",
        "\toed",
        None,
    ]


def test_fuzzy_match_names_finds_every_pair_within_two_edits(spark):
    rng, alphabet = Random(2), "abé😀"

    def add_typos(name):
        for _ in range(rng.randint(0, 3)):
            index = rng.randint(0, len(name))
            name = (
                name[:index]
                + rng.choice(["", *alphabet])
                + name[index + rng.randint(0, 1) :]
            )
        return name

    known_names = {
        "".join(rng.choices(alphabet, k=length)) for length in [*range(16)] * 5 + [60]
    }
    names = {add_typos(name) for name in sorted(known_names) for _ in range(4)}
    pairs = [
        (name, known_name, edit_distance(name, known_name))
        for name, known_name in product(names, known_names)
    ]
    actual = fuzzy_match_names(
        create_text_df(spark, None, *names).toDF("name"),
        create_text_df(spark, None, *known_names).toDF("known_name"),
        [],
    )
    assert_same_rows(actual, [pair for pair in pairs if pair[2] <= 2])
