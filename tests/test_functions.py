"""Edge-case tests for the column expressions."""

from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starload.functions.csv import field_value, parse_integer, split_fields, split_lines
from starload.functions.dates import from_instant, make_valid_date, to_instant
from starload.functions.numbers import ratio, row_hash, hash_to_uniform
from starload.functions.text import normalize_text, prefix_before
from tests.support import table


def evaluate(spark, expression, schema_ddl, rows):
    return (
        table(spark, schema_ddl, rows)
        .select(expression)
        .toArrow()
        .column(0)
        .to_pylist()
    )


def assert_maps_text(spark, expression, cases):
    assert evaluate(spark, expression, "text string", zip(cases)) == list(
        cases.values()
    )


def test_prefix_before_returns_text_before_first_delimiter(spark):
    cases = {"a-b": "a", "a--b": "a", "-a": "", "": "", "abc": "abc", None: None}
    assert_maps_text(spark, prefix_before("text", "-"), cases)


def test_prefix_before_treats_delimiter_as_literal(spark):
    assert_maps_text(spark, prefix_before("text", "."), {"ab.c": "ab"})


def test_normalize_text_changes_only_ascii(spark):
    cases = {" Al-der & Co. 2": "alderco2", "ÉLM X": "Élm x", "_\t": ""}
    assert_maps_text(spark, normalize_text("text"), cases)


def test_ratio_is_null_when_undefined(spark):
    rows = [(7, 2), (-7, 2), (7, 0), (None, 2), (7, None)]
    assert evaluate(spark, ratio("a", "b"), "a int, b int", rows) == [
        3.5,
        -3.5,
        None,
        None,
        None,
    ]


def test_strict_ratio_raises_on_division_by_zero(spark):
    with pytest.raises(PySparkException, match="cannot divide by b"):
        evaluate(spark, ratio("a", "b", strict=True), "a int, b int", [(7, 0)])


def test_make_valid_date_returns_null_for_invalid_or_out_of_range_dates(spark):
    rows = [
        (2024, 2, 29),
        (2023, 2, 29),
        (1999, 12, 31),
        (2100, 1, 1),
        (2024, 0, 1),
        (None, 1, 1),
    ]
    dates = evaluate(spark, make_valid_date("y", "m", "d"), "y int, m int, d int", rows)
    assert dates == [date(2024, 2, 29), *[None] * 5]


def test_instants_round_trip_across_dst_transition(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 0, 1),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
    ]
    round_trip = from_instant(to_instant(F.col("at")))
    assert (
        evaluate(spark, round_trip, "at timestamp_ntz", zip(timestamps)) == timestamps
    )


def test_row_hash_depends_on_null_position(spark):
    first, second = evaluate(
        spark, row_hash(["a", "b"]), "a int, b int", [(None, 1), (1, None)]
    )
    assert first != second


def test_hash_to_uniform_excludes_zero_and_one(spark):
    lowest, highest = evaluate(
        spark, hash_to_uniform(F.col("h")), "h bigint", [(0,), (-1,)]
    )
    assert 0 < lowest < highest < 1


def test_split_lines_splits_only_on_lf_or_crlf(spark):
    cases = {"\ufeffa\r\nb\nc\rd": ["a", "b", "c\rd"], "a\n": ["a", ""], "": [""]}
    assert_maps_text(spark, split_lines(F.col("text")), cases)


def test_fields_are_unquoted_and_malformed_quoting_is_rejected(spark):
    cases = {
        "a, b,": ["a", " b", None],
        '"a,b","say ""hi""","",\\': ["a,b", 'say "hi"', None, "\\"],
        '"' + "x" * 100_000 + '"': ["x" * 100_000],
        'a"b': None,
        '"a"b': None,
        '"a': None,
    }
    assert_maps_text(
        spark, F.transform(split_fields(F.col("text")), field_value), cases
    )


def test_parse_integer_rejects_malformed_and_overflowing_values(spark):
    invalid_cases = dict.fromkeys(["2147483648", "+1", " 1", "1\n", "1.0", "1e3", "-"])
    cases = {"-2147483648": -(2**31), "0" * 30 + "7": 7, **invalid_cases}
    assert_maps_text(spark, parse_integer(F.col("text")), cases)
