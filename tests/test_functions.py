"""Compare column expressions with Python reference implementations on random and edge-case input."""

import random
import re
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tests.helpers import make_df
from viewlytics.functions import numbers, times
from viewlytics.functions.csv_fields import Dialect, split_fields, split_values
from viewlytics.functions.text import titled


def evaluate_column_function(spark, function, values):
    result = make_df(spark, value=values).select(
        "value", function(col("value")).alias("result")
    )
    return {row["value"]: row["result"] for row in result.toArrow().to_pylist()}


def random_texts(tokens, count=4000, longest=10):
    rng = random.Random(0)
    return [
        "".join(rng.choices(tokens, k=rng.randint(0, longest))) for _ in range(count)
    ]


def test_title_case_matches_python_str_title(spark):
    texts = random_texts([*"aZ  |'-._3,éÉжЖñßǆİ星😀$\\\t\n"])
    assert evaluate_column_function(spark, titled, [*texts, None]) == {
        t: t.title() for t in texts
    } | {None: None}


def reference_parse_line(line: str, allow_escapes: bool) -> list[str] | None:
    """Parse a CSV line character by character, returning None if it is malformed."""
    fields = [""]
    state = "start"
    characters = iter(line)
    for character in characters:
        if state == "closed" and character not in '",':
            return None
        if allow_escapes and character == "\\":
            if (escaped_char := next(characters, None)) is None:
                return None
            fields[-1] += escaped_char
            state = "quoted" if state == "quoted" else "bare"
        elif character == "," and state != "quoted":
            fields.append("")
            state = "start"
        elif character == '"' and state != "bare":
            fields[-1] += '"' if state == "closed" else ""
            state = "closed" if state == "quoted" else "quoted"
        else:
            fields[-1] += character
            state = "bare" if state == "start" else state
    return None if state == "quoted" else fields


@pytest.mark.parametrize("dialect", Dialect)
def test_split_fields_matches_reference_parser(spark, dialect):
    lines = random_texts([*'aa,,""\\ é😀\r\n\x85'], count=8000)
    actual = evaluate_column_function(
        spark, lambda line: split_fields(line, dialect), lines
    )
    assert actual == {
        line: reference_parse_line(line, dialect is Dialect.ESCAPED) for line in lines
    }


@pytest.mark.parametrize("dialect", Dialect)
def test_split_fields_handles_very_long_lines(spark, dialect):
    lines = ['"' + 'a""' * 100_000 + '",b', '"a",' * 50_000, '"' + "a,\\\\" * 100_000]
    actual = evaluate_column_function(
        spark, lambda line: split_fields(line, dialect), lines
    )
    assert actual == {
        line: reference_parse_line(line, dialect is Dialect.ESCAPED) for line in lines
    }


def test_quoted_and_unquoted_null_markers_parse_as_null(spark):
    line = 'NA,"N/A",,"", NA,na'
    assert evaluate_column_function(spark, split_values, [line]) == {
        line: [None, None, None, None, " NA", "na"]
    }


NUMBER_PATTERN = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")
NUMERIC_STRINGS = [
    *random_texts([*"0019.-+eE d", "999999999", "000000000"], count=12_000, longest=6),
    *(
        "9223372036854775807.9",
        "9223372036854775808",
        "-9223372036854775808",
        "1\n",
        "\t1",
    ),
    *(
        "0." + "9" * 60,
        "1" + "0" * 60 + "e-59",
        "0." + "0" * 60 + "5e61",
        "9007199254740993.0",
    ),
]
REPRESENTABLE_NUMBERS = [
    text for text in NUMERIC_STRINGS if not re.search(r"[eE][+-]?\d{13}", text)
]


def test_to_integer_truncates_without_precision_loss(spark):
    def reference_to_integer(text):
        if not NUMBER_PATTERN.fullmatch(text):
            return None
        return int(Decimal(text)) if -(2**63) - 1 < Decimal(text) < 2**63 else -7

    actual = evaluate_column_function(
        spark, lambda t: numbers.to_integer(t, None, overflow=-7), REPRESENTABLE_NUMBERS
    )
    assert actual == {
        text: reference_to_integer(text) for text in REPRESENTABLE_NUMBERS
    }


def test_whole_numbers_of_any_size_are_recognised(spark):
    texts = [text for text in REPRESENTABLE_NUMBERS if NUMBER_PATTERN.fullmatch(text)]
    expected = {
        text: Decimal(text) == Decimal(text).to_integral_value() for text in texts
    }
    assert evaluate_column_function(spark, numbers.is_whole_number, texts) == expected


def test_to_integer_handles_extreme_exponents(spark):
    expected = {"1e" + "9" * 400: -7, "1e-" + "9" * 400: 0, "0e" + "9" * 400: 0}
    assert (
        evaluate_column_function(
            spark, lambda t: numbers.to_integer(t, overflow=-7), list(expected)
        )
        == expected
    )


def test_parse_time_requires_full_match_and_valid_datetime(spark):
    expected = {
        "5/7/2023 9:05": datetime(2023, 5, 7, 9, 5),
        "05/07/2023 09:5:3": datetime(2023, 5, 7, 9, 5, 3),
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "3/10/2024 2:30": datetime(2024, 3, 10, 2, 30),
        "1/1/0001 0:0": datetime(1, 1, 1),
    }
    invalid = [
        *(
            "13/7/2023 9:05",
            "2/29/2023 1:00",
            "5/7/2023 24:00",
            "5/7/2023 9:60",
            "5/7/23 9:05",
        ),
        *(
            "5/7/2023 9:05\n",
            " 5/7/2023 9:05",
            "5/7/2023",
            "5/7/2023 9:05 PM",
            "1/1/0000 0:0",
        ),
        *(
            "2023-5-7 09:05:00",
            "2023-05-07T09:05:00",
            "0000-00-00 00:00:00",
            "٥/7/2023 9:05",
            None,
        ),
    ]
    actual = evaluate_column_function(spark, times.parse_time, [*expected, *invalid])
    assert actual == expected | dict.fromkeys(invalid)


def test_custom_time_formats_are_not_shifted_by_daylight_saving(spark):
    expected = {
        "10.03.2024 02:30": datetime(2024, 3, 10, 2, 30),
        "3/10/2024 2:30": None,
    }
    actual = evaluate_column_function(
        spark, lambda t: times.parse_time(t, ["dd.MM.yyyy HH:mm"]), list(expected)
    )
    assert actual == expected


def test_hour_truncation_and_instant_round_trip_ignore_session_time_zone(spark):
    values = [
        datetime(2024, 3, 10, 2, 30, 0, 1),
        datetime(2024, 11, 3, 1, 30),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
    ]
    expected_hours = {
        value: value.replace(minute=0, second=0, microsecond=0) for value in values
    }
    assert evaluate_column_function(spark, times.hour_start, values) == expected_hours
    round_tripped = evaluate_column_function(
        spark, lambda t: times.from_instant(times.to_instant(t)), values
    )
    assert round_tripped == {value: value for value in values}
