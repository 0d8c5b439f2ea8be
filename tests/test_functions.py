"""Tests for column expressions, using synthetic text that includes intentionally malformed values."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit

from tabulon.functions.dates import (
    month_label,
    parse_calendar_equivalent_date,
    parse_date,
    parse_epoch_seconds,
    weekday_label,
)
from tabulon.functions.numbers import (
    exact_sum,
    checked_multiply,
    parse_double,
    parse_long,
)
from tabulon.functions.text import fields, is_blank, concat_fields, strip, tokens
from tests.support import create_df, settings


@pytest.fixture(autouse=True, params=["true", "false"], ids=["ansi", "legacy"])
def arithmetic_mode(spark, request):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


@pytest.fixture
def check(spark):
    def check_expression(expression, expected):
        input_df = create_df(
            spark, [(text,) for text in expected], "text string"
        ).repartition(1)
        assert dict(input_df.select("text", expression).collect()) == expected

    return check_expression


def test_fields_keep_empty_strings_and_tokens_drop_them(check):
    check(
        fields("text", "::"),
        {"a::::b::": ["a", "", "b", ""], "a:::b": ["a", ":b"], "": [""], None: None},
    )
    check(tokens("text", "|"), {"|a|| |b|": ["a", " ", "b"], "": []})
    check(tokens("text", "."), {"ab.c": ["ab", "c"]})
    check(tokens("text", None), {" 1 \t2\f3 ": ["1", "2", "3"], "1\xa02": ["1\xa02"]})


def test_strip_and_is_blank(check):
    check(strip("text"), {"\x00\t a b\x1f ": "a b", "\xa0é\x7f": "\xa0é\x7f", " ": ""})
    check(is_blank("text"), {"": True, " \t ": True, " x": False, "\f": False})


def test_concat_fields_renders_null_as_empty_field(check):
    check(
        concat_fields(["text", lit(4.0), lit(7)], "|"), {None: "|4.0|7", "a": "a|4.0|7"}
    )


def test_parse_long(check):
    valid = {
        "007": 7,
        "+7": 7,
        " -7 ": -7,
        str(-(2**63)): -(2**63),
        str(2**53 + 1): 2**53 + 1,
    }
    invalid = dict.fromkeys(
        [str(2**63), "12.5", "1e3", "1,200", "\t7", "7\u0085", "", "+", None]
    )
    check(parse_long("text"), valid | invalid)
    check(parse_long("text", padding=" \t"), {"\t7 ": 7})


def test_parse_double(check):
    valid = {"4.5": 4.5, " 3 ": 3.0, "-.5": -0.5, "5.": 5.0, "1.0E7": 1e7}
    check(
        parse_double("text"),
        valid
        | dict.fromkeys(["NaN", "Infinity", "1e999", "4f", "0x1p3", "3,5", ".", ""]),
    )


def test_overflow_raises(spark):
    large_values_df = spark.range(2).select(lit(2**62).alias("v"))
    for expression in (exact_sum("v"), checked_multiply("v", lit(2))):
        with pytest.raises(Exception, match="overflow"):
            large_values_df.select(expression).collect()


def test_exact_sum_avoids_intermediate_overflow(spark):
    for values in (
        [2**63 - 1, 1, -1],
        [-(2**63), -5, 2**63 - 1],
        [-(2**63), 0],
        [2**32, -1],
    ):
        df = create_df(spark, [(v,) for v in values], "v long").coalesce(1)
        assert df.select(exact_sum("v")).first()[0] == sum(values)


VALID_DATES = {
    "1/8/2015": date(2015, 1, 8),
    "001/08/02015": date(2015, 1, 8),
    "1/1/23": date(23, 1, 1),
    "2/29/2000": date(2000, 2, 29),
    "10/10/1582": date(1582, 10, 10),
}
ROLLOVER_DATES = {
    "2/29/1900": date(1900, 3, 1),
    "13/1/2023": date(2024, 1, 1),
    "3/0/2024": date(2024, 2, 29),
    "0/31/2023": date(2022, 12, 31),
    "  1/1/2015 0:11": date(2015, 1, 1),
    "1/0/10000": date(9999, 12, 31),
}
INVALID_DATES = dict.fromkeys(
    ["n/a", "", "2023-01-05", "1//5/2023", "1/0/1", "1/1/10000", "9999999999/1/1", None]
)


def test_parse_date_strict(check):
    check(
        parse_date("text"), VALID_DATES | dict.fromkeys(ROLLOVER_DATES) | INVALID_DATES
    )


def test_parse_date_tolerant(check):
    check(
        parse_date("text", tolerant=True), VALID_DATES | ROLLOVER_DATES | INVALID_DATES
    )


def test_weekday_labels_for_extended_year_range(check):
    valid = {
        "1/1/2015": "THR",
        "1/1/12023": "SUN",
        "2/29/0": "TUE",
        "12/31/0999999999": "FRI",
    }
    invalid = dict.fromkeys(
        ["2/29/10100", "1/1/1000000000", "1/1/-1", "1/1/", *ROLLOVER_DATES], ""
    )
    check(weekday_label(parse_calendar_equivalent_date("text")), valid | invalid)


def test_weekday_labels(check):
    week = {
        f"1/{day}/2015": label
        for day, label in enumerate(
            ["THR", "FRI", "SAT", "SUN", "MON", "TUE", "WED"], 1
        )
    }
    check(weekday_label(parse_date("text")), week | {"n/a": ""})
    check(weekday_label(parse_date("text"), labels="1234567"), {"1/1/2015": "4"})


def test_parse_epoch_seconds_ignores_session_timezone(check):
    expected = {
        "0": datetime(1970, 1, 1),
        "1710037800": datetime(2024, 3, 10, 2, 30),
        "10000000000": None,
        "-1": None,
    }
    check(parse_epoch_seconds("text"), expected)
    check(
        month_label(parse_epoch_seconds("text")),
        {"1709251199": "2024-02", "1709251200": "2024-03", "": None},
    )
