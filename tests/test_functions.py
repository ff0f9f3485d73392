"""Test column expressions on edge cases and boundary values."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from decantry.functions import dates, numbers, patterns, text
from decantry.functions.classify import classify_text, coalesce_with_provenance
from decantry.plans.load.powertrain import FUEL_RULES
from tests.support import create_df, rows_of


@pytest.fixture
def check(spark):
    """Assert that an expression of column ``value`` maps each input to its expected output."""

    def assert_expression(expression, cases, value_type="string"):
        df = create_df(spark, f"value {value_type}", [(value,) for value in cases])
        assert dict(df.select("value", expression).collect()) == cases

    return assert_expression


def test_blank_to_null_trims_only_spaces(check):
    cases = {" a b ": "a b", "  ": None, "": None, "\t": "\t", None: None}
    check(text.blank_to_null("value"), cases)


def test_strip_padding_keeps_leading_spaces(check):
    check(text.strip_padding("value"), {" a ": " a", "  ": None, None: None})


def test_slice_text_uses_zero_based_code_point_offsets(check):
    check(text.slice_text("value", 1, 3), {"𝔘𝔫bc": "𝔫b", "a": "", None: None})


def test_split_fixed_width_returns_null_for_missing_fields(check):
    fields = F.array(*text.split_fixed_width("value", {"head": 2, "tail": 3}))
    check(fields, {"abcdef": ["ab", "cde"], "abc": ["ab", "c"], "ab": ["ab", None]})


def test_normalize_text_keeps_only_letters(check):
    check(
        text.normalize_text("value"), {"Straße 5-é": "STRASSE", "ﬁx": "FIX", None: ""}
    )


def test_normalize_identifier_drops_non_ascii_letters(check):
    check(text.normalize_identifier("value"), {"ab-12 ß": "AB12", "--": "", None: None})


def test_character_ngrams_overlap(check):
    check(
        text.character_ngrams("value", 3),
        {"ab\ncd": ["ab\n", "b\nc", "\ncd"], "ab": []},
    )


def test_format_message_renders_null(check):
    check(
        text.format_message("100% of {}", "value"),
        {"%s": "100% of %s", None: "100% of null"},
    )


def test_default_if_null_keeps_empty_string(check):
    check(text.default_if_null("value", "(blank)"), {"": "", None: "(blank)"})


def test_zero_pad_never_truncates(check):
    cases = {
        0: "00000000",
        -5: "-0000005",
        10**7: "10000000",
        10**8: "100000000",
        None: None,
    }
    check(dates.zero_pad("value"), cases, "int")


def test_parse_numeric_date_accepts_only_valid_eight_digit_dates(check):
    valid = {
        "20240229": date(2024, 2, 29),
        "00010101": date.min,
        "15821010": date(1582, 10, 10),
    }
    invalid = [
        "20230229",
        "00000000",
        "00000101",
        "2024011",
        "202401011",
        "20240101\n",
        "2024-1-1",
    ]
    check(dates.parse_numeric_date("value"), valid | dict.fromkeys([*invalid, None]))


def test_null_date_is_not_invalid(check):
    check(
        dates.is_invalid_date("value"),
        {"20240229": False, "20240230": True, None: False},
    )


def test_format_date_pads_the_year(check):
    check(dates.format_date("value"), {date.min: "0001-01-01", None: None}, "date")


def test_format_amount_restores_the_decimal_point(check):
    check(
        numbers.format_amount("value", 2),
        {2500: "25.00", -5: "-0.05", None: None},
        "bigint",
    )


def test_parse_number_never_rounds_amounts(check):
    valid = {
        "25": Decimal(25),
        "-0.5": Decimal("-0.50"),
        "9999999.99": Decimal("9999999.99"),
    }
    invalid = dict.fromkeys(
        ["25.005", "25.", ".5", "+1", "1e2", "12345678", "1,5", " 1"]
    )
    check(numbers.parse_number("value", numbers.AMOUNT_TYPE), valid | invalid)


def test_parse_number_rejects_out_of_range_and_malformed_integers(check):
    cases = {
        "-2147483648": -(2**31),
        "0" * 30 + "7": 7,
        "2147483648": None,
        "1.0": None,
        "١": None,
    }
    check(numbers.parse_number("value", "int"), cases)


def test_floor_divide_is_exact_at_bigint_bounds(check):
    values = [-(2**63), -101, -100, -1, 0, 99, 2**63 - 1]
    check(
        numbers.floor_divide("value", 100),
        {value: value // 100 for value in values},
        "bigint",
    )


def test_classify_text_uses_first_matching_fuel_rule(check):
    cases = {
        "PLUG-IN HYBRID": "PHEV",
        "the van": "HEV",
        "e.v.": "EV",
        "Benzine": "PETROL",
    }
    label_col = classify_text(text.normalize_text("value"), FUEL_RULES)
    check(label_col, cases | dict.fromkeys(["BEV", "DIESEL", "", None]))


def test_classify_text_returns_null_without_rules(check):
    check(classify_text("value", []), {"EV": None})


def test_coalesce_with_provenance_reports_source_and_conflicts(spark):
    cases = [
        (None, None, "?", "NONE"),
        (None, "b", "b", "SECOND"),
        ("a", None, "a", "FIRST"),
        ("a", "a", "a", "FIRST"),
        ("a", "b", "a", "FIRST_CONFLICT"),
    ]
    df = create_df(spark, "x string, y string", [case[:2] for case in cases])
    result_cols = coalesce_with_provenance(
        [("FIRST", "x"), ("SECOND", "y")], default=("NONE", "?")
    )
    assert rows_of(df.select("x", "y", *result_cols)) == cases


def test_like_and_regex_matchers_treat_non_wildcards_as_literals(spark):
    cases = [
        ("A.C", "A.%", True),
        ("ABC", "A.%", False),
        ("A\\C", "A\\_", True),
        ("A_", "A\\_", False),
        ("A\nC", "A_C", True),
        ("𝔘", "_", True),
        ("abc", "ABC", False),
        ("AB\n", "AB", False),
        ("[a]|(b)$", "[_]|(%)$", True),
    ]
    df = create_df(spark, "text string, pattern string, fits boolean", cases)
    like_match = patterns.matches_pattern("text", "pattern")
    regex_match = F.rlike("text", patterns.pattern_to_regex("pattern"))
    assert (
        df.filter(
            (like_match != F.col("fits")) | (regex_match != F.col("fits"))
        ).collect()
        == []
    )
