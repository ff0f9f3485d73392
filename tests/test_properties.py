"""Property-based tests that check invariants against generated lists of values."""

from __future__ import annotations

import fnmatch
from collections import Counter
from datetime import date

from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from decantry.functions.dates import parse_numeric_date, zero_pad
from decantry.functions.patterns import matches_pattern, pattern_to_regex
from decantry.operators.constraints import check_sequence
from decantry.operators.ranking import number_within_group
from decantry.spec import Field, TableSpec
from tests.support import create_df, rows_of

# Each example runs a Spark job, so generate only a few examples with many values each.
few_large_examples = settings(
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)
TEXT_PAIR = TableSpec("pair", (Field("id", "int"), Field("a"), Field("b")), key=("id",))


def many(elements: st.SearchStrategy) -> st.SearchStrategy:
    return st.lists(elements, min_size=60, max_size=120)


def reference_parse_record(record: str) -> list | None:
    """Parse a CSV record character by character, returning None if it is malformed."""
    fields, state = [""], "start"
    for char in record:
        if state == "quoted":
            state = "closed" if char == '"' else state
            fields[-1] += char.strip('"')
        elif char == ",":
            fields.append("")
            state = "start"
        elif char == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif char in '"\r\n' or state == "closed":
            return None
        else:
            fields[-1] += char
            state = "plain"
    return None if state == "quoted" else [field.strip(" ") or None for field in fields]


@few_large_examples
@given(many(st.tuples(st.integers(0, 10_000), st.integers(0, 13), st.integers(0, 32))))
def test_parse_numeric_date_accepts_only_valid_calendar_dates(spark, date_parts):
    def date_or_none(*parts: int) -> date | None:
        try:
            return date(*parts)
        except ValueError:
            return None

    expected = {
        y * 10_000 + m * 100 + d: date_or_none(y, m, d) for y, m, d in date_parts
    }
    numbers_df = create_df(spark, "number int", [(number,) for number in expected])
    parsed_df = numbers_df.select("number", parse_numeric_date(zero_pad("number")))
    assert dict(parsed_df.collect()) == expected


@few_large_examples
@given(many(st.tuples(st.text("a.\\\n", max_size=3), st.text("a.\\_%%", max_size=4))))
def test_pattern_and_regex_matchers_agree_with_fnmatch(spark, cases):
    df = create_df(spark, "text string, pattern string", cases)
    matchers = [
        matches_pattern("text", "pattern"),
        F.rlike("text", pattern_to_regex("pattern")),
    ]
    for text, pattern, *results in df.select("*", *matchers).collect():
        expected = fnmatch.fnmatchcase(
            text, pattern.replace("_", "?").replace("%", "*")
        )
        assert results == [expected, expected]


@few_large_examples
@given(many(st.tuples(st.integers(0, 30), st.integers(-1, 4))))
def test_check_sequence_detects_gaps(spark, child_rows):
    expected = []
    for key in {key for key, _ in child_rows}:
        positions = {
            position for parent_key, position in child_rows if parent_key == key
        }
        first_missing = min(set(range(1, len(positions) + 2)) - positions)
        if first_missing <= len(positions):
            expected.append(
                (key, len(positions), min(positions), max(positions), first_missing)
            )
    gaps_df = check_sequence(
        create_df(spark, "key int, at int", child_rows), "key", "at"
    )
    assert rows_of(gaps_df) == sorted(expected)


@few_large_examples
@given(many(st.tuples(st.none() | st.integers(0, 40), st.none() | st.integers(0, 2))))
def test_number_within_group_is_sequential_with_ties_and_nulls(strained, records):
    df = create_df(strained, "key int, value int", records)
    key_counts = Counter()
    expected = []
    for key, value in rows_of(df):
        key_counts[key] += 1
        expected.append((key, value, key_counts[key]))
    assert rows_of(number_within_group(df, ["key"], ["value"], "place")) == expected
