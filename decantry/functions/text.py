"""Trim, slice and normalize legacy text. Positions and lengths are in code points."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from decantry.functions import ColumnOrName


def empty_to_null(text: ColumnOrName) -> Column:
    return F.nullif(text, F.lit(""))


def blank_to_null(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return empty_to_null(F.trim(text))


def strip_padding(text: ColumnOrName) -> Column:
    """Strip trailing spaces from a fixed-width field, returning null if the result is empty."""
    return empty_to_null(F.rtrim(text))


def default_if_null(value: ColumnOrName, default: object) -> Column:
    return F.coalesce(value, F.lit(default))


def slice_text(text: ColumnOrName, start: int, end: int) -> Column:
    """Return the substring in the zero-based range ``[start, end)``."""
    return F.substring(text, start + 1, end - start)


def has_min_length(text: ColumnOrName, length: int) -> Column:
    """Check whether the text has at least ``length`` characters. Null input returns false."""
    return default_if_null(F.length(text) >= length, False)


def split_fixed_width(text: ColumnOrName, layout: Mapping[str, int]) -> list[Column]:
    """Split text into one column per ``layout`` field. Fields past the end of the text are null."""
    columns, start = [], 0
    for name, width in layout.items():
        columns.append(
            empty_to_null(slice_text(text, start, start + width)).alias(name)
        )
        start += width
    return columns


def normalize_text(text: ColumnOrName) -> Column:
    """Uppercase the text and keep only A-Z. Null becomes an empty string."""
    return F.regexp_replace(F.upper(default_if_null(text, "")), "[^A-Z]+", "")


def normalize_identifier(text: ColumnOrName) -> Column:
    """Keep only ASCII letters and digits, uppercased, so comparisons ignore formatting."""
    return F.upper(F.regexp_replace(text, "[^A-Za-z0-9]+", ""))


def character_ngrams(text: ColumnOrName, size: int) -> Column:
    """Return all overlapping character n-grams of length ``size``."""
    return F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{size}}}))."), 1)


def format_message(template: str, *values: ColumnOrName) -> Column:
    """Fill ``{}`` placeholders. A null value renders as ``null`` instead of nulling the message."""
    return F.format_string(template.replace("%", "%%").replace("{}", "%s"), *values)
