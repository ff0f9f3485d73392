"""Parse, validate and format legacy dates stored as yyyymmdd numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from decantry.functions import ColumnOrName, as_column
from decantry.functions.text import slice_text

_ALWAYS_VALID_DATE_REGEX = (
    r"\A(?!0000)[0-9]{4}(?:0[1-9]|1[0-2])(?:0[1-9]|1[0-9]|2[0-8])\z"
)


def zero_pad(number: ColumnOrName, width: int = 8) -> Column:
    """Zero-pad an integer to ``width``, after any minus sign. Longer values are not truncated."""
    number = as_column(number)
    return F.when(
        number < 10 ** (width - 1), F.format_string(f"%0{width}d", number)
    ).otherwise(number.cast("string"))


def parse_numeric_date(text: ColumnOrName) -> Column:
    """Parse a yyyymmdd string as a Gregorian date (year 1 or later), or return null if invalid.

    Uses a cast instead of a format pattern to stay independent of time zone and parser policy.
    """
    text = as_column(text)
    iso_date = F.concat_ws(
        "-", slice_text(text, 0, 4), slice_text(text, 4, 6), slice_text(text, 6, 8)
    )
    return F.when(text.rlike(r"\A(?!0000)[0-9]{8}\z"), iso_date.try_cast("date"))


def is_invalid_date(text: ColumnOrName) -> Column:
    """Check for non-null invalid dates. Days 1-28 exist in every month, so they skip parsing."""
    text = as_column(text)
    return (
        text.isNotNull()
        & ~text.rlike(_ALWAYS_VALID_DATE_REGEX)
        & F.isnull(parse_numeric_date(text))
    )


def format_date(date: ColumnOrName) -> Column:
    """Format a date as yyyy-MM-dd."""
    return as_column(date).cast("string")
