"""Wildcard patterns: ``_`` matches one character, ``%`` zero or more, and the rest is literal."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from decantry.functions import ColumnOrName


def literal_prefix(pattern: ColumnOrName) -> Column:
    """Return the part of a pattern before its first wildcard."""
    return F.regexp_extract(pattern, r"\A[^_%]*", 0)


def literal_positions(pattern: ColumnOrName) -> Column:
    """Return the fixed positions at which a pattern requires a literal character.

    Positions count up from 1 before the first ``%`` and down from -1 after the last.
    """

    def find_positions(part: Column, sign: int) -> Column:
        characters = F.regexp_extract_all(part, F.lit("(?s)."), 0)
        return F.transform(
            characters, lambda char, i: F.when(char != "_", sign * (i + 1))
        )

    prefix = F.substring_index(pattern, "%", 1)
    reversed_suffix = F.reverse(F.regexp_extract(pattern, r"%([^%]*)\z", 1))
    return F.array_compact(
        F.concat(find_positions(prefix, 1), find_positions(reversed_suffix, -1))
    )


def characters_at(text: ColumnOrName, positions: ColumnOrName) -> Column:
    return F.array_join(
        F.transform(positions, lambda pos: F.substring(text, pos, 1)), ""
    )


def matches_pattern(text: ColumnOrName, pattern: ColumnOrName) -> Column:
    """Check for a full match. Backslashes are doubled because LIKE treats them as escapes."""
    return F.like(text, F.replace(pattern, F.lit("\\"), F.lit("\\\\")))


def pattern_to_regex(pattern: ColumnOrName) -> Column:
    """Convert a wildcard pattern to an equivalent anchored regular expression."""
    escaped = F.regexp_replace(pattern, r"[\p{Punct}&&[^_%]]", r"\\$0")
    body = F.replace(F.translate(escaped, "_", "."), F.lit("%"), F.lit(".*"))
    return F.concat(F.lit(r"\A(?s:"), body, F.lit(r")\z"))
