"""Classify free text by keyword and coalesce results with provenance tracking."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from decantry.functions import ColumnOrName, as_column


class TextRule(NamedTuple):
    """Assigns ``code`` on a substring match in ``contains`` or an exact match in ``equals``."""

    code: str
    contains: Sequence[str]
    equals: Sequence[str] = ()


def classify_text(text: ColumnOrName, ordered_rules: Sequence[TextRule]) -> Column:
    """Return the code of the first matching rule, or null if none match."""
    text = as_column(text)
    case_expr = F.when(F.lit(False), F.lit(""))
    for code, contains, equals in (TextRule(*rule) for rule in ordered_rules):
        exact_match = text.isin(*equals) if equals else F.lit(False)
        case_expr = case_expr.when(
            reduce(operator.or_, map(text.contains, contains), exact_match), code
        )
    return case_expr


def coalesce_with_provenance(
    candidates: Sequence[tuple[str, ColumnOrName]], default: tuple[str, object]
) -> tuple[Column, Column]:
    """Return the first non-null value among ``(source, value)`` candidates and its source name.

    The source name is suffixed with ``_CONFLICT`` when a later candidate has a different value.
    """
    values = [as_column(value) for _, value in candidates]
    default_source, default_value = default
    sources = []
    for i, (source, _) in enumerate(candidates):
        value = values[i]
        conflicts = [value != other for other in values[i + 1 :]]
        has_conflict = reduce(operator.or_, conflicts, F.lit(False))
        sources.append(
            F.when(has_conflict, f"{source}_CONFLICT").when(value.isNotNull(), source)
        )
    return F.coalesce(*values, F.lit(default_value)), F.coalesce(
        *sources, F.lit(default_source)
    )
