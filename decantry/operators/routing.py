"""Route rows to the target or to quarantine so that none are silently dropped."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decantry.functions.text import default_if_null, format_message
from decantry.operators.projection import map_columns, union_by_name

REJECT_COLUMNS = ("source_file", "source_isn", "reason", "detail")


@dataclass(frozen=True)
class RejectSpec:
    """The format of a reject record. ``detail`` is a template filled from ``detail_columns``."""

    source_file: str
    reason: str
    detail: str
    detail_columns: tuple[str, ...]
    key: str = "source_isn"

    def describe(self, df: DataFrame) -> DataFrame:
        """Build one reject record per input row."""
        detail = format_message(self.detail, *self.detail_columns)
        values = (F.lit(self.source_file), self.key, F.lit(self.reason), detail)
        return map_columns(df, dict(zip(REJECT_COLUMNS, values)))


def filter_rows(df: DataFrame, **filters: object) -> DataFrame:
    """Apply optional column filters. Each is a value, a list of values, or None to skip it."""
    for column, value in filters.items():
        if value is not None:
            df = df.filter(F.col(column).isin(value))
    return df


def split_rows(df: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
    """Split into rows where ``condition`` is true and rows where it is false or null."""
    return df.filter(condition), df.filter(~default_if_null(condition, False))


def quarantine(
    df: DataFrame, is_valid: Column, spec: RejectSpec
) -> tuple[DataFrame, DataFrame]:
    """Split into valid rows and reject records. Every input row ends up in exactly one of them."""
    valid_df, invalid_df = split_rows(df, is_valid)
    return valid_df, spec.describe(invalid_df)


def build_warning_rejects(
    df: DataFrame, needs_review: Column, spec: RejectSpec
) -> DataFrame:
    """Build reject records for rows that are still loaded but need manual review."""
    return spec.describe(df.filter(needs_review))


def union_rejects(*reject_dfs: DataFrame) -> DataFrame:
    """Union reject records into one DataFrame, keeping duplicates."""
    return union_by_name(df.select(*REJECT_COLUMNS) for df in reject_dfs)
