"""Declarative table specs from which readers, writers, validators and DDL are derived."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Field:
    """A column. ``width`` is its target size limit: UTF-8 bytes for text, digits for integers."""

    name: str
    type: str = "string"
    width: int | None = None
    required: bool = False


@dataclass(frozen=True)
class ForeignKey:
    """A column whose non-null values must be keys of ``parent``."""

    column: str
    parent: TableSpec

    @property
    def parent_column(self) -> str:
        (column,) = self.parent.key
        return column


@dataclass(frozen=True)
class TableSpec:
    """Name, columns and constraints of a table. ``checks`` pairs names with SQL conditions."""

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    unique: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    checks: tuple[tuple[str, str], ...] = ()
    indexed: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def value_columns(self) -> list[str]:
        return [name for name in self.columns if name not in self.key]

    @property
    def text_columns(self) -> list[str]:
        return [field.name for field in self.fields if field.type == "string"]

    @property
    def required_columns(self) -> list[str]:
        return [
            field.name
            for field in self.fields
            if field.required or field.name in self.key
        ]

    @property
    def parents(self) -> set[TableSpec]:
        return {foreign_key.parent for foreign_key in self.foreign_keys}

    @property
    def schema(self) -> str:
        """The schema as a Spark DDL string."""
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)

    def conform(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Select and cast the declared columns in order, followed by ``extra_columns``."""
        casts = (
            f"CAST(`{field.name}` AS {field.type}) AS `{field.name}`"
            for field in self.fields
        )
        return df.selectExpr(*casts, *extra_columns)
