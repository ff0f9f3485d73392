"""Generate DDL for relational databases from table specs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from decantry.spec import Field, TableSpec

REQUIRED = "required columns"

# Maximum VARCHAR length and vendor-specific type names, keyed by JDBC subprotocol.
_DEFAULT_DIALECT = 4_000, {"string": "CLOB", "varchar": "VARCHAR", "int": "INTEGER"}
_VENDOR_DIALECTS = {
    "db2": (32_672, {}),
    "derby": (32_672, {}),
    "mysql": (4_000, {"string": "LONGTEXT"}),
    "oracle": (4_000, {"varchar": "VARCHAR2", "bigint": "NUMBER(19)"}),
    "postgresql": (10_485_760, {"string": "TEXT"}),
    "sqlserver": (4_000, {"string": "NVARCHAR(MAX)", "varchar": "NVARCHAR"}),
}


@dataclass(frozen=True)
class Dialect:
    """The SQL type mapping for a ``vendor``. ``types`` overrides individual entries."""

    vendor: str
    types: Mapping[str, str] = field(default_factory=dict)

    def type_of(self, column: Field) -> str:
        """Return the SQL type, using VARCHAR for strings with a width within the vendor's limit."""
        max_length, vendor_types = _VENDOR_DIALECTS.get(self.vendor, _DEFAULT_DIALECT)
        type_map = {**_DEFAULT_DIALECT[1], **vendor_types, **self.types}
        if column.type == "string" and column.width and column.width <= max_length:
            return f"{type_map['varchar']}({column.width})"
        return type_map.get(column.type, column.type.upper())


@dataclass(frozen=True)
class TableDefinition:
    """A table spec and the names of the constraints deferred until its data is repaired."""

    spec: TableSpec
    deferred: frozenset[str] = frozenset()

    def constraints(self) -> dict[str, str]:
        """Return the SQL clause of every declared constraint, keyed by constraint name."""
        spec = self.spec
        not_null_condition = " AND ".join(
            f"{name} IS NOT NULL" for name in spec.required_columns
        )
        clauses = {"primary key": f"PRIMARY KEY ({', '.join(spec.key)})"}
        clauses |= {f"unique {name}": f"UNIQUE ({name})" for name in spec.unique}
        for fk in spec.foreign_keys:
            references = f"REFERENCES {fk.parent.name} ({fk.parent_column})"
            clauses[f"foreign key {fk.column}"] = (
                f"FOREIGN KEY ({fk.column}) {references}"
            )
        checks = (*spec.checks, (REQUIRED, not_null_condition))
        return clauses | {name: f"CHECK ({condition})" for name, condition in checks}

    def statements(self, dialect: Dialect) -> list[str]:
        """Return the CREATE TABLE and CREATE INDEX statements, omitting deferred constraints."""
        name = self.spec.name
        required = () if REQUIRED in self.deferred else self.spec.required_columns
        clauses = [
            f"{column.name} {dialect.type_of(column)}"
            + " NOT NULL" * (column.name in required)
            for column in self.spec.fields
        ]
        excluded = {REQUIRED, *self.deferred}
        clauses += [
            clause
            for label, clause in self.constraints().items()
            if label not in excluded
        ]
        indexes = [
            f"CREATE INDEX {name}_{col}_ix ON {name} ({col})"
            for col in self.spec.indexed
        ]
        return [
            f"CREATE TABLE {name} (\n    " + ",\n    ".join(clauses) + "\n)",
            *indexes,
        ]

    def deferred_statements(self) -> list[str]:
        clauses = (self.constraints()[name] for name in sorted(self.deferred))
        return [f"ALTER TABLE {self.spec.name} ADD {clause}" for clause in clauses]
