"""A set of related target tables that are loaded together."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from decantry.concurrency import map_concurrently
from decantry.sources import folders
from decantry.sources.database import Database, connect
from decantry.sources.tables import StagedWrite, Table
from decantry.spec import TableSpec

_JOURNAL = "_loads"


@dataclass(frozen=True)
class Target:
    """The tables under one folder, with a journal that records whether the last load completed."""

    spark: SparkSession
    folder: str

    def table(self, spec: TableSpec) -> Table:
        return Table(self.spark, f"{self.folder}/{spec.name}", spec.schema)

    def has(self, spec: TableSpec) -> bool:
        return self.table(spec).exists()

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def stage(self, spec: TableSpec, df: DataFrame) -> StagedWrite:
        return self.table(spec).stage(spec.conform(df))

    def replace(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        return self.table(spec).replace(spec.conform(df))

    def replace_all(self, tables: Mapping[TableSpec, DataFrame]) -> None:
        map_concurrently(
            self.spark, lambda spec: self.replace(spec, tables[spec]), tables
        )

    def was_loaded(self) -> bool:
        """Return whether a full load of this target has ever been started."""
        return bool(self._journal())

    def is_complete(self) -> bool:
        """Return whether the latest load completed, leaving the tables mutually consistent."""
        return any(entry.endswith("-complete") for entry in self._journal()[-1:])

    @contextmanager
    def loading(self) -> Iterator[None]:
        """Mark the target as incomplete until the block exits without an error."""
        entry = folders.next_entry_path(self.spark, f"{self.folder}/{_JOURNAL}")
        folders.create_file(self.spark, f"{entry}-begun")
        yield
        folders.create_file(self.spark, f"{entry}-complete")

    def _journal(self) -> list[str]:
        return folders.list_numbered_entries(self.spark, f"{self.folder}/{_JOURNAL}")


def open_target(spark: SparkSession, location: str) -> Target | Database:
    """Open the target at ``location``, which is either a folder or a JDBC URL."""
    return (
        connect(spark, location)
        if location.startswith("jdbc:")
        else Target(spark, location)
    )


def reload_tables(
    target: Target,
    specs: Sequence[TableSpec],
    stage_table: Callable[[TableSpec], StagedWrite],
    after_commit: Callable[[TableSpec], None] = lambda spec: None,
) -> None:
    """Truncate tables in reverse order, then reload them. ``specs`` must list parents first.

    All data is staged before any table is truncated, so a failed write leaves the existing target
    intact. Commits follow dependency order, so readers never see a child without its parent. Other
    tables in the target are unaffected.
    """
    staged_truncates = [target.table(spec).stage_empty() for spec in reversed(specs)]
    staged_loads = map_concurrently(target.spark, stage_table, specs)
    with target.loading():
        for staged in staged_truncates:
            staged.commit()
        for spec, staged in zip(specs, staged_loads):
            staged.commit()
            after_commit(spec)
