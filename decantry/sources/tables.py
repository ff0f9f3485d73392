"""Parquet tables with atomic writes.

Each write goes to a new numbered subfolder and becomes visible once it has a commit marker. A job
that fails midway therefore leaves the previous data readable, and a table can be overwritten by a
query that reads from it. Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from decantry.concurrency import map_concurrently
from decantry.sources import folders

_COMMIT_MARKER = "_COMMITTED"
_WHOLE, _ADDED = "whole", "added"
_COMPRESSION = {"compression": "zstd", "parquet.compression.codec.zstd.level": 1}


@dataclass(frozen=True)
class StagedWrite:
    """A write that can be inspected but is not visible to table readers until ``commit``.

    Related writes in ``beside``, such as reports on the data, are committed by the same call.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    beside: Sequence[StagedWrite] = ()

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def along_with(self, *others: StagedWrite) -> StagedWrite:
        return replace(self, beside=(*self.beside, *others))

    def commit(self) -> StagedWrite:
        for related_write in self.beside:
            related_write.commit()
        folders.create_file(self.spark, f"{self.path}/{_COMMIT_MARKER}")
        return self


@dataclass(frozen=True)
class Table:
    """A table stored in a folder. ``schema`` defaults to the schema of the latest write."""

    spark: SparkSession
    folder: str
    schema: str | None = None

    def exists(self) -> bool:
        return bool(self._current())

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        paths = self.paths()
        if not paths:
            raise FileNotFoundError(f"no table has been written to {self.folder}")
        schema = self.schema or self.spark.read.parquet(paths[-1]).schema
        return self.spark.read.schema(schema).parquet(*paths)

    def stage(self, df: DataFrame) -> StagedWrite:
        """Stage a write that overwrites the table on commit."""
        return self._write(df, _WHOLE)

    def stage_empty(self) -> StagedWrite:
        """Stage a truncate. Requires a declared schema; writes staged later take precedence."""
        path = self._next_path(_WHOLE)
        folders.create_folder(self.spark, path)
        return StagedWrite(self.spark, path, self.schema)

    def stage_apart(
        self, df: DataFrame, flag_col: str
    ) -> tuple[StagedWrite, DataFrame]:
        """Split on ``flag_col`` in one write: stage the false rows and return the true rows too."""
        split_path = self._next_path("aside")
        df.write.options(**_COMPRESSION).partitionBy(flag_col).parquet(split_path)
        unflagged_path = f"{split_path}/{flag_col}=false"
        flagged_path = f"{split_path}/{flag_col}=true"
        for path in (unflagged_path, flagged_path):
            folders.create_folder(self.spark, path)
        staged = StagedWrite(
            self.spark, self._next_path(_WHOLE), df.drop(flag_col).schema
        )
        folders.move(self.spark, unflagged_path, staged.path)
        return staged, replace(staged, path=flagged_path).read()

    def replace(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Overwrite the table and return a DataFrame over the written files."""
        return self._write(df, _WHOLE, tag).commit().read()

    def append(self, df: DataFrame, tag: str | None = None) -> None:
        self._write(df, _ADDED, tag).commit()

    def holds(self, tag: str) -> bool:
        """Return whether a write with this tag was committed, so a restarted job can skip it."""
        return any(
            name.split("-", 2)[2:] == [tag] and self._is_committed(name)
            for name in folders.list_numbered_entries(self.spark, self.folder)
        )

    def paths(self) -> list[str]:
        """Return the current snapshot's Parquet folders, which other tools can read directly."""
        return [f"{self.folder}/{name}" for name in self._current()]

    def superseded(self) -> list[str]:
        """Return the folders older than the current snapshot, which a retention policy may delete."""
        current = self._current()
        names = folders.list_numbered_entries(self.spark, self.folder)
        return [
            f"{self.folder}/{name}" for name in names if current and name < current[0]
        ]

    def _current(self) -> list[str]:
        names = []
        for name in reversed(folders.list_numbered_entries(self.spark, self.folder)):
            if self._is_committed(name):
                names.append(name)
                if name.split("-")[1] == _WHOLE:
                    break
        return names[::-1]

    def _is_committed(self, name: str) -> bool:
        return folders.exists(self.spark, f"{self.folder}/{name}/{_COMMIT_MARKER}")

    def _next_path(self, suffix: str) -> str:
        return f"{folders.next_entry_path(self.spark, self.folder)}-{suffix}"

    def _write(self, df: DataFrame, mode: str, tag: str | None = None) -> StagedWrite:
        path = self._next_path(f"{mode}-{tag}" if tag else mode)
        df.write.options(**_COMPRESSION).parquet(path)
        return StagedWrite(self.spark, path, df.schema)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``name`` under ``folder``."""
    return Table(spark, f"{folder}/{name}").read()


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite the table ``name`` under ``folder`` and read it back."""
    return Table(df.sparkSession, f"{folder}/{name}").replace(df)


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Overwrite several tables concurrently and read them back."""
    spark = next(iter(tables.values())).sparkSession
    written = map_concurrently(
        spark, lambda name: write_table(tables[name], folder, name), tables
    )
    return dict(zip(tables, written))
