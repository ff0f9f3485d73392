"""Read legacy system exports and build small DataFrames from literal values."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decantry.spec import TableSpec


def scan_records(
    spark: SparkSession,
    path: str,
    spec: TableSpec,
    fields: Sequence[str] | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a Parquet, ORC or JSON export using its declared schema.

    If ``fields`` is given, read only the key and those fields, which may be nested in structs.
    """
    reader = (
        spark.read.format(file_format).schema(spec.schema).option("mode", "FAILFAST")
    )
    df = reader.load(path)
    return df if fields is None else df.select(*spec.key, *fields)


def create_literal_df(
    spark: SparkSession, spec: TableSpec, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame from literal rows that can be evaluated without a Python worker."""
    rows_json = json.dumps([dict(zip(spec.columns, row, strict=True)) for row in rows])
    return spark.tvf.inline(
        F.from_json(F.lit(rows_json), f"array<struct<{spec.schema}>>")
    )
