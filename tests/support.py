"""Helpers to build small registers and to compare results."""

from __future__ import annotations

import io
import os
from collections import Counter
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from decantry.catalog import Job, get_reference_sql, with_shared_ctes
from decantry.spec import TableSpec


def get_data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def _to_arrow_table(ddl: str, rows: Iterable[tuple]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples, filling missing trailing columns with nulls."""
    return spark.createDataFrame(_to_arrow_table(schema, rows))


def write_rows(path: Path, spec: TableSpec, rows: Iterable[tuple] | pa.Table) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        rows if isinstance(rows, pa.Table) else _to_arrow_table(spec.schema, rows), path
    )


def write_register(data_dir: Path, tables: Mapping[TableSpec, Iterable]) -> str:
    for spec, rows in tables.items():
        write_rows(data_dir / f"{spec.name}.parquet", spec, rows)
    return str(data_dir)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run DuckDB SQL with the Parquet files in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(statement))


def run_reference_sql(query: Job | str, data_dir: str) -> pa.Table:
    """Run a job's reference SQL, or a SELECT over the shared CTEs."""
    return run_sql(
        data_dir,
        get_reference_sql(query) if callable(query) else with_shared_ctes(query),
    )


def rows_of(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = (result.select(*columns) if columns else result).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_same_table(result: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    assert (
        result.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    actual_rows = Counter(map(_normalize_value, result.toArrow().to_pylist()))
    expected_rows = Counter(map(_normalize_value, expected.to_pylist()))
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not extra and not missing
    ), f"surplus rows {extra[:3]}, lacking rows {missing[:3]}"


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    return round(value, 12) if isinstance(value, float) else value


def get_physical_plan(result: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        result.explain()
    return buffer.getvalue()


def max_partition_size(result: DataFrame) -> int:
    """Return the row count of the largest partition."""
    rows = result.withColumn("task", F.spark_partition_id()).toArrow()
    return max(Counter(rows["task"].to_pylist()).values())


def get_output_dirs(base_dir: Path) -> dict[str, str]:
    return {"work_dir": f"{base_dir}/work", "target_dir": f"{base_dir}/target"}


def get_report_values(report_df: DataFrame, column: str = "actual") -> list[int]:
    return [value for _, value in rows_of(report_df, "check_no", column)]
