"""In-place table maintenance: row deletion and schema evolution."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from decantry.concurrency import run_concurrently
from decantry.operators import reshape
from decantry.operators.projection import add_constants
from decantry.operators.routing import split_rows
from decantry.plans.register import SourceCatalog
from decantry.plans.schemas import FLAT_VEHICLES, SOURCE_VEHICLES, VIN_LENGTH
from decantry.session import resolve_output_dir
from decantry.sources.tables import Table
from decantry.spec import Field

log = logging.getLogger(__name__)

HAS_VIN_SUFFIX = f"length(rtrim(vin)) > {VIN_LENGTH}"
EXTENDED_FIELDS = (
    Field("vin"),
    Field("use_class"),
    Field("lease_pur"),
    Field("date_acq", "int"),
)


def delete_where(
    table: Table, condition: Column, archive: Table, keys: Sequence[str]
) -> int:
    """Move the rows matching ``condition`` to an archive table, and return their count.

    The archive is committed first and skips keys it already contains, so a failure between the
    two commits loses no data and a retry completes the delete.
    """
    deleted_df, remaining_df = split_rows(table.read(), condition)
    deleted_count = deleted_df.count()
    if archive.exists():
        if not deleted_count:
            return 0
        deleted_df = deleted_df.join(archive.read(), list(keys), "left_anti")
    _, staged_table = run_concurrently(
        table.spark,
        lambda: archive.append(deleted_df),
        lambda: table.stage(remaining_df),
    )
    staged_table.commit()
    return deleted_count


def evolve_schema(table: Table, fields: Sequence[Field]) -> list[str]:
    """Add missing fields to a table's schema without rewriting rows, and return their names."""
    df = table.read()
    evolved_df = reshape.add_missing_fields(df, fields)
    added_columns = evolved_df.columns[len(df.columns) :]
    if added_columns:
        table.append(evolved_df.filter("false"), tag="fields")
    return added_columns


def delete_rows_by_predicate(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    condition: str = HAS_VIN_SUFFIX,
) -> DataFrame:
    """Delete vehicle records by SQL predicate, by default additional-plate rows with a VIN suffix.

    Operates on the table ``vehicles``, copied from the source on first use, and archives deleted
    rows in ``deleted_vehicles``. Returns every record with a ``deleted`` flag.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    table = Table(spark, f"{output_dir}/vehicles", SOURCE_VEHICLES.schema)
    archive = Table(spark, f"{output_dir}/deleted_vehicles", SOURCE_VEHICLES.schema)
    if not table.exists():
        table.replace(SourceCatalog(spark, data_dir).stored(SOURCE_VEHICLES))
    deleted_count = delete_where(table, F.expr(condition), archive, SOURCE_VEHICLES.key)
    log.info("%d records deleted", deleted_count)
    remaining_df = table.read().selectExpr("isn", "reg_num", "vin", "false AS deleted")
    return remaining_df.union(
        archive.read().selectExpr("isn", "reg_num", "vin", "true")
    )


def add_missing_fields(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    fields: Sequence[Field] = EXTENDED_FIELDS,
) -> DataFrame:
    """Combine two offices' vehicles in one table, evolving its schema for the second office."""
    catalog = SourceCatalog(spark, data_dir)
    table = Table(spark, f"{resolve_output_dir(spark, out_dir)}/office_vehicles")
    if not table.exists():
        table.replace(add_constants(catalog.once(FLAT_VEHICLES), office="flat"))
    log.info("fields added: %s", ", ".join(evolve_schema(table, fields)) or "none")
    if not table.holds("source"):
        flattened_df = reshape.flatten_groups(
            catalog.stored(SOURCE_VEHICLES)
        ).withColumnsRenamed(
            {"reg_num": "plate_no", "year": "year_built", "class": "use_class"}
        )
        source_df = reshape.add_missing_fields(
            add_constants(flattened_df, office="source"), fields
        )
        table.append(source_df.to(table.read().schema), tag="source")
    return table.read()
