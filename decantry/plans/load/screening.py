"""Validate extract rows to find those that cannot be loaded or would fail a strict load.

A row is *held* (quarantined) if it cannot be loaded into the target. The checks trim their own
inputs, so they give the same result on raw and trimmed rows.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from decantry.concurrency import map_concurrently, run_concurrently
from decantry.functions.dates import is_invalid_date
from decantry.functions.text import blank_to_null
from decantry.operators.constraints import require_no_violations
from decantry.operators.packed_keys import PackedKeys
from decantry.operators.projection import add_constants, union_by_name
from decantry.operators.routing import split_rows
from decantry.operators.skew import HotKeys, salted_join
from decantry.plans.load.fines import shared_fine_numbers
from decantry.plans.load.keys import loadable_fines
from decantry.plans.load.vehicles import has_vin
from decantry.plans.register import SourceCatalog
from decantry.plans.schemas import (
    FLAT_FINES,
    FLAT_OFFENCES,
    FLAT_PAYMENTS,
    FLAT_TABLES,
    FLAT_VEHICLES,
)
from decantry.session import resolve_output_dir, checkpoint_rows
from decantry.sources.tables import write_table
from decantry.spec import TableSpec

DATE_COLUMNS = {FLAT_FINES: "offence_yyyymmdd", FLAT_PAYMENTS: "paid_yyyymmdd"}


def row_key_expressions(spec: TableSpec) -> list[str]:
    """Return SQL expressions for a row key common to all flat tables. Parents use occurrence 0."""
    key, index = (*spec.key, "0")[:2]
    return [f"{key} AS source_isn", f"{index} AS occurrence_index"]


def join_parent_fine(
    children: DataFrame, fines: DataFrame | PackedKeys, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Left join child rows to fines on ``parent_key = source_isn`` and add ``has_parent``.

    With packed keys, the only fine column added is ``fine_id``.
    """
    if isinstance(fines, PackedKeys):
        keyed_children = fines.number(children, "parent_key", "fine_id")
        return keyed_children.withColumn(
            "has_parent", F.when(F.isnotnull("fine_id"), True)
        )
    parents = fines.withColumnRenamed("source_isn", "parent_key")
    flagged_parents = parents.withColumn("has_parent", F.lit(True))
    return salted_join(
        children, flagged_parents, ["parent_key"], "left", FLAT_OFFENCES.key, hot_keys
    )


def hold_conditions(spec: TableSpec) -> dict[str, Column]:
    """Map each hold reason to its condition. Apply ``join_parent_fine`` to child rows first."""
    if spec == FLAT_VEHICLES:
        return {"SHORT_VIN": ~has_vin(F.trim("vin"))}
    if spec == FLAT_FINES:
        return {"NO_FINE_NO": F.isnull(blank_to_null("fine_no"))}
    conditions = {"NO_PARENT": F.isnull("has_parent")}
    if spec == FLAT_OFFENCES:
        conditions["NO_CODE"] = F.isnull(blank_to_null("offence_code"))
    return conditions


def is_held(spec: TableSpec) -> Column:
    """Return whether any hold condition applies to a row. The result is never null."""
    return reduce(operator.or_, hold_conditions(spec).values())


def hold_reason(spec: TableSpec) -> Column:
    """Return a row's comma-separated hold reasons, or an empty string if it is loadable."""
    return F.concat_ws(", ", *_failed_check_names(hold_conditions(spec)))


def split_valid_and_held(df: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into loadable rows and held rows, adding ``reason`` to the held rows."""
    valid_df, held_df = split_rows(df, ~is_held(spec))
    return valid_df, held_df.select(*spec.columns, hold_reason(spec).alias("reason"))


def validate_rows(catalog: SourceCatalog, spec: TableSpec) -> DataFrame:
    """Return a flat table's deduplicated raw rows, with failed checks listed in ``problems``."""
    df = catalog.once(spec)
    conditions = hold_conditions(spec)
    if spec in DATE_COLUMNS:
        conditions["BAD_DATE"] = is_invalid_date(blank_to_null(DATE_COLUMNS[spec]))
    if spec.foreign_keys:
        df = join_parent_fine(df, loadable_fines(catalog))
    if spec == FLAT_FINES:
        duplicates = shared_fine_numbers(catalog.trimmed(spec)).withColumnRenamed(
            "fine_no", "number"
        )
        df = df.withColumn("number", blank_to_null("fine_no"))
        df = salted_join(df, duplicates, ["number"], "left", spec.key)
        conditions["SHARED_FINE_NO"] = F.isnotnull("first_isn")
    failed_checks = F.array_compact(F.array(*_failed_check_names(conditions)))
    return df.select(*spec.columns, failed_checks.alias("problems"))


def require_valid_rows(catalog: SourceCatalog, specs: Sequence[TableSpec]) -> None:
    """Enforce strict mode: raise on any validation error, even if the row would not be held."""
    violations = union_by_name(
        _list_validation_errors(validate_rows(catalog, spec), spec) for spec in specs
    )
    require_no_violations(violations, "rows that a strict load refuses")


def screen_extract_rows(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Report each row's validation errors before a load, and whether they would block the row.

    Rows with any error are written to ``offending/<table>`` with their original values. Loadable
    rows are written to ``admitted/<table>``.
    """
    catalog = SourceCatalog(spark, data_dir)
    output_dir = resolve_output_dir(spark, out_dir)

    def validate_table(spec: TableSpec) -> DataFrame:
        df = checkpoint_rows(validate_rows(catalog, spec))
        held = F.arrays_overlap("problems", F.lit(list(hold_conditions(spec))))
        loadable_df = df.filter(~held).drop("problems")
        invalid_df, _ = run_concurrently(
            spark,
            lambda: write_table(
                df.filter("size(problems) > 0"), output_dir, f"offending/{spec.name}"
            ),
            lambda: write_table(loadable_df, output_dir, f"admitted/{spec.name}"),
        )
        return _list_validation_errors(invalid_df, spec)

    return union_by_name(map_concurrently(spark, validate_table, FLAT_TABLES))


def _failed_check_names(conditions: Mapping[str, Column]) -> list[Column]:
    return [F.when(condition, name) for name, condition in conditions.items()]


def _list_validation_errors(validated_df: DataFrame, spec: TableSpec) -> DataFrame:
    errors = validated_df.selectExpr(
        *row_key_expressions(spec), "explode(problems) AS problem"
    )
    held = F.col("problem").isin(list(hold_conditions(spec)))
    return add_constants(errors, table_name=spec.name).withColumn("held", held)
