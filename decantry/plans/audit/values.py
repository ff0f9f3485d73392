"""Reconcile loaded values against their source rows.

Row counts still match when two columns are swapped or a date is misparsed. This audit joins each
target row to its extract row on the lineage columns and validates conversions by reversing them.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decantry.operators.constraints import (
    require_no_violations,
    count_condition_results,
)
from decantry.operators.projection import union_by_name
from decantry.plans import schemas
from decantry.plans.extract.intake import files_or_tables
from decantry.plans.load.loader import resolve_target
from decantry.plans.register import SourceCatalog
from decantry.session import checkpoint_rows
from decantry.sources.target import Target
from decantry.spec import TableSpec


@dataclass(frozen=True)
class ValueAuditSpec:
    """A target table's source, lineage key columns and per-column SQL match conditions."""

    source: TableSpec
    lineage: tuple[str, ...]
    claims: Mapping[str, str]


def _text_match_conditions(
    *same_name_columns: str, **renamed_columns: str
) -> dict[str, str]:
    column_mapping = dict(zip(same_name_columns, same_name_columns)) | renamed_columns
    return {
        column: f"new.{column} <=> nullif(trim(old.{source_column}), '')"
        for column, source_column in column_mapping.items()
    }


def _number_match_condition(column: str) -> dict[str, str]:
    return {column: f"new.{column} <=> old.{column}"}


def _date_match_condition(column: str, source_column: str) -> dict[str, str]:
    """Build a check that a date matches its source text, or is null if that is not a valid date."""
    source_text = f"trim(old.{source_column})"
    is_valid_date = f"length({source_text}) = 8 AND {source_text} >= '0001' AND try_to_date({source_text}, 'yyyyMMdd') IS NOT NULL"
    return {
        column: f"replace(string(new.{column}), '-', '') <=> if({is_valid_date}, {source_text}, NULL)"
    }


_VIN_MATCH_CONDITION = {"vin": f"new.vin <=> left(trim(old.vin), {schemas.VIN_LENGTH})"}

VALUE_AUDIT_SPECS = {
    schemas.VEHICLE: ValueAuditSpec(
        schemas.FLAT_VEHICLES,
        ("source_isn",),
        _VIN_MATCH_CONDITION
        | _text_match_conditions(
            "make", "model", "color", owner_national_id="personnel_id"
        )
        | _text_match_conditions(
            source_vehicle_type="veh_type", source_fuel_desc="fuel_desc"
        )
        | _number_match_condition("year_built"),
    ),
    schemas.VEHICLE_PLATE: ValueAuditSpec(
        schemas.FLAT_VEHICLES,
        ("source_isn",),
        _VIN_MATCH_CONDITION | _text_match_conditions("plate_no"),
    ),
    schemas.TRAFFIC_FINE: ValueAuditSpec(
        schemas.FLAT_FINES,
        ("source_isn",),
        _text_match_conditions(
            "fine_no",
            "plate_no",
            "location",
            "offender_national_id",
            status_code="status",
        )
        | _date_match_condition("offence_date", "offence_yyyymmdd")
        | _number_match_condition("amount"),
    ),
    schemas.TRAFFIC_FINE_OFFENCE: ValueAuditSpec(
        schemas.FLAT_OFFENCES,
        ("fine_isn", "seq_no"),
        _text_match_conditions("offence_code"),
    ),
    schemas.TRAFFIC_FINE_PAYMENT: ValueAuditSpec(
        schemas.FLAT_PAYMENTS,
        ("fine_isn", "seq_no"),
        _text_match_conditions(method_code="payment_method")
        | _date_match_condition("paid_date", "paid_yyyymmdd")
        | _number_match_condition("paid_amount"),
    ),
}


def audit_column_values(
    catalog: SourceCatalog, target: Target, spec: TableSpec
) -> DataFrame:
    """Count the target rows that match and differ from the source, per audited column."""
    audit_spec = VALUE_AUDIT_SPECS[spec]
    join_conditions = [
        F.expr(f"new.{target_key} = old.{source_key}")
        for target_key, source_key in zip(audit_spec.lineage, audit_spec.source.key)
    ]
    source_rows = catalog.once(audit_spec.source).alias("old")
    joined = target.read(spec).alias("new").join(source_rows, join_conditions, "left")
    match_conditions = {
        column: F.expr(condition) for column, condition in audit_spec.claims.items()
    }
    return count_condition_results(
        joined, match_conditions, audit_spec.lineage
    ).selectExpr(
        f"'{spec.name}' AS table_name",
        "condition_name AS column_name",
        "true_rows AS agreeing_rows",
        "false_rows AS differing_rows",
        "first_key AS first_isn",
    )


def reconcile_values(
    spark: SparkSession,
    data_dir: str,
    *,
    target_dir: str | None = None,
    work_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Compare every copied or converted target value with the extract, column by column.

    The target in ``target_dir`` is not modified. If omitted, a trial load is run and compared.
    If ``work_dir`` is set, the extract is read from the files in that directory.
    """
    catalog = files_or_tables(SourceCatalog(spark, data_dir), work_dir, out_dir=None)
    target, populate_target = resolve_target(catalog, target_dir, schemas.PLATE_LIMIT)
    populate_target()
    results = checkpoint_rows(
        union_by_name(
            audit_column_values(catalog, target, spec) for spec in VALUE_AUDIT_SPECS
        )
    )
    if strict:
        require_no_violations(
            results.filter("differing_rows > 0"),
            "columns that differ from their source",
        )
    return results
