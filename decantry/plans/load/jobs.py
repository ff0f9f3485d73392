"""Jobs that load individual target tables or report how source rows are mapped.

With ``strict``, a job fails before its first write if its input has any data quality issue.
Reloading a parent table preserves its surrogate keys, so existing foreign keys stay valid.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decantry.concurrency import run_concurrently
from decantry.functions.classify import TextRule
from decantry.operators.aggregates import row_count, summarize
from decantry.operators.joins import distinct_keys
from decantry.operators.reconcile import (
    Check,
    TableAggregate,
    reconciliation_report,
    require_reconciled,
)
from decantry.operators.routing import filter_rows
from decantry.operators.skew import salted_join
from decantry.plans.load.fines import (
    build_migration_reject,
    build_unresolved_fine_rejects,
)
from decantry.plans.load.loader import TargetLoader, stage_rejects
from decantry.plans.load.screening import require_valid_rows
from decantry.plans.load.vehicles import (
    get_classified_vehicles,
    has_vin,
    plate_candidates,
    with_base_vin,
)
from decantry.plans.register import SourceCatalog
from decantry.plans.schemas import (
    FILE_NAMES,
    FLAT_FINES,
    FLAT_OFFENCES,
    FLAT_PAYMENTS,
    FLAT_VEHICLES,
    PLATE_LIMIT,
    TRAFFIC_FINE,
    TRAFFIC_FINE_OFFENCE,
    TRAFFIC_FINE_PAYMENT,
    VEHICLE,
    VEHICLE_PLATE,
)
from decantry.session import resolve_output_dir, checkpoint_rows
from decantry.sources.tables import StagedWrite, write_table
from decantry.sources.target import Target
from decantry.spec import TableSpec

_SOURCE_BY_TARGET = {
    VEHICLE: FLAT_VEHICLES,
    VEHICLE_PLATE: FLAT_VEHICLES,
    TRAFFIC_FINE: FLAT_FINES,
    TRAFFIC_FINE_OFFENCE: FLAT_OFFENCES,
    TRAFFIC_FINE_PAYMENT: FLAT_PAYMENTS,
}


def _prepare_load(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None,
    table: TableSpec,
    strict: bool,
    plate_limit: int = PLATE_LIMIT,
    fuel_rules: Sequence[TextRule] | None = None,
) -> TargetLoader:
    catalog = SourceCatalog(spark, data_dir, fuel_rules=fuel_rules)
    if strict:
        require_valid_rows(catalog, [_SOURCE_BY_TARGET[table]])
    return TargetLoader(
        catalog,
        Target(spark, resolve_output_dir(spark, target_dir)),
        plate_limit,
        [table],
    )


def load_vehicle(
    spark: SparkSession,
    data_dir: str,
    *,
    target_dir: str | None = None,
    strict: bool = False,
    fuel_rules: Sequence[TextRule] | None = None,
) -> DataFrame:
    """Load one row per vehicle, with its standard type and derived powertrain."""
    loader = _prepare_load(
        spark, data_dir, target_dir, VEHICLE, strict, fuel_rules=fuel_rules
    )
    return loader.vehicle.commit().read()


def load_vehicle_plate(
    spark: SparkSession,
    data_dir: str,
    *,
    target_dir: str | None = None,
    strict: bool = False,
    plate_limit: int = PLATE_LIMIT,
) -> DataFrame:
    """Load each vehicle's first ``plate_limit`` plates and route the rest to the reject table.

    Neither table is committed unless their combined count reconciles with the rows that have a VIN.
    """
    loader = _prepare_load(
        spark, data_dir, target_dir, VEHICLE_PLATE, strict, plate_limit
    )
    source_file = FILE_NAMES[FLAT_VEHICLES]
    _, plate_rejects = loader.plates_and_surplus
    plates, rejects = run_concurrently(
        spark,
        lambda: loader.vehicle_plate,
        lambda: stage_rejects(loader.target, plate_rejects, [source_file]),
    )
    source_keys = distinct_keys(
        with_base_vin(loader.register.trimmed(FLAT_VEHICLES)), ["isn"]
    )
    outputs = [plates.read(), filter_rows(rejects.read(), source_file=source_file)]
    count_check = Check(
        "plates loaded or rejected",
        [TableAggregate(source_keys)],
        [*map(TableAggregate, outputs)],
    )
    require_reconciled(reconciliation_report([count_check]))
    rejects.commit()
    return plates.commit().read()


def load_traffic_fine(
    spark: SparkSession,
    data_dir: str,
    *,
    target_dir: str | None = None,
    strict: bool = False,
    plate_limit: int = PLATE_LIMIT,
) -> DataFrame:
    """Load every numbered fine with its vehicle; unmatched fines also go to the reject table."""
    loader = _prepare_load(
        spark, data_dir, target_dir, TRAFFIC_FINE, strict, plate_limit
    )

    def stage_unresolved() -> StagedWrite:
        unresolved = build_unresolved_fine_rejects(loader.fine_rows.read())
        return stage_rejects(loader.target, unresolved, [FILE_NAMES[FLAT_FINES]])

    fines, rejects = run_concurrently(
        spark, lambda: loader.traffic_fine, stage_unresolved
    )
    rejects.commit()
    return fines.commit().read()


def load_fine_offence(
    spark: SparkSession,
    data_dir: str,
    *,
    target_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load decoded offences with their fine's key, quarantining orphans and empty codes."""
    loader = _prepare_load(spark, data_dir, target_dir, TRAFFIC_FINE_OFFENCE, strict)
    return loader.traffic_fine_offence.commit().read()


def load_fine_payment(
    spark: SparkSession,
    data_dir: str,
    *,
    target_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load decoded payments with parsed dates and their fine's key, quarantining orphans."""
    loader = _prepare_load(spark, data_dir, target_dir, TRAFFIC_FINE_PAYMENT, strict)
    return loader.traffic_fine_payment.commit().read()


def load_migration_reject(
    spark: SparkSession,
    data_dir: str,
    *,
    target_dir: str | None = None,
    plate_limit: int = PLATE_LIMIT,
) -> DataFrame:
    """Load the full reject table: surplus plates and fines with no matching vehicle."""
    catalog = SourceCatalog(spark, data_dir)
    fines = catalog.trimmed(FLAT_FINES)
    rejects = build_migration_reject(plate_candidates(catalog), fines, plate_limit)
    return (
        stage_rejects(Target(spark, resolve_output_dir(spark, target_dir)), rejects)
        .commit()
        .read()
    )


def derive_powertrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's matching VIN rule, fuel text class, powertrain and its source."""
    return get_classified_vehicles(SourceCatalog(spark, data_dir)).select(
        "vin", "rule_id", "text_class", "powertrain_code", "powertrain_source"
    )


def source_row_lineage(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    plate_limit: int = PLATE_LIMIT,
) -> DataFrame:
    """Write each vehicle row's load outcome and deduplication survivor to ``lineage``."""
    catalog = SourceCatalog(spark, data_dir)
    ranked = checkpoint_rows(plate_candidates(catalog))
    survivor_isn = F.expr("min(source_isn) FILTER (WHERE plate_seq = 1)")
    vin_groups = summarize(
        ranked, ["vin"], group_rows=row_count(), survivor_isn=survivor_isn
    )
    outcomes = salted_join(
        ranked, vin_groups, ["vin"], row_id=["source_isn"]
    ).selectExpr(
        "source_isn AS isn",
        "plate_no",
        f"CASE WHEN plate_seq = 1 THEN 'VEHICLE' WHEN plate_seq <= {plate_limit}"
        " THEN 'EXTRA_PLATE' ELSE 'SURPLUS' END AS fate",
        "vin AS base_vin",
        "plate_seq AS row_rank",
        "group_rows",
        "survivor_isn",
    )
    without_vin = catalog.trimmed(FLAT_VEHICLES).filter(~has_vin())
    quarantined = without_vin.selectExpr("isn", "plate_no", "'HELD' AS fate").distinct()
    lineage = outcomes.unionByName(quarantined, allowMissingColumns=True)
    return write_table(lineage, resolve_output_dir(spark, out_dir), "lineage")
