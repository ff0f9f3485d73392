"""Apply source corrections across a loaded target without a full reload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from decantry.concurrency import run_concurrently
from decantry.errors import MigrationError
from decantry.operators.reconcile import require_reconciled
from decantry.plans.audit.reconciliation import audit_target, eleven_checks
from decantry.plans.load.loader import TargetLoader, stage_rejects, resolve_target
from decantry.plans.load.vehicles import build_vehicle
from decantry.plans.maintenance.corrections import with_corrected_vehicles
from decantry.plans.maintenance.loaded_target import merge_vehicles, relink_stored_fines
from decantry.plans.register import SourceCatalog
from decantry.plans.schemas import FILE_NAMES, FLAT_VEHICLES, PLATE_LIMIT, VEHICLE_PLATE
from decantry.session import resolve_output_dir
from decantry.sources.target import Target


def sync_corrections(
    corrected_catalog: SourceCatalog, target: Target, plate_limit: int = PLATE_LIMIT
) -> None:
    """Merge the vehicles, reload their plates and relink the fines. Each step is idempotent."""
    loader = TargetLoader(
        corrected_catalog, target, plate_limit, replaced=[VEHICLE_PLATE]
    )
    with target.loading():
        merge_vehicles(target, build_vehicle(loader.register))
        _, surplus_rejects = loader.plates_and_surplus
        plates, _ = run_concurrently(
            target.spark,
            lambda: loader.vehicle_plate.commit().read(),
            lambda: stage_rejects(
                target, surplus_rejects, [FILE_NAMES[FLAT_VEHICLES]]
            ).commit(),
        )
        relink_stored_fines(target, plates)


def catch_up_target(
    spark: SparkSession,
    data_dir: str,
    *,
    target_dir: str | None = None,
    out_dir: str | None = None,
    plate_limit: int = PLATE_LIMIT,
) -> DataFrame:
    """Apply source corrections to a target, and reconcile it with the corrected source.

    Unlike a reload, this preserves the vehicle, fine and reject keys that downstream systems may
    reference. Without ``target_dir``, it runs against a trial load of the uncorrected extract.
    """
    catalog = SourceCatalog(spark, data_dir)
    target, populate_target = resolve_target(catalog, target_dir, plate_limit)
    if target_dir and not target.was_loaded():
        raise MigrationError(f"{target_dir} has not been loaded yet")
    corrected_catalog = with_corrected_vehicles(catalog)

    def update_target() -> None:
        populate_target()
        sync_corrections(corrected_catalog, target, plate_limit)

    report = audit_target(
        corrected_catalog,
        target,
        resolve_output_dir(spark, out_dir),
        plate_limit,
        update_target,
    )
    require_reconciled(report)
    return eleven_checks(report)
