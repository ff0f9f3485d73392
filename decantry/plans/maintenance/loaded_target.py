"""Update a loaded target while preserving the surrogate keys that downstream systems use.

Each job operates on the tables in ``target_dir``. Missing tables are first initialized from the
uncorrected extract, which makes the job a trial run of the update. Merging and relinking are
individual steps; ``catch_up_target`` runs all steps needed to keep the whole target consistent.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decantry.concurrency import run_concurrently
from decantry.operators import changes
from decantry.operators.joins import resolve_parent_key
from decantry.operators.ranking import assign_surrogate_keys
from decantry.operators.routing import filter_rows, split_rows
from decantry.operators.skew import NO_HOT_KEYS
from decantry.plans.load.fines import (
    UNRESOLVED_FINES,
    convert_fines,
    resolve_vehicles,
    build_unresolved_fine_rejects,
)
from decantry.plans.load.keys import REJECT_ORDER, VEHICLES
from decantry.plans.load.loader import stage_rejects
from decantry.plans.load.lookups import (
    validate_seed_counts,
    write_lookups,
    with_target_lookups,
)
from decantry.plans.load.vehicles import (
    build_vehicle,
    top_rows_per_vin,
    map_vehicle_types,
    get_deduplicated_vehicles,
)
from decantry.plans.maintenance.corrections import with_corrected_vehicles
from decantry.plans.register import SourceCatalog
from decantry.plans.schemas import (
    FLAT_FINES,
    FLAT_VEHICLES,
    MIGRATION_REJECT,
    PLATE_LIMIT,
    TRAFFIC_FINE,
    VEHICLE,
    VEHICLE_TYPE_MAP,
)
from decantry.session import resolve_output_dir, checkpoint_rows
from decantry.sources.records import create_literal_df
from decantry.sources.tables import Table
from decantry.sources.target import Target

NEW_TYPE_MAPPINGS = {"PKW-A": "CR", "OLD/VAN": "VN", "MISC": "CR"}


def merge_vehicles(target: Target, source_df: DataFrame) -> DataFrame:
    """Sync the vehicle table to ``source_df``. Return each VIN's merge action and previous key.

    The keys of deleted vehicles are recorded in ``retired_vehicle_keys`` and are never reused.
    """
    existing_df = target.read(VEHICLE)
    retired_keys_table = VEHICLES.retired_keys(target)
    next_key = VEHICLES.first_free_key(target)
    merge_plan = changes.plan_merge(
        existing_df, source_df, ["vin"], "vehicle_id", next_key
    )
    deleted_df, remaining_df = split_rows(merge_plan, F.col("merge_action") == "DELETE")
    staged_vehicles, _ = run_concurrently(
        target.spark,
        lambda: target.stage(VEHICLE, remaining_df),
        lambda: retired_keys_table.append(deleted_df.select("vehicle_id", "vin")),
    )
    staged_vehicles.commit()
    return merge_plan.selectExpr(
        "vin",
        "merge_action",
        "if(merge_action = 'INSERT', NULL, vehicle_id) AS old_vehicle_id",
    )


def relink_stored_fines(target: Target, plates: DataFrame) -> DataFrame:
    """Resolve the stored fines against keyed ``plates``, and return those whose vehicle changes.

    Newly matched fines are removed from the reject table and newly orphaned ones are added. The
    rejects are committed first, so a retry after a failure detects the same changes.
    """
    unlinked_df = (
        target.read(TRAFFIC_FINE).withColumnRenamed("vin", "old_vin").drop("vehicle_id")
    )
    relinked_df = checkpoint_rows(
        resolve_vehicles(unlinked_df, plates, also=["vehicle_id"])
    )
    changed_df = relinked_df.filter("NOT (old_vin <=> vin)")

    def update_rejects() -> None:
        rejects = target.read(MIGRATION_REJECT)
        stale_rejects = UNRESOLVED_FINES.describe(changed_df)
        unchanged_rejects = rejects.join(stale_rejects, list(REJECT_ORDER), "left_anti")
        next_key = changes.next_surrogate_key([rejects], "reject_id")
        orphan_rejects = build_unresolved_fine_rejects(changed_df)
        new_rejects = assign_surrogate_keys(
            orphan_rejects, REJECT_ORDER, "reject_id", next_key
        )
        target.replace(MIGRATION_REJECT, unchanged_rejects.unionByName(new_rejects))

    staged_fines, _ = run_concurrently(
        target.spark, lambda: target.stage(TRAFFIC_FINE, relinked_df), update_rejects
    )
    staged_fines.commit()
    return changed_df.selectExpr(
        "source_isn",
        "plate_no",
        "old_vin",
        "vin AS new_vin",
        "CASE WHEN old_vin IS NULL THEN 'RESOLVED' WHEN vin IS NULL THEN 'ORPHANED'"
        " ELSE 'MOVED' END AS change_type",
    )


def merge_vehicle_target(
    spark: SparkSession, data_dir: str, *, target_dir: str | None = None
) -> DataFrame:
    """Merge source corrections into the vehicle table by VIN, preserving its surrogate keys."""
    target = Target(spark, resolve_output_dir(spark, target_dir))
    catalog = with_target_lookups(SourceCatalog(spark, data_dir), target)

    def initialize_vehicles() -> None:
        if not target.has(VEHICLE):
            vehicles = assign_surrogate_keys(
                build_vehicle(catalog), ["vin"], "vehicle_id"
            )
            target.replace(VEHICLE, vehicles)

    corrected_df, _ = run_concurrently(
        spark,
        lambda: build_vehicle(with_corrected_vehicles(catalog)),
        initialize_vehicles,
    )
    merge_actions = merge_vehicles(target, corrected_df)
    return merge_actions.join(target.read(VEHICLE), "vin", "left").select(
        "vin",
        "merge_action",
        "source_isn",
        "owner_national_id",
        "vehicle_type_code",
        "powertrain_code",
        "old_vehicle_id",
        "vehicle_id",
    )


def relink_fines(
    spark: SparkSession,
    data_dir: str,
    *,
    target_dir: str | None = None,
    plate_limit: int = PLATE_LIMIT,
) -> DataFrame:
    """Relink the stored fines to vehicles after source corrections, and update their rejects.

    If the target has a vehicle table, merge it before calling this so that every new VIN has a
    key. Otherwise, the keys that the fines reference are stored in the table ``vehicle_keys``.
    """
    catalog = SourceCatalog(spark, data_dir)
    target = Target(spark, resolve_output_dir(spark, target_dir))

    def build_keyed_plates(source: SourceCatalog) -> DataFrame:
        plates = top_rows_per_vin(source.clean(FLAT_VEHICLES), plate_limit).select(
            "vin", "plate_no"
        )
        vehicle_keys = _get_vehicle_keys(source, target)
        return resolve_parent_key(
            plates, vehicle_keys, ["vin"], "vehicle_id", NO_HOT_KEYS
        )

    def initialize_fines() -> None:
        plates = build_keyed_plates(catalog)
        if not target.has(TRAFFIC_FINE):
            fines = convert_fines(catalog.clean(FLAT_FINES))
            keyed_fines = assign_surrogate_keys(fines, ["source_isn"], "fine_id")
            linked_fines = resolve_vehicles(keyed_fines, plates, also=["vehicle_id"])
            staged_fines = target.table(TRAFFIC_FINE).stage(linked_fines)
            rejects = build_unresolved_fine_rejects(staged_fines.read())
            stage_rejects(target, rejects, [UNRESOLVED_FINES.source_file]).commit()
            staged_fines.commit()

    corrected_catalog, _ = run_concurrently(
        spark, lambda: with_corrected_vehicles(catalog), initialize_fines
    )
    return relink_stored_fines(target, build_keyed_plates(corrected_catalog))


def _get_vehicle_keys(catalog: SourceCatalog, target: Target) -> DataFrame:
    """Return the vehicle table's keys, or fall back to ``vehicle_keys``, appending new VINs."""
    if target.has(VEHICLE):
        return VEHICLES.stored_keys(target)
    key_table = Table(target.spark, f"{target.folder}/vehicle_keys")
    if not key_table.exists():
        return key_table.replace(VEHICLES.new_keys(catalog))
    existing_keys = key_table.read()
    vins = VEHICLES.find(catalog)
    next_key = changes.next_surrogate_key([existing_keys], "vehicle_id")
    new_vins = vins.join(existing_keys, "vin", "left_anti")
    key_table.append(assign_surrogate_keys(new_vins, ["vin"], "vehicle_id", next_key))
    return key_table.read()


def remap_vehicle_types(
    spark: SparkSession,
    data_dir: str,
    *,
    target_dir: str | None = None,
    mappings: Mapping[str, str] = NEW_TYPE_MAPPINGS,
) -> DataFrame:
    """Upsert type mappings into a target, remap the affected vehicles, and return the changes.

    No new extract is needed, because every vehicle retains its legacy type code.
    """
    target = Target(spark, resolve_output_dir(spark, target_dir))
    catalog = with_target_lookups(SourceCatalog(spark, data_dir), target)
    validate_seed_counts(target)
    old_map = catalog.stored(VEHICLE_TYPE_MAP)
    if not target.has(VEHICLE):
        mapped_df = map_vehicle_types(get_deduplicated_vehicles(catalog), old_map)
        target.table(VEHICLE).replace(
            assign_surrogate_keys(mapped_df, ["vin"], "vehicle_id")
        )

    mappings_df = create_literal_df(spark, VEHICLE_TYPE_MAP, mappings.items())
    new_map = changes.apply_corrections(
        old_map, mappings_df, VEHICLE_TYPE_MAP.key, F.lit(False)
    )
    affected_df, unaffected_df = split_rows(
        target.read(VEHICLE), F.col("source_vehicle_type").isin(list(mappings))
    )
    remapped_df = unaffected_df.unionByName(map_vehicle_types(affected_df, mappings_df))
    _, updated_df = run_concurrently(
        spark,
        lambda: write_lookups(target, {VEHICLE_TYPE_MAP: new_map}),
        lambda: target.replace(VEHICLE, remapped_df),
    )
    old_df = affected_df.selectExpr(
        "vin", "source_vehicle_type", "vehicle_type_code AS old_type_code"
    )
    new_df = filter_rows(updated_df, source_vehicle_type=list(mappings))
    return old_df.join(
        new_df.selectExpr("vin", "vehicle_type_code AS new_type_code"), "vin"
    ).filter("old_type_code != new_type_code")
