"""Normalize one source row per plate into one row per vehicle, with plates as child rows.

The source stores one plate per row, so additional plates were entered as extra rows with a suffixed
VIN. Rows sharing a base VIN are ranked by the full VIN string, which puts the original first. Rank
1 becomes the vehicle, ranks up to the plate limit become its plates, and the rest are surplus.

These functions expect trimmed extract rows. Those that assign ranks also need deduplicated input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decantry.functions import ColumnOrName
from decantry.functions.text import slice_text, has_min_length
from decantry.operators.joins import lookup
from decantry.operators.ranking import deduplicate, number_within_group, top_k_per_group
from decantry.operators.routing import RejectSpec, quarantine
from decantry.plans.load.powertrain import classify_powertrain
from decantry.plans.register import SourceCatalog
from decantry.plans.schemas import (
    FILE_NAMES,
    FLAT_VEHICLES,
    PLATE_LIMIT,
    UNKNOWN_CODE,
    VEHICLE_TYPE_MAP,
    VIN_LENGTH,
    VIN_POWERTRAIN_RULE,
)

RANK_ORDER = ("full_vin", "isn")

_TARGET_NAMES = {
    "isn": "source_isn",
    "personnel_id": "owner_national_id",
    "veh_type": "source_vehicle_type",
    "fuel_desc": "source_fuel_desc",
}


def has_vin(vin: ColumnOrName = "vin") -> Column:
    """Check for a full-length VIN. Grouping by a shorter one would merge unrelated vehicles."""
    return has_min_length(vin, VIN_LENGTH)


def with_base_vin(df: DataFrame) -> DataFrame:
    """Keep rows with a VIN, strip the suffix from ``vin`` and save the original as ``full_vin``."""
    vin_columns = {"full_vin": F.col("vin"), "vin": slice_text("vin", 0, VIN_LENGTH)}
    return df.filter(has_vin()).withColumns(vin_columns)


def deduplicate_by_vin(df: DataFrame) -> DataFrame:
    """Return the top-ranked row for each base VIN."""
    return deduplicate(with_base_vin(df), ["vin"], RANK_ORDER)


def deduplicate_keeping_missing_vins(df: DataFrame) -> DataFrame:
    """Deduplicate like ``deduplicate_by_vin``, but retain rows with a missing or short VIN.

    Each such row is kept once, with a unique placeholder in ``vin``.
    """
    # Pad beyond the VIN length so that the placeholder cannot collide with a real VIN.
    placeholder = F.lpad(F.col("isn").cast("string"), 2 * VIN_LENGTH, " ")
    dedup_key = F.when(has_vin(), slice_text("vin", 0, VIN_LENGTH)).otherwise(
        placeholder
    )
    keyed_df = df.withColumns({"full_vin": F.col("vin"), "vin": dedup_key})
    return deduplicate(keyed_df, ["vin"], RANK_ORDER)


def top_rows_per_vin(df: DataFrame, limit: int = PLATE_LIMIT) -> DataFrame:
    """Return the top ``limit`` rows for each base VIN, with their rank as ``plate_seq``."""
    return top_k_per_group(with_base_vin(df), ["vin"], RANK_ORDER, limit, "plate_seq")


def rank_rows_per_vin(df: DataFrame) -> DataFrame:
    """Return all rows that have a VIN, with their rank within the base VIN as ``plate_seq``."""
    return number_within_group(
        with_base_vin(df), ["vin"], RANK_ORDER, "plate_seq", ["isn"]
    )


def rename_to_target_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*(_TARGET_NAMES.get(name, name) for name in df.columns))


def get_deduplicated_vehicles(catalog: SourceCatalog) -> DataFrame:
    """Return one row per vehicle, with pass-through columns renamed to the target schema."""
    return rename_to_target_columns(
        deduplicate_by_vin(catalog.trimmed(FLAT_VEHICLES))
    ).drop("full_vin", "plate_no")


def classify_vehicles(vehicles: DataFrame, catalog: SourceCatalog) -> DataFrame:
    """Set the powertrain and its evidence columns using the catalog's rules."""
    return classify_powertrain(
        vehicles, catalog.stored(VIN_POWERTRAIN_RULE), catalog.fuel_rules
    )


def get_classified_vehicles(catalog: SourceCatalog) -> DataFrame:
    """Return one row per vehicle with its powertrain and evidence columns."""
    return classify_vehicles(get_deduplicated_vehicles(catalog), catalog)


def map_vehicle_types(vehicles: DataFrame, type_map: DataFrame) -> DataFrame:
    """Map the legacy type code to ``vehicle_type_code``, keeping the legacy column."""
    mappings = type_map.select("source_type", "type_code")
    return lookup(
        vehicles.drop("vehicle_type_code"),
        mappings.toDF("source_vehicle_type", "vehicle_type_code"),
        on=["source_vehicle_type"],
        values=["vehicle_type_code"],
        defaults={"vehicle_type_code": UNKNOWN_CODE},
    )


def with_derived_columns(vehicles: DataFrame, catalog: SourceCatalog) -> DataFrame:
    """Set ``vehicle_type_code``, ``powertrain_code`` and ``powertrain_source``."""
    classified = classify_vehicles(vehicles, catalog).drop("rule_id", "text_class")
    return map_vehicle_types(classified, catalog.stored(VEHICLE_TYPE_MAP))


def build_vehicle(catalog: SourceCatalog) -> DataFrame:
    """Build the ``vehicle`` table without its surrogate key."""
    return with_derived_columns(get_deduplicated_vehicles(catalog), catalog)


def surplus_plate_reject_spec(limit: int = PLATE_LIMIT) -> RejectSpec:
    return RejectSpec(
        source_file=FILE_NAMES[FLAT_VEHICLES],
        reason=f"more than {limit} plates registered on one VIN",
        detail="plate {} (VIN {}, would have been plate {})",
        detail_columns=("plate_no", "full_vin", "plate_seq"),
    )


def plate_candidates(catalog: SourceCatalog) -> DataFrame:
    """Return all ranked plate rows, including those over the plate limit."""
    ranked = rank_rows_per_vin(
        catalog.clean(FLAT_VEHICLES).select("isn", "plate_no", "vin")
    )
    return rename_to_target_columns(ranked)


def build_vehicle_plate(
    candidates: DataFrame, limit: int = PLATE_LIMIT
) -> tuple[DataFrame, DataFrame]:
    """Split candidates into plates within ``limit`` and rejects for the surplus.

    Rows without a plate number also count towards the limit.
    """
    plates, rejects = quarantine(
        candidates, F.col("plate_seq") <= limit, surplus_plate_reject_spec(limit)
    )
    return plates.drop("full_vin"), rejects
