"""Apply vehicle record corrections made after the extract was taken."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from decantry.operators import changes
from decantry.operators.joins import fetch_by_key
from decantry.operators.narrowing import prefilter_by_keys
from decantry.operators.ranking import deduplicate
from decantry.plans.register import SourceCatalog
from decantry.plans.schemas import FLAT_VEHICLES, VEHICLE_CORRECTIONS
from decantry.session import resolve_output_dir, checkpoint_rows
from decantry.sources.tables import write_table

log = logging.getLogger(__name__)


def is_delete() -> Column:
    return F.expr("change_kind <=> 'DELETE'")


def latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest correction for each record by change time, regardless of arrival order."""
    return deduplicate(
        corrections, ["isn"], [F.desc("changed_at"), F.desc("correction_id")]
    )


def get_corrected_vehicles(catalog: SourceCatalog) -> DataFrame:
    """Return the vehicle extract with the latest corrections applied."""
    return (
        _get_correction_outcomes(catalog).filter("origin != 'DELETED'").drop("origin")
    )


def with_corrected_vehicles(catalog: SourceCatalog) -> SourceCatalog:
    """Return the catalog with the extracted vehicles replaced by the corrected ones."""
    return catalog.replacing(
        {FLAT_VEHICLES: checkpoint_rows(get_corrected_vehicles(catalog))}, copies=False
    )


def _get_correction_outcomes(catalog: SourceCatalog) -> DataFrame:
    latest = latest_corrections(catalog.stored(VEHICLE_CORRECTIONS))
    return changes.apply_corrections(
        catalog.once(FLAT_VEHICLES), latest, ["isn"], is_delete()
    )


def apply_corrections(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write the corrected extract as ``vehicle_snapshot``, and log how many records changed."""
    observation = Observation()
    counts = [
        F.expr(f"count_if(origin = '{origin}') AS {origin.lower()}")
        for origin in ("DELETED", "UPDATED", "ADDED")
    ]
    outcomes = _get_correction_outcomes(SourceCatalog(spark, data_dir)).observe(
        observation, *counts
    )
    active_df = outcomes.filter("origin != 'DELETED'")
    snapshot = write_table(
        active_df, resolve_output_dir(spark, out_dir), "vehicle_snapshot"
    )
    log.info(
        "%(deleted)d records deleted, %(updated)d updated, %(added)d added",
        observation.get,
    )
    return snapshot


def diff_vehicle_snapshots(
    spark: SparkSession, data_dir: str, *, newer_dir: str | None = None
) -> DataFrame:
    """Diff the vehicle extract against its corrected version, or the extract in ``newer_dir``."""
    catalog = SourceCatalog(spark, data_dir)
    if not newer_dir:
        # Uncorrected records are identical in both snapshots, so drop them before the shuffle.
        corrections = catalog.stored(VEHICLE_CORRECTIONS)
        affected_vehicles = prefilter_by_keys(
            catalog.stored(FLAT_VEHICLES), corrections, ["isn"]
        )
        catalog = catalog.replacing({FLAT_VEHICLES: affected_vehicles})
    before = catalog.once(FLAT_VEHICLES)
    after = get_newer_vehicles(catalog, newer_dir)
    return changes.diff_snapshots(
        before, after, FLAT_VEHICLES.key, FLAT_VEHICLES.value_columns
    )


def get_newer_vehicles(catalog: SourceCatalog, newer_dir: str | None) -> DataFrame:
    """Return the vehicle extract in ``newer_dir`` if given, otherwise the corrected vehicles."""
    if newer_dir:
        return SourceCatalog(catalog.spark, newer_dir).once(FLAT_VEHICLES)
    return get_corrected_vehicles(catalog)


def fetch_rows_by_isn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the original extract row for each corrected ISN, and report any ISNs not found."""
    catalog = SourceCatalog(spark, data_dir)
    corrections = catalog.stored(VEHICLE_CORRECTIONS)
    return fetch_by_key(catalog.stored(FLAT_VEHICLES), ["isn"], corrections)
