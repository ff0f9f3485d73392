"""Dry-run a mapping change on the full extract to assess its impact before rollout."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decantry.concurrency import map_concurrently, run_concurrently
from decantry.functions.classify import TextRule
from decantry.operators import changes
from decantry.operators.aggregates import value_counts
from decantry.operators.projection import add_constants, union_by_name
from decantry.plans.load.keys import row_key
from decantry.plans.load.loader import SharedLoadInputs, resolve_target
from decantry.plans.load.lookups import with_target_lookups
from decantry.plans.migration.runs import load_and_verify
from decantry.plans.register import SourceCatalog
from decantry.plans.schemas import (
    CODE_LOOKUP,
    LOOKUP_TABLES,
    NATURAL_KEYS,
    PLATE_LIMIT,
    TARGET_TABLES,
    TRAFFIC_FINE,
    VEHICLE,
)
from decantry.session import resolve_output_dir
from decantry.sources import folders
from decantry.sources.records import create_literal_df
from decantry.sources.tables import write_table
from decantry.sources.target import Target
from decantry.spec import TableSpec

log = logging.getLogger(__name__)

# Codes that occur in the source data but have no lookup entry yet.
PROPOSED_ENTRIES = {
    CODE_LOOKUP.name: [
        ("OFFENCE", "V999", "Speed not measured"),
        ("PAY_METHOD", "PO", "Money order"),
    ]
}

_SURROGATE_KEYS = ("vehicle_id", "fine_id", "reject_id")
# Only these are worth prefiltering: other tables' rows are barely larger than a key plus a hash.
_WIDE_TABLES = (VEHICLE, TRAFFIC_FINE)


def upsert_lookup_entries(
    catalog: SourceCatalog, entries: Mapping[str, Sequence]
) -> SourceCatalog:
    """Return a copy of the catalog with ``entries`` upserted into the named lookup tables."""
    specs_by_name = {spec.name: spec for spec in LOOKUP_TABLES}
    if unknown_names := entries.keys() - specs_by_name.keys():
        raise ValueError(f"there is no lookup {', '.join(sorted(unknown_names))}")

    def upsert(spec: TableSpec) -> DataFrame:
        existing_df = catalog.stored(spec)
        updates_df = create_literal_df(catalog.spark, spec, entries[spec.name])
        return spec.conform(
            changes.apply_corrections(existing_df, updates_df, spec.key, F.lit(False))
        )

    return catalog.replacing(
        {specs_by_name[name]: upsert(specs_by_name[name]) for name in entries}
    )


def diff_targets(old_target: Target, new_target: Target) -> DataFrame:
    """Return the row and value differences between two targets, ignoring surrogate keys."""

    def diff_table(spec: TableSpec) -> DataFrame:
        keys = NATURAL_KEYS[spec]
        columns = [
            name for name in spec.columns if name not in (*_SURROGATE_KEYS, *keys)
        ]
        snapshots = old_target.read(spec), new_target.read(spec)
        if spec in _WIDE_TABLES:
            snapshots = changes.prefilter_changed_rows(*snapshots, keys, columns)
        old_df, new_df = (df.select(row_key(spec), *columns) for df in snapshots)
        differences = changes.diff_snapshots(old_df, new_df, ["row_key"], columns)
        return add_constants(differences, table_name=spec.name)

    return union_by_name(map_concurrently(old_target.spark, diff_table, TARGET_TABLES))


def rehearse_mapping_change(
    spark: SparkSession,
    data_dir: str,
    *,
    target_dir: str | None = None,
    out_dir: str | None = None,
    plate_limit: int = PLATE_LIMIT + 1,
    lookup_entries: Mapping[str, Sequence] = PROPOSED_ENTRIES,
    fuel_rules: Sequence[TextRule] | None = None,
) -> DataFrame:
    """List every row and value that a new plate limit, lookup entry or fuel rule would change.

    A trial load with the new mapping is reconciled in a new directory under ``<out_dir>/trial`` and
    compared with the target in ``target_dir``, which is not modified. Without ``target_dir``, the
    baseline is a load with the default mapping. The result is written to ``differences``.
    """
    catalog = SourceCatalog(spark, data_dir)
    output_dir = resolve_output_dir(spark, out_dir)
    shared_inputs = SharedLoadInputs(catalog)
    baseline_target, populate_baseline = resolve_target(
        catalog, target_dir, PLATE_LIMIT, shared_inputs
    )
    trial_target = Target(spark, folders.next_entry_path(spark, f"{output_dir}/trial"))
    base_catalog = with_target_lookups(
        replace(catalog, fuel_rules=fuel_rules), baseline_target
    )
    trial_catalog = upsert_lookup_entries(base_catalog, lookup_entries)

    def populate_trial() -> None:
        load_and_verify(
            trial_catalog,
            output_dir,
            trial_target,
            plate_limit=plate_limit,
            groundwork=shared_inputs,
        )

    run_concurrently(spark, populate_baseline, populate_trial)
    differences = write_table(
        diff_targets(baseline_target, trial_target), output_dir, "differences"
    )
    counts = dict(value_counts(differences, ["table_name"]).collect())
    for spec in TARGET_TABLES:
        log.info("%s: %d differences", spec.name, counts.get(spec.name, 0))
    return differences
