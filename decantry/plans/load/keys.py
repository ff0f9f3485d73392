"""Assign surrogate keys from 1 to n in natural key order, so full loads are deterministic.

Loading a parent table on its own preserves the keys that existing child rows reference.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from decantry.concurrency import map_concurrently
from decantry.operators import ranking
from decantry.operators.changes import (
    reuse_or_assign_surrogate_keys,
    next_surrogate_key,
)
from decantry.operators.joins import distinct_keys, resolve_parent_key
from decantry.operators.projection import add_constants, union_by_name
from decantry.operators.routing import filter_rows
from decantry.operators.skew import NO_HOT_KEYS
from decantry.plans.load.fines import convert_fines
from decantry.plans.load.vehicles import with_base_vin
from decantry.plans.register import SourceCatalog
from decantry.plans.schemas import (
    FLAT_FINES,
    FLAT_VEHICLES,
    KEY_MAP,
    MIGRATION_REJECT,
    NATURAL_KEYS,
    TRAFFIC_FINE,
    VEHICLE,
)
from decantry.session import resolve_output_dir
from decantry.sources.tables import Table
from decantry.sources.target import Target
from decantry.spec import TableSpec

REJECT_ORDER = NATURAL_KEYS[MIGRATION_REJECT]


def row_key(spec: TableSpec) -> Column:
    """Concatenate a target row's natural key columns into a single string."""
    return F.concat_ws(":", *NATURAL_KEYS[spec]).alias("row_key")


def loadable_vehicles(register: SourceCatalog) -> DataFrame:
    """Return the distinct ``vin`` values of vehicles eligible for loading."""
    return distinct_keys(with_base_vin(register.trimmed(FLAT_VEHICLES)), ["vin"])


def loadable_fines(register: SourceCatalog) -> DataFrame:
    """Return the distinct ``source_isn`` values of fines eligible for loading."""
    return distinct_keys(convert_fines(register.trimmed(FLAT_FINES)), ["source_isn"])


@dataclass(frozen=True)
class Entity:
    """An entity with a surrogate key. Key assignment sorts only natural keys, not full rows."""

    name: str
    table: TableSpec
    natural_key: str
    find: Callable[[SourceCatalog], DataFrame]

    @property
    def surrogate_key(self) -> str:
        return self.table.key[0]

    def new_keys(self, register: SourceCatalog) -> DataFrame:
        natural_keys = self.find(register)
        return ranking.assign_surrogate_keys(
            natural_keys, [self.natural_key], self.surrogate_key
        )

    def stored_keys(self, target: Target) -> DataFrame:
        return target.read(self.table).select(self.natural_key, self.surrogate_key)

    def retired_keys(self, target: Target) -> Table:
        """Return the table of keys from deleted rows. These keys are never reused."""
        return Table(target.spark, f"{target.folder}/retired_{self.name}_keys")

    def first_free_key(self, target: Target) -> int:
        retired = self.retired_keys(target)
        used_keys = [
            target.read(self.table),
            *([retired.read()] if retired.exists() else []),
        ]
        return next_surrogate_key(used_keys, self.surrogate_key)

    def kept_keys(self, register: SourceCatalog, target: Target) -> DataFrame:
        """Reuse existing keys, assign keys to new rows and retire the keys of deleted rows."""
        existing_keys = self.stored_keys(target)
        join_keys = [self.natural_key]
        next_key = self.first_free_key(target)
        active_keys = reuse_or_assign_surrogate_keys(
            self.find(register), existing_keys, join_keys, self.surrogate_key, next_key
        )
        self.retired_keys(target).append(
            existing_keys.join(active_keys, join_keys, "left_anti")
        )
        return active_keys

    def mapped_keys(self, register: SourceCatalog, key_map: DataFrame) -> DataFrame:
        """Look up surrogate keys in ``key_map``. The job fails if any key is missing."""
        natural_keys = self.find(register)
        mappings = filter_rows(key_map, entity=self.name).select(
            F.col("source_key")
            .try_cast(natural_keys.schema[0].dataType)
            .alias(self.natural_key),
            F.col("surrogate_id").alias(self.surrogate_key),
        )
        join_keys = [self.natural_key]
        return resolve_parent_key(
            natural_keys, mappings, join_keys, self.surrogate_key, NO_HOT_KEYS
        )


VEHICLES = Entity("vehicle", VEHICLE, "vin", loadable_vehicles)
FINES = Entity("fine", TRAFFIC_FINE, "source_isn", loadable_fines)


def assign_surrogate_keys(
    spark: SparkSession, data_dir: str, *, target_dir: str | None = None
) -> DataFrame:
    """Write surrogate keys for vehicles and fines to ``key_map`` for use by later target loads.

    Those loads fail if an entity is missing from the map, so rerun this when the extract grows.
    """
    catalog = SourceCatalog(spark, data_dir)

    def build_key_map(entity: Entity) -> DataFrame:
        keys = entity.new_keys(catalog).toDF("source_key", "surrogate_id")
        return KEY_MAP.conform(add_constants(keys, entity=entity.name))

    key_map = union_by_name(map_concurrently(spark, build_key_map, (VEHICLES, FINES)))
    return Target(spark, resolve_output_dir(spark, target_dir)).replace(
        KEY_MAP, key_map
    )
