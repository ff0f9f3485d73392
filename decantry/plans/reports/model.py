"""The migrated data model for reports, read from a target or derived from the extract.

Reports request only the columns they need, and tables are joined on natural keys. This lets the
derived model skip surrogate keys and any lookups that a report does not use.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from decantry.errors import MigrationError
from decantry.functions.classify import TextRule
from decantry.operators.joins import distinct_keys, collect_if_small
from decantry.operators.routing import REJECT_COLUMNS
from decantry.operators.skew import salted_join
from decantry.plans.load.fines import (
    build_fine_offence,
    build_fine_payment,
    build_migration_reject,
    convert_fines,
    convert_payments,
    decode_status,
    resolve_vehicles,
)
from decantry.plans.load.lookups import read_fuel_rules
from decantry.plans.load.vehicles import (
    classify_vehicles,
    rename_to_target_columns,
    top_rows_per_vin,
    map_vehicle_types,
    plate_candidates,
    get_deduplicated_vehicles,
    with_base_vin,
)
from decantry.plans.register import SourceCatalog
from decantry.plans.schemas import (
    CODE_LOOKUP,
    FLAT_FINES,
    FLAT_OFFENCES,
    FLAT_PAYMENTS,
    FLAT_VEHICLES,
    MIGRATION_REJECT,
    TRAFFIC_FINE,
    TRAFFIC_FINE_OFFENCE,
    TRAFFIC_FINE_PAYMENT,
    VEHICLE,
    VEHICLE_PLATE,
    VEHICLE_TYPE_MAP,
)
from decantry.sources.database import Database
from decantry.sources.target import Target, open_target
from decantry.spec import TableSpec

OWNER = "owner_national_id"


@dataclass(frozen=True)
class LoadedModel:
    """A model backed by the tables of a fully loaded target."""

    target: Target | Database
    of_payments: Column = field(default_factory=lambda: F.lit(True))

    def about_fine(self, fine_no: str) -> LoadedModel:
        """Return a model prefiltered for this fine's payments, to reduce the data scanned."""
        fines = self.fines("source_isn", "fine_no").filter(F.col("fine_no") == fine_no)
        return replace(
            self, of_payments=_is_among("fine_isn", fines.select("source_isn"))
        )

    def about_vehicle(self, vin: str) -> LoadedModel:
        """Return the model unchanged: loaded fines have a VIN, so filters on it are pushed down."""
        return self

    def fuel_rules(self) -> Sequence[TextRule] | None:
        return read_fuel_rules(self.target)

    def lookup(self, spec: TableSpec) -> DataFrame:
        return self.target.read(spec)

    def vehicles(self, *columns: str) -> DataFrame:
        return self.target.read(VEHICLE).select(*columns)

    def plates(self, *columns: str) -> DataFrame:
        return self.target.read(VEHICLE_PLATE).select(*columns)

    def fines(self, *columns: str) -> DataFrame:
        """Select columns from the fines, joining in the vehicle's owner if requested."""
        fines = self.target.read(TRAFFIC_FINE)
        if OWNER in columns:
            fines = salted_join(
                fines, self.vehicles("vin", OWNER), ["vin"], "left", ["source_isn"]
            )
        return fines.select(*columns)

    def offences(self, *columns: str) -> DataFrame:
        return self.target.read(TRAFFIC_FINE_OFFENCE).select(*columns)

    def payments(self, *columns: str) -> DataFrame:
        return (
            self.target.read(TRAFFIC_FINE_PAYMENT)
            .filter(self.of_payments)
            .select(*columns)
        )

    def rejects(self) -> DataFrame:
        return self.target.read(MIGRATION_REJECT).select(*REJECT_COLUMNS)


@dataclass(frozen=True)
class DerivedModel:
    """A model computed from the extract. Orphaned child rows remain until joined to the fines."""

    register: SourceCatalog

    def about_fine(self, fine_no: str) -> DerivedModel:
        """Return a model prefiltered for this fine's payments, to reduce the data shuffled."""
        model = self._narrowed({FLAT_FINES: _contains_any("fine_no", [fine_no])})
        fines = model.register.trimmed(FLAT_FINES).filter(F.col("fine_no") == fine_no)
        payment_filter = _is_among("parent_key", distinct_keys(fines, ["isn"]))
        return model._narrowed({FLAT_PAYMENTS: payment_filter})

    def about_vehicle(self, vin: str) -> DerivedModel:
        """Return a model prefiltered for this vehicle's fines, to reduce the data shuffled.

        It retains the fines on the vehicle's few plates and all vehicles that share those plates.
        """
        plates_df = self._narrowed({FLAT_VEHICLES: _contains_any("vin", [vin])}).plates(
            "vin", "plate_no"
        )
        plates = [
            plate
            for _, plate in plates_df.filter(F.col("vin") == vin).dropna().collect()
        ]
        plate_filter = _contains_any("plate_no", plates)
        candidates_df = with_base_vin(
            self.register.trimmed(FLAT_VEHICLES).filter(plate_filter)
        )
        filters = {FLAT_FINES: plate_filter}
        if (
            candidate_vins := collect_if_small(distinct_keys(candidates_df, ["vin"]))
        ) is not None:
            filters[FLAT_VEHICLES] = _contains_any(
                "vin", (row.vin for row in candidate_vins)
            )
        return self._narrowed(filters)

    def fuel_rules(self) -> Sequence[TextRule] | None:
        return self.register.fuel_rules

    def lookup(self, spec: TableSpec) -> DataFrame:
        return self.register.stored(spec)

    def vehicles(self, *columns: str) -> DataFrame:
        vehicles = get_deduplicated_vehicles(self.register)
        if "vehicle_type_code" in columns:
            vehicles = map_vehicle_types(vehicles, self.lookup(VEHICLE_TYPE_MAP))
        if "powertrain_code" in columns or "powertrain_source" in columns:
            vehicles = classify_vehicles(vehicles, self.register)
        return vehicles.select(*columns)

    def plates(self, *columns: str) -> DataFrame:
        plates = rename_to_target_columns(
            top_rows_per_vin(self.register.clean(FLAT_VEHICLES))
        )
        owner = F.expr(f"first({OWNER}) OVER (PARTITION BY vin ORDER BY plate_seq)")
        return plates.withColumn(OWNER, owner).select(*columns)

    def fines(self, *columns: str) -> DataFrame:
        fines = convert_fines(self.register.clean(FLAT_FINES))
        if "vin" in columns or OWNER in columns:
            extra_cols = [OWNER] if OWNER in columns else []
            fines = resolve_vehicles(
                fines, self.plates("plate_no", "vin", *extra_cols), extra_cols
            )
        if "status" in columns:
            fines = decode_status(fines, self.lookup(CODE_LOOKUP))
        return fines.select(*columns)

    def offences(self, *columns: str) -> DataFrame:
        df = self.register.clean(FLAT_OFFENCES)
        return build_fine_offence(df, self.lookup(CODE_LOOKUP)).select(*columns)

    def payments(self, *columns: str) -> DataFrame:
        df = self.register.clean(FLAT_PAYMENTS)
        if "method" in columns:
            return build_fine_payment(df, self.lookup(CODE_LOOKUP)).select(*columns)
        return convert_payments(df).select(*columns)

    def rejects(self) -> DataFrame:
        fines = self.register.trimmed(FLAT_FINES)
        return build_migration_reject(plate_candidates(self.register), fines)

    def _narrowed(self, filters: Mapping[TableSpec, Column]) -> DerivedModel:
        tables = {
            spec: self.register.stored(spec).filter(cond)
            for spec, cond in filters.items()
        }
        return DerivedModel(self.register.replacing(tables))


Model = LoadedModel | DerivedModel


def open_model(spark: SparkSession, location: str) -> Model:
    """Open the model in a directory or at a JDBC URL. Raise if a directory is partially loaded."""
    target = open_target(spark, location)
    if isinstance(target, Target) and not target.was_loaded():
        return DerivedModel(SourceCatalog(spark, location))
    if isinstance(target, Target) and not target.is_complete():
        raise MigrationError(
            f"the last load of {location} did not finish; run it again"
        )
    return LoadedModel(target)


def _contains_any(column: str, substrings: Iterable[str]) -> Column:
    """Build a substring filter for possibly padded values. Trimming would prevent pushdown."""
    return reduce(operator.or_, map(F.col(column).contains, substrings), F.lit(False))


def _is_among(column: str, keys_df: DataFrame) -> Column:
    """Build an IN filter for pushdown if there are few keys; otherwise rely on a later join."""
    key_rows = collect_if_small(keys_df)
    return (
        F.lit(True)
        if key_rows is None
        else F.col(column).isin([key for (key,) in key_rows])
    )
