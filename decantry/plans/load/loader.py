"""Load an extract into a target.

In addition to the target tables, a load writes ``held/<table>`` for rows that cannot be loaded and
``findings/<name>`` for data quality issues in loaded rows. Each flat table is scanned at most
twice, except for parsed files, which are cheaper to rescan than to shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decantry.concurrency import run_concurrently, shared_property
from decantry.functions.dates import is_invalid_date
from decantry.operators.changes import (
    reuse_or_assign_surrogate_keys,
    next_surrogate_key,
)
from decantry.operators.constraints import (
    check_foreign_key,
    check_unique,
    require_no_violations,
)
from decantry.operators.joins import resolve_parent_key
from decantry.operators.narrowing import prefilter_by_keys
from decantry.operators.packed_keys import PackedKeys, pack_keys
from decantry.operators.projection import add_constants, union_by_name
from decantry.operators.ranking import assign_surrogate_keys, number_by_key
from decantry.operators.routing import union_rejects
from decantry.operators.skew import NO_HOT_KEYS, HotKeys, detect_hot_keys
from decantry.plans.load import keys
from decantry.plans.load.fines import (
    build_fine_payment,
    build_traffic_fine,
    decode_offences,
    shared_fine_numbers,
    build_unresolved_fine_rejects,
)
from decantry.plans.load.lookups import (
    install_lookups,
    validate_seed_counts,
    stage_fuel_rules,
    with_target_lookups,
)
from decantry.plans.load.screening import (
    DATE_COLUMNS,
    split_valid_and_held,
    is_held,
    require_valid_rows,
    join_parent_fine,
)
from decantry.plans.load.vehicles import (
    build_vehicle_plate,
    has_vin,
    rename_to_target_columns,
    rank_rows_per_vin,
    deduplicate_keeping_missing_vins,
    with_derived_columns,
)
from decantry.plans.register import SourceCatalog
from decantry.plans.schemas import (
    CODE_LOOKUP,
    FLAT_FINES,
    FLAT_OFFENCES,
    FLAT_PAYMENTS,
    FLAT_TABLES,
    FLAT_VEHICLES,
    KEY_MAP,
    MIGRATION_REJECT,
    PLATE_LIMIT,
    TARGET_TABLES,
    TRAFFIC_FINE,
    TRAFFIC_FINE_OFFENCE,
    TRAFFIC_FINE_PAYMENT,
    VEHICLE,
    VEHICLE_PLATE,
)
from decantry.session import resolve_output_dir, checkpoint_rows
from decantry.sources.tables import StagedWrite, Table
from decantry.sources.target import Target, reload_tables
from decantry.spec import TableSpec


class SharedLoadInputs:
    """Mapping-independent inputs that can be reused across loads of the same extract."""

    def __init__(self, catalog: SourceCatalog):
        self.register = catalog

    def vehicles(self) -> DataFrame:
        return deduplicate_keeping_missing_vins(self.register.trimmed(FLAT_VEHICLES))

    def fines(self) -> DataFrame:
        return self.register.clean(FLAT_FINES)

    @shared_property
    def numbered_vehicles(self) -> DataFrame:
        """All vehicles with surrogate keys, computed once. Held rows sort last to avoid gaps."""
        return assign_surrogate_keys(
            self.vehicles(), [~has_vin("full_vin"), "vin"], "vehicle_id"
        )

    @shared_property
    def packed_fines(self) -> PackedKeys | None:
        """Packed keys of the loadable fines, if packing is possible and avoids a shuffle."""
        if not self.register.free_of_copies >= {
            FLAT_FINES,
            FLAT_OFFENCES,
            FLAT_PAYMENTS,
        }:
            return None
        return pack_keys(self.fines().dropna(subset=["fine_no"]).select("isn"))

    @shared_property
    def numbered_fines(self) -> DataFrame:
        """All fines with surrogate keys. Any shuffle runs once, and held rows cause no key gaps."""
        if self.packed_fines:
            return self.packed_fines.number(self.fines(), "isn", "fine_id")
        is_loadable = F.isnotnull("fine_no")
        if FLAT_FINES in self.register.free_of_copies:
            return assign_surrogate_keys(self.fines(), [~is_loadable, "isn"], "fine_id")
        # Deduplication already partitioned the fines by key, so avoid shuffling them again.
        loadable_keys = (
            self.register.trimmed(FLAT_FINES).filter(is_loadable).select("isn")
        )
        return checkpoint_rows(number_by_key(self.fines(), loadable_keys, "fine_id"))

    @shared_property
    def plate_candidates(self) -> DataFrame:
        df = self.register.clean(FLAT_VEHICLES).select("isn", "plate_no", "vin")
        if FLAT_VEHICLES not in self.register.free_of_copies:
            df = checkpoint_rows(df)
        return checkpoint_rows(rename_to_target_columns(rank_rows_per_vin(df)))


class TargetLoader:
    """Stages target tables on demand, computing shared dependencies once.

    ``replaced`` lists the tables this load will commit. In a partial reload, an existing parent
    table keeps its surrogate keys so that both existing and new child rows reference it correctly.
    Other keys come from the target's key map if it has one, and are generated otherwise.
    """

    def __init__(
        self,
        catalog: SourceCatalog,
        target: Target,
        plate_limit: int = PLATE_LIMIT,
        replaced: Sequence[TableSpec] = TARGET_TABLES,
        groundwork: SharedLoadInputs | None = None,
    ):
        if plate_limit < 1:
            raise ValueError("a vehicle needs room for at least one plate")
        self.register = with_target_lookups(catalog, target)
        self.target = target
        self.plate_limit = plate_limit
        self.replaced = replaced
        self.groundwork = groundwork or SharedLoadInputs(catalog)

    def stage(self, spec: TableSpec) -> StagedWrite:
        """Stage a target table without committing it."""
        return getattr(self, spec.name)

    @shared_property
    def vehicle(self) -> StagedWrite:
        df = self._keyed_vehicles
        vehicles = rename_to_target_columns(df.filter(has_vin("full_vin")))
        staged, held_writes = self._together(
            lambda: self.target.stage(
                VEHICLE, with_derived_columns(vehicles, self.register)
            ),
            lambda: self._stage_flaws(
                FLAT_VEHICLES, df.withColumn("vin", F.col("full_vin"))
            ),
        )
        unknown_codes, _ = self._together(
            lambda: self._stage_unknown_codes(VEHICLE, staged.read()),
            lambda: self._require_unique(VEHICLE, staged.read()),
        )
        if self.register.fuel_rules is not None:
            staged = staged.along_with(
                stage_fuel_rules(self.target, self.register.fuel_rules)
            )
        return staged.along_with(*held_writes, unknown_codes)

    @shared_property
    def plates_and_surplus(self) -> tuple[DataFrame, DataFrame]:
        def get_vehicle_keys() -> DataFrame | None:
            replaces_vehicles = VEHICLE in self.replaced
            return (
                self._keyed_vehicles
                if replaces_vehicles
                else self._given_keys(keys.VEHICLES)
            )

        candidates, vehicle_keys = self._together(
            lambda: self.groundwork.plate_candidates, get_vehicle_keys
        )
        if vehicle_keys is None:
            vins = candidates.filter("plate_seq = 1").select("vin")
            vehicle_keys = assign_surrogate_keys(vins, ["vin"], "vehicle_id")
        plates, surplus = build_vehicle_plate(candidates, self.plate_limit)
        return (
            resolve_parent_key(
                plates, vehicle_keys, ["vin"], "vehicle_id", NO_HOT_KEYS
            ),
            surplus,
        )

    @shared_property
    def vehicle_plate(self) -> StagedWrite:
        plates, _ = self.plates_and_surplus
        return self.target.stage(VEHICLE_PLATE, plates)

    @shared_property
    def traffic_fine(self) -> StagedWrite:
        def stage_shared_numbers() -> StagedWrite:
            fines = self.fine_rows.read().withColumnRenamed("source_isn", "isn")
            fines = prefilter_by_keys(
                fines, checkpoint_rows(check_unique(fines, ["fine_no"])), ["fine_no"]
            )
            return self._stage_beside(
                "findings/shared_fine_numbers", shared_fine_numbers(fines)
            )

        def stage_quality_issues() -> list[StagedWrite]:
            invalid_fines = self._keyed_fines.filter(_has_quality_issue(FLAT_FINES))
            return self._stage_flaws(FLAT_FINES, checkpoint_rows(invalid_fines))

        shared_numbers, issue_writes = self._together(
            stage_shared_numbers, stage_quality_issues
        )
        return self.fine_rows.along_with(shared_numbers, *issue_writes)

    @shared_property
    def fine_rows(self) -> StagedWrite:
        """The staged fines table without its findings, which downstream tables do not wait for."""

        def get_fines_and_hot_plates() -> tuple[DataFrame, HotKeys]:
            # Parsed files allow single-column sampling; flat tables are already scanned twice.
            is_parsed = FLAT_FINES in self.register.free_of_copies
            sample_source = (
                self.register.trimmed(FLAT_FINES) if is_parsed else self._keyed_fines
            )
            return self._keyed_fines, detect_hot_keys(sample_source, ["plate_no"])

        def get_loaded_plates() -> DataFrame:
            if VEHICLE_PLATE in self.replaced:
                return self.vehicle_plate.read()
            return self.plates_and_surplus[0]

        (df, hot_plates), plates = self._together(
            get_fines_and_hot_plates, get_loaded_plates
        )
        fines = build_traffic_fine(
            df, plates, self.register.stored(CODE_LOOKUP), hot_plates
        )
        return self.target.stage(TRAFFIC_FINE, fines)

    @shared_property
    def traffic_fine_offence(self) -> StagedWrite:
        return self._stage_children(
            FLAT_OFFENCES, decode_offences, TRAFFIC_FINE_OFFENCE
        )

    @shared_property
    def traffic_fine_payment(self) -> StagedWrite:
        return self._stage_children(
            FLAT_PAYMENTS, build_fine_payment, TRAFFIC_FINE_PAYMENT
        )

    @shared_property
    def migration_reject(self) -> StagedWrite:
        _, surplus = self.plates_and_surplus
        rejects = union_rejects(
            surplus, build_unresolved_fine_rejects(self.fine_rows.read())
        )
        keyed_rejects = assign_surrogate_keys(rejects, keys.REJECT_ORDER, "reject_id")
        return self.target.stage(MIGRATION_REJECT, keyed_rejects)

    @shared_property
    def _keyed_vehicles(self) -> DataFrame:
        key_map = self._given_keys(keys.VEHICLES)
        if key_map is None:
            return self.groundwork.numbered_vehicles
        return checkpoint_rows(self.groundwork.vehicles().join(key_map, "vin", "left"))

    @shared_property
    def _given_fine_keys(self) -> DataFrame | None:
        return self._given_keys(keys.FINES)

    @shared_property
    def _keyed_fines(self) -> DataFrame:
        key_map = self._given_fine_keys
        if key_map is None:
            return self.groundwork.numbered_fines
        key_map = key_map.withColumnRenamed("source_isn", "isn")
        return checkpoint_rows(self.groundwork.fines().join(key_map, "isn", "left"))

    @shared_property
    def _fine_keys(self) -> DataFrame:
        if TRAFFIC_FINE in self.replaced:
            return self.fine_rows.read().select("source_isn", "fine_id")
        key_map = self._given_fine_keys
        return keys.FINES.new_keys(self.register) if key_map is None else key_map

    def _given_keys(self, entity: keys.Entity) -> DataFrame | None:
        if self.target.has(entity.table) and entity.table not in self.replaced:
            return entity.stored_keys(self.target)
        if self.target.has(entity.table) and set(self.replaced) != set(TARGET_TABLES):
            return entity.kept_keys(self.register, self.target)
        if self.target.has(KEY_MAP):
            return checkpoint_rows(
                entity.mapped_keys(self.register, self.target.read(KEY_MAP))
            )
        return None

    def _stage_children(
        self,
        source: TableSpec,
        build: Callable[[DataFrame, DataFrame], DataFrame],
        spec: TableSpec,
    ) -> StagedWrite:
        """Stage a child table and its invalid rows, avoiding a shuffle if fine keys are packed."""
        packed_keys = (
            self.groundwork.packed_fines if self._given_fine_keys is None else None
        )
        if not packed_keys:
            return self._stage_shuffled_children(source, build, spec)
        children = join_parent_fine(self.register.clean(source), packed_keys)
        valid_df, _ = split_valid_and_held(children, source)
        staged, issue_writes = self._together(
            lambda: self.target.stage(
                spec, build(valid_df, self.register.stored(CODE_LOOKUP))
            ),
            lambda: self._stage_flaws(source, children),
        )
        return staged.along_with(*issue_writes)

    def _stage_shuffled_children(
        self,
        source: TableSpec,
        build: Callable[[DataFrame, DataFrame], DataFrame],
        spec: TableSpec,
    ) -> StagedWrite:
        """Stage a child table and its invalid rows in a single pass.

        Rows in the side output need no description, so that column holds the source record as JSON.
        """
        fine_keys, hot_parent_keys = self._together(
            lambda: self._fine_keys,
            lambda: detect_hot_keys(self.register.stored(source), ["parent_key"]),
        )
        description_col = spec.text_columns[-1]
        routes = F.array(
            F.when(~is_held(source), False), F.when(_has_quality_issue(source), True)
        )
        children = self.register.clean(
            source, dealt_by=[] if hot_parent_keys else ["parent_key"]
        )
        routed = (
            join_parent_fine(children, fine_keys, hot_parent_keys)
            .withColumn("record", F.struct(*source.columns, "has_parent"))
            .withColumn("aside", F.explode(routes))
            .dropna(subset=["aside"])
        )
        df = build(routed, self.register.stored(CODE_LOOKUP)).withColumn(
            description_col, F.expr(f"if(aside, to_json(record), {description_col})")
        )
        staged, side_output = self.target.table(spec).stage_apart(
            spec.conform(df, "aside"), "aside"
        )
        records = side_output.select(
            F.from_json(description_col, dict(routed.dtypes)["record"]).alias("row")
        )
        return staged.along_with(*self._stage_flaws(source, records.select("row.*")))

    def _stage_flaws(self, source: TableSpec, df: DataFrame) -> list[StagedWrite]:
        """Stage the held rows and invalid dates found in the given flat table rows."""
        _, held_df = split_valid_and_held(df, source)
        tables = {f"held/{source.name}": held_df}
        if date_col := DATE_COLUMNS.get(source):
            invalid_dates = df.select(*source.key, date_col).filter(
                is_invalid_date(date_col)
            )
            tables[f"findings/invalid_{date_col}"] = invalid_dates
        return self._together(
            *(partial(self._stage_beside, *table) for table in tables.items())
        )

    def _stage_unknown_codes(self, spec: TableSpec, df: DataFrame) -> StagedWrite:
        findings = []
        for fk in spec.foreign_keys:
            parent_df = self.register.stored(fk.parent)
            violations = check_foreign_key(df, fk.column, parent_df, fk.parent_column)
            findings.append(add_constants(violations, column_name=fk.column))
        return self._stage_beside(
            f"findings/unknown_{spec.name}_codes", union_by_name(findings)
        )

    def _stage_beside(self, name: str, df: DataFrame) -> StagedWrite:
        return Table(self.target.spark, f"{self.target.folder}/{name}").stage(df)

    def _require_unique(self, spec: TableSpec, df: DataFrame) -> None:
        duplicates = union_by_name(
            check_unique(df, [name]).selectExpr(
                f"'{name}' AS key", f"string({name}) AS value", "row_count"
            )
            for name in (*spec.key, *spec.unique)
        )
        require_no_violations(duplicates, f"repeated keys in {spec.name}")

    def _together(self, *actions: Callable) -> list:
        return run_concurrently(self.target.spark, *actions)


def _has_quality_issue(source: TableSpec) -> Column:
    held = is_held(source)
    return (
        held | is_invalid_date(DATE_COLUMNS[source]) if source in DATE_COLUMNS else held
    )


def stage_rejects(
    target: Target, rejects: DataFrame, source_files: Sequence[str] | None = None
) -> StagedWrite:
    """Stage the reject table. If ``source_files`` is set, keep existing rejects from other files.

    Previously rejected rows keep their ``reject_id``.
    """
    if not target.has(MIGRATION_REJECT):
        keyed_rejects = assign_surrogate_keys(rejects, keys.REJECT_ORDER, "reject_id")
        return target.stage(MIGRATION_REJECT, keyed_rejects)
    existing = target.read(MIGRATION_REJECT)
    next_id = next_surrogate_key([existing], "reject_id")
    keyed_rejects = reuse_or_assign_surrogate_keys(
        rejects, existing, keys.REJECT_ORDER, "reject_id", next_id
    )
    if source_files:
        keyed_rejects = keyed_rejects.unionByName(
            existing.filter(~F.col("source_file").isin(*source_files))
        )
    return target.stage(MIGRATION_REJECT, keyed_rejects)


def load_target(
    catalog: SourceCatalog,
    target: Target,
    strict: bool = False,
    plate_limit: int = PLATE_LIMIT,
    groundwork: SharedLoadInputs | None = None,
) -> None:
    """Replace all six target tables. The load is idempotent and safe to rerun if interrupted.

    Missing lookup tables are installed. Existing ones are validated against their recorded row
    counts before anything is written, and then used unchanged.
    """
    if strict:
        require_valid_rows(catalog, FLAT_TABLES)
    validate_seed_counts(target)
    loader = TargetLoader(catalog, target, plate_limit, groundwork=groundwork)
    run_concurrently(
        target.spark,
        lambda: install_lookups(catalog, target),
        lambda: reload_tables(target, TARGET_TABLES, loader.stage),
    )


def resolve_target(
    catalog: SourceCatalog,
    target_dir: str | None,
    plate_limit: int,
    groundwork: SharedLoadInputs | None = None,
) -> tuple[Target, Callable[[], None]]:
    """Return a target to inspect and a setup callback to run first.

    The callback is a no-op if ``target_dir`` is given, and runs a trial load otherwise.
    """
    target = Target(catalog.spark, resolve_output_dir(catalog.spark, target_dir))

    def load_if_needed() -> None:
        if not target_dir:
            load_target(catalog, target, plate_limit=plate_limit, groundwork=groundwork)

    return target, load_if_needed
