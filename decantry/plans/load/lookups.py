"""Manage a target's five lookup tables, which persist across reloads and may be edited in place.

Row counts are recorded whenever a lookup is installed or intentionally updated, so that missing
rows are detected before they cause codes to be mapped to "Unknown".
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decantry.functions.classify import TextRule
from decantry.operators.aggregates import sum_or_zero
from decantry.operators.constraints import check_foreign_key
from decantry.operators.reconcile import (
    MAIN_SECTION,
    Check,
    TableAggregate,
    match_status,
    reconcile_row_counts,
    reconciliation_report,
    require_reconciled,
    build_metrics_table,
)
from decantry.plans.register import SourceCatalog
from decantry.plans.schemas import (
    CODE_LOOKUP,
    FUEL_RULE,
    LOOKUP_TABLES,
    POWERTRAIN_TYPE,
    SEED_COUNT,
    VEHICLE_TYPE,
    VEHICLE_TYPE_MAP,
    VIN_POWERTRAIN_RULE,
)
from decantry.session import resolve_output_dir
from decantry.sources.database import Database
from decantry.sources.records import create_literal_df
from decantry.sources.tables import StagedWrite
from decantry.sources.target import Target
from decantry.spec import TableSpec

# Default codes, type mappings and VIN patterns for sources that do not provide their own.
STANDARD_LOOKUPS = {
    CODE_LOOKUP: [
        ("FINE_STATUS", "I", "Issued"),
        ("FINE_STATUS", "P", "Paid"),
        ("FINE_STATUS", "C", "Cancelled"),
        ("FINE_STATUS", "A", "Appealed"),
        ("OFFENCE", "SPD1", "Speeding, up to 20 km/h over the limit"),
        ("OFFENCE", "SPD2", "Speeding, more than 20 km/h over the limit"),
        ("OFFENCE", "RLGT", "Failing to stop at a red light"),
        ("OFFENCE", "SBLT", "Seat belt not worn"),
        ("OFFENCE", "MOBP", "Using a mobile phone while driving"),
        ("OFFENCE", "PARK", "Illegal parking"),
        ("PAY_METHOD", "CA", "Cash"),
        ("PAY_METHOD", "CC", "Card"),
        ("PAY_METHOD", "BT", "Bank transfer"),
    ],
    VEHICLE_TYPE: [
        ("PC", "Passenger car"),
        ("LC", "Light commercial vehicle"),
        ("HT", "Heavy truck"),
        ("MC", "Motorcycle"),
        ("BU", "Bus"),
        ("UN", "Unknown"),
    ],
    VEHICLE_TYPE_MAP: [
        ("SEDAN", "PC"),
        ("ESTATE", "PC"),
        ("HATCH", "PC"),
        ("COUPE", "PC"),
        ("PICKUP", "LC"),
        ("VAN-C", "LC"),
        ("LORRY", "HT"),
        ("MBIKE", "MC"),
        ("MINIBUS", "BU"),
    ],
    POWERTRAIN_TYPE: [
        ("EV", "Battery electric - plug-in, no engine"),
        ("PHEV", "Plug-in hybrid - battery and engine, chargeable"),
        ("HEV", "Hybrid - engine and small battery, not chargeable"),
        ("PETROL", "Petrol - internal combustion only"),
        ("UN", "Unknown - neither the VIN nor the fuel text said"),
    ],
    VIN_POWERTRAIN_RULE: [
        (1, "FOR_E____________", "EV", 100, None),
        (2, "FOR_P____________", "PHEV", 100, None),
        (3, "FOR_H____________", "HEV", 100, None),
        (4, "FOR_G____________", "PETROL", 100, None),
        (5, "BMW____I_________", "EV", 100, None),
        (6, "BMW____X_________", "PHEV", 100, None),
        (7, "BMW____A_________", "HEV", 100, None),
        (8, "BMW____B_________", "PETROL", 100, None),
    ],
}


def load_lookups(spark: SparkSession) -> dict[TableSpec, DataFrame]:
    """Return the standard lookup tables as DataFrames."""
    return {
        spec: create_literal_df(spark, spec, rows)
        for spec, rows in STANDARD_LOOKUPS.items()
    }


def read_seed_counts(target: Target | Database) -> dict[str, int]:
    """Return the recorded row count of each lookup table."""
    return dict(target.read(SEED_COUNT).collect()) if target.has(SEED_COUNT) else {}


def read_installed_lookups(target: Target | Database) -> dict[TableSpec, DataFrame]:
    """Return the target's lookup tables, skipping empty ones if no seed counts are recorded yet."""
    tables = {spec: target.read(spec) for spec in LOOKUP_TABLES if target.has(spec)}
    if target.has(SEED_COUNT):
        return tables
    return {spec: df for spec, df in tables.items() if not df.isEmpty()}


def write_lookups(
    target: Target | Database, tables: Mapping[TableSpec, DataFrame]
) -> None:
    """Overwrite the given lookup tables and record their new expected row counts."""
    if tables:
        metrics = {
            spec.name: {"size": [TableAggregate(df)]} for spec, df in tables.items()
        }
        counts = read_seed_counts(target) | dict(
            build_metrics_table("name", metrics).collect()
        )
        target.replace_all(tables)
        target.replace_all(
            {SEED_COUNT: create_literal_df(target.spark, SEED_COUNT, counts.items())}
        )


def install_lookups(
    catalog: SourceCatalog, target: Target | Database, again: bool = False
) -> None:
    """Copy missing lookups from the catalog to the target, or reinstall all if ``again`` is set."""
    installed = {} if again else read_installed_lookups(target)
    missing = [spec for spec in LOOKUP_TABLES if spec not in installed]
    write_lookups(target, {spec: catalog.stored(spec) for spec in missing})


def reconcile_seeds(
    target: Target | Database, expected: Mapping[str, int]
) -> list[Check]:
    """Build a row count check for each target lookup table listed in ``expected``."""
    tables = {
        spec.name: target.read(spec) for spec in LOOKUP_TABLES if spec.name in expected
    }
    return reconcile_row_counts(
        tables, expected, "SEED", "rows when installed or last changed"
    )


def validate_seed_counts(target: Target | Database) -> None:
    """Raise if an installed lookup table's row count differs from its recorded count."""
    present = {spec.name for spec in LOOKUP_TABLES if target.has(spec)}
    expected = {
        name: count
        for name, count in read_seed_counts(target).items()
        if name in present
    }
    if expected:
        checks = [
            replace(check, section=MAIN_SECTION)
            for check in reconcile_seeds(target, expected)
        ]
        require_reconciled(reconciliation_report(checks))


def read_fuel_rules(target: Target | Database) -> list[TextRule] | None:
    if not target.has(FUEL_RULE):
        return None
    rules = []
    for _, code, match_type, keyword in sorted(target.read(FUEL_RULE).collect()):
        if not rules or rules[-1].code != code:
            rules.append(TextRule(code, [], []))
        getattr(rules[-1], match_type).append(keyword)
    return rules


def stage_fuel_rules(target: Target, rules: Sequence[TextRule]) -> StagedWrite:
    """Stage fuel rules in the target so that later loads and updates classify consistently."""
    keywords = [
        (rule.code, match_type, keyword)
        for rule in starmap(TextRule, rules)
        for match_type in ("contains", "equals")
        for keyword in getattr(rule, match_type)
    ]
    rows = [(position, *keyword) for position, keyword in enumerate(keywords, 1)]
    return target.stage(FUEL_RULE, create_literal_df(target.spark, FUEL_RULE, rows))


def with_target_lookups(
    catalog: SourceCatalog, target: Target | Database
) -> SourceCatalog:
    """Return the catalog with the target's lookups, defaulting to the target's fuel rules."""
    if catalog.fuel_rules is None:
        catalog = replace(catalog, fuel_rules=read_fuel_rules(target))
    return catalog.replacing(read_installed_lookups(target))


def count_foreign_key_violations(
    target: Target, spec: TableSpec, parents: Sequence[TableSpec]
) -> list[TableAggregate]:
    """Return aggregates counting a target table's orphan rows per foreign key to ``parents``."""
    violations = [
        check_foreign_key(
            target.read(spec), fk.column, target.read(fk.parent), fk.parent_column
        )
        for fk in spec.foreign_keys
        if fk.parent in parents
    ]
    return [TableAggregate(df, sum_or_zero("child_rows")) for df in violations]


def install_lookup_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    target_dir: str | None = None,
    standard: bool = False,
) -> DataFrame:
    """Install the five lookup tables in a target, and verify their row counts and foreign keys.

    The tables are read from ``data_dir``, or from the built-in defaults if ``standard`` is set.
    """
    catalog = SourceCatalog(spark, data_dir, load_lookups(spark) if standard else {})
    target = Target(spark, resolve_output_dir(spark, target_dir))
    install_lookups(catalog, target, again=True)
    metrics = {
        spec.name: {
            "expected": [TableAggregate(catalog.stored(spec))],
            "actual": [TableAggregate(target.read(spec))],
            "broken_references": count_foreign_key_violations(
                target, spec, LOOKUP_TABLES
            ),
        }
        for spec in LOOKUP_TABLES
    }
    is_valid = F.expr("expected = actual AND broken_references = 0")
    return build_metrics_table("table_name", metrics).withColumn(
        "status", match_status(is_valid)
    )
