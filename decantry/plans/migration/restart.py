"""Pre-cutover recovery test: interrupt a load and verify that a rerun recovers from it."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from decantry.errors import MigrationError
from decantry.operators.constraints import check_unique
from decantry.operators.reconcile import TableAggregate, build_metrics_table
from decantry.plans.load.loader import TargetLoader, load_target
from decantry.plans.load.lookups import count_foreign_key_violations
from decantry.plans.register import SourceCatalog
from decantry.plans.schemas import TARGET_TABLES, TRAFFIC_FINE
from decantry.session import resolve_output_dir
from decantry.sources.target import Target, reload_tables
from decantry.spec import TableSpec


class _SimulatedFailure(Exception):
    """Raised to abort the recovery test's first load as a real failure would."""


def load_until(catalog: SourceCatalog, target: Target, last_table: str) -> None:
    """Start a reload and abort it after ``last_table`` is committed."""
    if last_table not in [spec.name for spec in TARGET_TABLES[:-1]]:
        raise MigrationError(
            f"a load that stops after {last_table} is not a partial one"
        )

    def inject_failure(spec: TableSpec) -> None:
        if spec.name == last_table:
            raise _SimulatedFailure

    with suppress(_SimulatedFailure):
        reload_tables(
            target,
            TARGET_TABLES,
            TargetLoader(catalog, target).stage,
            after_commit=inject_failure,
        )


def check_target_integrity(target: Target) -> DataFrame:
    """Count the rows, duplicate primary keys and foreign key violations in each target table."""
    metrics = {
        spec.name: {
            "row_count": [TableAggregate(target.read(spec))],
            "repeated_keys": [
                TableAggregate(check_unique(target.read(spec), spec.key))
            ],
            "broken_references": count_foreign_key_violations(
                target, spec, TARGET_TABLES
            ),
        }
        for spec in TARGET_TABLES
    }
    return build_metrics_table("table_name", metrics)


def reload_after_stop(
    spark: SparkSession,
    data_dir: str,
    *,
    target_dir: str | None = None,
    stop_after: str = TRAFFIC_FINE.name,
) -> DataFrame:
    """Abort a load after the given table, reload without manual cleanup, and check integrity."""
    catalog = SourceCatalog(spark, data_dir)
    target = Target(spark, resolve_output_dir(spark, target_dir))
    load_until(catalog, target, stop_after)
    load_target(catalog, target)
    return check_target_integrity(target)
