"""Track the outcome of every delivered record to detect silent data loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decantry.concurrency import map_concurrently
from decantry.errors import ReconciliationError
from decantry.functions.numbers import AMOUNT_TYPE, as_total
from decantry.operators.aggregates import row_count, summarize
from decantry.operators.constraints import require_no_violations
from decantry.operators.joins import join_to_parents, matching_rows
from decantry.operators.projection import add_constants, union_by_name
from decantry.operators.ranking import deduplicate
from decantry.operators.routing import filter_rows
from decantry.plans import schemas
from decantry.plans.audit.reconciliation import AMOUNT_COLUMNS
from decantry.plans.deliveries.assembly import (
    ParsedFile,
    ParsedDeliveries,
    parse_deliveries,
)
from decantry.plans.deliveries.parsing import data_lines
from decantry.plans.migration.runs import load_and_verify
from decantry.plans.register import SourceCatalog
from decantry.session import resolve_output_dir, checkpoint_rows
from decantry.sources.tables import read_table, write_table
from decantry.sources.target import Target
from decantry.spec import TableSpec

# Maps each flat table to its target table and the target columns that hold the source key.
DESTINATIONS = {
    schemas.FLAT_VEHICLES: (schemas.VEHICLE_PLATE, ("source_isn",)),
    schemas.FLAT_FINES: (schemas.TRAFFIC_FINE, ("source_isn",)),
    schemas.FLAT_OFFENCES: (schemas.TRAFFIC_FINE_OFFENCE, ("fine_isn", "seq_no")),
    schemas.FLAT_PAYMENTS: (schemas.TRAFFIC_FINE_PAYMENT, ("fine_isn", "seq_no")),
}

_LINEAGE_COLUMNS = ("delivery_id", "line_no")


def account_delivered_records(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    target_dir: str | None = None,
    skip_load: bool = False,
    strict: bool = False,
    plate_limit: int = schemas.PLATE_LIMIT,
) -> DataFrame:
    """Migrate the deliveries, and report record counts and amount totals by outcome.

    Writes each record's outcome to ``record_fates`` in ``work_dir``. Records superseded by one with
    different values go to ``superseded_records/<table>``; ``strict`` raises if there are any. A
    missing record, or a loaded amount that differs from the source file, always raises. With
    ``skip_load``, the existing target is checked without reloading it.
    """
    catalog, work_dir = SourceCatalog(spark, data_dir), resolve_output_dir(
        spark, work_dir
    )
    target = Target(spark, resolve_output_dir(spark, target_dir))
    deliveries = parse_deliveries(catalog, work_dir)

    def archive_superseded(spec: TableSpec) -> DataFrame:
        duplicates_df = _get_superseded_records(deliveries.files[spec], spec)
        superseded_df = duplicates_df.filter("fate = 'SUPERSEDED'").drop("fate")
        superseded_df = write_table(
            superseded_df, work_dir, f"superseded_records/{spec.name}"
        )
        if strict:
            require_no_violations(
                superseded_df, f"records of {spec.name} that a different one replaced"
            )
        return duplicates_df

    duplicates_by_spec = dict(
        zip(DESTINATIONS, map_concurrently(spark, archive_superseded, DESTINATIONS))
    )
    if not skip_load:
        load_and_verify(
            deliveries.within(catalog), work_dir, target, plate_limit=plate_limit
        )

    def trace_outcomes(spec: TableSpec) -> DataFrame:
        duplicates_df = duplicates_by_spec[spec].selectExpr(
            *_LINEAGE_COLUMNS, "fate", f"{_amount_expression(spec)} AS amount"
        )
        latest_df = _with_destination_table(
            deliveries.files[spec].winners, spec, target
        )
        outcome_dfs = [
            *_get_refused_and_malformed(catalog, deliveries, spec),
            duplicates_df,
            latest_df,
        ]
        return add_constants(
            union_by_name(outcome_dfs), file_name=schemas.FILE_NAMES[spec]
        )

    outcomes = write_table(
        union_by_name(map_concurrently(spark, trace_outcomes, DESTINATIONS)),
        work_dir,
        "record_fates",
    )
    violations = outcomes.filter(
        "fate = 'LOST' OR fate = 'LOADED' AND NOT (amount <=> loaded_amount)"
    )
    if example := violations.first():
        raise ReconciliationError(
            f"{violations.count()} records are lost or changed, such as {example}"
        )

    has_amount = F.col("file_name").isin(
        [schemas.FILE_NAMES[spec] for spec in AMOUNT_COLUMNS]
    )
    total = as_total(F.sum(F.expr("if(fate = 'LOADED', loaded_amount, amount)")))
    return summarize(
        outcomes,
        ["delivery_id", "file_name", "fate"],
        records=row_count(),
        amount_total=F.when(
            has_amount & ~F.col("fate").isin("REFUSED", "MALFORMED"), total
        ),
    )


def _amount_expression(spec: TableSpec) -> str:
    return AMOUNT_COLUMNS.get(spec, f"CAST(NULL AS {AMOUNT_TYPE})")


def _get_refused_and_malformed(
    catalog: SourceCatalog, deliveries: ParsedDeliveries, spec: TableSpec
) -> list[DataFrame]:
    lines = data_lines(catalog.stored(schemas.DELIVERY_LINES), spec).select(
        *_LINEAGE_COLUMNS
    )
    refused_df = matching_rows(lines.distinct(), deliveries.refused, ["delivery_id"])
    malformed_df = deliveries.files[spec].malformed.select(*_LINEAGE_COLUMNS)
    return [
        add_constants(refused_df, fate="REFUSED"),
        add_constants(malformed_df, fate="MALFORMED"),
    ]


def _get_superseded_records(parsed_file: ParsedFile, spec: TableSpec) -> DataFrame:
    """Return all but the latest record per key, each with the latest one as struct ``winner``."""
    latest_df = parsed_file.winners.select(
        *spec.key, F.struct(*_LINEAGE_COLUMNS, *spec.columns).alias("winner")
    )
    joined_df = join_to_parents(
        parsed_file.well_formed, latest_df, spec.key, _LINEAGE_COLUMNS
    )
    values_match = " AND ".join(
        f"{name} <=> winner.{name}" for name in spec.value_columns
    )
    duplicates_df = joined_df.filter(
        " OR ".join(f"{name} != winner.{name}" for name in _LINEAGE_COLUMNS)
    )
    outcome_expr = f"if({values_match}, 'COPY', 'SUPERSEDED') AS fate"
    return checkpoint_rows(
        duplicates_df.selectExpr(
            *_LINEAGE_COLUMNS, *spec.columns, "winner", outcome_expr
        )
    )


def _with_destination_table(
    latest_df: DataFrame, spec: TableSpec, target: Target
) -> DataFrame:
    """Label each record by the output table that contains it, or as ``LOST`` if none does."""
    target_spec, key_columns = DESTINATIONS[spec]
    loaded_df = (
        target.read(target_spec)
        .selectExpr(*key_columns, _amount_expression(spec))
        .toDF(*spec.key, "loaded_amount")
    )
    held_df = read_table(target.spark, target.folder, f"held/{spec.name}").select(
        *spec.key
    )
    dfs_by_outcome = {"HELD": held_df}
    if spec == schemas.FLAT_VEHICLES:
        rejects = target.read(schemas.MIGRATION_REJECT)
        surplus_rejects = filter_rows(rejects, source_file=schemas.FILE_NAMES[spec])
        dfs_by_outcome["SURPLUS"] = surplus_rejects.select("source_isn").toDF(*spec.key)
    dfs_by_outcome["LOADED"] = loaded_df
    ranked_dfs = (
        add_constants(dfs_by_outcome[outcome], rank=rank, fate=outcome)
        for rank, outcome in enumerate(dfs_by_outcome)
    )
    outcomes = deduplicate(union_by_name(ranked_dfs), spec.key, ["rank"])
    return latest_df.join(outcomes, list(spec.key), "left").selectExpr(
        *_LINEAGE_COLUMNS,
        "coalesce(fate, 'LOST') AS fate",
        f"{_amount_expression(spec)} AS amount",
        "loaded_amount",
    )
