"""Merge deliveries into a single extract, keeping the latest record for each key."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decantry.concurrency import map_concurrently, run_concurrently
from decantry.operators.ranking import deduplicate
from decantry.operators.routing import split_rows
from decantry.plans.deliveries.gate import (
    manifest_count_errors,
    delivery_validation_errors,
    inspect_deliveries,
)
from decantry.plans.deliveries.parsing import (
    file_layouts,
    parse_records,
    records_of,
    separate_malformed,
)
from decantry.plans.register import SourceCatalog
from decantry.plans.schemas import DELIVERY_LINES, FLAT_TABLES
from decantry.session import checkpoint_rows
from decantry.sources.tables import write_table, write_tables
from decantry.spec import TableSpec


@dataclass(frozen=True)
class ParsedFile:
    """One table's records from accepted deliveries, each with ``delivery_id`` and ``line_no``."""

    well_formed: DataFrame
    malformed: DataFrame
    winners: DataFrame


@dataclass(frozen=True)
class ParsedDeliveries:
    """Accepted and rejected deliveries, with the parsed records of the accepted ones."""

    accepted: DataFrame
    refused: DataFrame
    files: Mapping[TableSpec, ParsedFile]

    def within(self, catalog: SourceCatalog) -> SourceCatalog:
        """Return the catalog with its flat tables replaced by the deduplicated records."""
        tables = {spec: spec.conform(file.winners) for spec, file in self.files.items()}
        return catalog.replacing(tables, copies=False)


def parse_deliveries(catalog: SourceCatalog, work_dir: str) -> ParsedDeliveries:
    """Validate and parse deliveries, writing ``refused_deliveries`` and ``quarantine`` tables."""
    spark = catalog.spark
    lines = catalog.stored(DELIVERY_LINES)
    reason = F.array_join(
        F.concat(delivery_validation_errors(), manifest_count_errors()), "; "
    ).alias("reason")
    validation_results = checkpoint_rows(
        inspect_deliveries(lines).select("delivery_id", reason)
    )
    accepted, rejected = split_rows(validation_results, F.col("reason") == "")

    def parse_and_write_table(spec: TableSpec) -> ParsedFile:
        layouts = file_layouts(lines, spec).join(accepted, "delivery_id", "left_semi")
        records = checkpoint_rows(parse_records(records_of(lines, spec, layouts), spec))
        well_formed, malformed = separate_malformed(records, spec)
        latest = deduplicate(
            well_formed, spec.key, [F.desc("delivery_id"), F.desc("line_no")]
        )
        outputs = {
            f"quarantine/{spec.name}": malformed,
            f"parsed/{spec.name}": spec.conform(latest, "delivery_id", "line_no"),
        }
        return ParsedFile(well_formed, *write_tables(outputs, work_dir).values())

    parsed_files, rejected = run_concurrently(
        spark,
        lambda: map_concurrently(spark, parse_and_write_table, FLAT_TABLES),
        lambda: write_table(rejected, work_dir, "refused_deliveries"),
    )
    return ParsedDeliveries(accepted, rejected, dict(zip(FLAT_TABLES, parsed_files)))
