"""Validate each delivery's files, headers and manifest before its records are parsed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from decantry.functions.records import split_record
from decantry.operators.aggregates import summarize
from decantry.operators.constraints import require_no_violations
from decantry.operators.copies import drop_exact_duplicates
from decantry.operators.projection import compute_once, record
from decantry.plans.register import SourceCatalog
from decantry.plans.schemas import (
    DELIVERY_LINES,
    FILE_NAMES,
    FLAT_FINES,
    FLAT_TABLES,
    FLAT_VEHICLES,
)
from decantry.sources.manifest import MANIFEST_FILE, reported_counts
from decantry.spec import TableSpec

_FILE_STATUS = """
    CASE WHEN NOT has_manifest THEN 'NO_MANIFEST' WHEN actual IS NULL THEN 'FILE_MISSING'
         WHEN reported IS NULL THEN 'NOT_LISTED' WHEN reported != actual THEN 'MISMATCH'
         ELSE 'OK' END
"""


def build_header_line(spec: TableSpec, num_columns: int | None = None) -> str:
    """Return the CSV header for the table's first ``num_columns`` columns (all by default)."""
    return ",".join(spec.columns[:num_columns])


def inspect_deliveries(lines: DataFrame) -> DataFrame:
    """Return one row of validation metadata per delivery. ``lines`` may be a streaming DataFrame.

    ``files`` has one struct per expected file: ``file_name``, ``header_ok``, the ``actual`` record
    count (null if the file is missing) and the ``reported`` count (null if missing or unreadable).
    """
    # Only the first two lines of each file need their content; the rest are just counted.
    head_content = F.expr("if(line_no BETWEEN 1 AND 2, content, NULL)")
    unique_lines = drop_exact_duplicates(
        lines.withColumn("content", head_content), DELIVERY_LINES.key
    )
    file_stats = [
        record(
            file_name=file_name,
            header_ok=F.equal_null(
                _line_content(file_name, 1), F.lit(build_header_line(spec))
            ),
            actual=F.expr(
                f"sum(int(line_no > 1)) FILTER (WHERE file_name = '{file_name}')"
            ),
        )
        for spec, file_name in FILE_NAMES.items()
    ]
    first_vehicle = split_record(_line_content(FILE_NAMES[FLAT_VEHICLES], 2))
    deliveries = summarize(
        unique_lines,
        ["delivery_id"],
        files=F.array(*file_stats),
        manifest=_line_content(MANIFEST_FILE, 1),
        first_has_vin=F.isnotnull(
            F.get(first_vehicle, FLAT_VEHICLES.columns.index("vin"))
        ),
        last_received_at=F.max("received_at"),
    )

    def add_reported_count(file: Column) -> Column:
        return file.withField("reported", F.try_element_at("counts", file["file_name"]))

    return compute_once(deliveries, "counts", reported_counts("manifest")).select(
        "delivery_id",
        F.transform("files", add_reported_count).alias("files"),
        F.isnotnull("counts").alias("has_manifest"),
        "first_has_vin",
        F.expr(
            f"coalesce(files[{FLAT_TABLES.index(FLAT_FINES)}].actual, 0) AS fine_records"
        ),
        "last_received_at",
    )


def _line_content(file_name: str, line_no: int) -> Column:
    return F.expr(
        f"max(if(file_name = '{file_name}' AND line_no = {line_no}, content, NULL))"
    )


def delivery_validation_errors() -> Column:
    """Return an array of validation error messages for a row of ``inspect_deliveries``."""
    return F.expr("""
        array_compact(concat(
            transform(files, file -> CASE
                WHEN file.actual IS NULL THEN file.file_name || ' is missing'
                WHEN NOT file.header_ok THEN file.file_name || ' has a wrong header' END),
            transform(files, file -> CASE
                WHEN has_manifest AND file.reported IS NULL
                THEN 'no count is reported for ' || file.file_name END),
            array(if(has_manifest, NULL, 'the manifest is missing or unreadable'),
                  if(first_has_vin, NULL, 'the first vehicle has no VIN'),
                  if(fine_records > 0, NULL, 'there are no fines'))))
        """)


def manifest_count_errors() -> Column:
    """Return an array of error messages for files whose record count differs from the manifest."""
    return F.expr("""
        transform(filter(files, file -> file.reported != file.actual), file ->
            printf('%s holds %d records, not %d', file.file_name, file.actual, file.reported))
        """)


def gate_deliveries(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Report whether each delivery is complete and comes from a prepared source.

    With ``strict``, any invalid delivery fails the job with its validation errors.
    """
    deliveries = inspect_deliveries(
        SourceCatalog(spark, data_dir).stored(DELIVERY_LINES)
    )
    if strict:
        errors = deliveries.select(
            "delivery_id", delivery_validation_errors().alias("faults")
        )
        require_no_violations(
            errors.filter("size(faults) > 0"), "deliveries that may not be loaded"
        )
    return deliveries.select(
        "delivery_id",
        F.expr("size(array_compact(files.actual)) AS files_found"),
        F.expr("size(array_remove(files.header_ok, false)) AS headers_ok"),
        F.expr("size(array_compact(files.reported)) AS counts_reported"),
        "first_has_vin",
        "fine_records",
        (F.size(delivery_validation_errors()) == 0).alias("passed"),
    )


def check_manifest_counts(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Compare manifest record counts with actual counts for each delivery and file.

    With ``strict``, any status other than OK or NOT_LISTED fails the job.
    """
    deliveries = inspect_deliveries(
        SourceCatalog(spark, data_dir).stored(DELIVERY_LINES)
    )
    file_statuses = deliveries.select(
        "delivery_id", "has_manifest", F.inline("files")
    ).selectExpr(
        "delivery_id", "file_name", "reported", "actual", f"{_FILE_STATUS} AS status"
    )
    if strict:
        violations = file_statuses.filter("status NOT IN ('OK', 'NOT_LISTED')")
        require_no_violations(
            violations, "files that their manifest does not vouch for"
        )
    return file_statuses
