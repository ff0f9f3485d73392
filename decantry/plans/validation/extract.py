"""Validate an extract against the target's constraints.

Each job returns its check results. With ``strict``, it raises if it finds any violations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decantry.concurrency import map_concurrently
from decantry.errors import DataQualityError
from decantry.functions.text import blank_to_null
from decantry.operators import constraints
from decantry.operators.aggregates import aggregate_having, row_count, summarize
from decantry.operators.constraints import require_no_violations
from decantry.operators.projection import add_constants, union_by_name
from decantry.operators.routing import filter_rows
from decantry.plans.load.screening import row_key_expressions
from decantry.plans.load.vehicles import rank_rows_per_vin, with_base_vin
from decantry.plans.register import SourceCatalog
from decantry.plans.schemas import (
    CODE_LOOKUP,
    FLAT_FINES,
    FLAT_OFFENCES,
    FLAT_PAYMENTS,
    FLAT_TABLES,
    FLAT_VEHICLES,
    LOOKUP_TABLES,
    PLATE_LIMIT,
    VEHICLE_TYPE_MAP,
    VIN_LENGTH,
)
from decantry.spec import TableSpec

# The unique keys of each table, as a mapping from reported key name to columns.
UNIQUE_KEYS = {
    FLAT_VEHICLES: {"isn": ["isn"], "plate_no": ["plate_no"]},
    FLAT_FINES: {"isn": ["isn"], "fine_no": ["fine_no"]},
    FLAT_OFFENCES: {"occurrence": ["parent_key", "occurrence_index"]},
    FLAT_PAYMENTS: {"occurrence": ["parent_key", "occurrence_index"]},
}

# Row-level SQL predicates. Amounts are limited to the range the legacy system can print.
VALUE_CONDITIONS = {
    FLAT_VEHICLES: {"PLATE_SEQ": f"plate_seq BETWEEN 1 AND {PLATE_LIMIT}"},
    FLAT_FINES: {
        "FINE_AMOUNT": "amount BETWEEN 0 AND 99999.99",
        "FINE_STATUS": "status IN ('I', 'P', 'C', 'A')",
    },
    FLAT_PAYMENTS: {"PAID_AMOUNT": "paid_amount BETWEEN 0 AND 99999.99"},
}

# The table and column that use each code domain.
CODED_COLUMNS = {
    "VEHICLE_TYPE": (FLAT_VEHICLES, "veh_type"),
    "FINE_STATUS": (FLAT_FINES, "status"),
    "OFFENCE": (FLAT_OFFENCES, "offence_code"),
    "PAY_METHOD": (FLAT_PAYMENTS, "payment_method"),
}


def check_required_columns(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Count the nulls in every extract column and flag required columns that contain any."""
    catalog = SourceCatalog(spark, data_dir)

    def count_nulls(spec: TableSpec) -> DataFrame:
        checks = {name: F.isnotnull(name) for name in spec.columns}
        is_required = F.col("condition_name").isin(spec.required_columns)
        return constraints.count_condition_results(
            catalog.trimmed(spec), checks, spec.key
        ).select(
            F.lit(spec.name).alias("table_name"),
            F.expr("condition_name AS column_name"),
            is_required.alias("required"),
            F.expr("true_rows + false_rows AS row_count"),
            F.expr("false_rows AS missing_rows"),
            "first_key",
            (is_required & F.expr("false_rows > 0")).alias("violated"),
        )

    results = union_by_name(map(count_nulls, FLAT_TABLES))
    if strict:
        require_no_violations(
            results.filter("violated"), "required columns with missing values"
        )
    return results


def check_unique_keys(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Find duplicate keys, distinguishing exact duplicates from conflicting rows."""
    catalog = SourceCatalog(spark, data_dir)

    def find_duplicates(spec: TableSpec) -> DataFrame:
        keys = {
            name: blank_to_null(F.concat_ws(":", *columns))
            for name, columns in UNIQUE_KEYS[spec].items()
        }
        duplicates = constraints.report_duplicate_keys(catalog.stored(spec), keys)
        return add_constants(duplicates, table_name=spec.name)

    violations = union_by_name(map_concurrently(spark, find_duplicates, UNIQUE_KEYS))
    if strict:
        require_no_violations(violations, "repeated keys")
    return violations


def check_foreign_keys(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Find orphaned foreign key values in the child files and lookup tables."""
    catalog = SourceCatalog(spark, data_dir)
    violations = union_by_name(
        add_constants(
            constraints.check_foreign_key(
                catalog.once(spec),
                fk.column,
                catalog.stored(fk.parent),
                fk.parent_column,
            ),
            table_name=spec.name,
            column_name=fk.column,
        )
        for spec in (*FLAT_TABLES, *LOOKUP_TABLES)
        for fk in spec.foreign_keys
    )
    if strict:
        require_no_violations(violations, "values without a parent")
    return violations


def check_value_conditions(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Evaluate row conditions as check constraints would, where unknown is no failure."""
    catalog = SourceCatalog(spark, data_dir)

    def evaluate(spec: TableSpec) -> DataFrame:
        df = catalog.trimmed(spec)
        if spec == FLAT_VEHICLES:
            df = rank_rows_per_vin(df.select("isn", "vin").distinct())
        conditions = {name: F.expr(sql) for name, sql in VALUE_CONDITIONS[spec].items()}
        return constraints.count_condition_results(df, conditions, spec.key)

    results = union_by_name(map(evaluate, VALUE_CONDITIONS)).selectExpr(
        "*", "false_rows = 0 AS passed"
    )
    if strict:
        require_no_violations(results.filter("NOT passed"), "conditions that fail")
    return results


def check_column_widths(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Find values that exceed their target column's width, even if only in byte length."""
    catalog = SourceCatalog(spark, data_dir)

    def find_width_violations(spec: TableSpec) -> DataFrame:
        df = constraints.check_widths(catalog.trimmed(spec), spec)
        keyed_df = df.selectExpr(
            *row_key_expressions(spec), *df.columns[len(spec.key) :]
        )
        return add_constants(keyed_df, table_name=spec.name)

    violations = union_by_name(map(find_width_violations, FLAT_TABLES)).distinct()
    if strict:
        require_no_violations(violations, "values that are too wide")
    return violations


def check_plate_cardinality(
    spark: SparkSession,
    data_dir: str,
    *,
    strict: bool = False,
    plate_limit: int = PLATE_LIMIT,
) -> DataFrame:
    """Find vehicles with more than ``plate_limit`` rows, or with no plate number in any row."""
    violations = aggregate_having(
        with_base_vin(SourceCatalog(spark, data_dir).clean(FLAT_VEHICLES)),
        ["vin"],
        f"row_count > {plate_limit} OR named_plates = 0",
        row_count=row_count(),
        named_plates=F.count("plate_no"),
    ).selectExpr(
        "vin",
        f"if(row_count > {plate_limit}, 'TOO_MANY', 'NO_PLATE') AS violation",
        "row_count",
        "named_plates",
        f"greatest(row_count - {plate_limit}, 0) AS surplus_rows",
    )
    if strict:
        require_no_violations(violations, "vehicles with too many or too few plates")
    return violations


def check_vin_length(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Check that every VIN is full length and count the rows deduplicating by VIN would remove."""
    df = SourceCatalog(spark, data_dir).clean(FLAT_VEHICLES)
    result = constraints.check_key_length(df, "vin", VIN_LENGTH, "isn").selectExpr(
        "row_count",
        "short_rows",
        "first_key AS first_isn",
        "short_rows = 0 AS passed",
        "groups AS distinct_vins",
        "duplicates_removed",
        "largest_group",
    )
    if strict and not (summary := result.first()).passed:
        raise DataQualityError(
            f"{summary.short_rows} rows have no whole VIN, starting at isn {summary.first_isn}"
        )
    return result


def check_occurrence_gaps(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Find fines whose offences or payments are not numbered 1 to n, a sign of missing rows."""
    catalog = SourceCatalog(spark, data_dir)
    gaps = union_by_name(
        add_constants(
            constraints.check_sequence(catalog.stored(spec), *spec.key),
            table_name=spec.name,
        )
        for spec in (FLAT_OFFENCES, FLAT_PAYMENTS)
    )
    if strict:
        require_no_violations(gaps, "lists with gaps")
    return gaps


def unmapped_codes(
    spark: SparkSession, data_dir: str, *, domains: Sequence[str] = tuple(CODED_COLUMNS)
) -> DataFrame:
    """List codes with no lookup match, including null, and count the rows that get a default."""
    catalog = SourceCatalog(spark, data_dir)

    def find_unmapped(domain: str) -> DataFrame:
        spec, column = CODED_COLUMNS[domain]
        if domain == "VEHICLE_TYPE":
            lookup_df = catalog.stored(VEHICLE_TYPE_MAP).selectExpr(
                "source_type AS code"
            )
        else:
            lookup_df = filter_rows(catalog.stored(CODE_LOOKUP), domain=domain)
        df = catalog.clean(spec).withColumnRenamed(column, "code")
        code_counts = summarize(
            df, ["code"], row_count=row_count(), first_key=F.min(spec.key[0])
        )
        return add_constants(
            code_counts.join(lookup_df, "code", "left_anti"), code_domain=domain
        )

    return union_by_name(map(find_unmapped, domains))
