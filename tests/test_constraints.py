"""Test that each data quality check passes on valid rows and fails on invalid rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from decantry.errors import DataQualityError
from decantry.operators import constraints
from decantry.plans.deliveries.gate import check_manifest_counts, gate_deliveries
from decantry.plans.validation import extract
from tests.support import create_df, rows_of

CHECKS_PASSING_ON_MINIATURE = [
    extract.check_required_columns,
    extract.check_unique_keys,
    extract.check_foreign_keys,
    extract.check_column_widths,
    extract.check_vin_length,
    extract.check_occurrence_gaps,
]
PLATE_LIMIT_CHECKS = [extract.check_value_conditions, extract.check_plate_cardinality]


def test_not_null_check_reports_each_null_column(spark):
    df = create_df(spark, "id int, a int, b int", [(1, 1, 1), (2, None, None)])
    violations_df = constraints.check_not_null(df, ["a", "b"])
    assert rows_of(violations_df, "id", "column_name") == [(2, "a"), (2, "b")]


def test_unique_check_ignores_keys_containing_nulls(spark):
    df = create_df(
        spark, "a int, b int", [(1, 1), (1, 1), (1, 2), (2, None), (2, None)]
    )
    assert rows_of(constraints.check_unique(df, ["a", "b"])) == [(1, 1, 2)]


def test_foreign_key_check_ignores_nulls(spark):
    child_df = create_df(spark, "parent bigint", [(0,), (7,), (7,), (None,)])
    violations_df = constraints.check_foreign_key(
        child_df, "parent", spark.range(1), "id"
    )
    assert rows_of(violations_df) == [("7", 2)]


def test_condition_check_passes_when_predicate_is_null(spark):
    df = create_df(spark, "n int", [(1,), (4,), (None,)])
    assert rows_of(constraints.check_condition(df, F.col("n").between(1, 3))) == [(4,)]


def test_cardinality_is_checked_at_both_bounds(spark):
    child_df = create_df(spark, "id bigint", [(1,), (2,), (2,), (2,), (9,)])
    violations_df = constraints.check_cardinality(
        spark.range(3), child_df, ["id"], fewest=1, most=2
    )
    assert rows_of(violations_df) == [(0, 0), (2, 3)]


def test_violations_raise_error_with_count_and_examples(spark):
    constraints.require_no_violations(spark.range(0), "strays")
    with pytest.raises(DataQualityError, match=r"strays: 9 found, such as \{'id': 0\}"):
        constraints.require_no_violations(spark.range(9), "strays")


@pytest.mark.parametrize("job", CHECKS_PASSING_ON_MINIATURE)
def test_strict_checks_pass_on_valid_extract(spark, miniature, job):
    job(spark, miniature, strict=True)


@pytest.mark.parametrize(
    "job", [*CHECKS_PASSING_ON_MINIATURE, *PLATE_LIMIT_CHECKS, check_manifest_counts]
)
def test_strict_checks_fail_on_invalid_extract(spark, odd, job):
    with pytest.raises(DataQualityError):
        job(spark, odd, strict=True)


def test_strict_delivery_validation_reports_failure_reason(spark, odd):
    with pytest.raises(
        DataQualityError, match="missing|no count|wrong header|no VIN|no fines"
    ):
        gate_deliveries(spark, odd, strict=True)
