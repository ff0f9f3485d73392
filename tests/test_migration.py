"""Test end-to-end migrations: hand-computed expected rows, error detection, and reruns."""

from __future__ import annotations

import csv
import shutil
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from decantry.catalog import all_jobs
from decantry.errors import DataQualityError
from decantry.plans import schemas
from decantry.plans.audit.values import reconcile_values
from decantry.plans.load import jobs
from decantry.plans.load.keys import assign_surrogate_keys
from decantry.plans.maintenance.corrections import apply_corrections
from decantry.plans.migration.restart import reload_after_stop
from decantry.sources.tables import read_table
from tests import registers
from tests.support import (
    rows_of,
    run_reference_sql,
    write_register,
)

REPORTS = {
    name: job for name, job in all_jobs().items() if ".reports." in job.__module__
}


@pytest.mark.parametrize(
    "job",
    [
        jobs.load_vehicle,
        jobs.load_traffic_fine,
        jobs.load_fine_offence,
        jobs.load_fine_payment,
    ],
)
def test_strict_load_fails_before_any_write(spark, odd, tmp_path, job):
    with pytest.raises(DataQualityError):
        job(spark, odd, target_dir=str(tmp_path), strict=True)
    assert list(tmp_path.iterdir()) == []


def test_single_table_loads_share_reject_table(spark, miniature, tmp_path):
    for job in (
        jobs.load_vehicle_plate,
        jobs.load_traffic_fine,
        jobs.load_vehicle_plate,
    ):
        job(spark, miniature, target_dir=str(tmp_path))
    rejects_df = read_table(spark, str(tmp_path), "migration_reject")
    assert rows_of(rejects_df, "reject_id", "source_isn") == [
        (1, 209),
        (2, 306),
        (3, 307),
    ]


def test_subsequent_loads_use_surrogate_keys_from_key_map(spark, miniature, tmp_path):
    tables = registers.miniature()
    target_dir = str(tmp_path / "target")
    assign_surrogate_keys(spark, miniature, target_dir=target_dir)
    subset = {schemas.FLAT_VEHICLES: tables[schemas.FLAT_VEHICLES][2:3]}
    subset[schemas.FLAT_FINES] = tables[schemas.FLAT_FINES][6:]
    subset_dir = write_register(tmp_path / "part", tables | subset)
    assert rows_of(
        jobs.load_vehicle(spark, subset_dir, target_dir=target_dir), "vehicle_id"
    ) == [(4,)]
    assert rows_of(
        jobs.load_fine_payment(spark, subset_dir, target_dir=target_dir), "fine_id"
    ) == [(7,)]
    with pytest.raises(SparkRuntimeException, match="no vehicle_id"):
        jobs.load_vehicle_plate(spark, miniature, target_dir=target_dir)


def test_edge_case_load_values_reconcile_with_source(spark, odd):
    tables = run_reference_sql(reload_after_stop, odd).to_pylist()
    row_counts = {row["table_name"]: row["row_count"] for row in tables}
    del row_counts["migration_reject"]
    reconciled_df = reconcile_values(spark, odd, strict=True)
    assert set(rows_of(reconciled_df, "table_name", "agreeing_rows")) == set(
        row_counts.items()
    )
