"""Test that table maintenance jobs are correct, preserve keys, and are idempotent."""

from __future__ import annotations

import logging
import shutil
from pathlib import Path

from pyspark.sql import functions as F

from decantry.operators.changes import checksum_groups
from decantry.plans.load.jobs import load_vehicle
from decantry.plans.load.lookups import install_lookup_tables
from decantry.plans.maintenance.corrections import (
    apply_corrections,
    diff_vehicle_snapshots,
)
from decantry.plans.maintenance.loaded_target import (
    merge_vehicle_target,
    merge_vehicles,
    relink_fines,
    remap_vehicle_types,
)
from decantry.plans.maintenance.stored_tables import (
    add_missing_fields,
    delete_rows_by_predicate,
    delete_where,
)
from decantry.plans.schemas import FLAT_VEHICLES, VEHICLE
from decantry.sources.tables import Table, read_table
from decantry.sources.target import Target
from tests import registers
from tests.support import create_df, rows_of, run_reference_sql, write_register


def test_apply_corrections_logs_counts_and_is_idempotent(
    spark, miniature, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "decantry"):
        first_run = rows_of(apply_corrections(spark, miniature, out_dir=str(tmp_path)))
    assert "3 records deleted, 0 updated, 1 added" in caplog.messages
    assert (
        rows_of(apply_corrections(spark, miniature, out_dir=str(tmp_path))) == first_run
    )


def test_snapshot_diff_reports_changed_removed_and_added_rows(
    spark, miniature, tmp_path
):
    first_row, _, *other_rows = registers.miniature()[FLAT_VEHICLES]
    updated_row = (*first_row[:5], "", *first_row[6:])
    newer_dir = write_register(
        tmp_path, {FLAT_VEHICLES: [updated_row, *other_rows, (999,)]}
    )
    assert rows_of(diff_vehicle_snapshots(spark, miniature, newer_dir=newer_dir)) == [
        (201, "color", "CHANGED", "RED", ""),
        (202, "*", "REMOVED", None, None),
        (999, "*", "ADDED", None, None),
    ]


def test_checksums_distinguish_null_positions_and_empty_strings(spark):
    pairs = [("a", None), (None, "a"), ("a", ""), ("", "a"), (None, None), ("", "")]
    df = create_df(spark, "x string, y string", pairs)
    checksums_df = checksum_groups(df, [F.struct("x", "y").alias("pair")])
    assert len(set(rows_of(checksums_df, "checksum"))) == len(pairs)


def test_merge_matches_full_load_but_preserves_surrogate_keys(strained, odd, tmp_path):
    corrected = {
        FLAT_VEHICLES: run_reference_sql(apply_corrections, odd).drop_columns("origin")
    }
    newer_dir = write_register(
        Path(shutil.copytree(odd, tmp_path / "newer")), corrected
    )
    existing, expected = (
        {
            row["vin"]: row
            for row in run_reference_sql(load_vehicle, data_dir).to_pylist()
        }
        for data_dir in (odd, newer_dir)
    )
    old_keys = {vin: row["vehicle_id"] for vin, row in existing.items()}
    inserted = sorted(expected.keys() - existing.keys())
    merged_keys = old_keys | {
        vin: len(old_keys) + n for n, vin in enumerate(inserted, 1)
    }
    expected = {
        vin: {**row, "vehicle_id": merged_keys[vin]} for vin, row in expected.items()
    }
    actions = {vin: "DELETE" for vin in existing} | {vin: "INSERT" for vin in inserted}
    for vin in existing.keys() & expected.keys():
        actions[vin] = "KEEP" if existing[vin] == expected[vin] else "UPDATE"
    assert len(set(actions.values())) == 4

    target_dir = str(tmp_path / "target")
    merged_df = merge_vehicle_target(strained, odd, target_dir=target_dir)
    assert rows_of(
        merged_df, "vin", "merge_action", "old_vehicle_id", "vehicle_id"
    ) == sorted(
        (vin, action, old_keys.get(vin), expected.get(vin, {}).get("vehicle_id"))
        for vin, action in actions.items()
    )
    rerun_df = merge_vehicle_target(strained, odd, target_dir=target_dir)
    assert set(rows_of(rerun_df, "merge_action")) == {("KEEP",)}
    assert {
        r.vin: r.asDict() for r in read_table(strained, target_dir, "vehicle").collect()
    } == expected


def test_deleted_vehicle_key_is_never_reused(spark, tmp_path):
    target = Target(spark, str(tmp_path))
    target.replace(
        VEHICLE, create_df(spark, VEHICLE.schema, [(1, 10, "A"), (2, 20, "B")])
    )
    for vins in ("A", "AC"):
        merge_vehicles(
            target, create_df(spark, VEHICLE.schema, [(None, 10, vin) for vin in vins])
        )
    assert rows_of(target.read(VEHICLE), "vehicle_id", "vin") == [(1, "A"), (3, "C")]


def test_relinking_moves_fines_out_of_and_into_quarantine(spark, miniature, tmp_path):
    target_dir = str(tmp_path)
    changes_df = relink_fines(spark, miniature, target_dir=target_dir)
    assert rows_of(changes_df, "source_isn", "change_type") == [
        (301, "ORPHANED"),
        (304, "ORPHANED"),
        (306, "RESOLVED"),
        (307, "RESOLVED"),
    ]
    assert relink_fines(spark, miniature, target_dir=target_dir).isEmpty()
    fines_df = read_table(spark, target_dir, "traffic_fine")
    expected_vehicle_ids = {1: None, 2: 1, 3: 4, 4: None, 5: 3, 6: 4, 7: 5}
    assert dict(rows_of(fines_df, "fine_id", "vehicle_id")) == expected_vehicle_ids
    orphans_df = fines_df.filter("vin IS NULL")
    rejects_df = read_table(spark, target_dir, "migration_reject")
    assert (
        rows_of(orphans_df, "source_isn")
        == rows_of(rejects_df, "source_isn")
        == [(301,), (304,)]
    )


def test_remapping_updates_only_affected_vehicle_types(spark, miniature, tmp_path):
    options = {"target_dir": str(tmp_path), "mappings": {"X-OLD": "HT", "HATCH": "PC"}}
    before_df = load_vehicle(spark, miniature, target_dir=str(tmp_path))
    changes_df = remap_vehicle_types(spark, miniature, **options)
    assert rows_of(changes_df) == [("LADZZ1JZW00000204", "X-OLD", "UN", "HT")]
    assert remap_vehicle_types(spark, miniature, **options).isEmpty()
    after_df = read_table(spark, str(tmp_path), "vehicle")
    assert rows_of(after_df.drop("vehicle_type_code")) == rows_of(
        before_df.drop("vehicle_type_code")
    )
    assert read_table(spark, str(tmp_path), "vehicle_type_map").count() == 10


def test_delete_archives_full_records_exactly_once(spark, miniature, tmp_path, caplog):
    with caplog.at_level(logging.INFO, "decantry"):
        runs = [
            delete_rows_by_predicate(spark, miniature, out_dir=str(tmp_path))
            for _ in range(2)
        ]
    assert caplog.messages == ["5 records deleted", "0 records deleted"]
    assert rows_of(runs[0]) == rows_of(runs[1])
    remaining_df, deleted_df = (
        read_table(spark, str(tmp_path), t) for t in ("vehicles", "deleted_vehicles")
    )
    source_df = spark.read.parquet(f"{miniature}/source_vehicles.parquet")
    assert rows_of(remaining_df.union(deleted_df)) == rows_of(source_df)


def test_delete_interrupted_after_archiving_resumes_without_duplicates(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/table")
    archive = Table(spark, f"{tmp_path}/archive")
    table.replace(spark.range(4))
    archive.append(spark.range(2))
    delete_where(table, F.col("id") < 2, archive, ["id"])
    assert (rows_of(archive.read()), rows_of(table.read())) == (
        [(0,), (1,)],
        [(2,), (3,)],
    )


def test_add_missing_fields_is_idempotent(spark, miniature, tmp_path, caplog):
    with caplog.at_level(logging.INFO, "decantry"):
        runs = [
            add_missing_fields(spark, miniature, out_dir=str(tmp_path))
            for _ in range(2)
        ]
    assert caplog.messages == [
        "fields added: use_class, lease_pur, date_acq",
        "fields added: none",
    ]
    assert rows_of(runs[0]) == rows_of(runs[1])


def test_installing_standard_lookups_is_idempotent(spark, tmp_path):
    for _ in range(2):
        status_df = install_lookup_tables(
            spark, "", target_dir=str(tmp_path), standard=True
        )
    assert rows_of(status_df, "table_name", "actual", "status") == [
        ("code_lookup", 13, "OK"),
        ("powertrain_type", 5, "OK"),
        ("vehicle_type", 6, "OK"),
        ("vehicle_type_map", 9, "OK"),
        ("vin_powertrain_rule", 8, "OK"),
    ]
