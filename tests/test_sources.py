from __future__ import annotations

import csv
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from decantry.plans.schemas import SOURCE_VEHICLES
from decantry.sources.buckets import BucketedTable
from decantry.sources.records import scan_records
from decantry.sources.tables import Table
from decantry.sources.target import Target, reload_tables
from decantry.spec import Field, ForeignKey, TableSpec
from tests.support import create_df, get_physical_plan, rows_of

PARENT = TableSpec("parent", (Field("id", "bigint"), Field("note")), key=("id",))
CHILD = TableSpec(
    "child",
    (
        Field("id", "bigint"),
        Field("parent_id", "bigint"),
        Field("amount", "decimal(9,2)"),
    ),
    key=("id",),
    foreign_keys=(ForeignKey("parent_id", PARENT),),
)


def test_scan_records_prunes_nested_columns(spark, miniature):
    path = f"{miniature}/source_vehicles.parquet"
    df = scan_records(spark, path, SOURCE_VEHICLES, ["car_details.make"])
    assert rows_of(df)[0] == (201, "SKODA")
    assert "struct<isn:bigint,car_details:struct<make:string>>" in get_physical_plan(df)


def test_scan_records_reads_json_exports(spark, tmp_path):
    (tmp_path / "export.json").write_text(
        '{"isn": 1, "currency_info": {"maint_cost": [5]}}\n'
    )
    fields = ["currency_info.maint_cost", "vin"]
    df = scan_records(spark, str(tmp_path), SOURCE_VEHICLES, fields, file_format="json")
    assert rows_of(df) == [(1, [Decimal(5)], None)]


def test_table_supports_append_and_overwrite_from_own_snapshot(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    assert not table.exists()
    table.replace(spark.range(2))
    table.append(spark.range(2, 3), tag="third")
    assert table.holds("third") and not table.holds("fourth")
    snapshot_df = table.read()
    old_paths = table.paths()
    table.replace(snapshot_df.selectExpr("id * 10 AS id"))
    assert rows_of(table.read()) == [(0,), (10,), (20,)]
    assert rows_of(snapshot_df) == [(0,), (1,), (2,)]
    assert table.superseded() == old_paths


def test_failed_and_uncommitted_writes_leave_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(1))
    table.stage(spark.range(5))
    with pytest.raises(Exception, match="halfway"):
        table.replace(
            spark.range(8).filter(F.assert_true(F.col("id") < 7, "halfway").isNull())
        )
    assert rows_of(table.read()) == [(0,)]


def test_reload_truncates_only_after_all_tables_are_staged(spark, tmp_path):
    target = Target(spark, str(tmp_path))
    specs = [PARENT, CHILD]

    def stage_table(spec):
        return target.stage(spec, create_df(spark, spec.schema, [(1,)]))

    def get_target_state():
        return (
            target.is_complete(),
            target.read(PARENT).count(),
            target.read(CHILD).count(),
        )

    reload_tables(target, specs, stage_table)
    with pytest.raises(ZeroDivisionError):
        reload_tables(
            target, specs, lambda spec: 1 / 0 if spec == CHILD else stage_table(spec)
        )
    assert get_target_state() == (True, 1, 1)
    with pytest.raises(ZeroDivisionError):
        reload_tables(target, specs, stage_table, after_commit=lambda spec: 1 / 0)
    assert get_target_state() == (False, 1, 0)


def test_bucketed_lookup_prunes_buckets_by_key(strained):
    table = BucketedTable.write(strained.range(1_000), "id", bucket_rows=100)
    scanned_rows = rows_of(table.narrowed_to(strained.range(7, 8)))
    assert (7,) in scanned_rows and len(scanned_rows) < 200
