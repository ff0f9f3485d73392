"""Check that streaming jobs match batch results, even after a crash before the checkpoint commit."""

from __future__ import annotations

import os
import shutil
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from decantry.plans.schemas import (
    DELIVERY_LINES,
    FLAT_FINES,
    FLAT_PAYMENTS,
    FLAT_VEHICLES,
    VEHICLE_CORRECTIONS,
)
from decantry.sources.tables import Table
from decantry.streaming.deliveries import stream_delivery_progress
from decantry.streaming.fines import (
    balance_table,
    start_payment_matching,
    stream_load_fines,
    stream_payment_matching,
)
from decantry.streaming.running import read_parquet_stream
from decantry.streaming.sinks import AppendSink, UpsertSink, latest_per_key
from decantry.streaming.vehicles import stream_apply_corrections, stream_plate_slots
from tests import registers
from tests.support import (
    assert_same_table,
    create_df,
    rows_of,
    run_reference_sql,
    write_register,
    write_rows,
)

STREAMED_TABLES = {
    stream_load_fines: [FLAT_FINES],
    stream_payment_matching: [FLAT_FINES, FLAT_PAYMENTS],
    stream_apply_corrections: [VEHICLE_CORRECTIONS],
    stream_plate_slots: [FLAT_VEHICLES],
    stream_delivery_progress: [DELIVERY_LINES],
}


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_stream_recovers_from_failure_between_write_and_checkpoint(
    spark, tmp_path: Path, monkeypatch, job
):
    tables = registers.generate_edge_case_register(seed=2)
    full_data_dir = write_register(tmp_path / "whole", tables)
    streamed_rows = {spec: tables.pop(spec) for spec in STREAMED_TABLES[job]}
    in_dir = write_register(tmp_path / "inbox", tables)
    out_dir = str(tmp_path / "out")

    def write_input_part(part: int) -> None:
        for spec, rows in streamed_rows.items():
            write_rows(
                Path(in_dir, f"{spec.name}.parquet", f"{part}.parquet"),
                spec,
                rows[part::3],
            )

    def append_then_fail(table, df, tag):
        original_append(table, df, tag)
        if tag == "batch-1":
            raise RuntimeError("stopped on purpose")

    write_input_part(0)
    write_input_part(1)
    original_append = Table.append
    with monkeypatch.context() as patch:
        patch.setattr(Table, "append", append_then_fail)
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            job(spark, in_dir, out_dir=out_dir, batches=2)
    write_input_part(2)
    assert_same_table(
        job(spark, in_dir, out_dir=out_dir, batches=2),
        run_reference_sql(job, full_data_dir),
    )


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_stream_started_on_single_file_reads_late_arriving_files(
    spark, tmp_path: Path, job
):
    tables = registers.generate_edge_case_register(seed=3)
    full_data_dir = write_register(tmp_path / "whole", tables)
    streamed_rows = {spec: tables.pop(spec) for spec in STREAMED_TABLES[job]}
    in_dir = write_register(tmp_path / "inbox", tables)
    for part in (0, 1):
        for spec, rows in streamed_rows.items():
            path = Path(in_dir, f"{spec.name}.parquet", f"{part}.parquet")
            write_rows(path, spec, rows[part::2])
            backdated_mtime = path.stat().st_mtime - part * 30 * 86_400
            os.utime(path, (backdated_mtime, backdated_mtime))
        result_df = job(spark, in_dir, out_dir=str(tmp_path / "out"))
    assert_same_table(result_df, run_reference_sql(job, full_data_dir))


def test_stream_reprocesses_overwritten_single_file(spark, miniature, tmp_path):
    rows = registers.miniature()[FLAT_VEHICLES]
    for input_rows in (rows[:1], rows):
        in_dir = write_register(tmp_path, {FLAT_VEHICLES: input_rows})
        result_df = stream_plate_slots(
            spark, in_dir, out_dir=f"{in_dir}/out", batches=1
        )
    assert_same_table(result_df, run_reference_sql(stream_plate_slots, miniature))


def test_append_sink_compacts_batches_without_data_loss(spark, tmp_path):
    sink = AppendSink(Table(spark, str(tmp_path)), compact_after=2)
    for batch_id in (0, 1, 2, 2):
        sink.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert rows_of(sink.table.read()) == [(0,), (1,), (2,)]
    assert len(sink.table.paths()) == 1


def test_running_query_matches_payment_that_arrives_before_fine(spark, tmp_path):
    in_dirs = {spec: tmp_path / spec.name for spec in (FLAT_FINES, FLAT_PAYMENTS)}

    def ingest_and_get_balances(spec, row) -> list[tuple]:
        write_rows(tmp_path / "next.parquet", spec, [row])
        (tmp_path / "next.parquet").rename(in_dirs[spec] / "arrived.parquet")
        query.processAllAvailable()
        return rows_of(balance_table(spark, str(tmp_path)).read(), "fine_isn", "state")

    for in_dir in in_dirs.values():
        in_dir.mkdir()
    streams = [
        read_parquet_stream(spark, str(in_dir), spec)
        for spec, in_dir in in_dirs.items()
    ]
    query = start_payment_matching(*streams, str(tmp_path), interval="1 second")
    try:
        query.processAllAvailable()
        assert ingest_and_get_balances(FLAT_PAYMENTS, (7, 1, None, Decimal(5))) == [
            (7, "NO_FINE")
        ]
        assert ingest_and_get_balances(FLAT_FINES, (7, *[None] * 4, Decimal(5))) == [
            (7, "SETTLED")
        ]
        assert (
            "rocksdbSstFileSize" in query.lastProgress.stateOperators[0].customMetrics
        )
    finally:
        query.stop()


def test_table_replay_is_idempotent(spark, miniature, tmp_path):
    runs = [
        stream_apply_corrections(spark, miniature, out_dir=str(tmp_path))
        for _ in range(2)
    ]
    assert rows_of(runs[0]) == rows_of(runs[1])
    assert len(list(tmp_path.glob("vehicle_versions/*batch*"))) == 2


def test_compaction_keeps_latest_row_per_key(spark, tmp_path):
    sink = UpsertSink(
        Table(spark, str(tmp_path)), latest_per_key(["key"]), compact_after=2
    )
    for batch_id, key in enumerate("abab"):
        sink.update(create_df(spark, "key string, n int", [(key, batch_id)]), batch_id)
    assert rows_of(sink.read()) == [("a", 2), ("b", 3)]
    assert len(sink.table.paths()) == 2


def test_small_upsert_does_not_rewrite_large_table(spark, tmp_path):
    sink = UpsertSink(
        Table(spark, str(tmp_path)), latest_per_key(["id"]), compact_after=1
    )
    sink.begin_with(spark.range(100_000))
    sink.update(spark.range(1), 0)
    assert sink.table.superseded() == []


def test_batch_replayed_after_compaction_is_not_double_counted(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    sink = UpsertSink(Table(spark, str(tmp_path)), sum_by_key, compact_after=1)
    for batch_id in (0, 1, 1, 2):
        sink.update(create_df(spark, "key string, n bigint", [("a", 1)]), batch_id)
        for superseded_dir in sink.table.superseded():
            shutil.rmtree(superseded_dir)
    assert rows_of(sink.read()) == [("a", 3)]
