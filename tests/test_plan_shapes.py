"""Test the physical plan properties that jobs need in order to scale to large tables."""

from __future__ import annotations

import re

import pytest

from decantry.catalog import all_jobs
from decantry.operators.changes import prefilter_changed_rows
from decantry.operators.copies import drop_exact_duplicates
from decantry.plans.load.fines import build_fine_offence
from decantry.plans.load.loader import load_target
from decantry.plans.load.vehicles import build_vehicle
from decantry.plans.register import SourceCatalog
from decantry.plans.schemas import CODE_LOOKUP, FLAT_FINES, FLAT_OFFENCES, FLAT_TABLES
from decantry.sources.target import Target
from decantry.streaming.running import replay_as_stream, start_query
from tests.event_log import logged_events, count_scanned_rows, count_shuffled_rows
from tests.support import create_df, get_physical_plan, rows_of, write_register

JOBS = all_jobs()
VOLVO = "VOLZZ1JZW00000203"


@pytest.fixture(scope="module")
def shuffling(spark):
    """Return a session with automatic broadcast joins disabled and no keys treated as hot."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_build_vehicle_uses_one_shuffle_and_no_join(strained, miniature):
    plan = get_physical_plan(build_vehicle(SourceCatalog(strained, miniature)))
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_decoding_does_not_shuffle(strained, miniature):
    catalog = SourceCatalog(strained, miniature)
    offences_df = build_fine_offence(
        catalog.trimmed(FLAT_OFFENCES), catalog.stored(CODE_LOOKUP)
    )
    assert "Exchange" not in get_physical_plan(offences_df)


def test_load_scans_each_input_at_most_twice(strained, odd, tmp_path):
    with logged_events(strained, tmp_path / "events") as events:
        load_target(
            SourceCatalog(strained, odd), Target(strained, f"{tmp_path}/target")
        )
    scanned_rows = count_scanned_rows(events)
    for spec in FLAT_TABLES:
        row_count = SourceCatalog(strained, odd).stored(spec).count()
        assert row_count <= scanned_rows[f"{spec.name}.parquet"] <= 2 * row_count


def test_stream_is_partially_deduplicated_before_state_store(spark, tmp_path):
    data_dir = write_register(
        tmp_path, {FLAT_OFFENCES: [(1, 1, "A")] * 3000 + [(1, 2, None)]}
    )
    stream_df = replay_as_stream(
        SourceCatalog(spark, data_dir), FLAT_OFFENCES, data_dir, batches=3
    )
    output_rows = []
    query = start_query(
        drop_exact_duplicates(stream_df, FLAT_OFFENCES.key),
        lambda batch_df, _: output_rows.extend(batch_df.collect()),
        f"{data_dir}/progress",
    )
    query.awaitTermination()
    assert sorted(output_rows) == [(1, 1, "A"), (1, 2, None)]
    metrics = [
        progress.stateOperators[0].customMetrics for progress in query.recentProgress
    ]
    assert (
        sum(batch_metrics["numDroppedDuplicateRows"] for batch_metrics in metrics) == 2
    )


def test_load_shuffles_child_rows_once_and_avoids_sorting_full_fine_rows(
    shuffling, odd, tmp_path
):
    catalog = SourceCatalog(shuffling, odd)
    with logged_events(shuffling, tmp_path / "events") as events:
        load_target(catalog, Target(shuffling, f"{tmp_path}/target"))
    assert count_shuffled_rows(events, "parent_key") and not count_shuffled_rows(
        events, "occurrence_index"
    )
    assert not count_shuffled_rows(events, "rangepartitioning.*fine_no")
    for spec in FLAT_TABLES:
        assert (
            count_scanned_rows(events)[f"{spec.name}.parquet"]
            <= 2 * catalog.stored(spec).count()
        )


def test_mapping_dry_run_reuses_keyed_fines_across_both_loads(
    shuffling, miniature, tmp_path
):
    with logged_events(shuffling, tmp_path / "events") as events:
        JOBS["rehearse_mapping_change"](shuffling, miniature)
    fine_count = SourceCatalog(shuffling, miniature).stored(FLAT_FINES).count()
    # Allow two scans for the loads and one for the audit.
    assert count_scanned_rows(events)["flat_fines.parquet"] <= 3 * fine_count


def test_prefilter_changed_rows_drops_unchanged_records(spark):
    schema = "id long, a string, b string"
    unchanged = [(1, "x", None), (2, None, None)]
    old = [(None, "x", "y"), (3, "x", None), (4, "x", "y")]
    new = [(None, "x", "z"), (3, None, "x")]
    new.append((5, None, None))
    snapshots = create_df(spark, schema, unchanged + old), create_df(
        spark, schema, unchanged + new
    )
    assert [*map(rows_of, prefilter_changed_rows(*snapshots, ["id"], ["a", "b"]))] == [
        old,
        new,
    ]
