"""Streaming jobs for vehicle records and corrections, which may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from decantry.operators.aggregates import summarize, value_counts
from decantry.operators.copies import drop_exact_duplicates
from decantry.operators.reshape import add_missing_fields
from decantry.plans.load.vehicles import RANK_ORDER, top_rows_per_vin, with_base_vin
from decantry.plans.maintenance.corrections import is_delete, latest_corrections
from decantry.plans.register import SourceCatalog, trim_text
from decantry.plans.schemas import FLAT_VEHICLES, PLATE_LIMIT, VEHICLE_CORRECTIONS
from decantry.session import resolve_output_dir
from decantry.sources.tables import Table
from decantry.streaming.running import (
    REPLAY_BATCHES,
    cached,
    replay_as_stream,
    start_query,
)
from decantry.streaming.sinks import UpsertSink


def _snapshot_table(spark: SparkSession, folder: str) -> UpsertSink:
    return UpsertSink(Table(spark, f"{folder}/vehicle_versions"), latest_corrections)


def start_vehicle_corrections(
    corrections: DataFrame,
    vehicle_extract: DataFrame,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts corrections into a snapshot seeded from ``vehicle_extract``.

    Each record carries its last change timestamp and deletes are kept as tombstones, so a late
    correction never overwrites a newer one and the query can remain stateless.
    """
    sink = _snapshot_table(corrections.sparkSession, folder)
    initial_snapshot = add_missing_fields(vehicle_extract, VEHICLE_CORRECTIONS.fields)
    sink.begin_with(VEHICLE_CORRECTIONS.conform(initial_snapshot))

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        sink.update(latest_corrections(batch_df), batch_id)

    return start_query(
        corrections, apply_batch, f"{folder}/progress/corrections", interval
    )


def read_current_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return the non-deleted vehicles, each with the ID of the last correction applied to it."""
    active_vehicles = _snapshot_table(spark, folder).read().filter(~is_delete())
    return active_vehicles.selectExpr(
        *FLAT_VEHICLES.columns, "correction_id AS last_correction_id"
    )


def stream_apply_corrections(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
    interval: str | None = None,
) -> DataFrame:
    """Apply the corrections to the vehicle extract as a stream, and return the snapshot."""
    catalog = SourceCatalog(spark, data_dir)
    folder = resolve_output_dir(spark, out_dir)
    corrections = replay_as_stream(
        catalog, VEHICLE_CORRECTIONS, folder, batches, interval
    )
    vehicle_extract = catalog.once(FLAT_VEHICLES)
    start_vehicle_corrections(
        corrections, vehicle_extract, folder, interval
    ).awaitTermination()
    return read_current_snapshot(spark, folder)


def _slot_table(spark: SparkSession, folder: str, limit: int) -> UpsertSink:
    def merge_partials(partials: DataFrame) -> DataFrame:
        # Each VIN has one partial aggregate of a few plates per batch since the last compaction.
        candidates = F.sort_array(F.flatten(F.collect_list("slots")))
        return summarize(
            partials,
            ["vin"],
            slots=F.slice(candidates, 1, limit),
            row_count=F.sum("row_count"),
        )

    return UpsertSink(Table(spark, f"{folder}/plate_slots"), merge_partials)


def start_plate_slots(
    vehicles: DataFrame,
    folder: str,
    interval: str | None = None,
    limit: int = PLATE_LIMIT,
) -> StreamingQuery:
    """Start a query that maintains the top ``limit`` plates and the row count for each VIN.

    A row outside the top N of its own batch cannot be in the overall top N, so each batch
    contributes at most ``limit`` plates and a count per VIN, however many rows that VIN has.
    """
    sink = _slot_table(vehicles.sparkSession, folder, limit)

    def rank_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as df:
            candidates = F.collect_list(F.struct(*RANK_ORDER, "plate_no"))
            slots = summarize(top_rows_per_vin(df, limit), ["vin"], slots=candidates)
            sink.update(
                slots.join(value_counts(with_base_vin(df), ["vin"]), "vin"), batch_id
            )

    plates = trim_text(vehicles, FLAT_VEHICLES).select("isn", "vin", "plate_no")
    deduped_plates = drop_exact_duplicates(plates, FLAT_VEHICLES.key)
    return start_query(
        deduped_plates, rank_batch, f"{folder}/progress/plate_slots", interval
    )


def read_current_plate_slots(
    spark: SparkSession, folder: str, limit: int = PLATE_LIMIT
) -> DataFrame:
    """Return one row per VIN with a column for each plate slot."""
    slots = _slot_table(spark, folder, limit).read()
    return slots.selectExpr(
        "vin",
        "slots[0].isn AS source_isn",
        *(
            f"get(slots, {index}).plate_no AS plate_{index + 1}"
            for index in range(limit)
        ),
        "row_count",
        "row_count - size(slots) AS surplus_rows",
    )


def stream_plate_slots(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
    interval: str | None = None,
) -> DataFrame:
    """Assign plate slots from a vehicle stream. Late rows can displace lower-ranked ones."""
    folder = resolve_output_dir(spark, out_dir)
    vehicles = replay_as_stream(
        SourceCatalog(spark, data_dir), FLAT_VEHICLES, folder, batches, interval
    )
    start_plate_slots(vehicles, folder, interval).awaitTermination()
    return read_current_plate_slots(spark, folder)
