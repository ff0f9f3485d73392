"""Streaming jobs that load fines and match payments to them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from decantry.concurrency import map_concurrently, run_concurrently
from decantry.functions.numbers import as_total
from decantry.operators.aggregates import summarize, value_counts
from decantry.operators.copies import drop_exact_duplicates
from decantry.operators.projection import union_by_name
from decantry.plans.load.fines import (
    convert_fines,
    decode_status,
    resolve_vehicles,
    build_unresolved_fine_rejects,
)
from decantry.plans.load.screening import split_valid_and_held
from decantry.plans.register import SourceCatalog, trim_text
from decantry.plans.reports.model import open_model
from decantry.plans.schemas import CODE_LOOKUP, FLAT_FINES, FLAT_PAYMENTS
from decantry.session import resolve_output_dir, checkpoint_rows
from decantry.sources.buckets import BucketedTable
from decantry.sources.tables import Table, read_table
from decantry.streaming.running import (
    REPLAY_BATCHES,
    cached,
    replay_as_stream,
    start_query,
)
from decantry.streaming.sinks import AppendSink, UpsertSink, latest_per_key


def start_fine_load(
    fines: DataFrame,
    plates: DataFrame,
    codes: DataFrame,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each new fine to ``fines`` or ``held_fines``, and to ``rejects`` if unresolved."""
    spark = fines.sparkSession
    bucketed_plates = BucketedTable.write(plates, "plate_no")

    def append_outputs(outputs: Mapping[str, DataFrame], batch_id: int) -> None:
        sinks = {name: AppendSink(Table(spark, f"{folder}/{name}")) for name in outputs}
        map_concurrently(
            spark, lambda name: sinks[name].append(outputs[name], batch_id), sinks
        )

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(trim_text(batch_df, FLAT_FINES)) as trimmed:
            valid, held = split_valid_and_held(trimmed, FLAT_FINES)
            candidate_plates = bucketed_plates.narrowed_to(trimmed)
            resolved = resolve_vehicles(convert_fines(valid), candidate_plates)
            with cached(decode_status(resolved, codes)) as decoded:
                rejects = build_unresolved_fine_rejects(decoded)
                append_outputs(
                    {"fines": decoded, "rejects": rejects, "held_fines": held}, batch_id
                )

    deduped_fines = drop_exact_duplicates(fines, FLAT_FINES.key)
    return start_query(
        deduped_fines, load_batch, f"{folder}/progress/fine_load", interval
    )


def stream_load_fines(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    target_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
    interval: str | None = None,
) -> DataFrame:
    """Load fines as a stream, looking up plates in ``target_dir`` if set, or else in the extract.

    Returns the loaded fines, each with its row count in the reject table.
    """
    folder = resolve_output_dir(spark, out_dir)
    model = open_model(spark, target_dir or data_dir)
    fines, plates = run_concurrently(
        spark,
        lambda: replay_as_stream(
            SourceCatalog(spark, data_dir), FLAT_FINES, folder, batches, interval
        ),
        lambda: checkpoint_rows(model.plates("plate_no", "vin")),
    )
    start_fine_load(
        fines, plates, model.lookup(CODE_LOOKUP), folder, interval
    ).awaitTermination()
    reject_counts = value_counts(
        read_table(spark, folder, "rejects"), ["source_isn"], "reject_rows"
    )
    return (
        read_table(spark, folder, "fines")
        .select(
            "source_isn",
            "fine_no",
            "plate_no",
            "vin",
            "offence_date",
            "amount",
            "status",
        )
        .join(reject_counts, "source_isn", "left")
        .fillna(0, ["reject_rows"])
    )


def balance_table(spark: SparkSession, folder: str) -> UpsertSink:
    return UpsertSink(Table(spark, f"{folder}/balances"), latest_per_key(["fine_isn"]))


def start_payment_matching(
    fines: DataFrame, payments: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Update ``balances`` from the fine and payment streams, either of which may lag behind.

    Both feed a single aggregate per fine, so neither blocks the other and payments are not buffered.
    """
    events = union_by_name(
        [
            fines.selectExpr("isn AS fine_isn", "true AS is_fine", "amount"),
            payments.selectExpr(
                "parent_key AS fine_isn",
                "false AS is_fine",
                "occurrence_index",
                "paid_amount",
            ),
        ]
    )
    totals = summarize(
        drop_exact_duplicates(events, ["fine_isn", "is_fine", "occurrence_index"]),
        ["fine_isn"],
        has_fine=F.max("is_fine"),
        amount=F.max("amount"),
        payments=F.expr("count_if(NOT is_fine)"),
        paid=as_total(F.sum("paid_amount")),
    )
    balance_status = F.expr(
        "CASE WHEN NOT has_fine THEN 'NO_FINE' WHEN amount IS NULL THEN 'NO_AMOUNT'"
        " WHEN paid = amount THEN 'SETTLED' WHEN paid > amount THEN 'OVERPAID' ELSE 'OPEN' END"
    )
    balances = totals.withColumn("state", balance_status).drop("has_fine")
    sink = balance_table(fines.sparkSession, folder)
    return start_query(balances, sink.update, f"{folder}/progress/balances", interval)


def stream_payment_matching(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
    interval: str | None = None,
) -> DataFrame:
    """Match the payment stream to the fine stream and return each fine's balance."""
    catalog = SourceCatalog(spark, data_dir)
    folder = resolve_output_dir(spark, out_dir)
    fines, payments = map_concurrently(
        spark,
        lambda spec: replay_as_stream(catalog, spec, folder, batches, interval),
        (FLAT_FINES, FLAT_PAYMENTS),
    )
    start_payment_matching(fines, payments, folder, interval).awaitTermination()
    return balance_table(spark, folder).read()
