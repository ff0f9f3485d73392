"""Track deliveries whose data files and manifest arrive incrementally and in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from decantry.plans.deliveries.gate import inspect_deliveries
from decantry.plans.register import SourceCatalog
from decantry.plans.schemas import DELIVERY_LINES
from decantry.session import resolve_output_dir
from decantry.sources.tables import Table
from decantry.streaming.running import REPLAY_BATCHES, replay_as_stream, start_query
from decantry.streaming.sinks import UpsertSink, latest_per_key

_DELIVERY_STATUS = """
    CASE WHEN NOT has_manifest THEN 'NO_MANIFEST'
         WHEN exists(files, file -> file.actual > file.reported) THEN 'OVERFULL'
         WHEN exists(files, file -> file.actual IS NULL OR file.actual < file.reported)
         THEN 'WAITING' ELSE 'COMPLETE' END
"""


def progress_table(spark: SparkSession, folder: str) -> UpsertSink:
    table = Table(spark, f"{folder}/delivery_progress")
    return UpsertSink(table, latest_per_key(["delivery_id"]))


def start_delivery_progress(
    lines: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that updates ``delivery_progress`` using the pre-load validation checks."""
    progress = inspect_deliveries(lines).selectExpr(
        "delivery_id",
        "size(array_compact(files.actual)) AS files_seen",
        "aggregate(array_compact(files.actual), 0L, (seen, more) -> seen + more) AS records_seen",
        "last_received_at",
        f"{_DELIVERY_STATUS} AS state",
    )
    sink = progress_table(lines.sparkSession, folder)
    return start_query(progress, sink.update, f"{folder}/progress/deliveries", interval)


def stream_delivery_progress(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
    interval: str | None = None,
) -> DataFrame:
    """Stream the delivery lines and return the completion status of each delivery."""
    folder = resolve_output_dir(spark, out_dir)
    lines = replay_as_stream(
        SourceCatalog(spark, data_dir), DELIVERY_LINES, folder, batches, interval
    )
    start_delivery_progress(lines, folder, interval).awaitTermination()
    return progress_table(spark, folder).read()
