"""Helpers for starting streaming queries and replaying stored tables as streams."""

from __future__ import annotations

import math
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from decantry.plans.register import SourceCatalog
from decantry.session import is_local_mode
from decantry.sources import folders
from decantry.spec import TableSpec

REPLAY_BATCHES = 3
# Keep micro-batches small enough to cache and retry, regardless of backlog size.
MAX_FILES_PER_BATCH = 2_000

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONF = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}
_query_start_lock = threading.Lock()


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    spec: TableSpec,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Read existing and newly arriving Parquet files in a folder as a stream."""
    reader = spark.readStream.schema(spec.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default, Spark skips files whose timestamp is over a week older than the newest file's.
    return reader.option("maxFileAge", "36500d").parquet(folder)


def replay_as_stream(
    catalog: SourceCatalog,
    spec: TableSpec,
    folder: str,
    batches: int,
    interval: str | None = None,
) -> DataFrame:
    """Replay a stored table in roughly ``batches`` micro-batches, or more if it is large.

    A folder is streamed in place, so a later run picks up any new files. Spark cannot stream a
    single file, so each new version of one is split into part files under ``<folder>/replay``.
    """
    spark = catalog.spark
    df = catalog.stored(spec)
    path = catalog.path(spec)
    if folders.is_file(spark, path):
        replay_dir = f"{folder}/replay/{spec.name}"
        _split_into_files(
            df, replay_dir, f"version-{folders.get_file_version(spark, path)}", batches
        )
        path = f"{replay_dir}/version-*"
    if interval:
        return read_parquet_stream(spark, path, spec)
    num_files = len(spark.read.schema(spec.schema).parquet(path).inputFiles())
    return read_parquet_stream(
        spark, path, spec, min(math.ceil(num_files / batches) or 1, MAX_FILES_PER_BATCH)
    )


def _split_into_files(df: DataFrame, folder: str, name: str, num_files: int) -> None:
    if not folders.exists(df.sparkSession, f"{folder}/{name}"):
        temp_dir = f"{folder}/unfinished-{uuid.uuid4().hex}"
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / num_files)).parquet(
            temp_dir
        )
        folders.move(df.sparkSession, temp_dir, f"{folder}/{name}")


def start_query(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows to ``write_batch``.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs indefinitely. Otherwise it
    stops after processing all available data.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    with _stream_defaults(stream.sparkSession):
        return writer.option("checkpointLocation", checkpoint_dir).start()


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch within the block. Unlike checkpointing, this leaves no files behind."""
    batch.persist()
    try:
        batch.count()
        yield batch
    finally:
        batch.unpersist()


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Apply state store defaults to queries started in this block, preserving user settings."""
    defaults = dict(_ROCKSDB_STATE_CONF)
    if is_local_mode(spark):
        # Each partition commits a state store in every micro-batch, and Spark cannot coalesce them.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _query_start_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
