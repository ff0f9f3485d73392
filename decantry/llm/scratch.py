"""Intermediate tables stored in the shared directory so that they survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decantry.session import checkpoint_rows, get_shared_dir

BROADCAST_BYTES_SETTING = "spark.decantry.broadcastBytes"
BROADCAST_BYTES = 16 << 20

_ROW_OVERHEAD = 64
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BROADCAST_THRESHOLD_SETTING = "spark.sql.autoBroadcastJoinThreshold"
_AQE_BROADCAST_THRESHOLD_SETTING = "spark.sql.adaptive.autoBroadcastJoinThreshold"


@contextmanager
def measured_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Base automatic broadcast joins on AQE shuffle statistics instead of static size estimates.

    Static estimates use compressed file sizes and ignore exploded arrays. Tables describing repeats
    compress very well, so one estimated at a few megabytes can exhaust the heap.
    """
    conf_keys = _BROADCAST_THRESHOLD_SETTING, _AQE_BROADCAST_THRESHOLD_SETTING
    original_conf = {key: spark.conf.get(key, None) for key in conf_keys}
    threshold = original_conf[_AQE_BROADCAST_THRESHOLD_SETTING] or spark.conf.get(
        _BROADCAST_THRESHOLD_SETTING
    )
    spark.conf.set(_AQE_BROADCAST_THRESHOLD_SETTING, threshold)
    spark.conf.set(_BROADCAST_THRESHOLD_SETTING, "-1")
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action instead of waiting for garbage collection.

    This is safe for actions that write their result to the shared directory. It bounds an operator's
    disk usage by its largest step instead of the sum of all steps.
    """
    original_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, original_value)


def checkpoint_to_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet table and read it back to truncate the lineage."""
    with freeing_shuffles(df.sparkSession):
        df.write.options(
            compression="zstd",
            # Rows can be megabytes each, so the writer must check its buffer size every few rows.
            **{"parquet.block.size": 16 << 20, "parquet.page.size.row.check.min": 1},
        ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class ScratchDirectory:
    """A temporary directory for one operator's intermediate tables, deleted on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = f"{get_shared_dir(spark)}/scratch-{uuid.uuid4().hex}"

    def __enter__(self) -> ScratchDirectory:
        return self

    def __exit__(self, *_: object) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a table that is valid until the scratch directory is deleted."""
        return checkpoint_to_parquet(df, f"{self._folder}/{uuid.uuid4().hex}")

    def result(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a checkpoint that outlives the scratch directory."""
        with freeing_shuffles(self._spark):
            return checkpoint_rows(df)


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table's measured size is at most ``spark.decantry.broadcastBytes``.

    This avoids shuffling the texts on the other side of the join. Larger tables are returned
    unchanged. All columns must have primitive types.
    """
    max_bytes = int(
        materialized_df.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(BROADCAST_BYTES)
        )
    )
    column_sizes = [
        (
            F.coalesce(F.octet_length(name), F.lit(0))
            if dtype in ("string", "binary")
            else F.lit(8)
        )
        for name, dtype in materialized_df.dtypes
    ]
    total_bytes = (
        materialized_df.agg(F.sum(sum(column_sizes, F.lit(_ROW_OVERHEAD)))).first()[0]
        or 0
    )
    return F.broadcast(materialized_df) if total_bytes <= max_bytes else materialized_df
