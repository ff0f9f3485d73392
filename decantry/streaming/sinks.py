"""Idempotent sinks that write each micro-batch exactly once, even if Spark replays it on restart."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from operator import methodcaller

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decantry.operators.ranking import deduplicate
from decantry.sources import folders
from decantry.sources.tables import Table

BATCH_NO = "batch_no"

_MIN_COMPACTION_RATIO = 0.25
_MAX_UNCOMPACTED_BATCHES = 1_000


def _batch_tag(batch_id: int) -> str:
    return f"batch-{batch_id}"


def append_idempotent(table: Table, df: DataFrame, batch_id: int) -> None:
    tag = _batch_tag(batch_id)
    if table.holds(tag):
        # An already committed batch must still be evaluated to advance the query's state.
        df.write.format("noop").mode("append").save()
    else:
        table.append(df, tag)


@dataclass(frozen=True)
class AppendSink:
    """A streaming sink that appends to a table.

    Every ``compact_after`` batches, the table is compacted by rewriting it through ``combine``.
    Compaction is deferred while the appended data is small relative to the table, so a low-volume
    stream does not repeatedly rewrite a large table.
    """

    table: Table
    combine: Callable[[DataFrame], DataFrame] = methodcaller("hint", "rebalance")
    compact_after: int = 20

    def append(self, df: DataFrame, batch_id: int) -> None:
        append_idempotent(self.table, df, batch_id)
        if self._is_worth_compacting():
            self.table.replace(self.combine(self.table.read()), _batch_tag(batch_id))

    def _is_worth_compacting(self) -> bool:
        base, *deltas = self.table.paths()
        if not deltas or len(deltas) % max(self.compact_after, 1):
            return False
        get_size = partial(folders.size_in_bytes, self.table.spark)
        return len(deltas) >= _MAX_UNCOMPACTED_BATCHES or sum(
            map(get_size, deltas)
        ) >= _MIN_COMPACTION_RATIO * get_size(base)


class UpsertSink(AppendSink):
    """A merge-on-read upsert sink whose write cost scales with batch size, not table size.

    Changes are appended, and ``combine`` merges all rows for a key into its current row.
    """

    def update(self, changes: DataFrame, batch_id: int) -> None:
        self.append(changes.withColumn(BATCH_NO, F.expr(f"{batch_id}L")), batch_id)

    def begin_with(self, df: DataFrame) -> None:
        """Initialize the table with ``df`` if the table does not exist yet."""
        if not self.table.exists():
            self.table.replace(df.withColumn(BATCH_NO, F.expr("-1L")))

    def read(self) -> DataFrame:
        return self.combine(self.table.read()).drop(BATCH_NO)


def latest_per_key(keys: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Return a ``combine`` function that keeps the row from the latest batch for each key."""
    return lambda df: deduplicate(df, keys, [F.desc(BATCH_NO)])
