"""Mitigate data skew by detecting hot keys and salting them across tasks.

Legacy data is full of placeholder values, and a single one can be the key of a third of all rows.
Sampling only affects how rows are partitioned; every row is still processed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HOT_KEY_THRESHOLD_CONF = "spark.decantry.hotKeyRows"
DEFAULT_HOT_KEY_THRESHOLD = 1_000

_MIN_SAMPLE_HITS = 20
_SALT_BUCKETS_PER_PARTITION = 4
_SALT = "_salt"


@dataclass(frozen=True)
class HotKeys:
    """The hot values of a set of key columns, with the number of salt buckets for each.

    Values are stored as hashes, so they can be matched in any table with the same key types.
    """

    columns: Sequence[str]
    pieces_by_hash: Mapping[int, int]

    def __bool__(self) -> bool:
        return bool(self.pieces_by_hash)

    def is_hot(self) -> Column:
        return self._is_among(self.pieces_by_hash)

    def pieces(self) -> Column:
        """Return the number of salt buckets for each row's key, or 1 if the key is not hot."""
        hashes_by_bucket_count = defaultdict(list)
        for key_hash, count in self.pieces_by_hash.items():
            hashes_by_bucket_count[count].append(key_hash)
        num_buckets = F.when(~self.is_hot(), 1)
        for count, hashes in hashes_by_bucket_count.items():
            num_buckets = num_buckets.when(self._is_among(hashes), count)
        return num_buckets

    def _is_among(self, hashes: Iterable[int]) -> Column:
        columns_sql = ", ".join(f"`{name}`" for name in self.columns)
        hashes_sql = ", ".join(f"{key_hash}L" for key_hash in hashes)
        return (
            F.expr(f"xxhash64({columns_sql}) IN ({hashes_sql})")
            if hashes_sql
            else F.lit(False)
        )


NO_HOT_KEYS = HotKeys((), {})


def max_salt_buckets(spark: SparkSession) -> int:
    """Return the salt bucket limit, set above the partition count so buckets spread evenly."""
    num_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return _SALT_BUCKETS_PER_PARTITION * int(
        num_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    )


def detect_hot_keys(
    rows: DataFrame, keys: Sequence[str], row_id: Sequence[str] = ()
) -> HotKeys:
    """Sample ``rows`` to find keys that would each fill a large part of a shuffle partition.

    A hot key holds at least ``1 / max_salt_buckets`` of all rows, which caps the number of hot keys,
    and at least 1,000 rows. Set ``spark.decantry.hotKeyRows`` to use a fixed row threshold instead.

    ``row_id`` names columns that identify a row. Sampling on them is a plain filter, which Spark
    pushes down below joins and deduplication, so little of the upstream work is recomputed.
    """
    override = rows.sparkSession.conf.get(HOT_KEY_THRESHOLD_CONF, None)
    min_rows = int(override or DEFAULT_HOT_KEY_THRESHOLD)
    max_buckets = max_salt_buckets(rows.sparkSession)
    sample_interval = max(min_rows // _MIN_SAMPLE_HITS, 1)
    if row_id:
        sample_df = rows.filter(
            F.pmod(F.xxhash64(*row_id), F.lit(sample_interval)) == 0
        )
    else:
        sample_df = rows.sample(1 / sample_interval, seed=0)
    sample_counts = dict(
        sample_df.select(F.xxhash64(*keys).alias("key"))
        .rollup("key")
        .count()
        .filter(f"count >= {min_rows // sample_interval}")
        .orderBy(F.desc("count"))
        .take(max_buckets + 1)
    )
    total = sample_counts.pop(None, 0)
    buckets_by_hash = {
        key_hash: (
            max_buckets
            if override
            else min(
                _SALT_BUCKETS_PER_PARTITION * max_buckets * count // total, max_buckets
            )
        )
        for key_hash, count in sample_counts.items()
        if override or count * max_buckets >= total
    }
    return HotKeys(keys, buckets_by_hash)


def require_same_key_types(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> None:
    """Raise if key types differ, as equal values would hash differently and silently not match."""
    if any(
        left_df.schema[key].simpleString() != right_df.schema[key].simpleString()
        for key in keys
    ):
        raise TypeError(f"the key {list(keys)} must have the same types on both sides")


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    row_id: Sequence[str] = (),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join the large, possibly skewed ``rows`` to a ``lookup_df`` with few rows per key.

    Rows with hot keys are salted, and their lookup rows are replicated once per salt value. The salt
    is a hash of ``row_id`` (by default the whole row), so task retries partition rows identically.
    Hot keys are detected by sampling ``rows`` unless ``hot`` is provided. No join hint is applied:
    Spark broadcasts ``lookup_df`` only if it considers it small enough.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join cannot be spread")
    if hot is None:
        hot = detect_hot_keys(rows, on, row_id)
    if not hot:
        return rows.join(lookup_df, list(on), how)
    require_same_key_types(rows, lookup_df, on)
    num_buckets = hot.pieces()
    hashable_cols = [
        name for name, column_type in rows.dtypes if "map<" not in column_type
    ]
    salted_df = rows.withColumn(
        _SALT, F.pmod(F.hash(*(row_id or hashable_cols)), num_buckets)
    )
    replicated_df = lookup_df.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_df, [*on, _SALT], how).drop(_SALT)
