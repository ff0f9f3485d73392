"""Hash-bucketed storage for repeated lookups of a few keys in a large table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decantry.operators.narrowing import prefilter_by_keys
from decantry.session import resolve_output_dir

BUCKET_ROWS = 1_000_000

_BUCKET = "key_bucket"


@dataclass(frozen=True)
class BucketedTable:
    """A Parquet table partitioned by a hash of ``key``, so that lookups can prune partitions."""

    rows: DataFrame
    key: str
    bucket: Column

    @classmethod
    def write(
        cls, df: DataFrame, key: str, bucket_rows: int = BUCKET_ROWS
    ) -> BucketedTable:
        """Write ``df`` to a new path under the shared directory. This evaluates ``df`` twice."""
        spark = df.sparkSession
        output_dir = resolve_output_dir(df.sparkSession)
        bucket = F.pmod(F.hash(key), F.lit(df.count() // bucket_rows + 1))
        bucketed_df = df.withColumn(_BUCKET, bucket)
        bucketed_df.hint("rebalance", _BUCKET).write.partitionBy(_BUCKET).parquet(
            output_dir
        )
        return cls(
            spark.read.schema(bucketed_df.schema).parquet(output_dir), key, bucket
        )

    def narrowed_to(self, keys_df: DataFrame) -> DataFrame:
        """Return all rows matching the keys in ``keys_df``. The result may include other rows."""
        bucket_ids = [
            bucket_id
            for (bucket_id,) in keys_df.select(self.bucket).distinct().collect()
        ]
        pruned_df = self.rows.filter(F.col(_BUCKET).isin(bucket_ids)).drop(_BUCKET)
        return prefilter_by_keys(pruned_df, keys_df, [self.key])
