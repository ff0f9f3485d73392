"""Ingest delivery directories received from other offices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decantry.plans.register import SourceCatalog
from decantry.plans.schemas import DELIVERY_LINES
from decantry.session import resolve_output_dir
from decantry.sources.manifest import MANIFEST_FILE
from decantry.sources.raw_records import read_raw_records


def receive_deliveries(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Ingest delivered files into the raw lines table that the delivery jobs read.

    ``data_dir`` contains one directory per delivery, named by its ID, with CSV files and a
    manifest. The table is written to ``out_dir`` and must not already exist there.
    """
    manifests = spark.read.text(
        f"{data_dir}/*", wholetext=True, pathGlobFilter=MANIFEST_FILE
    )
    raw_records = read_raw_records(spark, f"{data_dir}/*/*.csv").unionByName(
        manifests.selectExpr(
            "_metadata.file_path AS path",
            "_metadata.file_modification_time AS modified_at",
            "1L AS line_no",
            "value AS content",
        )
    )
    path_parts = F.split("path", "/")
    lines = raw_records.withColumnRenamed("modified_at", "received_at").withColumns(
        {
            "delivery_id": F.element_at(path_parts, -2),
            "file_name": F.element_at(path_parts, -1),
        }
    )
    catalog = SourceCatalog(spark, resolve_output_dir(spark, out_dir))
    DELIVERY_LINES.conform(lines).write.parquet(catalog.path(DELIVERY_LINES))
    return catalog.stored(DELIVERY_LINES)
