"""Set up a session's Python workers to run the corpus operators."""

from __future__ import annotations

import io
import uuid
from pathlib import Path
from zipfile import ZIP_DEFLATED, ZipFile

from pyspark.sql import SparkSession

import decantry
from decantry.session import get_shared_dir
from decantry.sources.folders import create_file

BATCH_BYTES = 8 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_initialized_applications = set()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors once per application and limit the Arrow batch size.

    The JVM and every Python worker each hold a batch outside Spark-managed memory, so the default
    batch size is lowered unless the session sets it explicitly. Shipping is skipped if the package
    was submitted as an archive, since the executors already have it.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(BATCH_BYTES))
    sc = spark.sparkContext
    package_dir = Path(decantry.__file__).parent
    if package_dir.is_dir() and sc.applicationId not in _initialized_applications:
        zip_path = f"{get_shared_dir(spark)}/{package_dir.name}-{uuid.uuid4().hex}.zip"
        create_file(spark, zip_path, _zip_package(package_dir))
        sc.addPyFile(zip_path)
        _initialized_applications.add(sc.applicationId)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED, strict_timestamps=False) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    return buffer.getvalue()
