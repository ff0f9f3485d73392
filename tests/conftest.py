from __future__ import annotations

import shutil
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from decantry.operators.narrowing import BROADCAST_KEYS_SETTING
from decantry.operators.skew import HOT_KEY_THRESHOLD_CONF
from decantry.session import build_session
from tests import registers
from tests.support import write_register


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        # On small test data, rendering plans and writing checksum files add significant overhead.
        "spark.sql.ui.explainMode": "simple",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark: SparkSession) -> SparkSession:
    """Return a session that forces small inputs through the large-scale code paths.

    The hot key threshold is three rows, and broadcast joins and partition coalescing are disabled.
    """
    session = spark.newSession()
    session.conf.set(HOT_KEY_THRESHOLD_CONF, "3")
    session.conf.set(BROADCAST_KEYS_SETTING, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(params=["spark", "strained"])
def any_session(request: pytest.FixtureRequest) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def miniature(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_register(tmp_path_factory.mktemp("miniature"), registers.miniature())


@pytest.fixture(scope="session")
def odd(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_register(
        tmp_path_factory.mktemp("odd"), registers.generate_edge_case_register(seed=1)
    )
