"""Tests for resolving the shared directory when the SparkContext has no checkpoint directory."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from decantry.session import get_shared_dir


def session(master: str, warehouse_dir: str, **conf: str) -> SimpleNamespace:
    """Build a stub SparkSession, since a JVM allows one SparkContext and tests have no cluster."""
    checkpoint_dirs = [None]
    spark_context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    conf["spark.sql.warehouse.dir"] = warehouse_dir
    return SimpleNamespace(sparkContext=spark_context, conf=conf)


def test_shared_dir_prefers_checkpoint_dir_and_falls_back_to_warehouse():
    configured = session(
        "yarn", "file:/home/w", **{"spark.checkpoint.dir": "hdfs:///scratch/"}
    )
    assert get_shared_dir(configured) == "hdfs:///scratch"
    assert get_shared_dir(session("yarn", "hdfs:///w")) == "hdfs:///w/_decantry"
    assert (
        get_shared_dir(session("local[2]", "file:/home/w/")) == "file:/home/w/_decantry"
    )


def test_shared_dir_rejects_local_warehouse_on_cluster():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(session("yarn", "file:/home/w"))
