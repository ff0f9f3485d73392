"""Test that concurrent Spark actions are isolated from each other."""

from __future__ import annotations

import threading

from decantry.concurrency import map_concurrently

LABEL = "decantry.test.label"


def test_each_action_inherits_isolated_local_properties(spark):
    sc = spark.sparkContext
    barrier = threading.Barrier(2, timeout=60)

    def set_label(label):
        inherited = sc.getLocalProperty(LABEL)
        barrier.wait()
        sc.setLocalProperty(LABEL, label)
        barrier.wait()
        return inherited, sc.getLocalProperty(LABEL)

    sc.setLocalProperty(LABEL, "caller")
    try:
        assert map_concurrently(spark, set_label, ["a", "b"]) == [
            ("caller", "a"),
            ("caller", "b"),
        ]
        assert sc.getLocalProperty(LABEL) == "caller"
    finally:
        sc.setLocalProperty(LABEL, None)
